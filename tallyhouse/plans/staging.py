"""Load source feeds into typed, cleaned staging tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import InvalidDateError
from tallyhouse.functions.quoting import literal
from tallyhouse.operators.groups import union_by_name
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.schemas import CRM_FEEDS, ERP_FEEDS, Feed
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import CatalogStore
from tallyhouse.sources.feeds import locate_feeds, read_feed
from tallyhouse.warehouse.cleaning import clean, invalid_date_conditions


def stage_files(
    paths: Mapping[Feed, str], area: CatalogStore, rules: Rules = DEFAULT_RULES
) -> dict[str, int]:
    """Atomically replace the staging tables of the given feeds, and return their row counts.

    Each feed is read once: its invalid dates are counted while it is written, and the tables are
    published only if there were none. Feeds with date checks are written first, so that an invalid
    batch is rejected before its order lines are written.

    Raises:
        InvalidDateError: If a create, start or end date is invalid. Lists all affected columns.
    """
    area.create_tables({feed.table: feed.staged_types for feed in paths})
    readers = (
        partial(read_feed, area.spark, path, feed, rules, extra_columns=True)
        for feed, path in paths.items()
    )
    tables, observations = {}, {}
    for feed, df in zip(paths, run_concurrently(area.spark, *readers)):
        if conditions := invalid_date_conditions(feed, rules):
            observations[feed.table] = Observation()
            counts = (
                F.expr(f"count_if({cond}) AS {name}")
                for name, cond in conditions.items()
            )
            df = df.observe(observations[feed.table], *counts)
        tables[feed.table] = clean(df, feed, rules, strict=False)

    observed = area.write({table: tables.pop(table) for table in observations})
    errors = {
        name: count
        for obs in observations.values()
        for name, count in obs.get.items()
        if count
    }
    if errors:
        raise InvalidDateError(errors)
    written = observed | area.write(tables)
    return area.publish({feed.table: written[feed.table] for feed in paths})


def stage_folder(
    source: str, feeds: Sequence[Feed], area: CatalogStore, rules: Rules = DEFAULT_RULES
) -> dict[str, int]:
    """Stage feeds from one folder. Nothing is loaded unless all their files exist."""
    return stage_files(
        locate_feeds(area.spark, dict.fromkeys(feeds, source)), area, rules
    )


def union_staging_tables(area: CatalogStore, feeds: Sequence[Feed]) -> DataFrame:
    """Union the declared columns of the feeds' staging tables, tagging rows with ``table_name``."""
    tables = area.read_all(feed.table for feed in feeds)
    return union_by_name(
        tables[feed.table].selectExpr(
            f"{literal(feed.table)} AS table_name", *feed.columns
        )
        for feed in feeds
    )


def stage_crm(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Stage the CRM's customers, products and order lines, and return all staged rows."""
    area = CatalogStore(spark, target)
    stage_folder(source, CRM_FEEDS, area, Rules.of(spark))
    return union_staging_tables(area, CRM_FEEDS)


def stage_erp(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Stage the ERP's demographics, locations and categories, and return all staged rows."""
    area = CatalogStore(spark, target)
    stage_folder(source, ERP_FEEDS, area, Rules.of(spark))
    return union_staging_tables(area, ERP_FEEDS)

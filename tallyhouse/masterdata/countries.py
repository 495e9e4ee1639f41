"""Standardise country names against a reference table of codes and names.

The ERP stores countries as codes or as names with inconsistent case and padding. There is no fuzzy
matching: a spelling that the reference table cannot resolve is reported, so that a data steward can
add it to the table or pass it as an alias.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.missing import null_if_missing
from tallyhouse.functions.quoting import literal
from tallyhouse.operators.joins import lookup
from tallyhouse.schemas import COUNTRY_CODES, LOCATIONS, Feed
from tallyhouse.warehouse.cleaning import clean_column_expr
from tallyhouse.warehouse.delivery import FeedBatch


def _normalise_spelling(expr: str) -> str:
    return f"nullif(upper(trim({expr})), '')"


def map_spellings(
    spellings: DataFrame,
    country_codes: DataFrame,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the ``country`` and match ``status`` of each ``spelling``, ignoring case and padding.

    A spelling is ``matched`` if it is the code or name of exactly one listed country. It is
    ``ambiguous`` if it matches several and ``unknown`` if it matches none; in both cases the country
    falls back to the upper-cased spelling. A null or blank spelling is ``missing``.

    Args:
        country_codes: Reference table with ``code`` and ``name`` columns.
        aliases: Spelling-to-country overrides that take precedence over the reference table.
    """
    candidates = (
        country_codes.selectExpr(
            f"explode(array({_normalise_spelling('code')}, {_normalise_spelling('name')})) AS form",
            "name",
        )
        .dropna()
        .groupBy("form")
        .agg(F.expr("min(name) AS least"), F.expr("max(name) AS greatest"))
    )
    alias_clauses = " ".join(
        f"WHEN form = {_normalise_spelling(literal(spelling))} THEN {literal(name)}"
        for spelling, name in (aliases or {}).items()
    )
    return (
        lookup(
            spellings.selectExpr("*", f"{_normalise_spelling('spelling')} AS form"),
            candidates,
            ["form"],
        )
        .selectExpr(
            "*", f"CASE {alias_clauses} WHEN least = greatest THEN least END AS settled"
        )
        .selectExpr(
            "spelling",
            "coalesce(settled, form) AS country",
            """CASE WHEN form IS NULL THEN 'missing'
                    WHEN settled IS NOT NULL THEN 'matched'
                    WHEN least IS NULL THEN 'unknown'
                    ELSE 'ambiguous' END AS status""",
            *(name for name in spellings.columns if name != "spelling"),
        )
    )


def read_with_country_codes(batch: FeedBatch, feed: Feed) -> DataFrame:
    """Stage the location or country code feed, treating ``NA`` as a country code instead of null."""
    null_tokens = [token for token in batch.rules.null_tokens if token != "NA"] or [""]
    column_exprs = {
        name: clean_column_expr(feed, name, batch.rules) for name in feed.columns
    }
    for name in column_exprs.keys() & {"cntry", "code"}:
        column_exprs[name] = null_if_missing(name, "string", null_tokens)
    return batch.raw(feed).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def unify_country_spellings(
    spark: SparkSession, source: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each spelling in the ERP location feed with its country, match status and row count."""
    batch = FeedBatch(spark, source)
    by_spelling = read_with_country_codes(batch, LOCATIONS).groupBy(
        F.col("cntry").alias("spelling")
    )
    spelling_counts = by_spelling.agg(F.expr("count(*) AS row_count"))
    return map_spellings(
        spelling_counts, read_with_country_codes(batch, COUNTRY_CODES), aliases
    )

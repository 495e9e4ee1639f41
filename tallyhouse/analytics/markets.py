"""Sales by country, with ERP spelling variants normalised to one row per country."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_sum, to_double_or_zero
from tallyhouse.masterdata.countries import map_spellings, read_with_country_codes
from tallyhouse.masterdata.customers import get_master_attributes
from tallyhouse.schemas import COUNTRY_CODES, LOCATIONS
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.warehouse.delivery import FeedBatch


def aggregate_by_country(
    sales: DataFrame,
    countries: DataFrame,
    country_codes: DataFrame,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate customers, buyers, lines and sales by ``country`` and match ``status``.

    Both columns come from `map_spellings`, which is applied to aggregates rather than individual
    sales. A spelling with no confident match keeps its own row.

    Args:
        countries: One raw ``country`` value per ``customer_id``.
    """
    customer_totals = sales.groupBy("customer_id").agg(
        F.expr("count(*) AS lines"), F.expr(f"{money_sum('sales_amount')} AS total")
    )
    spelling_totals = checkpoint(
        countries.selectExpr("*", "true AS is_known")
        .join(customer_totals, "customer_id", "full")
        .groupBy(F.col("country").alias("spelling"))
        .agg(
            F.expr("count(is_known) AS customer_count"),
            F.expr("count(customer_id, lines) AS buyer_count"),
            F.expr("coalesce(sum(lines), 0) AS line_count"),
            F.expr("sum(total) AS total"),
        )
    )
    counts = (
        F.sum(name).alias(name)
        for name in ("customer_count", "buyer_count", "line_count")
    )
    return (
        map_spellings(spelling_totals, country_codes, aliases)
        .groupBy("country", "status")
        .agg(*counts, F.expr(f"{to_double_or_zero('sum(total)')} AS total_sales"))
    )


def sales_by_unified_country(
    spark: SparkSession, source: str, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the batch's customers and sales by country, merging codes and spelling variants."""
    batch = FeedBatch(spark, source)
    locations, country_codes = (
        read_with_country_codes(batch, feed) for feed in (LOCATIONS, COUNTRY_CODES)
    )
    countries = get_master_attributes(batch, "country", locations=locations)
    totals = aggregate_by_country(batch.fact_sales(), countries, country_codes, aliases)
    return totals.orderBy(F.desc("total_sales"), "country")

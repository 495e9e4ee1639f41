"""Value-level traces of how each cleaning rule transforms a batch.

A trace has one row per column and distinct value: the raw value (``delivered``), its ``cleaned``
value and its ``row_count``. Use it to debug a value or preview a rule's effect before a load.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.quoting import literal
from tallyhouse.functions.text import category_key, strip_token
from tallyhouse.operators.groups import union_by_name
from tallyhouse.operators.joins import skew_join
from tallyhouse.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from tallyhouse.warehouse.cleaning import clean_column_expr
from tallyhouse.warehouse.delivery import FeedBatch


def trace_values(
    df: DataFrame, clean_exprs: Mapping[str, str], **aggregates: str
) -> DataFrame:
    """Apply each column's cleaning expression once per distinct value of that column."""
    measures = {"row_count": "count(*)", **aggregates}
    return union_by_name(
        df.groupBy(name)
        .agg(
            *(
                F.expr(f"{agg_expr} AS {measure}")
                for measure, agg_expr in measures.items()
            )
        )
        .selectExpr(
            f"{literal(name)} AS column_name",
            f"{name} AS delivered",
            f"{clean_expr} AS cleaned",
            *measures,
        )
        for name, clean_expr in clean_exprs.items()
    )


def trace_staging(batch: FeedBatch, feed: Feed, *columns: str) -> DataFrame:
    """Trace columns from a raw feed to its staging table. The columns must share a data type."""
    clean_exprs = {
        name: clean_column_expr(feed, name, batch.rules, strict=True)
        for name in columns
    }
    return trace_values(batch.raw(feed), clean_exprs)


def trace_names(spark: SparkSession, source: str) -> DataFrame:
    """Trace first and last names. Leading and trailing spaces are trimmed; tabs are preserved."""
    return trace_staging(
        FeedBatch(spark, source), CUSTOMERS, "cst_firstname", "cst_lastname"
    )


def trace_costs(spark: SparkSession, source: str) -> DataFrame:
    """Trace product costs. Missing values default to 0."""
    return trace_staging(FeedBatch(spark, source), PRODUCTS, "prd_cost")


def trace_genders(spark: SparkSession, source: str) -> DataFrame:
    """Trace ERP genders. Only the exact values Male and Female are mapped to codes."""
    return trace_staging(FeedBatch(spark, source), DEMOGRAPHICS, "gen")


def trace_maintenance_flags(spark: SparkSession, source: str) -> DataFrame:
    """Trace category maintenance flags, with the number of matching products in ``product_count``."""
    batch = FeedBatch(spark, source)
    rules = batch.rules
    join_key = F.expr(f"{category_key('prd_key', rules.category_segments)} AS id")
    product_counts = batch.staged(PRODUCTS).groupBy(join_key).count()
    staged_id = F.expr(clean_column_expr(CATEGORIES, "id", rules))
    flags = batch.raw(CATEGORIES).withColumn("id", staged_id)
    clean_exprs = {"maintenance": clean_column_expr(CATEGORIES, "maintenance", rules)}
    joined = skew_join(
        flags, product_counts, ["id"], "left", match_nulls=rules.match_null_keys
    )
    return trace_values(joined, clean_exprs, product_count="coalesce(sum(count), 0)")


def trace_record_dates(spark: SparkSession, source: str) -> DataFrame:
    """Trace create, start and end dates. Like the load, this fails on an invalid date."""
    batch = FeedBatch(spark, source)
    feeds = (CUSTOMERS, PRODUCTS)
    return union_by_name(
        trace_staging(batch, feed, *feed.date_columns) for feed in feeds
    )


def trace_sales_dates(spark: SparkSession, source: str) -> DataFrame:
    """Trace order, ship and due dates parsed from yyyyMMdd integers. Invalid values become null."""
    return trace_staging(FeedBatch(spark, source), SALES, *SALES.date_columns)


def trace_birth_dates(spark: SparkSession, source: str) -> DataFrame:
    """Trace birth dates. Invalid or out-of-range values become null."""
    return trace_staging(FeedBatch(spark, source), DEMOGRAPHICS, "bdate")


def trace_location_keys(spark: SparkSession, source: str) -> DataFrame:
    """Trace location feed keys. Hyphens are stripped to match the CRM keys."""
    return trace_staging(FeedBatch(spark, source), LOCATIONS, "cid")


def trace_demographic_keys(spark: SparkSession, source: str) -> DataFrame:
    """Trace demographics feed keys. The ERP key token is stripped to match the CRM keys."""
    batch = FeedBatch(spark, source)
    key_expr = strip_token(
        clean_column_expr(DEMOGRAPHICS, "cid", batch.rules), batch.rules.key_token
    )
    return trace_values(batch.raw(DEMOGRAPHICS), {"cid": key_expr})


def trace_category_keys(spark: SparkSession, source: str) -> DataFrame:
    """Trace product keys to the category ids derived from them for the category lookup."""
    batch = FeedBatch(spark, source)
    rules = batch.rules
    key_expr = category_key(
        clean_column_expr(PRODUCTS, "prd_key", rules), rules.category_segments
    )
    return trace_values(batch.raw(PRODUCTS), {"prd_key": key_expr})

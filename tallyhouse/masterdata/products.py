"""Product master data: one category per key, validity periods and diffs between extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import join_matching_labels
from tallyhouse.operators.groups import max_row_per_key
from tallyhouse.schemas import NEXT_PRODUCTS, PRODUCTS
from tallyhouse.warehouse.cleaning import normalise_nulls
from tallyhouse.warehouse.delivery import FeedBatch


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return the minimum ``category`` per ``product_key``, omitting uncategorised products."""
    categorised = products.dropna(subset=["product_key", "category"])
    return categorised.groupBy("product_key").agg(F.min("category").alias("category"))


def deduplicate_product_versions(products: DataFrame) -> DataFrame:
    """Deduplicate staged products by key and start date, keeping the highest id, then cost."""
    versions = products.selectExpr(
        "prd_key AS product_key",
        "prd_id AS product_id",
        "prd_cost AS product_cost",
        "prd_start_dt AS valid_from",
    )
    keys = ["product_key", "valid_from"]
    return max_row_per_key(
        versions.dropna(subset=keys), keys, ["product_id", "product_cost"]
    )


def product_versions(spark: SparkSession, source: str) -> DataFrame:
    """Build contiguous validity periods, ending each product version the day before the next.

    Source end dates are ignored because most precede their start date. A key has at most one
    version per day, so the date range bounds the size of its window partition.
    """
    window_clause = "OVER (PARTITION BY product_key ORDER BY valid_from)"
    return deduplicate_product_versions(
        FeedBatch(spark, source).staged(PRODUCTS)
    ).selectExpr(
        "product_key",
        f"row_number() {window_clause} AS version",
        "product_id",
        "product_cost",
        "valid_from",
        f"date_sub(lead(valid_from) {window_clause}, 1) AS valid_to",
    )


def compare_extracts(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` non-null keys, with the changed columns.

    Keys may repeat, so a column counts as changed if its set of values for the key differs.
    Identical rows are deduplicated across both extracts before individual values are compared.
    """
    value_columns = [name for name in old_df.columns if name != key]
    in_old, in_new, in_both = 1, 2, 3
    combined_df = old_df.selectExpr("*", f"{in_old} AS sides").union(
        new_df.selectExpr("*", f"{in_new}")
    )
    value_exprs = ", ".join(f"CAST({name} AS STRING)" for name in value_columns)
    change_conditions = {
        name: f"bool_or(pos = {index} AND sides != {in_both})"
        for index, name in enumerate(value_columns)
    }
    bitmask_expr = "bit_or(sides) AS sides"
    return (
        combined_df.dropna(subset=key)
        .groupBy(*old_df.columns)
        .agg(F.expr(bitmask_expr))
        .selectExpr(key, "sides", f"posexplode(array({value_exprs}))")
        .groupBy(key, "pos", "col")
        .agg(F.expr(bitmask_expr))
        .groupBy(key)
        .agg(
            F.expr(bitmask_expr),
            F.expr(f"{join_matching_labels(change_conditions)} AS differing"),
        )
        .filter("differing != ''")
        .selectExpr(
            key,
            f"CASE sides WHEN {in_old} THEN 'removed' WHEN {in_new} THEN 'added' "
            "ELSE 'changed' END AS change",
            f"IF(sides = {in_both}, differing, NULL) AS changed_columns",
        )
    )


def product_extract_diff(spark: SparkSession, source: str) -> DataFrame:
    """Return the product ids that differ between the current and the next full extract.

    Dates are compared as raw strings, and a missing cost is treated as 0.
    """
    batch = FeedBatch(spark, source)
    old_df, new_df = (
        normalise_nulls(batch.raw(feed), batch.rules).fillna({"prd_cost": 0.0})
        for feed in (PRODUCTS, NEXT_PRODUCTS)
    )
    return compare_extracts(old_df, new_df, PRODUCTS.key)

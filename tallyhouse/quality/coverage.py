"""Join key coverage across feeds: keys that are missing or duplicated on one side of a join.

Every audit aggregates to row counts per key before comparing feeds, so it stays cheap even when
duplicate keys would cause a row explosion in the actual joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_sum
from tallyhouse.functions.quoting import literal
from tallyhouse.functions.text import category_key
from tallyhouse.operators.groups import union_by_name
from tallyhouse.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS
from tallyhouse.warehouse.delivery import FeedBatch
from tallyhouse.warehouse.star import keyed_demographics, keyed_locations


def find_orphans(
    sales: DataFrame, key: str, dimension_keys: DataFrame, dimension: str
) -> DataFrame:
    """Summarise sales for each value of `key`, including null, with no match in `dimension_keys`."""
    return (
        sales.groupBy(key)
        .agg(
            F.expr(f"{literal(dimension)} AS dimension"),
            F.expr(f"CAST({key} AS STRING) AS missing_key"),
            F.expr("count(*) AS line_count"),
            F.expr(f"CAST({money_sum('sales_amount')} AS DOUBLE) AS total_sales"),
            F.expr("min(order_date) AS first_order_date"),
            F.expr("max(order_date) AS last_order_date"),
        )
        .join(dimension_keys.toDF(key).groupBy(key).count(), key, "left")
        .filter("count IS NULL")
        .drop(key, "count")
    )


def orphan_sales(spark: SparkSession, source: str) -> DataFrame:
    """Summarise sales that reference customer ids or product keys missing from the CRM."""
    batch = FeedBatch(spark, source)
    sales = batch.fact_sales()
    customer_ids = batch.staged(CUSTOMERS).select("cst_id")
    product_keys = batch.staged(PRODUCTS).select("prd_key")
    return find_orphans(sales, "customer_id", customer_ids, "customer").union(
        find_orphans(sales, "product_key", product_keys, "product")
    )


def count_rows_per_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key, including null keys, with one count column for each input table."""
    tagged = union_by_name(
        df.selectExpr(*keys, f"{index} AS origin")
        for index, df in enumerate(tables.values())
    )
    counts = (
        F.expr(f"count_if(origin = {index}) AS {name}")
        for index, name in enumerate(tables)
    )
    return tagged.groupBy(*keys).agg(*counts)


def customer_key_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return customer keys that do not have exactly one row in the CRM and in each ERP feed.

    ``dimension_rows`` is the number of rows the key produces in the customer dimension.
    """
    batch = FeedBatch(spark, source)
    counts = count_rows_per_key(
        ["cst_key"],
        crm_rows=batch.staged(CUSTOMERS),
        demographic_rows=keyed_demographics(batch.staged(DEMOGRAPHICS), batch.rules),
        location_rows=keyed_locations(batch.staged(LOCATIONS)),
    )
    dimension_rows = (
        "crm_rows * greatest(demographic_rows, 1) * greatest(location_rows, 1)"
    )
    return (
        counts.filter("crm_rows != 1 OR demographic_rows != 1 OR location_rows != 1")
        .selectExpr("*", f"{dimension_rows} AS dimension_rows")
        .withColumnRenamed("cst_key", "customer_key")
    )


def category_key_coverage(
    spark: SparkSession, source: str, segments: Sequence[int] = (1, 2)
) -> DataFrame:
    """Report join coverage between products and ERP categories for each key length in `segments`."""
    batch = FeedBatch(spark, source)

    def stack_category_keys(df: DataFrame, key_exprs: Sequence[str]) -> DataFrame:
        stack_args = ", ".join(
            f"{count:d}, {expr}" for count, expr in zip(segments, key_exprs)
        )
        return df.selectExpr(
            f"stack({len(segments)}, {stack_args}) AS (segments, category_key)"
        )

    category_key_exprs = [category_key("prd_key", count) for count in segments]
    counts = count_rows_per_key(
        ["segments", "category_key"],
        product_rows=stack_category_keys(batch.staged(PRODUCTS), category_key_exprs),
        category_rows=stack_category_keys(
            batch.staged(CATEGORIES), ["id"] * len(segments)
        ),
    )
    return counts.selectExpr(
        "*",
        """CASE WHEN category_rows = 0 THEN 'no_category'
                WHEN product_rows = 0 THEN 'no_product'
                ELSE 'matched' END AS status""",
    )


def gender_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Count matched CRM/ERP row pairs per gender combination, flagging conflicts and missing values."""
    batch = FeedBatch(spark, source)
    demographics = keyed_demographics(batch.staged(DEMOGRAPHICS), batch.rules)
    crm = (
        batch.staged(CUSTOMERS)
        .groupBy("cst_key", F.expr("cst_gndr AS crm_gender"))
        .count()
    )
    erp = demographics.groupBy("cst_key", F.expr("gen AS erp_gender")).count()
    crm_known = "crm_gender IN ('M', 'F')"
    erp_known = "erp_gender IN ('M', 'F')"
    return (
        crm.alias("crm")
        .join(erp.alias("erp"), "cst_key")
        .groupBy("crm_gender", "erp_gender")
        .agg(F.expr("sum(crm.count * erp.count) AS pair_count"))
        .selectExpr(
            "*",
            f"""CASE WHEN {crm_known} AND crm_gender = erp_gender THEN 'agree'
                     WHEN {crm_known} AND {erp_known} THEN 'conflict'
                     WHEN {crm_known} THEN 'crm_only'
                     WHEN {erp_known} THEN 'erp_only'
                     ELSE 'unknown' END AS verdict""",
        )
    )

"""Product analytics: gross margin, best sellers, ABC classification and dormant products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.context import with_customer_attributes
from tallyhouse.functions.dates import date_literal, month_start
from tallyhouse.functions.money import (
    as_decimal,
    money_sum,
    to_double_or_zero,
    safe_divide,
    round_to_cents,
)
from tallyhouse.masterdata.products import (
    get_product_categories,
    deduplicate_product_versions,
)
from tallyhouse.operators.groups import union_by_name, top_per_group
from tallyhouse.operators.running import RunningAggregate, accumulate
from tallyhouse.schemas import PRODUCTS
from tallyhouse.warehouse.delivery import FeedBatch

DORMANT_SINCE = date(2024, 1, 1)


def compute_monthly_margin(
    sales: DataFrame, versions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute revenue, cost and margin per category and month, using costs as of the order date.

    Only lines with an amount, a quantity and a product version are costed. The as-of join unions
    each product's daily sales with its version start dates and forward-fills the cost. Each window
    partition has at most two rows per day, regardless of sales volume.
    """
    is_costable = "sales_amount IS NOT NULL AND quantity IS NOT NULL"
    daily_sales = (
        sales.filter("order_date IS NOT NULL")
        .groupBy("product_key", F.expr("order_date AS day"))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr(f"count_if({is_costable}) AS costable_lines"),
            F.expr(f"sum(IF({is_costable}, quantity, NULL)) AS units"),
            F.expr(f"{money_sum(f'IF({is_costable}, sales_amount, NULL)')} AS amount"),
        )
    )
    cost_changes = versions.selectExpr(
        "product_key", "valid_from AS day", f"{as_decimal('product_cost')} AS new_cost"
    )
    window = "PARTITION BY product_key ORDER BY day, lines NULLS FIRST ROWS UNBOUNDED PRECEDING"
    revenue = "sum(IF(unit_cost IS NULL, NULL, amount))"
    cost = "sum(units * unit_cost)"
    return (
        union_by_name([daily_sales, cost_changes])
        .selectExpr("*", f"last(new_cost) IGNORE NULLS OVER ({window}) AS unit_cost")
        .filter("lines IS NOT NULL")
        .join(categories, "product_key", "left")
        .groupBy("category", F.expr(f"{month_start('day')} AS month_start"))
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(IF(unit_cost IS NULL, 0, costable_lines)) AS costed_lines"),
            F.expr(f"{to_double_or_zero(revenue)} AS revenue"),
            F.expr(f"{to_double_or_zero(cost)} AS cost"),
            F.expr(f"{to_double_or_zero(f'{revenue} - {cost}')} AS margin"),
        )
    )


def gross_margin(spark: SparkSession, source: str) -> DataFrame:
    """Return the batch's gross margin per category and month."""
    batch = FeedBatch(spark, source)
    return compute_monthly_margin(
        batch.fact_sales(),
        deduplicate_product_versions(batch.staged(PRODUCTS)),
        get_product_categories(batch.dim_products()),
    )


def rank_best_sellers(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products per ``country`` and year, ranked by sales rounded to cents."""
    totals = (
        sales.dropna(subset=["country", "order_date", "product_key", "sales_amount"])
        .groupBy("country", F.expr("year(order_date) AS year"), "product_key")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"{money_sum('sales_amount')} AS total"),
        )
    )
    order_by = [F.expr(round_to_cents("total")).desc(), F.asc("product_key")]
    return top_per_group(
        totals, ["country", "year"], top_n, order_by, "sales_rank"
    ).selectExpr(
        "country",
        "year",
        "sales_rank",
        "product_key",
        "line_count",
        "double(total) AS total_sales",
    )


def top_products_per_country(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten best-selling products per customer master country and year."""
    batch = FeedBatch(spark, source)
    sales = batch.fact_sales().select(
        "customer_id", "product_key", "order_date", "sales_amount"
    )
    return rank_best_sellers(with_customer_attributes(sales, batch, "country"))


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive sales and classify each by the cumulative share ranked above it.

    Class A covers the first 80% of sales, B the next 15% and C the rest.
    """
    totals = (
        sales.filter("product_key IS NOT NULL")
        .groupBy("product_key")
        .agg(F.expr(f"{round_to_cents(money_sum('sales_amount'))} AS total"))
        .filter("total > 0")
        .selectExpr("*", "-total AS highest_first")
    )
    ranked = accumulate(
        totals,
        keys=[],
        order=["highest_first", "product_key"],
        sales_rank=RunningAggregate("sum", "1"),
        so_far=RunningAggregate("sum", "total"),
    )
    return ranked.withColumn(
        "overall", ranked.selectExpr("sum(total)").scalar()
    ).selectExpr(
        "product_key",
        "CAST(total AS DOUBLE) AS total_sales",
        "sales_rank",
        f"{safe_divide('so_far', 'overall')} AS cumulative_share",
        """CASE WHEN so_far - total < 0.80 * overall THEN 'A'
                WHEN so_far - total < 0.95 * overall THEN 'B'
                ELSE 'C' END AS abc_class""",
    )


def product_abc(spark: SparkSession, source: str) -> DataFrame:
    """Run an ABC analysis of sold products to identify the few that drive most sales."""
    return assign_abc_classes(FeedBatch(spark, source).fact_sales())


def find_unsold_since(
    sales: DataFrame, catalogue: DataFrame, cutoff: date
) -> DataFrame:
    """Find product keys in the single-column `catalogue` with no sales on or after the cutoff."""
    product_totals = sales.groupBy("product_key").agg(
        F.expr("count(*) AS lines"),
        F.expr("max(order_date) AS last_order_date"),
        F.expr(f"{money_sum('sales_amount')} AS total"),
    )
    return (
        catalogue.toDF("product_key")
        .dropna()
        .distinct()
        .join(product_totals, "product_key", "left")
        .filter(f"last_order_date IS NULL OR last_order_date < {date_literal(cutoff)}")
        .selectExpr(
            "product_key",
            "coalesce(lines, 0) AS line_count",
            "last_order_date",
            f"{to_double_or_zero('total')} AS total_sales",
        )
    )


def dormant_products(
    spark: SparkSession, source: str, cutoff: date = DORMANT_SINCE
) -> DataFrame:
    """Return catalogue products that have not sold since the cutoff, or have never sold."""
    batch = FeedBatch(spark, source)
    return find_unsold_since(
        batch.fact_sales(), batch.staged(PRODUCTS).select("prd_key"), cutoff
    )

"""Order-level summaries and shipping performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.context import with_customer_attributes
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import money_sum
from tallyhouse.operators.groups import union_by_name
from tallyhouse.operators.skew import SkewSplit, split_by_skew
from tallyhouse.warehouse.delivery import FeedBatch


def summarise_orders(sales: DataFrame) -> DataFrame:
    """Return one row per order, using the minimum customer id and order date if lines conflict."""
    parts = split_by_skew(sales.filter("order_number IS NOT NULL"), ["order_number"])
    return union_by_name(map(_aggregate_order_lines, parts))


def _aggregate_order_lines(part: SkewSplit) -> DataFrame:
    """Aggregate either the skewed or the non-skewed orders.

    Two distinct counts distribute a skewed order across all tasks, at three times the shuffle
    volume. Non-skewed orders are shuffled once and get their distinct counts from ``dense_rank``.
    """
    lines, distinct_counts = part.rows, {}
    for name in ("product_key", "customer_id"):
        if part.is_heavy:
            distinct_counts[name] = f"count(DISTINCT {name})"
        else:
            rank = f"dense_rank() OVER (PARTITION BY order_number ORDER BY {name} NULLS LAST)"
            lines = lines.selectExpr(
                "*", f"IF({name} IS NULL, 0, {rank}) AS {name}_rank"
            )
            distinct_counts[name] = f"bigint(max({name}_rank))"
    return lines.groupBy("order_number").agg(
        F.expr("min(customer_id) AS customer_id"),
        F.expr("min(order_date) AS order_date"),
        F.expr("max(ship_date) AS last_ship_date"),
        F.expr("count(*) AS line_count"),
        F.expr(f"{distinct_counts['product_key']} AS product_count"),
        F.expr(f"{distinct_counts['customer_id']} AS customer_count"),
        F.expr("sum(quantity) AS total_quantity"),
        F.expr(f"CAST({money_sum('sales_amount')} AS DOUBLE) AS total_sales"),
    )


def order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Roll up the batch's lines to order grain, which the standard reports do not provide."""
    return summarise_orders(FeedBatch(spark, source).fact_sales())


def aggregate_monthly_shipping(sales: DataFrame) -> DataFrame:
    """Aggregate shipping lead times and late shipments per ``country`` and order month.

    A line counts as shipped unless its ship date is null or precedes the order date. The exact
    90th percentile comes from a histogram of lead times, whose size is bounded by the date range.
    """
    partition_by = "PARTITION BY country, month_start"
    lead_time_histogram = (
        sales.filter("order_date IS NOT NULL")
        .groupBy(
            "country",
            F.expr(f"{month_start('order_date')} AS month_start"),
            F.expr(
                "IF(ship_date >= order_date, datediff(ship_date, order_date), NULL) AS wait"
            ),
        )
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(ship_date > due_date) AS late"),
        )
        .selectExpr("*", "IF(wait IS NULL, 0, lines) AS shipped")
        .selectExpr(
            "*",
            f"sum(shipped) OVER ({partition_by} ORDER BY wait) AS shipped_by_then",
            f"sum(shipped) OVER ({partition_by}) AS shipped_in_all",
        )
    )
    return lead_time_histogram.groupBy("country", "month_start").agg(
        F.expr("sum(lines) AS line_count"),
        F.expr("sum(shipped) AS shipped_lines"),
        F.expr("sum(IF(wait IS NULL, 0, late)) AS late_lines"),
        F.expr("try_divide(sum(wait * shipped), sum(shipped)) AS avg_days"),
        F.expr(
            "min(IF(10 * shipped_by_then >= 9 * shipped_in_all, wait, NULL)) AS p90_days"
        ),
    )


def shipping_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return the batch's shipping lead times by customer master country."""
    batch = FeedBatch(spark, source)
    sales = batch.fact_sales().select(
        "customer_id", "order_date", "ship_date", "due_date"
    )
    return aggregate_monthly_shipping(with_customer_attributes(sales, batch, "country"))

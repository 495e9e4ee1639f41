"""Sales trends over time.

Windows run over daily or monthly aggregates, so partition size is bounded by the date range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.context import with_customer_attributes
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import (
    money_sum,
    to_double_or_zero,
    safe_divide,
    round_to_cents,
)
from tallyhouse.warehouse.delivery import FeedBatch


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year ratios for each month from first to last sale."""
    months = "sequence(array_min(map_keys(totals)), array_max(map_keys(totals)), INTERVAL 1 MONTH)"
    total = "coalesce(totals[month_start], 0)"
    ytd_window = "PARTITION BY year(month_start) ORDER BY month_start"

    def growth_ratio_expr(lag_months: int) -> str:
        baseline = f"totals[add_months(month_start, -{lag_months})]"
        return f"CASE WHEN {round_to_cents(baseline)} != 0 THEN {safe_divide(total, baseline)} END"

    return (
        sales.groupBy(F.expr(f"{month_start('order_date')} AS month"))
        .agg(F.expr(f"{money_sum('sales_amount')} AS total"))
        .filter("month IS NOT NULL")
        .selectExpr("map_from_entries(collect_list(struct(month, total))) AS totals")
        .selectExpr("totals", f"explode({months}) AS month_start")
        .selectExpr(
            "month_start",
            f"{total} AS total",
            f"{growth_ratio_expr(1)} AS month_ratio",
            f"{growth_ratio_expr(12)} AS year_ratio",
        )
        .selectExpr(
            "month_start",
            "CAST(total AS DOUBLE) AS total_sales",
            f"CAST(sum(total) OVER ({ytd_window}) AS DOUBLE) AS year_to_date",
            "month_ratio",
            "year_ratio",
        )
    )


def monthly_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return the batch's gap-filled monthly sales trend, with year-to-date totals."""
    return compute_monthly_growth(FeedBatch(spark, source).fact_sales())


def compute_rolling_sales(sales: DataFrame) -> DataFrame:
    """Compute daily sales per ``country``, with rolling totals over 7 and 28 calendar days."""

    def rolling_sum_expr(days: int) -> str:
        frame = (
            f"ORDER BY order_date RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
        )
        return f"{to_double_or_zero(f'sum(total) OVER (PARTITION BY country {frame})')} AS sales_{days}d"

    return (
        sales.filter("order_date IS NOT NULL")
        .groupBy("country", "order_date")
        .agg(F.expr(f"{money_sum('sales_amount')} AS total"))
        .selectExpr(
            "country",
            "order_date",
            f"{to_double_or_zero('total')} AS day_sales",
            rolling_sum_expr(7),
            rolling_sum_expr(28),
        )
    )


def country_moving_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return daily and rolling sales by customer master country. Nulls form their own group."""
    batch = FeedBatch(spark, source)
    sales = batch.fact_sales().select("customer_id", "order_date", "sales_amount")
    return compute_rolling_sales(with_customer_attributes(sales, batch, "country"))

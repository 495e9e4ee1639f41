"""Customer demographics, RFM scores, cohort retention and purchase intervals.

Per-customer windows run over daily or monthly rows, never order lines, so partition size is
bounded by the date range even for a hot key such as the walk-in account.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.context import with_customer_attributes
from tallyhouse.functions.dates import (
    age_in_years,
    date_literal,
    month_start,
    calendar_months_between,
)
from tallyhouse.functions.money import money_sum, to_double_or_zero, round_to_cents
from tallyhouse.operators.running import RunningAggregate, accumulate
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.warehouse.delivery import FeedBatch

REPORTING_DAY = date(2025, 1, 1)
IMPLAUSIBLE_AGE = 110

# The integer expression that each score ranks by; higher is better.
_RFM_SCORE_INPUTS = {
    "r_score": "CAST(-recency_days AS BIGINT)",
    "f_score": "frequency",
    "m_score": "CAST(monetary * 100 AS BIGINT)",
}


def aggregate_by_age_band(sales: DataFrame) -> DataFrame:
    """Aggregate lines, buyers and sales by ten-year age band and ``gender``.

    Age is derived from ``birth_date`` as of the order date.
    """
    is_valid_age = f"birth_date <= order_date AND age < {IMPLAUSIBLE_AGE}"
    return (
        sales.selectExpr("*", f"{age_in_years('birth_date', 'order_date')} AS age")
        .groupBy(
            F.expr(f"CASE WHEN {is_valid_age} THEN age - age % 10 END AS age_band"),
            "gender",
        )
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT customer_id) AS customer_count"),
            F.expr(f"{to_double_or_zero(money_sum('sales_amount'))} AS total_sales"),
        )
    )


def sales_by_age_band(spark: SparkSession, source: str) -> DataFrame:
    """Return the batch's sales by age band and gender, using customer master attributes."""
    batch = FeedBatch(spark, source)
    sales = batch.fact_sales().select("customer_id", "order_date", "sales_amount")
    return aggregate_by_age_band(
        with_customer_attributes(sales, batch, "birth_date", "gender")
    )


def compute_rfm_measures(sales: DataFrame, cutoff: date) -> DataFrame:
    """Compute each customer's recency in days, distinct orders and spend before the cutoff."""
    cutoff_sql = date_literal(cutoff)
    return (
        sales.filter(f"customer_id IS NOT NULL AND order_date < {cutoff_sql}")
        .groupBy("customer_id")
        .agg(
            F.expr(f"datediff({cutoff_sql}, max(order_date)) AS recency_days"),
            F.expr("count(DISTINCT order_number) AS frequency"),
            F.expr(
                f"coalesce({round_to_cents(money_sum('sales_amount'))}, 0) AS monetary"
            ),
        )
    )


def compute_rfm_scores(measures: DataFrame) -> DataFrame:
    """Score each measure by quintile (1 to 5), using the share of customers ranked strictly lower.

    To avoid sorting all customers, a histogram of distinct values gives the exact lower bound of
    each score. These fifteen thresholds are then applied to every row.
    """
    measures = checkpoint(measures)
    stack_args = ", ".join(
        f"'{name}', {expr}" for name, expr in _RFM_SCORE_INPUTS.items()
    )
    histogram = (
        measures.selectExpr(
            f"stack({len(_RFM_SCORE_INPUTS)}, {stack_args}) AS (name, merit)"
        )
        .groupBy("name", "merit")
        .count()
    )
    thresholds = (
        accumulate(
            histogram, ["name"], ["merit"], no_better=RunningAggregate("sum", "count")
        )
        .withColumn("customers", measures.selectExpr("count(*)").scalar())
        .groupBy("name", F.expr("1 + 5 * (no_better - count) div customers AS score"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def score_expr(name: str) -> str:
        lower_bounds = sorted(
            (row.score, row.least) for row in thresholds if row.name == name
        )
        cases = "".join(
            f", IF({_RFM_SCORE_INPUTS[name]} >= {bound}, {score}, 1)"
            for score, bound in lower_bounds
        )
        return f"array_max(array(1{cases})) AS {name}"

    scored = measures.selectExpr("*", *map(score_expr, _RFM_SCORE_INPUTS))
    return scored.withColumn("monetary", F.expr("double(monetary)"))


def customer_rfm(
    spark: SparkSession, source: str, cutoff: date = REPORTING_DAY
) -> DataFrame:
    """Return recency, frequency and monetary scores for customers who ordered before the cutoff."""
    return compute_rfm_scores(
        compute_rfm_measures(FeedBatch(spark, source).fact_sales(), cutoff)
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute customer retention and sales by first-purchase month and months elapsed."""
    first_month = "min(month) OVER (PARTITION BY customer_id)"
    return (
        sales.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_id", F.expr(f"{month_start('order_date')} AS month"))
        .agg(F.expr(f"{money_sum('sales_amount')} AS total"))
        .selectExpr("*", f"{first_month} AS cohort_month")
        .groupBy(
            "cohort_month",
            F.expr(
                f"{calendar_months_between('cohort_month', 'month')} AS months_since"
            ),
        )
        .agg(F.expr("count(*) AS active_customers"), F.expr("sum(total) AS total"))
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr(
            "* EXCEPT (total)",
            "active_customers / cohort_size AS retention",
            f"{to_double_or_zero('total')} AS total_sales",
        )
    )


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly retention for each first-purchase cohort in the batch."""
    return compute_cohort_retention(FeedBatch(spark, source).fact_sales())


def purchase_days(sales: DataFrame) -> DataFrame:
    """Return the distinct order dates for each customer."""
    keys_not_null = "customer_id IS NOT NULL AND order_date IS NOT NULL"
    return sales.filter(keys_not_null).select("customer_id", "order_date").distinct()


def compute_purchase_intervals(sales: DataFrame) -> DataFrame:
    """Compute the median, maximum and latest gap for customers with at least two order dates."""
    previous_date = (
        "lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)"
    )
    return (
        purchase_days(sales)
        .selectExpr("*", f"datediff(order_date, {previous_date}) AS gap")
        .filter("gap IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) + 1 AS purchase_days"),
            F.expr("median(gap) AS median_gap"),
            F.expr("max(gap) AS max_gap"),
            F.expr("max_by(gap, order_date) AS last_gap"),
        )
    )


def repurchase_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Return purchase interval statistics for each repeat customer in the batch."""
    return compute_purchase_intervals(FeedBatch(spark, source).fact_sales())

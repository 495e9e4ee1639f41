"""Forecast monthly sales per category six months ahead, using trend and multiplicative seasonality.

The history is split into twelve-month years ending at the cutoff. A weighted linear regression on a
category's yearly totals predicts next year's total, which is allocated to months by seasonal share.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.context import with_category
from tallyhouse.functions.dates import date_literal, calendar_months_between
from tallyhouse.functions.money import money_sum, to_double_or_zero
from tallyhouse.models.holdout import HOLDOUT_MONTHS, HOLDOUT_START
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.warehouse.delivery import FeedBatch

log = logging.getLogger(__name__)

# Exponential decay factor applied to a year's weight for each year of age.
YEARLY_DECAY = 0.8
# The trend is damped if the years' weighted sum of squared deviations is below this threshold.
# Two full years of history are enough to reach it.
FULL_SPREAD = 0.3


def forecast_months(
    sales: DataFrame, cutoff: date, months: int = HOLDOUT_MONTHS
) -> DataFrame:
    """Return forecast, actual and baseline sales for up to twelve months from the cutoff month.

    The baseline, ``flat_sales``, is one twelfth of last year's total. It is also the fallback for
    calendar months that a ``category``'s history does not cover. Sales from the cutoff month onward
    affect only the actuals.
    """
    cutoff_month = date_literal(cutoff.replace(day=1))
    monthly_sales = checkpoint(
        sales.filter("order_date IS NOT NULL")
        .groupBy(
            "category",
            F.expr(f"{calendar_months_between(cutoff_month, 'order_date')} AS month"),
        )
        .agg(F.expr(f"{to_double_or_zero(money_sum('sales_amount'))} AS sales"))
    )
    return (
        _forecast_next_year(monthly_sales.filter("month < 0"), months)
        .selectExpr("*", "posexplode(shares) AS (month, share)")
        .join(monthly_sales, ["category", "month"], "left")
        .selectExpr(
            "category",
            f"add_months({cutoff_month}, month) AS month_start",
            "greatest(coalesce(coming_year * share, flat_sales), 0) AS forecast_sales",
            "coalesce(sales, 0) AS actual_sales",
            "flat_sales",
        )
    )


def _forecast_next_year(history: DataFrame, months: int) -> DataFrame:
    """Forecast each category's ``coming_year`` total and the ``shares`` of its first months.

    Months and years are offsets from the cutoff, so next year's total is the trend line's intercept.
    """
    share_exprs = ", ".join(
        f"IF(min(first_month) <= {offset - 12} AND sum(weight * total) > 0, "
        f"try_divide(sum(weight * by_season[{offset}]), sum(weight * total)), NULL)"
        for offset in range(months)
    )

    def weighted_mean(column: str) -> str:
        return f"try_divide(sum(weight * {column}), sum(weight))"

    def comoment_with_year(column: str) -> str:
        return f"(sum(weight * year * {column}) - sum(weight * year) * {weighted_mean(column)})"

    slope = f"{comoment_with_year('total')} / greatest({comoment_with_year('year')}, {FULL_SPREAD})"
    return (
        _build_weighted_yearly_history(history, months)
        .groupBy("category")
        .agg(
            F.expr(
                f"greatest({weighted_mean('total')} - {slope} * {weighted_mean('year')}, 0) AS coming_year"
            ),
            F.expr(f"array({share_exprs}) AS shares"),
            F.expr("sum(IF(year = -1, total, 0)) / 12 AS flat_sales"),
        )
    )


def _build_weighted_yearly_history(history: DataFrame, months: int) -> DataFrame:
    """Return sales and a ``weight`` for every year since a category's first sale, even empty ones.

    Before decay, a year's weight depends on the ratio of the category's running maximum to its
    overall maximum, for both sales and, far more steeply, active months. This down-weights mistyped
    dates and partial first years, but not short selling seasons or years after sales have stopped.
    """

    def running_max_ratio(column: str) -> str:
        window_prefix = f"max(greatest({column}, 0)) OVER (PARTITION BY category"
        return f"try_divide({window_prefix} ORDER BY year), {window_prefix}))"

    monthly_sum_exprs = ", ".join(
        f"sum(IF(pmod(month, 12) = {offset}, sales, 0))" for offset in range(months)
    )
    yearly_sales = history.groupBy("category", F.expr("floor(month / 12) AS year")).agg(
        F.expr("sum(sales) AS total"),
        F.expr("count(*) AS active"),
        F.expr(f"array({monthly_sum_exprs}) AS by_season"),
    )
    weight = f"{running_max_ratio('total')} * pow({running_max_ratio('active')}, 4) * pow({YEARLY_DECAY}, -1 - year)"
    return (
        history.groupBy("category")
        .agg(F.expr("min(month) AS first_month"))
        .selectExpr("*", "explode(sequence(floor(first_month / 12), -1)) AS year")
        .join(yearly_sales, ["category", "year"], "left")
        .fillna(0, ["total", "active"])
        .selectExpr("*", f"{weight} AS weight")
    )


def compute_forecast_errors(forecast: DataFrame) -> dict[str, float]:
    """Return the total absolute error of the forecast and of the flat baseline."""
    errors = forecast.selectExpr(
        "sum(abs(forecast_sales - actual_sales)) AS forecast",
        "sum(abs(flat_sales - actual_sales)) AS flat",
    )
    return errors.first().asDict()


def category_sales_forecast(
    spark: SparkSession, source: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Forecast each category's sales for the six months from the cutoff, alongside the actuals."""
    batch = FeedBatch(spark, source)
    sales = batch.fact_sales().select("product_key", "order_date", "sales_amount")
    forecast = checkpoint(forecast_months(with_category(sales, batch, "inner"), cutoff))
    log.info(
        "absolute errors from %s on: %s", cutoff, compute_forecast_errors(forecast)
    )
    return forecast.drop("flat_sales")

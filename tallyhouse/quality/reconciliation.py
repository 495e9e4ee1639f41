"""Reconcile the customer, product and category reports against total sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_sum, to_double_or_zero
from tallyhouse.functions.quoting import literal
from tallyhouse.warehouse.delivery import FeedBatch
from tallyhouse.warehouse.star import StarSchema, with_copies


def reconcile(star: StarSchema) -> DataFrame:
    """Summarise, per report, the sales that match no dimension row or multiple dimension rows.

    For each report, ``report_total = fact_total - dropped_sales + extra_sales``.
    """
    customers, products, sales = star
    customer_reports = {"sales_by_customer": "sum(copies)"}
    product_reports = {
        "sales_by_product": "count(*)",
        "sales_by_category": "count(category)",
    }
    return _reconcile_dimension(
        sales, with_copies(customers), "customer_id", **customer_reports
    ).union(_reconcile_dimension(sales, products, "product_key", **product_reports))


def _reconcile_dimension(
    sales: DataFrame, dimension: DataFrame, key: str, **reports: str
) -> DataFrame:
    """Return one row per report. `reports` maps each name to SQL that counts matches per `key`."""
    sales_by_key = sales.groupBy(key).agg(
        F.expr("count(*) AS lines"), F.expr(f"{money_sum('sales_amount')} AS amount")
    )
    match_counts = dimension.groupBy(key).agg(
        *(F.expr(f"{count_expr} AS {report}") for report, count_expr in reports.items())
    )
    metric_exprs = ", ".join(_report_metrics_expr(report) for report in reports)
    return sales_by_key.join(match_counts, key, "left").selectExpr(
        f"inline(array({metric_exprs}))"
    )


def _report_metrics_expr(report: str) -> str:
    match_count = f"coalesce({report}, 0)"
    extra_matches = f"greatest({match_count} - 1, 0)"
    return f"""struct(
        {literal(report)} AS report,
        {to_double_or_zero("sum(amount)")} AS fact_total,
        coalesce(sum(IF({match_count} = 0, lines, 0)), 0) AS dropped_lines,
        {to_double_or_zero(f"sum(IF({match_count} = 0, amount, 0))")} AS dropped_sales,
        coalesce(sum(lines * {extra_matches}), 0) AS extra_lines,
        {to_double_or_zero(f"sum(amount * {extra_matches})")} AS extra_sales,
        {to_double_or_zero(f"sum(amount * {match_count})")} AS report_total
    )"""


def report_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Break down each report's difference from total sales into dropped and duplicated lines."""
    return reconcile(FeedBatch(spark, source).star_schema(counted=True))

"""Daily backlog of order lines that have not yet shipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.context import with_category
from tallyhouse.functions.money import money_sum, to_double_or_zero
from tallyhouse.operators.groups import union_by_name
from tallyhouse.sources.scratch import scratch_table
from tallyhouse.warehouse.delivery import FeedBatch


def compute_daily_backlog(sales: DataFrame) -> DataFrame:
    """Compute the backlog per ``category`` and ``day``, from the first order date to the last.

    A line is open from its order date until the day before it ships, and overdue after its due
    date. Lines with no order date, or shipped before it, are excluded. To avoid exploding lines to
    one row per day, each emits deltas on at most four dates, which are then summed cumulatively.
    """
    valid_lines = sales.filter("order_date <= coalesce(ship_date, order_date)")
    line_totals = valid_lines.groupBy(
        "category", "order_date", "ship_date", "due_date"
    ).agg(F.expr("count(*) AS lines"), F.expr(f"{money_sum('sales_amount')} AS amount"))
    overdue_from = "IF(due_date < order_date, order_date, due_date + 1)"
    events = line_totals.selectExpr(
        "*",
        f"int(due_date IS NOT NULL AND ({overdue_from} >= ship_date) IS NOT TRUE) AS gets_late",
    ).selectExpr(
        *("category", "lines", "amount"),
        f"""stack(3, order_date, 1, 0, {overdue_from}, 0, gets_late, ship_date, -1, -gets_late)
            AS (day, open, overdue)""",
    )
    counts = {
        "ordered_lines": "IF(open > 0, lines, 0)",
        "shipped_lines": "IF(open < 0, lines, 0)",
    }
    line_deltas = {
        f"{state}_lines": f"{state} * lines" for state in ("open", "overdue")
    }
    sales_deltas = {
        f"{state}_sales": f"{state} * amount" for state in ("open", "overdue")
    }
    measures = counts | line_deltas | sales_deltas
    sum_exprs = (F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items())
    deltas = scratch_table(events.groupBy("category", "day").agg(*sum_exprs))

    date_range = (
        deltas.filter("ordered_lines > 0").selectExpr("min(day)", "max(day)").first()
    )
    start_date, end_date = (F.lit(day).cast("date") for day in date_range)
    days = F.explode(F.sequence(start_date, end_date)).alias("day")
    date_spine = deltas.select("category").distinct().select("category", days)
    window = "OVER (PARTITION BY category ORDER BY day)"
    return (
        union_by_name(
            [date_spine, deltas.filter(F.col("day").between(start_date, end_date))]
        )
        .groupBy("category", "day")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures))
        .selectExpr(
            *("category", "day", *counts),
            *(f"sum({name}) {window} AS {name}" for name in line_deltas),
            *(
                f"{to_double_or_zero(f'sum({name}) {window}')} AS {name}"
                for name in sales_deltas
            ),
        )
    )


def order_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Return a daily snapshot of open and overdue lines and sales per category."""
    batch = FeedBatch(spark, source)
    date_cols = ("order_date", "ship_date", "due_date")
    sales = batch.fact_sales().select("product_key", *date_cols, "sales_amount")
    return compute_daily_backlog(with_category(sales, batch))

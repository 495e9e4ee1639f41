"""Streaming jobs on order lines. Each returns the started query for the caller to await."""

from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import money_sum, to_double_or_zero
from tallyhouse.schemas import SALES, SALES_UPDATES
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.leaderboard import Leaderboard
from tallyhouse.streaming.runner import (
    FileStreamSource,
    append_once,
    build_append_writer,
    build_overwrite_writer,
    start,
)
from tallyhouse.warehouse import views
from tallyhouse.warehouse.star import build_sales_fact

LATE_AFTER_DAYS = 7


def load_facts(inbox: FileStreamSource, warehouse: TableStore) -> StreamingQuery:
    """Append incoming order lines to the warehouse's ``fact_sales`` table exactly once."""
    sales = build_sales_fact(inbox.staged(warehouse, SALES))
    writer = sales.writeStream.foreachBatch(
        partial(append_once, warehouse, "fact_sales")
    )
    return start(writer, "fact_sales", warehouse, inbox)


def track_monthly_sales(inbox: FileStreamSource, store: TableStore) -> StreamingQuery:
    """Maintain the ``sales_by_month`` table. The state holds one row per month."""
    sales = build_sales_fact(inbox.staged(store, SALES))
    totals = views.evaluate(views.MONTHLY_SALES_AGG, fact_sales=sales)
    writer = build_overwrite_writer(totals, "sales_by_month", store, lambda df: df)
    return start(writer, "sales_by_month", store, inbox)


def track_top_customers(
    inbox: FileStreamSource, warehouse: TableStore, store: TableStore
) -> StreamingQuery:
    """Maintain the ``top_customers`` table, using the customer dimension as of query start.

    Refunds can drop a customer from the ranking, so the state holds a total for every customer id.
    Each micro-batch emits only the totals it updated.
    """
    leaderboard = Leaderboard(store, warehouse.read("dim_customers"))
    sales = build_sales_fact(inbox.staged(store, SALES))
    totals = views.evaluate(views.CUSTOMER_SALES_AGG, fact_sales=sales)
    writer = totals.writeStream.outputMode("update").foreachBatch(leaderboard.update)
    return start(writer, "top_customers", store, inbox, large_state=True)


def store_first_deliveries(
    inbox: FileStreamSource, store: TableStore
) -> StreamingQuery:
    """Deduplicate sales updates by id and append them to the Parquet table ``sales_deliveries``.

    Duplicates can arrive at any time, so every update id is kept in state.
    """
    updates = build_sales_fact(inbox.staged(store, SALES_UPDATES)).dropDuplicates(
        ["update_id"]
    )
    writer = build_append_writer(updates, "sales_deliveries", store)
    return start(writer, "sales_deliveries", store, inbox, large_state=True)


def track_feed_lateness(inbox: FileStreamSource, store: TableStore) -> StreamingQuery:
    """Maintain the ``feed_lateness`` table of update lag metrics per extraction date.

    Updates are deduplicated by id. An update is late if it was extracted more than a week after
    its order date.
    """
    lag = "datediff(to_date(extracted_at), order_date)"
    daily_metrics = (
        build_sales_fact(inbox.staged(store, SALES_UPDATES))
        .select("update_id", "extracted_at", "order_date", "sales_amount")
        .dropDuplicates(["update_id"])
        .groupBy(F.expr("to_date(extracted_at) AS extract_date"))
        .agg(
            F.expr("count(*) AS update_count"),
            F.expr("count_if(order_date IS NULL) AS undated_count"),
            F.expr(f"count_if({lag} > {LATE_AFTER_DAYS}) AS late_count"),
            F.expr(f"max({lag}) AS max_lag_days"),
            F.expr(f"{to_double_or_zero(money_sum('sales_amount'))} AS total_sales"),
        )
    )
    writer = build_overwrite_writer(
        daily_metrics, "feed_lateness", store, lambda df: df
    )
    return start(writer, "feed_lateness", store, inbox, large_state=True)

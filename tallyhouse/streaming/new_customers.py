"""Match sales from customers not yet in the CRM to their earliest customer records.

A stream-stream outer join would require a watermark, which drops late rows, and would pair every
sale of a high-volume customer with every record. Instead, both streams are appended to an event
log, and each micro-batch uses an as-of join to recompute matches for sales close in time to its
own rows. A record that arrives later can only improve a match, so the best match stored for a sale
is correct regardless of arrival order.
The event and match logs are partitioned by day, and a batch reads only the days around its own.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.running import as_of_join
from tallyhouse.schemas import CUSTOMER_UPDATES, PARTITIONINGS, SALES_UPDATES
from tallyhouse.sources.scratch import passing_results, scratch_table
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.runner import FileStreamSource, start

MATCH_DAYS = 2
MATCH_WINDOW = f"INTERVAL {24 * MATCH_DAYS} HOURS"

_EVENTS_TABLE = "new_customer_events"
_MATCHES_TABLE = "new_customer_sales"


def match_new_customers(
    sales_source: FileStreamSource,
    customer_source: FileStreamSource,
    known_ids: DataFrame,
    store: TableStore,
) -> StreamingQuery:
    """Start the matching query. Read its results with `new_customer_sales`.

    The query uses the trigger settings of `sales_source`.

    Args:
        known_ids: Single-column DataFrame of the customer ids to exclude from matching.
    """
    spark = store.spark
    sales = sales_source.raw(store, SALES_UPDATES).selectExpr(
        "true AS is_sale", "update_id", "sls_cust_id AS customer_id", "extracted_at"
    )
    customer_records = customer_source.raw(store, CUSTOMER_UPDATES).selectExpr(
        "false AS is_sale", "update_id", "cst_id AS customer_id", "extracted_at"
    )
    known_customers = scratch_table(known_ids.toDF("customer_id").distinct())

    @passing_results(spark)
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        events = scratch_table(batch_df.distinct())
        new_events = scratch_table(
            lookup(events, known_customers, ["customer_id"], "anti")
        )
        store.append(_EVENTS_TABLE, new_events)
        (days,) = new_events.selectExpr(
            f"collect_set({PARTITIONINGS[_EVENTS_TABLE].value})"
        ).first()
        partitions = {
            day + offset
            for day in days
            for offset in range(-MATCH_DAYS, MATCH_DAYS + 1)
        }
        store.append(
            _MATCHES_TABLE,
            _match_sales_to_customers(
                _find_candidate_events(
                    store.read(_EVENTS_TABLE, partitions), new_events
                )
            ),
        )

    writer = (
        sales.union(customer_records)
        .filter("customer_id IS NOT NULL")
        .writeStream.foreachBatch(process_batch)
    )
    return start(writer, _MATCHES_TABLE, store, sales_source)


def _find_candidate_events(events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the logged events that could match a new event for the same customer."""
    time_ranges = new_events.groupBy("customer_id").agg(
        F.expr(f"min(extracted_at) - {MATCH_WINDOW} AS first_at"),
        F.expr(f"max(extracted_at) + {MATCH_WINDOW} AS last_at"),
    )
    candidates = lookup(events, time_ranges, ["customer_id"], "inner")
    return candidates.filter("extracted_at BETWEEN first_at AND last_at")


def _match_sales_to_customers(events: DataFrame) -> DataFrame:
    """Join each sale to its customer's earliest ``record`` in the match window, or null if none.

    Reversing the time axis turns this into an as-of join: the match is then the latest record as
    of the window start.
    """

    def reverse_time(timestamp_expr: str) -> str:
        return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' - ({timestamp_expr})"

    sales = events.filter("is_sale").selectExpr(
        "update_id",
        "customer_id",
        "extracted_at AS sale_at",
        f"{reverse_time(f'extracted_at - {MATCH_WINDOW}')} AS opening",
    )
    customer_records = events.filter("NOT is_sale").selectExpr(
        "customer_id",
        f"{reverse_time('extracted_at')} AS since",
        "~update_id AS smallest_id_first",
        "struct(extracted_at AS customer_at, update_id AS customer_update_id) AS record",
    )
    joined = as_of_join(
        sales,
        customer_records,
        "customer_id",
        at="opening",
        since="since",
        event_id="update_id",
    )
    return joined.selectExpr(
        "update_id",
        "customer_id",
        "sale_at",
        f"IF(record.customer_at <= sale_at + {MATCH_WINDOW}, record, NULL) AS record",
    )


def new_customer_sales(
    store: TableStore, days: Iterable[date] | None = None
) -> DataFrame:
    """Return each new customer's sales with their earliest match so far, or nulls if unmatched.

    If `days` is given, only sales extracted on those days are read.
    """
    partitions = (
        None if days is None else [(day - date(1970, 1, 1)).days for day in days]
    )
    return (
        store.read(_MATCHES_TABLE, partitions)
        .groupBy("update_id", "customer_id", "sale_at")
        .agg(F.min("record").alias("record"))
        .selectExpr(
            "* EXCEPT (record)", "record.customer_update_id", "record.customer_at"
        )
    )

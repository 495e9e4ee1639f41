"""Maintain the latest record for each customer from a stream of out-of-order updates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import CUSTOMER_UPDATES, CUSTOMERS
from tallyhouse.sources.store import TableStore, empty_table
from tallyhouse.streaming.runner import FileStreamSource, start
from tallyhouse.warehouse.records import CustomerTable


def upsert_customers(inbox: FileStreamSource, store: TableStore) -> StreamingQuery:
    """Upsert each micro-batch of customer updates into the store's staged customers table.

    An empty table is created if none exists. Upserts are idempotent, so replaying a batch has no
    effect. Invalid updates are quarantined without stopping the stream.
    """
    customer_table = CustomerTable(store)
    if not customer_table.exists():
        customer_table.load(empty_table(store.spark, CUSTOMERS.staged_types))

    def upsert_batch(updates: DataFrame, _batch_id: int) -> None:
        customer_table.add(updates, inbox.rules)

    writer = inbox.raw(store, CUSTOMER_UPDATES).writeStream.foreachBatch(upsert_batch)
    return start(writer, customer_table.name, store, inbox)

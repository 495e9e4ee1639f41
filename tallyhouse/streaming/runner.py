"""File stream source and helpers for writing and starting streaming queries."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.functions.quoting import to_schema_ddl
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.schemas import Feed
from tallyhouse.session import settings
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.feeds import cast_fields
from tallyhouse.sources.store import BLUE, TableStore, empty_table
from tallyhouse.warehouse.cleaning import clean

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Identifies a streaming query across restarts, for as long as its checkpoint exists.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class FileStreamSource:
    """The input directory of one feed, with the options used to stream its files.

    Attributes:
        file_format: CSV files are converted to Parquet by a second query. When polling, it runs
            alongside the main query, so wait with ``spark.streams.awaitAnyTermination``.
        files_per_batch: Maximum files per micro-batch, so a backlog is processed incrementally.
        poll_interval: Trigger interval, such as ``1 minute``. If unset, the query processes the
            available files and stops.
        state_partitions: Number of state store partitions, which cannot change after the first
            run. Defaults to the session's number of shuffle partitions.
    """

    folder: str
    file_format: Literal["parquet", "csv"] = "parquet"
    files_per_batch: int = 1_000
    poll_interval: str | None = None
    state_partitions: int | None = None
    rules: Rules = DEFAULT_RULES

    def raw(self, store: TableStore, feed: Feed) -> DataFrame:
        """Return a stream of the feed's raw rows, for a query that writes to `store`."""
        folder = (
            self.folder if self.file_format == "parquet" else self._receive(store, feed)
        )
        reader = store.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.schema(to_schema_ddl(feed.delivered_types)).parquet(folder)

    def staged(self, store: TableStore, feed: Feed) -> DataFrame:
        """Return a stream of the feed's cleaned rows."""
        return clean(self.raw(store, feed), feed, self.rules)

    def _receive(self, store: TableStore, feed: Feed) -> str:
        """Start the CSV-to-Parquet conversion query and return its output directory.

        Only the file paths are streamed, so each file is read by many tasks, as in a batch load.
        """
        spark = store.spark
        source_id = uuid.uuid5(uuid.NAMESPACE_URL, self.folder).hex
        landing = TableStore(spark, store.path("_received", source_id))
        if not landing.release().tables:
            landing.replace({feed.name: empty_table(spark, feed.delivered_types)})

        def convert_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark duplicates a batch's files if a file name contains a glob character such as "[".
            paths = sorted({path for (path,) in batch_df.collect()})
            csv_df = read_csv(spark, paths, feed.columns).selectExpr(*feed.columns)
            append_once(
                landing, feed.name, cast_fields(csv_df, feed, self.rules), batch_id
            )

        reader = spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        paths_df = reader.load(self.folder, "binaryFile", _LISTING_SCHEMA).select(
            "path"
        )
        query = start(
            paths_df.writeStream.foreachBatch(convert_batch), feed.name, landing, self
        )
        if not self.poll_interval:
            query.awaitTermination()
        return landing.path(feed.name, BLUE)


def start(
    writer: DataStreamWriter,
    name: str,
    store: TableStore,
    source: FileStreamSource,
    *,
    large_state: bool = False,
) -> StreamingQuery:
    """Start the query that maintains table `name`, resuming from its checkpoint if one exists.

    Set `large_state` if the state grows with the data. State is then kept in RocksDB on executor
    disks rather than on the heap, unless the session already configures a state store provider.
    """
    interval = source.poll_interval
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", store.path("_progress", name)).trigger(
        **trigger
    )
    conf_overrides = {}
    if large_state and not store.spark.conf.get(_STATE_STORE_SETTING, None):
        conf_overrides.update(_ROCKSDB_SETTINGS)
    if source.state_partitions:
        conf_overrides["spark.sql.shuffle.partitions"] = str(source.state_partitions)
    with settings(store.spark, conf_overrides):
        return writer.start()


def append_once(store: TableStore, name: str, rows: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently. Its id is committed with the data, so replays are skipped."""
    marker_key = f"{name}_batch"
    batch_marker = [
        store.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
        batch_id,
    ]
    if store.release().notes.get(marker_key) != batch_marker:
        store.append(name, rows, {marker_key: batch_marker})
    store.settle(name)


def build_append_writer(
    rows: DataFrame, name: str, store: TableStore
) -> DataStreamWriter:
    """Build a Parquet append writer. The sink's metadata log hides files from replayed batches."""
    return rows.writeStream.format("parquet").option("path", store.path(name))


def build_overwrite_writer(
    totals: DataFrame,
    name: str,
    store: TableStore,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a writer that overwrites a table with the transformed running totals on each batch."""

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        store.replace({name: transform(batch_df)})

    return totals.writeStream.outputMode("complete").foreachBatch(overwrite_table)

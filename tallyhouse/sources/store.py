"""Parquet tables with atomic blue-green commits.

Overwriting a folder deletes the old rows before the new ones are written. To avoid this, each table
or partition has two folders, its blue and green slots. A job overwrites the standby slot, and then
a single journal entry (a release) switches readers over for all tables the job wrote. A job that
fails before that commit has no visible effect. A store supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import MissingTableError
from tallyhouse.functions.quoting import to_schema_ddl
from tallyhouse.schemas import PARTITIONINGS
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.placement import TASK_BYTES, gathered
from tallyhouse.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

BLUE = "blue"
GREEN = "green"
INCOMING = "incoming"
# Placeholder partition value for unpartitioned tables.
WHOLE = ""
COMPRESSION = "zstd"
# Limit the row group size: a row group is read by a single task, regardless of the split size.
_PARQUET_OPTIONS = {"compression": COMPRESSION, "parquet.block.size": TASK_BYTES}


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: column types, row count and the active slot of each partition.

    Attributes:
        sides: Maps each partition to its active slot.
        load: ID of the full load that this revision is based on.
        revision: Number of changes since that load.
        incoming: Partitions whose latest appended files may not be in the active slot yet.
    """

    sides: dict[str, str]
    types: dict[str, str]
    row_count: int
    load: str = field(default_factory=lambda: uuid.uuid4().hex)
    revision: int = 0
    incoming: list[str] = field(default_factory=list)

    def changed(self, slots: dict[str, str], row_count_delta: int) -> "StoredTable":
        """Return the next revision, with the given slots and an adjusted row count."""
        row_count = self.row_count + row_count_delta
        return replace(
            self, sides=slots, row_count=row_count, revision=self.revision + 1
        )


@dataclass(frozen=True)
class StoreSnapshot:
    """A published version of a store: its tables and the job metadata (`notes`) saved with them."""

    number: int
    tables: dict[str, StoredTable]
    notes: dict[str, Any]


class TableStore:
    """Tables under one root folder. Defaults to a scratch folder deleted on application exit."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder or create_scratch_folder(spark))
        self._releases = files.Journal(spark, self.path("_releases"))

    def path(self, *segments: str) -> str:
        """Build a path under the store's root folder."""
        return files.join_path(self.folder, *segments)

    def location(self, name: str, partition: str, slot: str) -> str:
        """Return the path of a table partition in the given slot."""
        if partition == WHOLE:
            return self.path(name, slot)
        return self.path(
            name, f"_side={slot}", f"{PARTITIONINGS[name].column}={partition}"
        )

    def release(self) -> StoreSnapshot:
        """Return the latest published snapshot."""
        version, entry = self._releases.last()
        tables = {
            name: StoredTable(**table)
            for name, table in entry.get("tables", {}).items()
        }
        return StoreSnapshot(version, tables, entry.get("notes", {}))

    def read(
        self,
        name: str,
        partitions: Iterable[int] | None = None,
        hidden: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read a table's current version. It stays readable until its rows are overwritten twice.

        Args:
            partitions: If given, only these partitions are listed and read.
            hidden: Types of extra columns stored by incremental writes and missing from other rows.
        """
        return self._scan(name, self._find([name])[name], partitions, hidden)

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read tables from one snapshot. Raises `MissingTableError` listing all missing tables."""
        return {
            name: self._scan(name, table) for name, table in self._find(names).items()
        }

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite tables in a single commit and return the row count of each."""
        return self.publish(self.write(tables))

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, StoredTable]:
        """Write a full load of each table to its standby slots, ready for `publish`."""
        published = self.release().tables

        def load_table(name: str, df: DataFrame) -> StoredTable:
            standby_slots = _get_standby_slots(published.get(name))
            slots, row_count = self._put(name, df, standby_slots, is_load=True)
            return StoredTable(slots, dict(df.dtypes), row_count)

        write_tasks = (partial(load_table, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def rewrite(
        self, name: str, df: DataFrame, partitions: Iterable[int] | None = None
    ) -> StoredTable:
        """Write replacement data for some or all partitions, ready for `publish`.

        If `df` is derived from this table, call `settle` before reading the table.
        """
        current = self.settle(name)
        replaced_partitions = list(
            current.sides if partitions is None else map(str, partitions)
        )
        replaced_count = (
            current.row_count
            if partitions is None
            else self._scan(name, current, replaced_partitions).count()
        )
        slots, row_count = self._put(name, df, _get_standby_slots(current))
        unchanged_slots = {
            partition: slot
            for partition, slot in current.sides.items()
            if partition not in replaced_partitions
        }
        return current.changed(unchanged_slots | slots, row_count - replaced_count)

    def append(
        self, name: str, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Append rows to a table, creating it if needed, and commit them atomically with `notes`.

        New files are published where they were written, and then moved into the active slots.
        """
        if name not in self.release().tables:
            self.publish(self.write({name: df}), notes)
            return
        current = self.settle(name)
        slots, row_count = self._put(name, df, dict.fromkeys(current.sides, INCOMING))
        updated = current.changed(slots | current.sides, row_count)
        incoming = [partition for partition, slot in slots.items() if slot == INCOMING]
        self.publish({name: replace(updated, incoming=incoming)}, notes)
        self.settle(name)

    def publish(
        self,
        written_tables: Mapping[str, StoredTable],
        notes: Mapping[str, Any] | None = None,
    ) -> dict[str, int]:
        """Commit written tables and return their row counts. Other tables and notes are preserved."""
        snapshot = self.release()
        tables = {
            name: asdict(table)
            for name, table in {**snapshot.tables, **written_tables}.items()
        }
        entry = {"tables": tables, "notes": {**snapshot.notes, **(notes or {})}}
        self._releases.add(snapshot.number + 1, entry)
        for name, table in written_tables.items():
            log.info("%s holds %d rows", name, table.row_count)
        return {name: table.row_count for name, table in written_tables.items()}

    def _find(self, names: Iterable[str]) -> dict[str, StoredTable]:
        published = self.release().tables
        tables = {name: published.get(name) for name in names}
        missing = [name for name, table in tables.items() if table is None]
        if missing:
            raise MissingTableError(self.folder, missing)
        return tables

    def _scan(
        self,
        name: str,
        table: StoredTable,
        partitions: Iterable[int | str] | None = None,
        hidden: Mapping[str, str] | None = None,
    ) -> DataFrame:
        selected = table.sides if partitions is None else set(map(str, partitions))
        partition_slots = [
            *table.sides.items(),
            *((partition, INCOMING) for partition in table.incoming),
        ]
        paths = [
            self.location(name, partition, slot)
            for partition, slot in partition_slots
            if partition in selected
        ]
        types = table.types | (hidden or {})
        if not paths:
            return empty_table(self.spark, types)
        return self.spark.read.schema(to_schema_ddl(types)).parquet(*paths)

    def _put(
        self,
        name: str,
        df: DataFrame,
        slots: Mapping[str, str],
        *,
        is_load: bool = False,
    ) -> tuple[dict, int]:
        """Overwrite each partition's given slot (default blue). Return the slots and row count."""
        observation = Observation()
        count_expr = F.expr("count(*) AS row_count")
        if name not in PARTITIONINGS:
            slot = slots.get(WHOLE, BLUE)
            writer = df.observe(observation, count_expr).write.options(
                **_PARQUET_OPTIONS
            )
            writer.parquet(self.path(name, slot), "overwrite")
            return {WHOLE: slot}, observation.get["row_count"]

        column, partition_expr = PARTITIONINGS[name]
        map_entries = ", ".join(
            f"{partition}, '{slot}'" for partition, slot in slots.items()
        )
        slot = (
            f"coalesce(map({map_entries})[{column}], '{BLUE}')"
            if slots
            else f"'{BLUE}'"
        )
        df = df.withColumn(column, F.expr(partition_expr))
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        distribution = (
            gathered(df, column)
            if is_load
            else nullcontext(df.hint("rebalance", column))
        )
        with distribution as clustered_df:
            (
                clustered_df.observe(
                    observation,
                    count_expr,
                    F.to_json(F.collect_set(column)).alias("partitions"),
                )
                .withColumn("_side", F.expr(slot))
                .write.options(partitionOverwriteMode="dynamic", **_PARQUET_OPTIONS)
                .parquet(self.path(name), "overwrite", ["_side", column])
            )
        written_partitions = map(str, sorted(json.loads(observation.get["partitions"])))
        return {
            partition: slots.get(partition, BLUE) for partition in written_partitions
        }, observation.get["row_count"]

    def settle(self, name: str) -> StoredTable:
        """Move appended files into the active slots and return the table's metadata.

        Safe to retry if interrupted.
        """
        table = self._find([name])[name]
        if table.incoming:
            for partition in table.incoming:
                slot_path = partial(self.location, name, partition)
                files.move_parts(
                    self.spark, slot_path(INCOMING), slot_path(table.sides[partition])
                )
            table = replace(table, incoming=[])
            self.publish({name: table})
        return table


def _get_standby_slots(table: StoredTable | None) -> dict[str, str]:
    return (
        {partition: GREEN for partition, slot in table.sides.items() if slot == BLUE}
        if table
        else {}
    )


def empty_table(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column types."""
    null_columns = (
        F.lit(None).cast(dtype).alias(name) for name, dtype in types.items()
    )
    return spark.range(0).select(*null_columns)


def store_table(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Overwrite a single table in the store at `folder` and read it back."""
    store = TableStore(df.sparkSession, folder)
    store.replace({name: df})
    return store.read(name)

"""Register a store's tables, and views over them, in the Spark catalog for SQL access."""

import json
import re
from collections.abc import Mapping
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tallyhouse.errors import WarehouseError
from tallyhouse.functions.quoting import identifier, literal, to_schema_ddl
from tallyhouse.schemas import PARTITIONINGS
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.store import GREEN, WHOLE, StoredTable, TableStore


def namespace_for(folder: str) -> str:
    """Derive a catalog namespace from the last segment of a path."""
    return re.sub(
        r"[^a-z0-9_]", "_", str(folder).rstrip("/").rpartition("/")[2].lower()
    )


def get_published_namespace(store: TableStore) -> str | None:
    """Return the namespace under which a store's tables were last published, if any."""
    return store.release().notes.get("namespace")


class CatalogStore(TableStore):
    """A store that also registers its tables as external tables in one catalog namespace.

    All table metadata is stored in the folder, so a session without a persistent metastore can
    restore its catalog entries by calling `create_tables`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        namespace: str | None = None,
    ):
        super().__init__(spark, folder)
        self.namespace = (
            namespace or get_published_namespace(self) or namespace_for(self.folder)
        )

    def name_of(self, table: str) -> str:
        """Return the qualified SQL name of a table or view in this namespace."""
        return f"{identifier(self.namespace)}.{identifier(table)}"

    def create_tables(self, schemas: Mapping[str, Mapping[str, str]]) -> None:
        """Create any missing catalog tables. Tables that have never been loaded are empty."""
        self._claim_namespace()
        published = self.release().tables
        for name in schemas.keys() - published.keys():
            sides = {} if name in PARTITIONINGS else {WHOLE: GREEN}
            files.make_folder(self.spark, self.path(name, *sides.values()))
            published[name] = StoredTable(sides, dict(schemas[name]), 0)
        self._show({name: published[name] for name in schemas})

    def create_views(self, definitions: Mapping[str, str]) -> None:
        """Create or replace catalog views from their SQL definitions."""
        for name, definition in definitions.items():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name_of(name)} AS {definition}"
            )

    def publish(
        self, written: Mapping[str, StoredTable], notes: Mapping[str, Any] | None = None
    ) -> dict[str, int]:
        """Publish the written tables, then update their catalog entries."""
        self._claim_namespace()
        row_counts = super().publish(
            written, {**(notes or {}), "namespace": self.namespace}
        )
        self._show(written)
        return row_counts

    def _show(self, tables: Mapping[str, StoredTable]) -> None:
        """Register the tables concurrently, since each registration is dominated by catalog latency."""
        run_concurrently(
            self.spark, *(partial(self._point, *item) for item in tables.items())
        )

    def _claim_namespace(self) -> None:
        """Create the namespace if absent. Raise without modifying it if its location differs."""
        name = identifier(self.namespace)
        catalog = self.spark.catalog
        if not catalog.databaseExists(name):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {literal(self.folder)}"
            )
        location = files.qualify_path(self.spark, catalog.getDatabase(name).locationUri)
        if self.folder not in (location, unquote(location)):
            raise WarehouseError(
                f"namespace {self.namespace} belongs to {location}; choose another"
            )

    def _point(self, name: str, table: StoredTable) -> None:
        """Point a catalog table at the stored data, recreating the table if the schemas differ."""
        sql = self.spark.sql
        catalog = self.spark.catalog
        full_name = self.name_of(name)
        partition_col = PARTITIONINGS[name].column if name in PARTITIONINGS else None
        types = table.types | ({partition_col: "int"} if partition_col else {})
        path = (
            self.path(name)
            if partition_col
            else self.location(name, WHOLE, table.sides[WHOLE])
        )
        if catalog.tableExists(full_name) and self.spark.table(
            full_name
        ).dtypes != list(types.items()):
            if catalog.getTable(full_name).tableType != "EXTERNAL":
                raise WarehouseError(
                    f"{full_name} holds data of its own; choose another namespace"
                )
            sql(f"DROP TABLE {full_name}")
        if not catalog.tableExists(full_name):
            storage = (
                f"USING parquet PARTITIONED BY ({partition_col})"
                if partition_col
                else "USING parquet"
            )
            sql(
                f"CREATE TABLE {full_name} ({to_schema_ddl(types)}) {storage} LOCATION {literal(path)}"
            )
        elif not partition_col:
            sql(f"ALTER TABLE {full_name} SET LOCATION {literal(path)}")
        if partition_col:
            self._point_partitions(name, partition_col, table.sides)

    def _point_partitions(
        self, name: str, partition_col: str, sides: Mapping[str, str]
    ) -> None:
        """Sync the partitions that differ from the state recorded in the ``sides`` table property."""
        sql = self.spark.sql
        full_name = self.name_of(name)
        synced_sides = json.loads(
            dict(sql(f"SHOW TBLPROPERTIES {full_name}").collect()).get("sides", "null")
        )
        if synced_sides != sides:
            sql(f"ALTER TABLE {full_name} UNSET TBLPROPERTIES IF EXISTS ('sides')")
            existing = {
                spec.split("=")[1]
                for (spec,) in sql(f"SHOW PARTITIONS {full_name}").collect()
            }
            clauses = {
                partition: f"PARTITION ({partition_col} = {partition}) "
                f"{'SET' * (partition in existing)} LOCATION {literal(self.location(name, partition, side))}"
                for partition, side in sides.items() - (synced_sides or {}).items()
            }
            if add_clauses := [
                clauses.pop(partition) for partition in clauses.keys() - existing
            ]:
                sql(f"ALTER TABLE {full_name} ADD {' '.join(add_clauses)}")
            for set_location_clause in clauses.values():
                sql(f"ALTER TABLE {full_name} {set_location_clause}")
            for partition in existing - sides.keys():
                sql(
                    f"ALTER TABLE {full_name} DROP PARTITION ({partition_col} = {partition})"
                )
            sql(
                f"ALTER TABLE {full_name} SET TBLPROPERTIES ('sides' = {literal(json.dumps(sides))})"
            )
        self.spark.catalog.refreshTable(full_name)

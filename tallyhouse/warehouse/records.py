"""Upsert late and corrected records into the staged customer table and the sales fact table.

A merge can be interrupted at any point and safely rerun, and tolerates duplicate or out-of-order
updates. The next full load of a table overwrites any updates merged into it.
"""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_sum
from tallyhouse.operators.groups import union_by_name
from tallyhouse.operators.upsert import (
    VERSION_COLUMNS,
    ChangeSet,
    MergeOnReadTable,
    find_changes,
)
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.schemas import (
    BY_ORDER_MONTH,
    CUSTOMER_UPDATES,
    CUSTOMERS,
    FACT_COLUMNS,
    SALES_UPDATES,
    Feed,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.scratch import Workspace
from tallyhouse.sources.store import StoredTable, TableStore
from tallyhouse.warehouse.star import build_sales_fact
from tallyhouse.warehouse.updates import validate_updates

log = logging.getLogger(__name__)

# Maps an update's id and timestamp to the hidden version columns stored with each row.
_VERSION_COLUMN_MAP = {"update_id": "_update_id", "extracted_at": "_extracted_at"}
_VERSION_SELECT_EXPRS = [
    f"{hidden} AS {name}" for name, hidden in _VERSION_COLUMN_MAP.items()
]
_TOTALS_TABLE = "monthly_totals"


@dataclass(frozen=True)
class MergeCounts:
    """Counts of the keys inserted, keys replaced and updates rejected by a merge."""

    inserted: int
    replaced: int
    rejected: int


class MergedTable(ABC):
    """Base class for stored tables that support upserts and quarantine rejected updates."""

    name: str
    update_feed: Feed

    def __init__(self, store: TableStore):
        self.store = store
        self._quarantine_path = store.path(f"{self.name}_rejects")

    def exists(self) -> bool:
        """Return whether the table has been loaded."""
        return self.name in self.store.release().tables

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with a full load."""
        self.store.replace({self.name: df})

    def rejects(self) -> DataFrame:
        """Return all distinct quarantined updates in raw form, with their rejection reasons."""
        return self.store.spark.read.parquet(self._quarantine_path).distinct()

    def merge(self, updates: DataFrame, rules: Rules = DEFAULT_RULES) -> MergeCounts:
        """Upsert raw updates. The latest update for a key replaces all stored rows for that key."""
        accepted, rejected = validate_updates(updates, self.update_feed, rules)
        with Workspace(self.store.spark) as workspace:
            apply_updates = partial(
                self._apply, accepted.withColumnsRenamed(_VERSION_COLUMN_MAP), workspace
            )
            changes, rejected_count = run_concurrently(
                self.store.spark, apply_updates, partial(self._quarantine, rejected)
            )
        counts = MergeCounts(
            changes.inserted_keys, changes.replaced_keys, rejected_count
        )
        log.info("merged into %s: %s", self.name, counts)
        return counts

    def _quarantine(self, rejected: DataFrame) -> int:
        rejected = new_rejects = rejected.distinct()
        if files.exists(self.store.spark, self._quarantine_path):
            existing_ids = self.store.spark.read.schema("update_id bigint").parquet(
                self._quarantine_path
            )
            new_rejects = rejected.join(existing_ids, "update_id", "anti")
        new_rejects.write.mode("append").parquet(self._quarantine_path)
        return rejected.count()

    @abstractmethod
    def _apply(self, accepted: DataFrame, workspace: Workspace) -> ChangeSet:
        """Merge cleaned updates and publish the result."""


class CustomerTable(MergedTable):
    """The staged CRM customer table, from which the customer dimension is built."""

    name = CUSTOMERS.table
    update_feed = CUSTOMER_UPDATES

    def __init__(self, store: TableStore):
        super().__init__(store)
        self._latest = MergeOnReadTable(
            store, self.name, [CUSTOMERS.key], VERSION_COLUMNS
        )

    def read(self) -> DataFrame:
        """Read the table, including ``update_id`` and ``extracted_at`` for updated rows."""
        return self._latest.read().selectExpr(
            *CUSTOMERS.columns, *_VERSION_SELECT_EXPRS
        )

    def add(self, updates: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
        """Like `merge`, but for small, frequent batches: write only the batch and skip counts."""
        accepted, rejected = validate_updates(updates, self.update_feed, rules)
        run_concurrently(
            self.store.spark,
            partial(self._latest.add, accepted.withColumnsRenamed(_VERSION_COLUMN_MAP)),
            partial(rejected.distinct().write.parquet, self._quarantine_path, "append"),
        )

    def _apply(self, accepted: DataFrame, workspace: Workspace) -> ChangeSet:
        existing = self._latest.read()
        changes = find_changes(existing, accepted, [CUSTOMERS.key], workspace)
        if changes.partitions:
            self._latest.rewrite(changes.merged(existing))
        return changes


class SalesFactTable(MergedTable):
    """The sales fact table. A merge rewrites only the affected monthly partitions."""

    name = "fact_sales"
    update_feed = SALES_UPDATES

    def read(self) -> DataFrame:
        """Read the table, including ``update_id`` and ``extracted_at`` for updated rows."""
        return self.store.read(self.name, hidden=VERSION_COLUMNS).selectExpr(
            *FACT_COLUMNS, *_VERSION_SELECT_EXPRS
        )

    def monthly_totals(self) -> DataFrame:
        """Return line counts and sales per ``order_month``, a yyyyMM number or 0 for undated lines.

        The totals are materialised on first use, then updated incrementally by each merge.
        """
        if not self._has_totals():
            fact_table = self.store.release().tables[self.name]
            totals = self.store.write(
                {_TOTALS_TABLE: _monthly_totals(self.store.read(self.name))}
            )
            self.store.publish(totals, {_TOTALS_TABLE: _state(fact_table)})
        return self.store.read(_TOTALS_TABLE)

    def _has_totals(self) -> bool:
        release = self.store.release()
        return release.notes.get(_TOTALS_TABLE) == _state(release.tables[self.name])

    def _apply(self, accepted: DataFrame, workspace: Workspace) -> ChangeSet:
        self.store.settle(self.name)
        changes = find_changes(
            self.store.read(self.name, hidden=VERSION_COLUMNS),
            build_sales_fact(accepted),
            ["order_number", "product_key"],
            workspace,
            partition=BY_ORDER_MONTH.value,
            measures=["order_date", "sales_amount"],
        )
        if not changes.partitions:
            return changes
        merged = changes.merged(
            self.store.read(self.name, changes.partitions, VERSION_COLUMNS)
        )
        written_tables = {
            self.name: self.store.rewrite(self.name, merged, changes.partitions)
        }
        metadata = {}
        if self._has_totals():
            written_tables |= self.store.write(
                {_TOTALS_TABLE: self._moved_totals(changes)}
            )
            metadata[_TOTALS_TABLE] = _state(written_tables[self.name])
        self.store.publish(written_tables, metadata)
        return changes

    def _moved_totals(self, changes: ChangeSet) -> DataFrame:
        deltas = [
            _monthly_totals(changes.added),
            _monthly_totals(changes.removed(), sign="-"),
        ]
        sum_exprs = (
            F.sum(name).alias(name) for name in ("line_count", "order_count", "sales")
        )
        totals = (
            union_by_name([self.monthly_totals(), *deltas])
            .groupBy("order_month")
            .agg(*sum_exprs)
        )
        return totals.filter("line_count > 0")


def _state(table: StoredTable) -> str:
    return f"{table.load} {table.revision}"


def _monthly_totals(order_lines: DataFrame, sign: str = "+") -> DataFrame:
    return order_lines.groupBy(F.expr(f"{BY_ORDER_MONTH.value} AS order_month")).agg(
        F.expr(f"{sign}count(*) AS line_count"),
        F.expr(f"{sign}count(order_number) AS order_count"),
        F.expr(f"{sign}coalesce({money_sum('sales_amount')}, 0) AS sales"),
    )

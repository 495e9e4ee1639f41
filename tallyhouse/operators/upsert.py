"""Full-record upserts into a stored table, applied directly or through a change log."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.quoting import identifier
from tallyhouse.operators.groups import max_row_per_key, union_by_name
from tallyhouse.operators.joins import lookup, split_by_bloom_filter
from tallyhouse.operators.skew import key_sizes
from tallyhouse.sources.scratch import Workspace
from tallyhouse.sources.store import TableStore

# Hidden columns that order the versions of a key: greater values mean a newer record.
VERSION_COLUMNS = {"_extracted_at": "timestamp_ntz", "_update_id": "bigint"}

# Compact a change log once it exceeds this fraction of the table's rows or has this many batches.
COMPACTION_RATIO = 0.25
COMPACTION_BATCHES = 1_000


@dataclass(frozen=True)
class ChangeSet:
    """The changes that a batch of updates makes to a table.

    Attributes:
        partitions: The partitions that gain or lose a row.
        added: One row for each key that is inserted or replaced.
        matched: The stored rows whose key matches an update, limited to the columns that were read.
    """

    keys: Sequence[str]
    partitions: list[int]
    added: DataFrame
    matched: DataFrame
    inserted_keys: int
    replaced_keys: int

    def removed(self) -> DataFrame:
        """Return the stored rows that are replaced."""
        return lookup(self.matched, self.added.select(*self.keys), self.keys, "semi")

    def merged(self, stored: DataFrame) -> DataFrame:
        """Return the new contents of the changed partitions, given their stored rows."""
        candidates, unmatched = split_by_bloom_filter(stored, self.added, self.keys)
        sizes = partial(key_sizes, stored, self.keys)
        retained = lookup(
            candidates, self.added.select(*self.keys), self.keys, "anti", sizes=sizes
        )
        return union_by_name([retained, unmatched, self.added])


def find_changes(
    stored: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    workspace: Workspace,
    *,
    partition: str = "0",
    measures: Sequence[str] = (),
) -> ChangeSet:
    """Compute an upsert in which the latest update of each key replaces all its stored rows.

    Stored rows keep their version, null if never updated, and are replaced only by a newer one.
    Updates may therefore be duplicated or out of order, within a batch or across batches.
    Only keys, versions and `measures` are read from the table. `measures` lists the columns needed
    by the `partition` expression or from removed rows. Only sets of partitions are collected.
    """
    version = f"struct({', '.join(VERSION_COLUMNS)})"
    latest = workspace.table("winners", max_row_per_key(updates, keys, VERSION_COLUMNS))
    candidates, _ = split_by_bloom_filter(
        stored.select(*keys, *VERSION_COLUMNS, *measures), latest, keys
    )
    sizes = partial(key_sizes, stored, keys)
    matching_rows = lookup(candidates, latest.select(*keys), keys, "semi", sizes=sizes)
    matched = workspace.table("matched", matching_rows)
    stored_versions = matched.groupBy(*keys).agg(
        F.expr(f"max({version}) AS stored_version"),
        F.expr(f"collect_set({partition}) AS stored_in"),
    )
    is_newer = f"stored_in IS NULL OR {version} > stored_version"
    joined = latest.join(stored_versions, list(keys), "left")
    upserts = workspace.table("effective", joined.filter(is_newer))
    partitions_expr = f"concat(array({partition}), coalesce(stored_in, array()))"
    partitions, inserted, replaced = (
        upserts.selectExpr(
            "stored_in IS NULL AS is_new", f"posexplode({partitions_expr})"
        )
        .selectExpr(
            "sort_array(collect_set(col))",
            "count_if(is_new)",
            "count_if(pos = 0 AND NOT is_new)",
        )
        .first()
    )
    return ChangeSet(
        keys, partitions, upserts.select(updates.columns), matched, inserted, replaced
    )


class MergeOnReadTable:
    """A base table and a change log, merged on read to give the latest version of each key.

    The cost of a write depends only on the size of the changes. The table is rewritten only when
    the log reaches a compaction threshold, and reloading the table invalidates the log.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        version: Mapping[str, str],
    ):
        self._store = store
        self._name = name
        self._keys = keys
        self._version = version
        self._log = f"{name}_changes"

    def read(self) -> DataFrame:
        """Return the current rows with their version, which is null if they were never updated."""
        stored = self._store.read(self._name, hidden=self._version)
        if not self._has_log():
            return stored
        changes = self._store.read(self._log)
        is_original = f"{list(self._version)[-1]} IS NULL"
        versions = (
            stored.filter(f"NOT {is_original}").select(changes.columns).union(changes)
        )
        latest = max_row_per_key(versions, self._keys, self._version)
        changed_keys = changes.select(*self._keys).distinct()
        unchanged = lookup(stored.filter(is_original), changed_keys, self._keys, "anti")
        return union_by_name([unchanged, latest]).select(
            *map(identifier, stored.columns)
        )

    def add(self, changes: DataFrame) -> None:
        """Append changes to the log and compact if needed. They may repeat or be out of order."""
        store = self._store
        latest = max_row_per_key(changes, self._keys, self._version)
        table = store.release().tables[self._name]
        if self._has_log():
            store.append(self._log, latest)
        else:
            store.publish(store.write({self._log: latest}), {self._log: table.load})
        log = store.release().tables[self._log]
        if (
            log.row_count > COMPACTION_RATIO * table.row_count
            or log.revision >= COMPACTION_BATCHES
        ):
            self.rewrite(self.read())

    def rewrite(self, df: DataFrame) -> None:
        """Replace both the base table and the log with `df`, which must derive from `read`."""
        self._store.publish(
            {self._name: self._store.rewrite(self._name, df)}, {self._log: None}
        )

    def _has_log(self) -> bool:
        release = self._store.release()
        return release.notes.get(self._log) == release.tables[self._name].load

"""Incrementally maintain the top customers without re-ranking all customers on every change.

A candidate set holds far more customers than are published, down to a cutoff row (``is_fence``)
that no customer outside the set can outrank (Yi et al., "Efficient Maintenance of Materialized
Top-k Views", 2003). Updated customers enter or leave the set based on their new totals. A full
re-ranking is only needed if refunds leave too few candidates.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.groups import union_by_name, top_rows
from tallyhouse.operators.upsert import MergeOnReadTable
from tallyhouse.sources.scratch import Workspace
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse import figures, views

SHORTLIST_ROWS = 1_000

_TOTALS_TABLE = "customer_totals"


class Leaderboard:
    """Maintains the ``top_customers`` table from updates to the totals per customer id."""

    def __init__(self, store: TableStore, customers: DataFrame):
        self._store = store
        self._workspace = Workspace(store.spark)
        customer_names = views.evaluate(views.CUSTOMER_NAMES, dim_customers=customers)
        self._names = self._workspace.table("names", customer_names)
        self._totals = MergeOnReadTable(
            store, _TOTALS_TABLE, ["customer_id"], {"_batch": "bigint"}
        )
        self._shortlist: DataFrame | None = None
        self._list_names = cycle(["one_shortlist", "other_shortlist"])

    def update(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert updated customer totals and refresh the ranking. This is idempotent."""
        updates = self._workspace.table("changed", updates)
        if _TOTALS_TABLE in self._store.release().tables:
            self._totals.add(updates.withColumn("_batch", F.lit(batch_id).cast("long")))
        else:
            self._store.replace({_TOTALS_TABLE: updates})

        if self._shortlist is not None:
            unchanged = self._shortlist.join(updates, "customer_id", "anti").filter(
                "NOT is_fence"
            )
            cutoff_row = self._shortlist.filter("is_fence")
            self._shortlist = self._cut(
                union_by_name([self._named(updates), unchanged, cutoff_row])
            )
        if self._shortlist is None:
            self._shortlist = self._cut(self._named(self._totals.read()))
        top_customers = figures.rank_customers(self._shortlist.filter("NOT is_fence"))
        self._store.replace({"top_customers": top_customers})

    def _named(self, totals: DataFrame) -> DataFrame:
        named_totals = views.evaluate(
            views.NAMED_CUSTOMER_TOTALS, names=self._names, sold=totals
        )
        return named_totals.withColumn("is_fence", F.lit(False))

    def _cut(self, candidates: DataFrame) -> DataFrame | None:
        """Return the top candidates down to the cutoff row, or None if too few remain.

        The cutoff moves up when the candidate set is full.
        """
        sort_order = [*figures.ranking_order(figures.CUSTOMER_TIE_BREAKERS), "is_fence"]
        ranked = top_rows(candidates, SHORTLIST_ROWS + 1, sort_order, "place")
        ranked = self._workspace.table(next(self._list_names), ranked)
        (cutoff_rank,) = ranked.filter("is_fence").select("place").first() or [
            SHORTLIST_ROWS + 1
        ]
        if cutoff_rank <= figures.TOP_COUNT:
            return None
        shortlist = ranked.filter(f"place <= {cutoff_rank}").withColumn(
            "is_fence", F.col("place") == cutoff_rank
        )
        return shortlist.drop("place")

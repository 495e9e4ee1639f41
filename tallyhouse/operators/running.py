"""Running aggregates over groups of any size, or over a whole table.

A window function sends each group to one task. Here the rows are range-partitioned into slices of
similar size, regardless of group boundaries, and the window runs within each slice. Only the first
and last group of a slice can span slices, so only two subtotals per slice have to be shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.groups import union_by_name
from tallyhouse.operators.skew import split_by_skew
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import checkpoint


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a SQL expression over a group's rows through, before or after each row.

    Nulls are ignored, and an empty window frame yields null.
    """

    function: Literal["sum", "min", "max"]
    value: str
    reach: Literal["through", "before", "after"] = "through"

    def over(self, keys: Sequence[str], order: Sequence[str]) -> str:
        """Return the aggregate as a SQL window expression."""
        direction = "DESC" if self.reach == "after" else "ASC"
        frame_end = "CURRENT ROW" if self.reach == "through" else "1 PRECEDING"
        return f"""{self.function}({self.value}) OVER (
            PARTITION BY {", ".join(keys)}
            ORDER BY {", ".join(f"{name} {direction}" for name in order)}
            ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}
        )"""

    def combine(self, left: str, right: str) -> str:
        """Return SQL that merges two partial aggregates, either of which may be null."""
        if self.function == "sum":
            return f"coalesce({left} + {right}, {left}, {right})"
        return f"{'least' if self.function == 'min' else 'greatest'}({left}, {right})"


def accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sliced: bool = True,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group of `keys`, ascending by the `order` columns, nulls first.

    Without keys the whole table is one group. If the groups are known to be small, pass
    `sliced=False` to use a plain window.
    """
    if not sliced:
        windows = (
            f"{agg.over(keys, order)} AS {name}" for name, agg in aggregates.items()
        )
        return rows.selectExpr("*", *windows)

    slice_keys = ["_slice", *keys]
    slices = checkpoint(
        rows.repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), *keys, *order
        )
        .selectExpr("*", "spark_partition_id() AS _slice")
        .transform(accumulate, slice_keys, order, sliced=False, **aggregates)
        .selectExpr(
            "*",
            f"struct({', '.join(keys) or 0}) AS _group",
            *(
                f"{agg.function}({agg.value}) OVER (PARTITION BY {', '.join(slice_keys)}) AS _{name}"
                for name, agg in aggregates.items()
            ),
        )
    )
    offsets = F.broadcast(_compute_slice_offsets(slices, aggregates))
    return slices.join(offsets, ["_slice", "_group"], "left").selectExpr(
        *rows.columns,
        *(
            f"{agg.combine(name, f'_carry_{name}')} AS {name}"
            for name, agg in aggregates.items()
        ),
    )


def _compute_slice_offsets(
    slices: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate the other slices' subtotals for the first and last group of each slice."""
    subtotals = f"struct(_group, {', '.join(f'_{name}' for name in aggregates)})"

    def offset_expr(name: str, agg: RunningAggregate) -> str:
        reach = "after" if agg.reach == "after" else "before"
        cross_slice_agg = replace(agg, value=f"_{name}", reach=reach)
        return f"{cross_slice_agg.over(['_group'], ['_slice'])} AS _carry_{name}"

    return (
        slices.groupBy("_slice")
        .agg(
            F.expr(f"array_distinct(array(min({subtotals}), max({subtotals}))) AS ends")
        )
        .selectExpr("_slice", "inline(ends)")
        .selectExpr(
            "_slice", "_group", *(offset_expr(*item) for item in aggregates.items())
        )
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    *,
    at: str,
    since: str,
    event_id: str,
) -> DataFrame:
    """Join each event to the latest state of its key that took effect at or before the event.

    Events and states are sorted into one timeline and the state is forward-filled, so the cost is
    that of a sort, however many events and states a key has. Ties on start time resolve to the
    greatest state. A null key matches nothing, and no event is dropped or duplicated.

    Args:
        at: The event time column.
        since: The state's start time column; null means it applies from the beginning.
        event_id: A tiebreaker column, so that events with the same time can be split across slices.
    """
    attributes = [name for name in states.columns if name not in (key, since)]
    state_expr = f"struct({', '.join([since, *attributes])}) AS _state"
    state_rows = states.dropna(subset=key).selectExpr(
        key, f"{since} AS _time", state_expr
    )
    timeline = union_by_name(
        [events.selectExpr("*", f"{at} AS _time", "true AS _is_event"), state_rows]
    )

    order = ["_time", "_is_event", event_id]
    latest_state = RunningAggregate("max", "_state")
    filled = union_by_name(
        accumulate(
            split.rows, [key], order, sliced=split.is_heavy, in_force=latest_state
        )
        for split in split_by_skew(checkpoint(timeline), [key])
    )
    state_columns = (f"in_force.{name} AS {name}" for name in attributes)
    return filled.filter("_is_event").selectExpr(*events.columns, *state_columns)

"""Skew detection: find the heavy keys, which have too many rows for one task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import checkpoint

SAMPLE_FRACTION = 0.01
HEAVY_ROWS = 5_000
# Caps the list of heavy keys, because it is broadcast. Keys beyond the cap use the regular plan
# and are no heavier than any key on the list.
MAX_HEAVY_KEYS = 10_000


class SkewSplit(NamedTuple):
    """All rows for a subset of keys, and whether those keys are heavy."""

    rows: DataFrame
    is_heavy: bool


def key_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ``row_count`` per key from a sample. Affects work distribution, never results."""
    sample = rows.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    return sample.groupBy(*keys).agg(
        F.expr(f"count(*) / {SAMPLE_FRACTION}D AS row_count")
    )


def estimate_join_sizes(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Estimate a join's ``left_rows``, ``right_rows`` and output ``row_count`` from key sizes."""
    side_counts = left.selectExpr(*keys, "row_count AS on_left", "1 AS on_right").union(
        right.selectExpr(*keys, "1", "row_count")
    )
    return side_counts.groupBy(*keys).agg(
        F.expr("max(on_left) AS left_rows"),
        F.expr("max(on_right) AS right_rows"),
        F.expr("max(on_left) * max(on_right) AS row_count"),
    )


def get_heaviest_keys(sizes: DataFrame, weight: str) -> DataFrame:
    """Return the top keys by `weight`, capped for broadcast and checkpointed for stable reads."""
    return checkpoint(sizes.orderBy(F.expr(weight).desc()).limit(MAX_HEAVY_KEYS))


def split_by_skew(
    rows: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None
) -> list[SkewSplit]:
    """Split rows into those with light keys and those with heavy keys, if any. Null is a valid key.

    Light keys can then use the cheapest plan, one task per key, and only heavy keys incur the cost
    of being spread across tasks. Pass `sizes` if they are cheaper to get than by sampling `rows`.
    """
    sizes = key_sizes(rows, keys) if sizes is None else sizes
    heavy_keys = get_heaviest_keys(
        sizes.filter(f"row_count > {HEAVY_ROWS}"), "row_count"
    )
    if heavy_keys.isEmpty():
        return [SkewSplit(rows, is_heavy=False)]
    broadcast_keys = F.broadcast(
        heavy_keys.selectExpr(*(f"{key} AS _heavy_{key}" for key in keys))
    )
    join_condition = F.expr(" AND ".join(f"{key} <=> _heavy_{key}" for key in keys))
    return [
        SkewSplit(rows.join(broadcast_keys, join_condition, "anti"), is_heavy=False),
        SkewSplit(rows.join(broadcast_keys, join_condition, "semi"), is_heavy=True),
    ]

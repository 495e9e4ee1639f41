"""Skew-resistant equi-joins.

A walk-in account or a null key can make up a third of a table. Adaptive query execution splits a
skewed key only when both sides come directly from a shuffle, which is not the case after an
aggregation or an earlier join on the same key, and it never splits the right side of a left join.
These joins broadcast the right side if it is small enough, and otherwise salt the heavy keys.

The right side must be no larger than its input files. If a join has expanded it, materialise it
with `scratch_table` first. A DataFrame with no input files is never broadcast here.
"""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import get_heaviest_keys, key_sizes, estimate_join_sizes
from tallyhouse.session import get_shuffle_partitions, get_conf_bytes
from tallyhouse.sources import files

ROWS_PER_TILE = 2_000
# Assumed row size for broadcast estimates, since repeated rows compress to almost nothing on disk.
BYTES_PER_ROW = 8
# Broadcast row limit for similarly sized sides: it saves little, and every task holds the table.
MAX_SMALL_TABLE_ROWS = 100_000
# Left rows with a higher fan-out are repartitioned across all tasks before a broadcast join.
MAX_FAN_OUT = 64
# Size of the broadcast Bloom filter in 64-bit words. More keys only raise the false positive rate.
BLOOM_FILTER_WORDS = 1 << 20


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    sizes: Callable[[], DataFrame] | None = None,
    is_peer: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table that has one row per key, or inherently only a few.

    Args:
        how: ``left``, ``inner``, ``semi`` or ``anti``.
        sizes: Returns the approximate ``row_count`` per key in `df`; called only if needed.
            Pass it when the counts are known or cheaper to compute than sampling `df`.
        is_peer: Whether `table` has about as many rows as `df`. If so, it is broadcast only when
            its row count is small, regardless of how well its files compress.
    """
    if _fits_broadcast(table) and (not is_peer or _has_few_rows(table)):
        return _join(df, F.broadcast(table), keys, how, match_nulls)
    left_sizes = sizes() if sizes else key_sizes(df, keys)
    join_sizes = left_sizes.selectExpr(
        *keys, "row_count AS left_rows", "1 AS right_rows"
    )
    return _salted_join(df, table, keys, how, join_sizes, match_nulls, shuffle=is_peer)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    sizes: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join that handles key skew on either or both sides.

    `sizes` returns the row count per key of the left side, as in `lookup`.
    """
    if not match_nulls:
        right = right.dropna(subset=list(keys))
    if files_fit_broadcast := _fits_broadcast(right):
        if _is_tiny(right):
            return _join(left, F.broadcast(right), keys, how, match_nulls)
        max_rows = _get_broadcast_threshold(right) // BYTES_PER_ROW
        key_counts = (
            right.select(*keys).coalesce(1).limit(max_rows + 1).groupBy(*keys).count()
        )
        row_count, fan_out = (
            key_counts.selectExpr("sum(count)", "max(count)").fillna(0).first()
        )
        if row_count <= max_rows:
            if fan_out > MAX_FAN_OUT:
                left = _repartition_listed_keys(
                    left, key_counts.filter(f"count > {MAX_FAN_OUT}"), keys
                )
            return _join(left, F.broadcast(right), keys, how, match_nulls)
    left_sizes = sizes() if sizes else key_sizes(left, keys)
    join_sizes = estimate_join_sizes(left_sizes, key_sizes(right, keys), keys)
    return _salted_join(
        left, right, keys, how, join_sizes, match_nulls, shuffle=files_fit_broadcast
    )


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `table` and rows whose key definitely is not.

    The Bloom filter splits `df` without shuffling it, so an exact join only shuffles the possible
    matches. If `table` can be broadcast there is no shuffle to save, and all rows are returned as
    possible matches.
    """
    key_types_match = df.select(*keys).dtypes == table.select(*keys).dtypes
    if not key_types_match or _fits_broadcast(table):
        return df, df.limit(0)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash}, {BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (48, 56)
    )
    bloom = table.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    probed = df.join(F.broadcast(bloom), F.expr(f"{word_index} = _word"), "left")
    might_match = F.expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    return probed.filter(might_match).drop(*bloom.columns), probed.filter(
        ~might_match
    ).drop(*bloom.columns)


def _has_few_rows(table: DataFrame) -> bool:
    """Check the small-table row limit using Parquet footers, falling back to file size."""
    spark = table.sparkSession
    paths = list(map(unquote, table.inputFiles()))
    if not all(path.endswith(".parquet") for path in paths):
        return files.fits_size_limit(spark, paths, MAX_SMALL_TABLE_ROWS * BYTES_PER_ROW)
    return (
        sum(files.parquet_row_count(spark, path) for path in paths)
        <= MAX_SMALL_TABLE_ROWS
    )


def _is_tiny(table: DataFrame) -> bool:
    """Return whether `table` is a single Parquet file with too few rows to need a fan-out check."""
    path, *other_paths = map(unquote, table.inputFiles())
    if other_paths or not path.endswith(".parquet"):
        return False
    return files.parquet_row_count(table.sparkSession, path) <= MAX_FAN_OUT


def _repartition_listed_keys(
    df: DataFrame, heavy_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition rows matching `heavy_keys` evenly, without shuffling the remaining rows."""
    heavy_keys = F.broadcast(heavy_keys.select(*keys))
    heavy_df, light_df = (
        _join(df, heavy_keys, keys, how, match_nulls=True) for how in ("semi", "anti")
    )
    return light_df.union(heavy_df.repartition(get_shuffle_partitions(df.sparkSession)))


def _get_broadcast_threshold(table: DataFrame) -> int:
    return get_conf_bytes(table.sparkSession, "spark.sql.autoBroadcastJoinThreshold")


def _fits_broadcast(table: DataFrame) -> bool:
    """Return whether the input files of `table` fit within the broadcast threshold."""
    spark = table.sparkSession
    threshold = _get_broadcast_threshold(table)
    paths = table.inputFiles() if threshold > 0 else []
    return bool(paths) and files.fits_size_limit(spark, map(unquote, paths), threshold)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    if not match_nulls:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    sides: DataFrame,
    match_nulls: bool,
    shuffle: bool = False,
) -> DataFrame:
    """Join using a two-dimensional grid of salt values (tiles) for each heavy key.

    Each left row is replicated across one grid row and each right row across one grid column, so
    every pair matches in exactly one tile, and the tiles are distributed across tasks. `shuffle`
    forces a sort-merge join so that Spark does not broadcast the right side based on file size.
    """
    grids = _compute_salt_grids(sides, keys)
    if grids.isEmpty():
        return _join(
            left, right.hint("merge") if shuffle else right, keys, how, match_nulls
        )
    row_salts = "sequence(_strip * _width, (_strip + 1) * _width - 1)"
    column_salts = "sequence(_strip, _height * _width - 1, _width)"
    left = _salt_and_replicate(left, grids, keys, "_height", row_salts).drop(
        "_height", "_strip"
    )
    right = _salt_and_replicate(right, grids, keys, "_width", column_salts).drop(
        "_height", "_width"
    )
    right = right.hint("merge") if shuffle else right
    joined = _join(left, right, [*keys, "_tile"], how, match_nulls)
    if how == "left":
        # Width exceeds 1 only for keys with right rows, so an empty tile is not a true non-match.
        joined = joined.filter("_width = 1 OR _strip IS NOT NULL")
    return joined.drop("_tile", "_width", "_strip")


def _compute_salt_grids(sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the height and width of the salt grid for each heavy key."""
    max_buckets = 4 * get_shuffle_partitions(sides.sparkSession)

    def bucket_count_expr(count_col: str) -> str:
        return f"CAST(least(greatest(ceil({count_col} / {ROWS_PER_TILE}), 1), {max_buckets}) AS INT)"

    heavy_keys = sides.filter(f"greatest(left_rows, right_rows) > {ROWS_PER_TILE}")
    return get_heaviest_keys(heavy_keys, "left_rows * right_rows").selectExpr(
        *keys,
        f"{bucket_count_expr('left_rows')} AS _height",
        f"{bucket_count_expr('right_rows')} AS _width",
    )


def _salt_and_replicate(
    df: DataFrame, grids: DataFrame, keys: Sequence[str], dim_col: str, salts_expr: str
) -> DataFrame:
    """Hash each record to a row or column of its key's grid and replicate it for each salt there.

    The hash uses the record's values and partition ID rather than its position, so task retries
    assign the same salts, and exact duplicates in different partitions are still spread out.
    """
    row_hash = "xxhash64(spark_partition_id(), *)"
    return (
        _join(df, F.broadcast(grids), keys, "left", match_nulls=True)
        .withColumns(
            {dim: F.expr(f"coalesce({dim}, 1L)") for dim in ("_height", "_width")}
        )
        .selectExpr("*", f"IF({dim_col} = 1, 0, pmod({row_hash}, {dim_col})) AS _strip")
        .selectExpr("*", f"explode({salts_expr}) AS _tile")
    )

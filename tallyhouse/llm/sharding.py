"""Resizable sharding using jump consistent hashing in plain Spark SQL.

Each key seeds an increasing pseudorandom sequence of shard numbers and is assigned to the last one
in range (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014). No hash
ring or lookup table is needed. A new shard takes an even share of the keys, and no other key moves.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import temp_column_name
from tallyhouse.session import get_shuffle_partitions

# Limits the size of the slot offset table, which is broadcast.
MAX_SHARDS = 1 << 20

# The multiplier of the algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
# A key makes about ln(shards) jumps. The chance that any of 2**64 keys makes this many is 1e-50.
_MAX_JUMPS = 128
_LOW_32_MASK = 2**32 - 1


def jump_hash(seed: Column, shard_count: int) -> Column:
    """Map a 64-bit seed to a zero-based shard number."""
    if not 1 <= shard_count <= MAX_SHARDS:
        raise ValueError(f"shard_count must be from 1 to {MAX_SHARDS}")

    def jump(acc: Column, _: Column) -> Column:
        state, shard = acc["state"], acc["shard"]
        stride = F.lit(float(2**31)) / (F.shiftrightunsigned(state, 33) + 1)
        next_shard = ((shard + 1) * stride).cast("long")
        next_acc = F.struct(
            _next_state(state).alias("state"), next_shard.alias("shard")
        )
        return F.when(next_shard < shard_count, next_acc).otherwise(acc)

    iterations = F.array_repeat(F.lit(0), min(shard_count - 1, _MAX_JUMPS))
    initial_acc = F.struct(
        _next_state(seed).alias("state"), F.lit(0).cast("long").alias("shard")
    )
    return F.aggregate(iterations, initial_acc, jump)["shard"].cast("int")


def _next_state(state: Column) -> Column:
    """Compute ``state * _LCG_MULTIPLIER + 1`` modulo 2**64.

    Uses 32-bit halves to avoid overflow errors in ANSI mode.
    """
    multiplier_high, multiplier_low = divmod(_LCG_MULTIPLIER + 2**31, 2**32)
    multiplier_low -= 2**31
    high = F.shiftright(state, 32)
    low = state.bitwiseAND(_LOW_32_MASK)
    result_low = low * multiplier_low + 1
    result_high = (
        high * multiplier_low + low * multiplier_high + F.shiftright(result_low, 32)
    )
    return F.shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(_LOW_32_MASK))


def compute_shard(key: str, shard_count: int) -> Column:
    """Return the shard for a key column, hashed as a string so type widening does not change it."""
    return jump_hash(F.xxhash64(F.col(key).cast("string")), shard_count)


def assign_shards(
    df: DataFrame,
    shard_count: int,
    key: str = "doc_id",
    order_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by the hash of `order_cols`, giving a deterministic pseudorandom order. To
    avoid processing a whole shard in one task, each shard is split into buckets by hash range. Each
    bucket numbers its own rows, offset by the cumulative row count of the preceding buckets.

    This is a row-wise operator, as described in the package docs. Null is treated as a regular key,
    and rows with equal `order_cols` values get adjacent slots.
    """
    hash_col = temp_column_name()
    bucket_col = temp_column_name()
    offset_col = temp_column_name()
    target_buckets = (
        min(16 * get_shuffle_partitions(df.sparkSession), MAX_SHARDS) // shard_count
    )
    sharded_df = df.withColumns(
        {"shard": compute_shard(key, shard_count), hash_col: F.xxhash64(*order_cols)}
    )
    sharded_df = sharded_df.withColumn(
        bucket_col, F.shiftright(hash_col, 64 - max(target_buckets, 1).bit_length())
    )

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    bucket_counts = sharded_df.groupBy("shard", bucket_col).count()
    bucket_offsets = bucket_counts.select(
        "shard", bucket_col, (running_count - F.col("count")).alias(offset_col)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(hash_col, *order_cols)
    )
    return (
        sharded_df.join(F.broadcast(bucket_offsets), ["shard", bucket_col])
        .withColumn("slot", F.col(offset_col) + row_number - 1)
        .drop(hash_col, bucket_col, offset_col)
    )


def find_rows_to_move(
    df: DataFrame, shard_count: int, new_shard_count: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their ``shard`` and ``new_shard``."""
    shard_cols = {
        "shard": compute_shard(key, shard_count),
        "new_shard": compute_shard(key, new_shard_count),
    }
    return df.withColumns(shard_cols).filter("shard != new_shard")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write `assign_shards` output to a new directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)

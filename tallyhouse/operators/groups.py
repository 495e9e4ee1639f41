"""Deduplication, ranking and aggregation of rows within groups."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by the `precedence` columns. Nulls sort lowest.

    Partial aggregation reduces each task's rows before the shuffle, regardless of key skew.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *precedence)]
    max_row = F.expr(f"max(struct({', '.join([*precedence, *other_cols])})) AS winner")
    return (
        df.groupBy(*keys)
        .agg(max_row)
        .selectExpr(*keys, "winner.*")
        .selectExpr(*df.columns)
    )


def top_rows(
    df: DataFrame, count: int, order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Return the first `count` rows by `order_by` (ascending, nulls last), ranked in `rank_col`.

    Each task keeps only its local top rows, which avoids a global sort.
    """
    sort_key = (
        f"struct({', '.join(f'({key}) IS NULL, {key}' for key in order_by)}) AS _place"
    )
    return (
        df.selectExpr(sort_key, "*")
        .orderBy("_place")
        .limit(count)
        .selectExpr("posexplode(sort_array(collect_list(struct(*))))")
        .selectExpr(f"pos + 1 AS {rank_col}", "col.*")
        .drop("_place")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    count: int,
    order_by: Sequence[Column],
    rank_col: str,
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based rank in `rank_col`.

    Spark applies the limit in each task before the shuffle, so no group is sorted in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {count:d}")


def count_by_non_null_keys(
    df: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Sum `weight` per key combination as ``count``, excluding rows with any null key."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.expr(f"sum({weight}) AS count"))
    )


def with_share(
    df: DataFrame, value_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``share`` of the `value_col` total, overall or per `partition_by` group.

    The share is null if the total is 0. Intended for pre-aggregated chart data.
    """
    if partition_by:
        total = F.sum(value_col).over(Window.partitionBy(*partition_by))
    else:
        total = df.agg(F.sum(value_col)).scalar()
    with_total = df.withColumn("_whole", total)
    return with_total.selectExpr(
        "* EXCEPT (_whole)", f"{safe_divide(value_col, '_whole')} AS share"
    )

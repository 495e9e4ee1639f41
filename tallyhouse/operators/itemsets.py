"""Exact frequent itemset mining that never collects a large basket in a single task.

Itemsets grow one item at a time, as in AprioriTid (Agrawal and Srikant, 1994): a basket generates
a candidate only if it contains two frequent itemsets that differ in their last item. Four
optimisations limit the cost:

* Infrequent items and itemsets are pruned before candidate generation.
* Items are ordered by ascending support, so a best-seller is extended only by the few items that
  are even more frequent.
* The largest baskets, whose pairs would outnumber all others, are counted through a bitmask on
  each item, with one bit per basket, instead of being enumerated.
* Candidate generation for any other large basket is distributed across many tasks.

Short baskets generate all their pairs, which is cheaper than looking up which items are frequent.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.groups import union_by_name, top_rows
from tallyhouse.operators.joins import skew_join, lookup
from tallyhouse.operators.skew import key_sizes, split_by_skew
from tallyhouse.sources.scratch import checkpoint, scratch_table

# Number of largest baskets tracked in the bitmask, a signed 64-bit integer.
MASKED_BASKETS = 63
# Maximum number of items in a short basket.
SHORT_BASKET = 32

_PAIR_COLUMNS = ["item_1", "item_2"]


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    sizes: range,
    *,
    count_baskets: bool = False,
) -> dict[int, DataFrame]:
    """Find itemsets in at least `min_support` baskets, for each size of 2 or more in `sizes`.

    Args:
        basket_items: Rows with a non-null ``basket`` and ``item``. Duplicates count once.
        count_baskets: Whether to add the total basket count to each row as ``baskets``.

    Returns:
        A DataFrame per size, with one row per itemset and its ``support``. The items, least
        frequent first, are in ``item_1``, ``item_2``, etc., and their individual supports are in
        ``support_1``, ``support_2``, etc.
    """
    short_baskets, long_baskets = _split_baskets_by_size(basket_items)
    long_baskets = long_baskets.join(
        F.broadcast(_assign_basket_bits(long_baskets)), "basket", "left"
    )
    items = _frequent_items(
        union_by_name([_explode_baskets(short_baskets), long_baskets]), min_support
    )
    candidate_items = checkpoint(_candidate_items(long_baskets, items, min_support))
    candidates = union_by_name(
        [
            _all_pairs(short_baskets),
            _extend_itemsets(candidate_items, _PAIR_COLUMNS).drop("mask"),
        ]
    )
    frequent = _frequent_pairs(candidates, items, min_support)

    itemsets_by_size, keys = {}, _PAIR_COLUMNS
    for size in range(2, sizes.stop):
        codes = [f"code_{position}" for position in range(1, size + 1)]
        if size > 2:
            candidates = _extend_itemsets(
                checkpoint(_filter_frequent(candidates, frequent, keys)), codes
            )
            frequent = _frequent_sets(candidates, codes, min_support)
            keys = codes
        if size in sizes:
            itemsets_by_size[size] = _decode_itemsets(
                frequent.select(*codes, "row_count"), items, size
            )
    if count_baskets:
        basket_count = F.lit(
            short_baskets.count() + long_baskets.select("basket").distinct().count()
        ).cast("bigint")
        return {
            size: df.withColumn("baskets", basket_count)
            for size, df in itemsets_by_size.items()
        }
    return itemsets_by_size


def _split_baskets_by_size(basket_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return short baskets as sorted ``items`` arrays and long baskets as one row per item."""
    light_df, *heavy_dfs = (
        split.rows for split in split_by_skew(basket_items, ["basket"])
    )
    baskets = scratch_table(
        light_df.groupBy("basket").agg(F.expr("sort_array(collect_set(item)) AS items"))
    )
    is_short = F.size("items") <= SHORT_BASKET
    long_baskets = union_by_name(
        [
            _explode_baskets(baskets.filter(~is_short)),
            *(df.distinct() for df in heavy_dfs),
        ]
    )
    return baskets.filter(is_short), scratch_table(long_baskets)


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.selectExpr("basket", "explode(items) AS item")


def _assign_basket_bits(basket_items: DataFrame) -> DataFrame:
    """Assign a unique ``bit`` to each of the largest baskets; larger baskets get lower bits."""
    sizes = basket_items.groupBy("basket").count()
    largest = top_rows(sizes, MASKED_BASKETS, ["-count", "basket"], "place")
    return checkpoint(largest.selectExpr("basket", "shiftleft(1L, place - 1) AS bit"))


def _frequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return frequent items, each with a ``mask`` and a ``code`` that increases with support.

    The mask has a bit set for each masked basket that contains the item, so the bitwise AND of an
    itemset's masks shows how many of those baskets contain the itemset.
    """
    return scratch_table(
        basket_items.groupBy("item")
        .agg(
            F.expr("count(*) AS row_count"), F.expr("coalesce(bit_or(bit), 0L) AS mask")
        )
        .filter(f"row_count >= {min_support:d}")
        .orderBy("row_count", "item")
        .withColumn("code", F.monotonically_increasing_id())
    )


def _candidate_items(
    basket_items: DataFrame, items: DataFrame, min_support: int
) -> DataFrame:
    """Return the frequent item occurrences needed for candidate generation.

    A ``masked`` basket only needs to generate itemsets that no smaller basket contains. Such an
    itemset is frequent only if enough larger baskets contain it, so items that appear in too few
    larger baskets are pruned.
    """
    return (
        lookup(basket_items, items, ["item"], "inner", sizes=lambda: items)
        .filter(f"bit IS NULL OR bit_count(mask & (bit - 1)) + 1 >= {min_support:d}")
        .selectExpr("basket", "item AS item_1", "mask", "bit IS NOT NULL AS masked")
    )


def _all_pairs(baskets: DataFrame) -> DataFrame:
    return baskets.selectExpr("*", "posexplode(items) AS (place, item_1)").selectExpr(
        "basket",
        "item_1",
        "explode(slice(items, place + 2, size(items))) AS item_2",
        "false AS masked",
    )


def _frequent_pairs(
    candidates: DataFrame, items: DataFrame, min_support: int
) -> DataFrame:
    """Return candidate pairs that meet `min_support`, with their ``mask`` and both item codes."""
    masks = scratch_table(items.filter("mask != 0").select("item", "mask"))

    def join_item_column(
        pairs: DataFrame, lookup_df: DataFrame, column: str
    ) -> DataFrame:
        for position, key in enumerate(_PAIR_COLUMNS, start=1):
            values = lookup_df.select("item", column).toDF(key, f"{column}_{position}")
            sizes = partial(items.withColumnRenamed, "item", key)
            pairs = lookup(pairs, values, [key], sizes=sizes)
        return pairs

    frequent = scratch_table(
        candidates.groupBy(*_PAIR_COLUMNS)
        .agg(F.expr("count_if(NOT masked) AS listed"))
        .transform(join_item_column, masks, "mask")
        .selectExpr(*_PAIR_COLUMNS, "listed", "coalesce(mask_1 & mask_2, 0L) AS mask")
        .selectExpr(*_PAIR_COLUMNS, "mask", "listed + bit_count(mask) AS row_count")
        .filter(f"row_count >= {min_support:d}")
    )
    codes = ("least(code_1, code_2) AS code_1", "greatest(code_1, code_2) AS code_2")
    encoded = join_item_column(frequent, items, "code")
    return scratch_table(
        encoded.selectExpr(*_PAIR_COLUMNS, *codes, "mask", "row_count")
    )


def _frequent_sets(
    candidates: DataFrame, codes: list[str], min_support: int
) -> DataFrame:
    return scratch_table(
        candidates.groupBy(*codes)
        .agg(F.expr("count_if(NOT masked) + bit_count(max(mask)) AS row_count"))
        .filter(f"row_count >= {min_support:d}")
    )


def _extend_itemsets(occurrences: DataFrame, codes: list[str]) -> DataFrame:
    """Join a basket's frequent k-itemsets that differ in their last item into (k+1)-candidates."""
    return union_by_name(
        (_extend_with_skew_join if split.is_heavy else _extend_with_arrays)(
            split.rows, codes
        )
        for split in split_by_skew(occurrences, ["basket", *codes[:-2]])
    )


def _extend_with_arrays(occurrences: DataFrame, codes: list[str]) -> DataFrame:
    """Collect a non-skewed basket's itemsets into sorted arrays and pair each with later ones."""
    *prefix_cols, last_col, new_col = codes
    return (
        occurrences.groupBy("basket", *prefix_cols)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({last_col}, mask, masked))) AS siblings"
            )
        )
        .selectExpr("*", "posexplode(siblings) AS (place, one)")
        .selectExpr("*", "explode(slice(siblings, place + 2, size(siblings))) AS other")
        .selectExpr(
            *(
                "basket",
                *prefix_cols,
                f"one.{last_col}",
                f"other.{last_col} AS {new_col}",
            ),
            "one.mask & other.mask AS mask",
            "one.masked AND other.masked AS masked",
        )
    )


def _extend_with_skew_join(occurrences: DataFrame, codes: list[str]) -> DataFrame:
    *prefix_cols, last_col, new_col = codes
    siblings = occurrences.withColumnsRenamed(
        {last_col: new_col, "mask": "mask_2", "masked": "masked_2"}
    )
    return (
        skew_join(occurrences, siblings, ["basket", *prefix_cols])
        .filter(f"{last_col} < {new_col}")
        .selectExpr(
            "basket", *codes, "mask & mask_2 AS mask", "masked AND masked_2 AS masked"
        )
    )


def _filter_frequent(
    candidates: DataFrame, frequent: DataFrame, keys: list[str]
) -> DataFrame:
    """Keep the candidate occurrences of frequent itemsets, identified by their item codes."""
    lookup_df = frequent.drop("row_count")
    return lookup(candidates, lookup_df, keys, "inner", sizes=lambda: frequent).drop(
        *_PAIR_COLUMNS
    )


def _decode_itemsets(frequent: DataFrame, items: DataFrame, size: int) -> DataFrame:
    dictionary = items.select("code", "item", "row_count")
    itemsets = frequent.withColumnRenamed("row_count", "support")
    for position in range(1, size + 1):
        code_col = f"code_{position}"
        lookup_df = dictionary.toDF(code_col, f"item_{position}", f"support_{position}")
        itemsets = lookup(
            itemsets,
            lookup_df,
            [code_col],
            sizes=partial(key_sizes, frequent, [code_col]),
        ).drop(code_col)
    return itemsets

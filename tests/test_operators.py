"""Tests comparing operators with brute-force results, using keys skewed enough to be split."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest

from tallyhouse.operators import itemsets, near_matches
from tallyhouse.operators.graphs import find_connected_components, page_rank
from tallyhouse.operators.joins import skew_join, lookup
from tallyhouse.operators.running import RunningAggregate, accumulate, as_of_join
from tallyhouse.operators.skew import split_by_skew
from tallyhouse.session import settings
from tests.support import assert_same_rows, table

pytestmark = pytest.mark.usefixtures("tiled")

LEFT_KEYS = ["both"] * 20 + ["left"] * 20 + [None] * 15 + ["right", "lonely", "plain"]
RIGHT_KEYS = ["both"] * 15 + ["right"] * 20 + [None] * 10 + ["left", "unused", "plain"]


def create_keyed_table(spark, keys, value_column):
    rows = [(key, index // 2) for index, key in enumerate(keys)]
    return rows, table(spark, rows, key="string", **{value_column: "bigint"})


@pytest.mark.parametrize(
    ("how", "match_nulls"), list(product(["inner", "left"], [False, True]))
)
def test_skew_join_matches_brute_force(spark, how, match_nulls):
    left_rows, left_df = create_keyed_table(spark, LEFT_KEYS, "a")
    right_rows, right_df = create_keyed_table(spark, RIGHT_KEYS, "b")
    expected = []
    for key, a in left_rows:
        matches = [
            b
            for right_key, b in right_rows
            if key == right_key and (key or match_nulls)
        ]
        expected += [(key, a, b) for b in matches or ([None] if how == "left" else [])]
    assert_same_rows(
        skew_join(left_df, right_df, ["key"], how, match_nulls=match_nulls), expected
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_native_join(spark, how):
    _, df = create_keyed_table(spark, LEFT_KEYS, "a")
    _, lookup_df = create_keyed_table(spark, ["both", None, "plain", "unused"], "b")
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=32).selectExpr("id div 4000 AS key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(
            duplicates_df,
            spark.range(9).selectExpr("id AS key", "id AS value"),
            ["key"],
        )
        partition_counts = Counter(
            joined_df.selectExpr("spark_partition_id()", "value").collect()
        )
    assert partition_counts.total() == 4000 and max(partition_counts.values()) <= 2000


def test_split_by_skew_isolates_all_rows_of_skewed_keys(spark):
    _, df = create_keyed_table(
        spark, ["heavy"] * 60 + [None] * 60 + ["light", "light"], "a"
    )
    non_skewed, skewed = split_by_skew(df, ["key"])
    assert Counter(row.key for row in skewed.rows.collect()) == {"heavy": 60, None: 60}
    assert Counter(row.key for row in non_skewed.rows.collect()) == {"light": 2}


@pytest.mark.parametrize(
    ("keys", "sliced"), [(["key"], True), (["key"], False), ([], True)]
)
def test_running_aggregates(spark, keys, sliced):
    rng = Random(1)
    key_pool = ["heavy"] * 12 + [None] * 6 + list("abxyz")
    rows = [
        (rng.choice(key_pool), step, rng.choice([None, 1, -5, 9]))
        for step in range(120)
    ]
    expected = []
    for key, step, value in rows:
        group = [
            row[1:]
            for row in rows
            if (row[0] == key or not keys) and row[2] is not None
        ]
        running_values = [
            row_value for row_step, row_value in group if row_step <= step
        ]
        preceding_max = max(
            (row_value for row_step, row_value in group if row_step < step),
            default=None,
        )
        following_min = min(
            (row_value for row_step, row_value in group if row_step > step),
            default=None,
        )
        expected.append(
            (
                key,
                step,
                value,
                sum(running_values) if running_values else None,
                preceding_max,
                following_min,
            )
        )
    result_df = accumulate(
        table(spark, rows, key="string", step="bigint", value="bigint"),
        keys,
        ["step"],
        sliced=sliced,
        total=RunningAggregate("sum", "value"),
        earlier=RunningAggregate("max", "value", "before"),
        later=RunningAggregate("min", "value", "after"),
    )
    assert_same_rows(result_df, expected)


def test_as_of_join_matches_latest_effective_state(spark):
    states = [
        ("a", None, "first"),
        ("a", 5, "second"),
        ("b", 5, "only"),
        (None, 0, "nobody's"),
    ]
    cases = [
        ("a", 4, "first"),
        ("a", 5, "second"),
        ("b", 4, None),
        ("c", 9, None),
        (None, 9, None),
    ]
    expected = [(event_id, *case) for event_id, case in enumerate(cases * 15)]
    result_df = as_of_join(
        table(spark, expected, id="bigint", key="string", moment="bigint"),
        table(spark, states, key="string", began="bigint", name="string"),
        "key",
        at="moment",
        since="began",
        event_id="id",
    )
    assert_same_rows(result_df, expected)


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = Random(2).sample(range(60), 60)
    star_edges = [(999, spoke) for spoke in range(100, 140)]
    edges_df = table(
        spark,
        [*zip(chain, chain[1:]), *star_edges, *star_edges, (500, 500)],
        a="bigint",
        b="bigint",
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 140)
    ]
    assert_same_rows(find_connected_components(edges_df), [*expected, (999, 100)])


def test_page_rank_of_weighted_star(spark):
    spokes = range(1, 11)
    weighted_edges = [(0, spoke, spoke) for spoke in spokes]
    edges_df = table(spark, weighted_edges, a="bigint", b="bigint", weight="bigint")
    expected_spokes = [
        (spoke, 1, (0.15 + 0.85 * spoke / sum(spokes)) / 11) for spoke in spokes
    ]
    expected_hub = (0, 10, (0.15 + 0.85 * 10) / 11)
    assert_same_rows(
        page_rank(edges_df, iterations=1, damping=0.85),
        [expected_hub, *expected_spokes],
    )


@pytest.mark.parametrize("masked_baskets", [5, 63])
def test_frequent_itemsets(spark, monkeypatch, masked_baskets):
    monkeypatch.setattr(itemsets, "MASKED_BASKETS", masked_baskets)
    rng = Random(3)
    baskets = [rng.sample(range(16), 12) for _ in range(7)]
    baskets += [rng.sample(range(8), rng.randint(1, 4)) for _ in range(70)]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] * 2
    df = table(spark, rows, basket="bigint", item="bigint")
    for size, itemsets_df in itemsets.find_frequent_itemsets(
        df, 3, range(2, 5)
    ).items():
        counts = Counter(
            itemset
            for basket in baskets
            for itemset in combinations(sorted(basket), size)
        )
        item_columns = ", ".join(f"item_{index + 1}" for index in range(size))
        assert_same_rows(
            itemsets_df.selectExpr(f"sort_array(array({item_columns}))", "support"),
            [(list(itemset), count) for itemset, count in counts.items() if count >= 3],
        )


@pytest.mark.parametrize("short_basket", [0, 3, 32])
def test_itemset_support_includes_short_and_long_baskets(
    spark, monkeypatch, short_basket
):
    monkeypatch.setattr(itemsets, "SHORT_BASKET", short_basket)
    monkeypatch.setattr(itemsets, "MASKED_BASKETS", 1)
    baskets = ["ab", "abb", "abcd", "abcde", "cdefghijklmnopqrstuvw", "z"]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = table(spark, rows, basket="bigint", item="string")
    pairs_df = itemsets.find_frequent_itemsets(df, 3, range(2, 3), count_baskets=True)[
        2
    ]
    assert_same_rows(
        pairs_df.select("item_1", "item_2", "support", "baskets"),
        [("a", "b", 4, 6), ("c", "d", 3, 6)],
    )


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


@pytest.mark.parametrize("stretch", [2, 64])
def test_one_edit_pairs(spark, monkeypatch, stretch):
    monkeypatch.setattr(near_matches, "STRETCH", stretch)
    words = [
        "".join(letters) for size in range(6) for letters in product("a😀", repeat=size)
    ]
    rows = [(row_id, *pair) for row_id, pair in enumerate(product([1, 2], words))]
    expected = [
        (id_a, id_b)
        for (id_a, block_a, text_a), (id_b, block_b, text_b) in combinations(rows, 2)
        if block_a == block_b and is_one_edit_apart(text_a, text_b)
    ]
    df = table(spark, rows, id="bigint", block="bigint", text="string")
    assert_same_rows(near_matches.find_one_edit_pairs(df), expected)

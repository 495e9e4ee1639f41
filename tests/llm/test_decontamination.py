"""Test greedy string tiling against brute force, and leak detection on synthetic documents."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import decontamination, reports
from tallyhouse.llm.decontamination import (
    build_contamination_report,
    find_contamination,
    remove_contaminated,
)
from tallyhouse.llm.tiling import find_greedy_tiles
from tests.llm.corpora import (
    max_text_by_id,
    documents,
    edge_case_documents,
    random_text,
    read_parquet_rows,
)
from tests.support import table

TOKENS = st.lists(st.integers(-1, 1), max_size=40)


def expected_tiles(item, document, min_length):
    item = list(item)
    document = list(document)
    tiles = []
    while True:
        match_lengths = {}
        for i in reversed(range(len(item))):
            for j in range(len(document)):
                if item[i] == document[j]:
                    match_lengths[i, j] = match_lengths.get((i + 1, j + 1), 0) + 1
        length = max(match_lengths.values(), default=0)
        if length < min_length:
            return tiles
        i, j = min(pair for pair in match_lengths if match_lengths[pair] == length)
        item[i : i + length], document[j : j + length] = "(" * length, ")" * length
        tiles.append((i, j, length))


def benchmark(spark, rows):
    return table(spark, rows, item_id="bigint", text="string")


@settings(deadline=None, database=None, max_examples=400)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_running_karp_rabin_matches_brute_force_tiling(item, document, min_length):
    assert find_greedy_tiles(item, document, min_length) == expected_tiles(
        item, document, min_length
    )


@pytest.mark.parametrize("filter_words", [1, decontamination.MAX_FILTER_WORDS])
def test_detects_reordered_reformatted_and_partial_copies(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    clauses = [random_text(seed, 8) for seed in range(100, 104)]
    rows = [
        (1, f"{random_text(1, 10)} {' '.join(clauses)} {random_text(2, 10)}"),
        (2, f" {random_text(3, 2)} ".join(reversed(clauses))),
        (3, " ".join(clauses).upper().replace(" ", " —\n")),
        (4, f"{clauses[3]} and {clauses[1]}"),
        (5, " ".join([clauses[0]] * 6)),
        (6, " ".join(sorted(" ".join(clauses).split()))),
        (7, random_text(200, 6)),
    ]
    benchmark_df = benchmark(
        spark, [(70, ", ".join(clauses)), (71, " ".join([random_text(200, 6)] * 3))]
    )
    assert sorted(
        find_contamination(documents(spark, rows), benchmark_df).collect()
    ) == [
        (1, 70, 1, [(0, 10, 32)]),
        (2, 70, 1, [(0, 30, 8), (8, 20, 8), (16, 10, 8), (24, 0, 8)]),
        (3, 70, 1, [(0, 0, 32)]),
        (4, 70, 0.5, [(8, 9, 8), (24, 0, 8)]),
    ]


def test_sample_corpus_matches_substring_search(spark, sample_feeds):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text)
        for (text,) in read_parquet_rows(sample_feeds, "benchmark", "text")
    ]
    rows = read_parquet_rows(sample_feeds, "documents", "doc_id", "text")
    expected = {
        doc_id: any(map(normalize(text).__contains__, items)) for doc_id, text in rows
    }
    actual = reports.benchmark_leaks(spark, sample_feeds).collect()
    assert {row.doc_id: row.contaminated for row in actual} == expected and any(
        expected.values()
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    duplicate_text = random_text(2, 60)
    suffix = " ".join(random_text(1, 40_000).split()[-20:])
    items = [
        (1, duplicate_text),
        (1, duplicate_text),
        (None, suffix),
        (2, None),
        (3, ""),
        (4, "One"),
    ]
    df = documents(spark, edge_case_documents())
    leaks_df = find_contamination(
        df, benchmark(spark, [*items, (5, "echo " * 40), (1, random_text(4, 30))])
    )
    report = sorted(build_contamination_report(df, leaks_df).collect())
    assert [row.doc_id for row in report] == list(max_text_by_id(edge_case_documents()))
    actual = {
        row.doc_id: (row.item_id, row.n_items) for row in report if row.contaminated
    }
    assert actual == {
        -9: (1, 1),
        6: (None, 1),
        7: (None, 1),
        8: (1, 1),
        10: (1, 1),
        2**62: (5, 1),
    }
    clean_df = remove_contaminated(df, leaks_df)
    assert clean_df.dtypes == df.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3, 4, 5, 11, 12]


@pytest.mark.parametrize(
    "rows, items", [([], [(1, random_text(1, 9))]), ([(1, random_text(1, 9))], [])]
)
def test_empty_input_has_no_contamination(spark, rows, items):
    assert (
        find_contamination(documents(spark, rows), benchmark(spark, items)).collect()
        == []
    )

"""Test Stupid Backoff scores against hand-computed values, brute force and reference SQL."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import batches, reports
from tallyhouse.llm.backoff import score_documents
from tallyhouse.llm.tables import read_table
from tests.llm.corpora import (
    max_text_by_id,
    documents,
    lower_words,
    edge_case_documents,
    run_reference_sql,
)
from tests.support import assert_same_rows


def ngram_counts(words, order):
    counts = Counter({(): len(words)})
    for length in range(1, order + 1):
        counts.update(zip(*(words[offset:] for offset in range(length))))
    return counts


def expected_score(words, counts, order):
    total = 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - order, 0) : end])
        while ngram and not counts[ngram]:
            ngram, total = ngram[1:], total + math.log10(0.4)
        total += math.log10(
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / max(counts[()], 1)
        )
    return total


def test_scores_match_hand_computed_values(spark):
    rows = [(1, "a b c b x"), (2, "A b c"), (3, "a b d c b")]
    first_row = min(score_documents(documents(spark, rows)).collect())
    factors = [2 / 8, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.4**3 * 1 / 8]
    assert first_row[:4] == (1, 5, 4, 1)
    assert first_row.log10_score == pytest.approx(math.log10(math.prod(factors)))
    assert first_row.perplexity == pytest.approx(math.prod(factors) ** -0.2)


@pytest.mark.parametrize("order, least_id", [(4, -100), (2, 7)])
def test_edge_cases_match_brute_force_across_batches(spark, order, least_id):
    words_by_id = {
        doc_id: lower_words(text)
        for doc_id, text in max_text_by_id(edge_case_documents()).items()
    }
    counts_by_id = {
        doc_id: ngram_counts(words, order)
        for doc_id, words in words_by_id.items()
        if doc_id >= least_id
    }
    corpus_counts = sum(counts_by_id.values(), Counter())
    df = documents(spark, edge_case_documents())
    train_filter = F.col("doc_id") >= least_id
    actual = sorted(
        score_documents(
            df, order, learn_from=train_filter, batch_bytes=300_000
        ).collect()
    )
    assert [row.doc_id for row in actual] == list(words_by_id)
    for row in actual:
        leave_one_out_counts = corpus_counts - counts_by_id.get(row.doc_id, Counter())
        assert row.log10_score == pytest.approx(
            expected_score(words_by_id[row.doc_id], leave_one_out_counts, order)
        )
        assert (row.perplexity is None) == (not words_by_id[row.doc_id])


def test_sample_corpus_matches_reference_sql(spark, small_feeds):
    expected = run_reference_sql("fluency_scores", small_feeds, "documents")
    assert_same_rows(reports.fluency_scores(spark, small_feeds), expected)


def test_relayed_count_exchange_matches_reference_sql(spark, small_feeds, monkeypatch):
    monkeypatch.setattr(batches, "MAX_FAN_OUT", 1)
    actual = score_documents(
        read_table(spark, small_feeds, "documents"), batch_bytes=1 << 20
    )
    assert_same_rows(
        actual, run_reference_sql("fluency_scores", small_feeds, "documents")
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    expected = [(1, 0, 0, 0, 0.0, None)] * len(rows)
    assert score_documents(documents(spark, rows)).collect() == expected

"""Test the CRF against brute force, text counts against pure Python, and held-out predictions."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm import reports
from tallyhouse.llm.line_chains import ChainModel, ChainBatch
from tallyhouse.llm.quality import fit_line_model, with_quality
from tallyhouse.llm.tables import read_table
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    read_parquet_rows,
    words,
)
from tests.support import assert_same_rows, table

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


@pytest.fixture(scope="module")
def model(spark, sample_feeds):
    labels_df = read_table(spark, sample_feeds, "labels").filter("doc_id % 2 = 0")
    return fit_line_model(read_table(spark, sample_feeds, "documents"), labels_df)


def expected_counts(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = list(zip(*(tokens[offset:] for offset in range(8))))
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def score_label_sequences(parameters, features):
    emissions = features @ parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    return {
        labels: emissions @ labels
        + sum(transitions[pair] for pair in zip(labels, labels[1:]))
        for labels in product([0, 1], repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(20))
def test_decode_returns_highest_scoring_labels(seed):
    rng = np.random.default_rng(seed)
    parameters = rng.normal(size=7)
    features = rng.normal(size=(1 + seed % 8, 3))
    scores = score_label_sequences(parameters, features)
    model = ChainModel(parameters[:-4], parameters[-4:].reshape(2, 2))
    assert tuple(model.decode(features)) == max(scores, key=scores.get)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=7)
    chains = [
        (rng.normal(size=(length, 3)), rng.integers(2, size=length))
        for length in (1, 5, 3)
    ]

    def log_likelihood(weights):
        scored_chains = (
            (score_label_sequences(weights, features), tuple(labels))
            for features, labels in chains
        )
        return sum(
            scores[labels] - np.logaddexp.reduce([*scores.values()])
            for scores, labels in scored_chains
        )

    params_plus = parameters + 1e-6 * np.eye(7)
    params_minus = parameters - 1e-6 * np.eye(7)
    numerical_gradient = [
        (log_likelihood(plus) - log_likelihood(minus)) / 2e-6
        for plus, minus in zip(params_plus, params_minus)
    ]
    actual = ChainBatch(chains).gradient(
        ChainModel(parameters[:-4], parameters[-4:].reshape(2, 2))
    )
    assert actual == pytest.approx(numerical_gradient, abs=1e-6)


def test_sample_corpus_counts_match_reference(spark, small_feeds):
    rows = read_parquet_rows(small_feeds, "documents", "doc_id", "text")
    actual = reports.quality_verdicts(spark, small_feeds).select(COUNT_COLUMNS)
    assert_same_rows(actual, [expected_counts(*row) for row in rows])


def test_held_out_error_rates_are_low(spark, sample_feeds, model):
    predictions_df = with_quality(read_table(spark, sample_feeds, "documents"), model)
    labels_df = read_table(spark, sample_feeds, "labels").filter("doc_id % 2 = 1")
    eval_df = predictions_df.join(labels_df, "doc_id").filter("n_words >= 20")
    confusion_matrix = Counter(eval_df.select("quality", "kept").collect())
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_keeps_documents_based_on_content_ratio(spark, model):
    content = [f"{random_text(seed, 25).capitalize()} of the day." for seed in range(6)]
    boilerplate = [random_text(seed, 20).replace(" ", " | ") for seed in range(10, 16)]
    texts = [
        [*boilerplate[:2], "", *content[:3], "So.", *content[3:]],
        [*content[:2], *boilerplate],
    ]
    df = documents(spark, enumerate(map("\n".join, texts)))
    actual = (
        with_quality(df, model)
        .select("kept", "base_failed", "boilerplate_lines")
        .collect()
    )
    assert actual == [(True, False, [0, 1]), (False, False, [2, 3, 4, 5, 6, 7])]


def test_handles_edge_cases(spark, model):
    rows = [(30, "a #\n\n\na #\n \n \na #\r\na #"), (31, "a " * 8), (32, "a " * 9)]
    rows += edge_case_documents()
    actual = with_quality(documents(spark, rows), model)
    assert_same_rows(
        actual.select(COUNT_COLUMNS), [expected_counts(*row) for row in rows]
    )
    assert actual.filter("kept IS NULL OR kept AND base_failed").isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, None)], edge_case_documents()])
def test_treats_all_lines_as_content_without_negative_examples(spark, rows):
    label_rows = [(1, 0), (6, 1), (6, 1), (8, None), (None, 0), (99, 0)]
    labels_df = table(spark, label_rows, doc_id="bigint", quality="bigint")
    actual = with_quality(
        documents(spark, rows), fit_line_model(documents(spark, rows), labels_df)
    )
    assert [row.kept != row.base_failed for row in actual.collect()] == [True] * len(
        rows
    )

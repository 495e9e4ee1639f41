"""End-to-end pipeline tests: every stage takes effect and clean documents are left unchanged."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import reports
from tests.llm.corpora import documents, edge_case_documents, random_text
from tests.support import table

TEST_ITEM = random_text(900, 12)
PASSAGE = random_text(901, 60)


@pytest.fixture
def corpus(spark, tmp_path):
    benchmark_df = table(spark, [(1, TEST_ITEM)], item_id="bigint", text="string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def make_labelled_documents(spark, rows):
    return documents(spark, rows).select(
        F.expr("IF(doc_id % 5 = 0, NULL, 'aa') AS lang"),
        "*",
        F.length("text").cast("long").alias("n_chars"),
    )


def test_removes_injected_defects_and_preserves_clean_text(spark, corpus):
    expected = {doc_id: random_text(doc_id, 80) for doc_id in range(30)} | {
        30: f"{PASSAGE}!"
    }
    dirty_docs = {
        31: random_text(31, 300, "αβγδεζηθ"),
        32: expected[1],
        33: f"{expected[2]} abc",
        34: f"{random_text(34, 80)}\n{PASSAGE}",
        35: f"{random_text(35, 80)} {TEST_ITEM}",
        36: None,
    }
    make_labelled_documents(spark, (expected | dirty_docs).items()).write.parquet(
        str(corpus / "documents.parquet")
    )

    token_ids = {}
    for piece in sorted(corpus_pipeline.run(spark, str(corpus)).collect()):
        token_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        reports.resolve_tokenizer_path(reports.BYTE_PAIR_TOKENIZER)
    )
    decoded_texts = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids.items()
    }
    assert decoded_texts == expected | {34: f"{random_text(34, 80)}\n"}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_columns_on_edge_cases(spark, corpus, name, stage):
    df = make_labelled_documents(spark, edge_case_documents())
    result_df = stage(spark, df, str(corpus))
    assert result_df.dtypes == df.dtypes
    actual = result_df.collect()
    assert 6 in {row.doc_id for row in actual}
    assert all(row.n_chars == len(row.text) for row in actual if row.text is not None)
    assert {(row.score, row.spans) for row in actual} == {("score", "spans")}


def test_keeps_any_text_with_letters_when_language_labels_are_missing(spark, corpus):
    df = make_labelled_documents(spark, [(5, "é"), (10, "12"), (15, None)])
    filtered_df = corpus_pipeline.keep_known_languages(spark, df, str(corpus))
    assert [row.doc_id for row in filtered_df.collect()] == [5]


def test_empty_corpus_returns_no_rows(spark, corpus):
    make_labelled_documents(spark, []).write.parquet(str(corpus / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(corpus)).collect() == []

"""Test language identification on held-out documents and rejection of unknown languages."""

import zlib

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import reports
from tallyhouse.llm.languages import (
    fit_language_model,
    filter_known_languages,
    with_language,
)
from tallyhouse.llm.tables import read_table
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    random_text,
    read_parquet_rows,
)
from tests.support import table

# Synthetic languages. The first is written in two scripts.
ALPHABETS = [("aa", "abcdefghié"), ("aa", "абвгдежзик"), ("bb", "klmnopqrst")]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 80, ALPHABETS[n % 3][1]), ALPHABETS[n % 3][0])
        for n in range(100, 220)
    ]
    rows += [
        (None, random_text(1, 80), "aa"),
        (1, None, "cc"),
        (2, "123", "cc"),
        (3, "xyz", None),
    ] * 2
    return fit_language_model(
        table(spark, rows, doc_id="bigint", text="string", lang="string"), 50
    )


def test_held_out_accuracy_without_label_leakage(spark, sample_feeds, tmp_path):
    true_labels = dict(read_parquet_rows(sample_feeds, "documents", "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    df = read_table(spark, sample_feeds, "documents").withColumn("lang", masked_lang)
    df.write.parquet(str(tmp_path / "documents.parquet"))

    predictions = {
        row.doc_id: row
        for row in reports.predicted_languages(spark, str(tmp_path)).collect()
    }
    assert {
        doc_id for doc_id in true_labels if predictions[doc_id].held_out
    } == held_out_ids
    assert sum(
        predictions[doc_id].lang_pred == true_labels[doc_id] for doc_id in held_out_ids
    ) > 0.97 * len(held_out_ids)
    assert all(
        0 <= row.score <= 1 and row.lang_pred != "xx" for row in predictions.values()
    )
    high_quality_ids = [
        doc_id
        for doc_id, quality in read_parquet_rows(
            sample_feeds, "labels", "doc_id", "quality"
        )
        if quality
    ]
    assert not any(predictions[doc_id].rejected for doc_id in high_quality_ids)


def test_each_script_of_a_language_has_a_centroid(model):
    assert set(model.languages) == {"aa", "bb"}
    for language, alphabet in ALPHABETS:
        predicted, cosine_similarity, _ = model.identify(random_text(0, 2000, alphabet))
        assert predicted == language and cosine_similarity > 0.85


def test_rejects_unknown_language_and_keeps_short_text(spark, model):
    df = documents(
        spark,
        enumerate(
            [random_text(0, 5), random_text(0, 400), random_text(0, 400, "αβγδεζηθ")]
        ),
    )
    filtered_df = filter_known_languages(df, model)
    assert filtered_df.dtypes == df.dtypes
    assert sorted(filtered_df.collect()) == sorted(df.collect())[:2]


def test_handles_edge_cases(spark, model):
    rows = [*edge_case_documents(), (30, "12 ... 34")]
    actual = with_language(documents(spark, rows), model).collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    for row in actual:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("aa", "bb") and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


@pytest.mark.parametrize("examples, expected", [([], "und"), ([(1, "a")], "aa")])
def test_fits_on_empty_or_minimal_training_data(spark, examples, expected):
    df = documents(spark, examples).withColumn("lang", F.lit("aa"))
    model = fit_language_model(df)
    assert model.identify("some text")[0] == expected
    assert len(with_language(df, model).collect()) == len(examples)

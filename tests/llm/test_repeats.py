"""Tests for the run-length index and substring deduplication against a brute-force reference."""

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import repeats, reports
from tallyhouse.llm.run_length_index import RunLengthIndex
from tallyhouse.llm.text import Texts
from tests.llm.corpora import (
    max_text_by_id,
    documents,
    edge_case_documents,
    random_text,
    read_parquet_rows,
)


def expected_spans(rows, length=100):
    seen, spans = set(), {}
    for doc_id, text in max_text_by_id(rows).items():
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def remove_spans(text, spans):
    data = bytearray(text.encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def assert_finds_spans(spark, rows, length, **options):
    actual = repeats.find_repeated_spans(
        documents(spark, rows), length, **options
    ).collect()
    expected = {
        doc_id: spans for doc_id, spans in expected_spans(rows, length).items() if spans
    }
    assert {doc_id: list(map(tuple, spans)) for doc_id, spans in actual} == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"ab\n\0\xff"), max_size=40).map(bytes), min_size=1
    )
)
def test_each_suffix_matches_its_lexicographic_predecessor(values):
    texts = Texts.of(pa.array(values))
    suffixes = sorted(
        (value[offset:], start + offset)
        for value, start in zip(values, texts.offsets)
        for offset in range(len(value) + 1)
    )
    sources, lengths = RunLengthIndex(texts).matching_statistics()
    for (prev_suffix, prev_position), (suffix, position) in zip(suffixes, suffixes[1:]):
        assert lengths[position] == len(os.path.commonprefix([prev_suffix, suffix]))
        assert sources[position] == prev_position or not lengths[position]


def test_duplicate_texts_do_not_change_run_count():
    single_index, repeated_index = (
        RunLengthIndex(Texts.of(pa.array([random_text(1, 100)] * n))) for n in (1, 50)
    )
    assert single_index.run_count == repeated_index.run_count


def test_repeated_passages_on_sample_corpus(spark, small_feeds):
    rows = read_parquet_rows(small_feeds, "documents", "doc_id", "text")
    spans, expected = expected_spans(rows), []
    for doc_id, text in rows:
        size = len(text.encode())
        deduped = remove_spans(text, spans[doc_id])
        digest = hashlib.sha256(deduped).hexdigest()
        expected.append((doc_id, size, size - len(deduped), len(spans[doc_id]), digest))
    assert sorted(reports.repeated_passages(spark, small_feeds).collect()) == sorted(
        expected
    )


def test_strip_repeated_spans_handles_edge_cases(spark):
    rows = edge_case_documents()
    texts = max_text_by_id(rows)
    spans = expected_spans(rows)
    actual = sorted(repeats.strip_repeated_spans(documents(spark, rows)).collect())
    assert [row.doc_id for row in actual] == list(texts)
    for doc_id, removed_spans, deduped in actual:
        assert list(map(tuple, removed_spans)) == spans[doc_id]
        assert (deduped or b"") == remove_spans(texts[doc_id], spans[doc_id])


def test_frequent_passages_and_lines_are_split_across_blocks(spark):
    passage = random_text(1, 12)
    line = "a frequent short one"[:19]
    rows = [
        (n, f"{random_text(n, 3)}{passage if n % 2 else line}{random_text(-n, 4)}")
        for n in range(2, 500)
    ]
    assert_finds_spans(spark, rows, 20, block_bytes=2000)


def test_finds_overlapping_repeats_with_two_letter_alphabet(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(60)]
    assert_finds_spans(spark, rows, 11)


def test_deduplication_preserves_schema_and_character_boundaries(spark):
    shared = "s" * 30 + random_text(1, 30)
    rows = [
        (1, f"é{shared}é"),
        (2, f"aũ{shared}èz"),
        (3, shared),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    input_df = documents(
        spark, [*rows, (6, shared[:99].encode()[:99].decode(errors="ignore"))]
    )
    deduped_df = repeats.deduplicate_substrings(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    actual = sorted(deduped_df.collect())
    assert [row[:2] for row in actual[:4]] == [rows[0], (2, "az"), (4, None), (5, "")]
    assert [(row.doc_id, row.spans) for row in actual[4:]] == [(6, "spans")]


def test_empty_input_returns_no_rows(spark):
    assert repeats.strip_repeated_spans(documents(spark, [])).collect() == []


def test_rejects_window_too_large_for_block(spark):
    with pytest.raises(ValueError):
        repeats.find_repeated_spans(documents(spark, []), 100, block_bytes=1000)

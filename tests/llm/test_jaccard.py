"""Test the blocked sparse matrix product and near-duplicate groups against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import reports
from tallyhouse.llm.incidence import IncidenceMatrix
from tallyhouse.llm.jaccard import find_near_duplicate_groups, remove_near_duplicates
from tests.llm.corpora import (
    max_text_by_id,
    documents,
    lower_words,
    edge_case_documents,
    random_text,
    read_parquet_rows,
)


def expected_groups(rows, shingle_size=5, threshold_percent=75):
    shingles = {}
    for doc_id, text in max_text_by_id(rows).items():
        words = lower_words(text)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    link_counts, roots = dict.fromkeys(shingles, 0), {
        doc_id: doc_id for doc_id in shingles
    }
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left_set) + len(right_set) - overlap
        ):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], link_counts[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicates():
    """Generate shuffled near-duplicates by replacing up to two words of an earlier text."""
    rng = random.Random(0)
    texts = [random_text(seed, 45).split() for seed in range(3)]
    for i in range(200):
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            words[rng.randrange(len(words))] = f"w{i % 7}"
        texts.append(words)
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def make_templated_texts():
    """Generate texts with 60 shared shingles and 1 to 21 unique shingles.

    Two texts with 10 unique shingles each are exactly at the similarity threshold.
    """
    suffix_lengths = [length for length in (1, 9, 10, 11, 19, 20, 21) for _ in range(3)]
    return [
        (
            doc_id,
            " ".join([random_text(7, 64), *(f"no{doc_id}-{i}" for i in range(length))]),
        )
        for doc_id, length in enumerate(suffix_lengths)
    ]


def test_overlaps_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((num_rows, 3000)) < np.geomspace(0.001, 0.9, 3000)
        for num_rows in (90, 200)
    )
    packed = (
        [np.flatnonzero(row).tobytes() for row in matrix] for matrix in (left, right)
    )
    blocks = [IncidenceMatrix(pa.array(rows)) for rows in packed]
    assert (blocks[0].overlaps(blocks[1]) == left.astype(float) @ right.T).all()


def test_sample_corpus_matches_brute_force(spark, small_feeds):
    expected = expected_groups(
        read_parquet_rows(small_feeds, "documents", "doc_id", "text")
    )
    assert sorted(reports.near_duplicates(spark, small_feeds).collect()) == expected


def test_handles_edge_cases_and_pairs_at_threshold(spark):
    rows = [
        *edge_case_documents(),
        (20, "1 2 3 4 5 6 7"),
        (21, "1 2 3 4 5 6 7 8"),
        (22, "1 2 3 4 5 6"),
    ]
    actual = sorted(find_near_duplicate_groups(documents(spark, rows)).collect())
    assert actual == expected_groups(rows)
    assert actual[-4:-1] == [(20, 3, 20, 1), (21, 4, 20, 1), (22, 2, 22, 0)]


@pytest.mark.parametrize("count_links", [True, False])
def test_tiled_large_groups_match_brute_force(spark, count_links):
    rows = make_near_duplicates()
    size_options = {"tile_rows": 12, "batch_bytes": 200_000}
    actual = find_near_duplicate_groups(
        documents(spark, rows), count_links=count_links, **size_options
    )
    assert sorted(actual.collect()) == [
        row[: 3 + count_links] for row in expected_groups(rows)
    ]


def test_counts_links_per_document_for_templated_texts(spark):
    actual = sorted(
        find_near_duplicate_groups(documents(spark, make_templated_texts())).collect()
    )
    assert actual == expected_groups(make_templated_texts())
    assert [row.n_links for row in actual[::3]] == [14, 11, 8, 6, 3, 0, 0]


def test_deduplication_keeps_one_row_per_group(spark):
    df = documents(spark, edge_case_documents())
    deduplicated_df = remove_near_duplicates(df, 2, 50)
    expected = {root for _, _, root, _ in expected_groups(edge_case_documents(), 2, 50)}
    assert deduplicated_df.dtypes == df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert sorted(
        find_near_duplicate_groups(documents(spark, rows)).collect()
    ) == expected_groups(rows)

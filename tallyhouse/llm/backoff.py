"""Score documents with a Stupid Backoff n-gram model trained on the corpus.

A word's score is the count of the longest known n-gram ending in that word divided by the count
of its context, multiplied by a penalty for each backoff step (Brants et al., "Large Language
Models in Machine Translation", 2007). The model is never collected onto a single node. For each
n-gram length, documents are exploded into n-grams and counted in a hash-partitioned table, and
each partition is joined back to its n-grams. The joined counts are then aggregated per document.
N-gram lengths are shuffled one at a time to bound disk usage.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.batches import MAX_FANOUT, HashBatches
from tallyhouse.llm.tables import CorpusWorkspace, select_texts_with_id
from tallyhouse.llm.text import Texts, WordHashes
from tallyhouse.sources.scratch import scratch_table

ORDER = 3
BACKOFF_FACTOR = 0.4

_COUNT_FIELDS = {"key": np.uint64, "count": np.uint32}
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backoffs long, n_unseen long, log10_score double"
)


class _NgramBatch(NamedTuple):
    """A batch's n-grams grouped by hash, with each occurrence's document index and count weight."""

    groups: arrays.HashGroups
    owners: np.ndarray
    weights: np.ndarray


def score_documents(
    documents: DataFrame,
    order: int = ORDER,
    penalty: float = BACKOFF_FACTOR,
    learn_from: Column | None = None,
    batch_bytes: int = MAX_FANOUT,
) -> DataFrame:
    """Score each document using leave-one-out n-gram counts.

    A document's own n-grams are excluded because it would otherwise always predict itself. Text is
    tokenized on ASCII whitespace, with A to Z lowercased. The first words of a document use the
    available context without penalty. A word unseen in any other document backs off once more,
    to a count of one. Uses "by document" mode (see the package docstring). N-grams are identified
    by 64-bit hashes.

    Args:
        order: Maximum n-gram length.
        learn_from: Predicate selecting the training documents, such as those from a trusted
            source. All documents are scored regardless.

    Returns:
        ``doc_id``, ``n_words``, ``n_backoffs`` (backoff steps), ``n_unseen`` (unseen words),
        ``log10_score`` (summed over all words) and ``perplexity`` (null if there are no words).
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError("order must be positive, and penalty above 0 and at most 1")
    is_training = F.lit(True) if learn_from is None else learn_from.eqNullSafe(True)
    batches = HashBatches(
        select_texts_with_id(documents, is_training.alias("counts")),
        batch_bytes=batch_bytes,
    )
    with CorpusWorkspace(documents.sparkSession) as workspace:
        count_tables = []
        for length in range(order, 0, -1):
            counts_df = batches.exchange(
                partial(_count_in_batch, length), _join_counts, _COUNT_FIELDS
            )
            count_tables.insert(0, workspace.table(f"counts_{length}", counts_df))
        scores_df = batches.map_with(
            count_tables, partial(_aggregate_document_scores, penalty), _SCORES_SCHEMA
        )
        perplexity_expr = "power(10, -try_divide(log10_score, n_words)) AS perplexity"
        return scratch_table(scores_df.selectExpr("*", perplexity_expr))


def _words(documents: pa.Table) -> WordHashes:
    return Texts.of(documents["text"]).ascii_lower().words()


def _explode_ngrams(documents: pa.Table, words: WordHashes, length: int) -> _NgramBatch:
    """Extract n-grams in text order. For unigrams, append per-document word counts under key 0."""
    is_training = documents["counts"].to_numpy()
    is_complete = words.places >= length - 1
    keys = words.ngrams(length)[is_complete]
    doc_indices = words.owners[is_complete]
    weights = is_training[doc_indices]
    if length == 1:
        keys = np.append(keys, np.zeros(len(documents), np.uint64))
        doc_indices = np.append(doc_indices, np.arange(len(documents)))
        weights = np.append(weights, words.counts * is_training)
    return _NgramBatch(arrays.HashGroups(keys), doc_indices, weights)


def _count_in_batch(length: int, documents: pa.Table) -> dict[str, np.ndarray]:
    groups, _, weights = _explode_ngrams(documents, _words(documents), length)
    return {"key": groups.keys, "count": groups.total(weights)}


def _join_counts(batch: np.ndarray, key: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Sum counts by key within a partition and join the totals back to each batch's n-grams."""
    groups = arrays.HashGroups(key)
    return groups.spread(groups.total(count))


def _leave_one_out_counts(ngrams: _NgramBatch, corpus_counts: np.ndarray) -> np.ndarray:
    """Return each n-gram's corpus count minus the contribution of its own document."""
    groups, doc_indices, weights = ngrams
    key_indices = arrays.owners(groups.offsets)
    run_offsets = arrays.runs(key_indices, doc_indices[groups.places])
    other_doc_counts = corpus_counts[key_indices[run_offsets[:-1]]] - arrays.sums(
        weights[groups.places], run_offsets
    )
    counts = np.empty(len(doc_indices), np.int64)
    counts[groups.places] = np.repeat(other_doc_counts, np.diff(run_offsets))
    return counts


def _aggregate_document_scores(
    penalty: float, documents: pa.Table, *corpus_counts: np.ndarray
) -> dict:
    words = _words(documents)
    unigram_counts = _leave_one_out_counts(
        _explode_ngrams(documents, words, 1), corpus_counts[0]
    )
    counts, totals = np.split(unigram_counts, [len(words.hashes)])
    ratios = counts.clip(min=1) / totals.clip(min=1)[words.owners]
    matched_order = (counts > 0).astype(np.int16)

    for length, corpus_count in enumerate(corpus_counts[1:], 2):
        context_counts = counts
        counts = np.zeros_like(counts)
        counts[words.places >= length - 1] = _leave_one_out_counts(
            _explode_ngrams(documents, words, length), corpus_count
        )
        seen_idx = np.flatnonzero(counts)
        ratios[seen_idx] = counts[seen_idx] / np.maximum(
            context_counts[seen_idx - 1], counts[seen_idx]
        )
        matched_order[seen_idx] = length

    max_order = np.minimum(words.places + 1, len(corpus_counts))
    backoffs = arrays.sums(max_order - matched_order, words.offsets)
    log_scores = np.bincount(words.owners, np.log10(ratios), len(documents))
    return {
        "doc_id": documents["doc_id"],
        "n_words": words.counts,
        "n_backoffs": backoffs,
        "n_unseen": arrays.sums(matched_order == 0, words.offsets),
        "log10_score": log_scores + backoffs * math.log10(penalty),
    }

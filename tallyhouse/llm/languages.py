"""Language identification with a nearest-centroid classifier, using several centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. The labelled
examples of each language are clustered with spherical k-means, so a language with several scripts
or styles gets a centroid for each. The centroid with the highest cosine similarity determines the
predicted language.

A text is rejected if its best similarity is too low. The threshold depends on text length, because
short samples are only weakly similar to their language's mean: a sample of n n-grams has an
expected similarity of about ``sqrt(n / (n + scatter))``, where ``scatter`` is a dispersion
parameter estimated per language.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.shipping import ship_library
from tallyhouse.llm.tables import (
    select_id_and_text,
    temp_column_name,
    with_text_metrics,
)
from tallyhouse.llm.text import SPACE, normalise_code_points, decode_strings
from tallyhouse.operators.groups import top_per_group
from tallyhouse.sources.scratch import Workspace

UNDETERMINED = "und"
NGRAM_LENGTHS = range(2, 5)
EXAMPLES_PER_LANGUAGE = 1000
CENTROIDS_PER_LANGUAGE = 4
MIN_RELATIVE_SCORE = 0.4
# Caps the size of the broadcast model at 128 MB.
MAX_CENTROIDS = 1024

_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
# 2**32 divided by the golden ratio: an odd multiplier with well-distributed bits.
_HASH_FACTOR = 0x9E3779B1
_ITERATIONS = 10
# Prevent outliers from getting their own centroid: cap the number of centroids by example count,
# and drop any cluster smaller than the given fraction of an evenly sized cluster.
_EXAMPLES_PER_CENTROID = 20
_MIN_CLUSTER_RATIO = 0.2


class _Vector(NamedTuple):
    """Sparse vector of feature indices, in ascending order, and their values."""

    features: np.ndarray
    values: np.ndarray

    def weighted(self, idf: np.ndarray) -> "_Vector":
        values = self.values * idf[self.features]
        return _Vector(self.features, values / np.linalg.norm(values))

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        return self.values @ centroids.take(self.features, axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and a centroid matrix, with a language and dispersion for each column."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    scatters: list[float]

    def identify(self, text: str) -> tuple[str, float, float]:
        """Return the predicted language, cosine similarity and length-normalised similarity."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0, 0.0
        counts = _count_ngrams(text)
        cosines = counts.weighted(self.idf).cosines(self.centroids)
        nearest = int(cosines.argmax())
        length = float(counts.values.sum())
        cosine = min(float(cosines[nearest]), 1.0)
        expected_cosine = (length / (length + self.scatters[nearest])) ** 0.5
        return self.languages[nearest], cosine, cosine / expected_cosine


def fit_language_model(
    documents: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, training each language in a single task.

    Rows with no language or no letters are ignored. If no rows remain, the model contains no
    languages.

    Args:
        examples_per_language: Maximum sample size per language. Sampled by ``doc_id`` hash.
    """
    ship_library(documents.sparkSession)
    labelled = (
        select_id_and_text(documents, F.col("lang").cast("string"))
        .filter(rf"lang != '{UNDETERMINED}' AND text RLIKE r'\p{{L}}'")
        .selectExpr("lang", "text", "xxhash64(doc_id) AS draw")
    )
    with Workspace(documents.sparkSession) as workspace:
        examples = _sample_per_language(
            labelled, examples_per_language, MAX_CENTROIDS // centroids_per_language
        )
        by_language = workspace.table("examples", examples).groupBy("lang")
        counts = by_language.applyInArrow(
            _count_document_frequencies, "texts long, holders binary"
        ).toArrow()
        doc_freqs = _to_feature_matrix(counts["holders"]).sum(axis=0)
        idf = np.log((1 + sum(counts["texts"].to_pylist())) / (1 + doc_freqs)) + 1

        def fit_group(rows: pa.Table) -> pa.Table:
            return _fit_centroids(idf, centroids_per_language, rows)

        clusters = by_language.applyInArrow(
            fit_group, "lang string, scatter double, centroid binary"
        )
        fitted = clusters.toArrow().sort_by(
            [("lang", "ascending"), ("centroid", "ascending")]
        )
    centroids = np.ascontiguousarray(_to_feature_matrix(fitted["centroid"]).T)
    return LanguageModel(
        idf, centroids, fitted["lang"].to_pylist(), fitted["scatter"].to_pylist()
    )


def with_language(
    documents: DataFrame,
    model: LanguageModel,
    min_closeness: float = MIN_RELATIVE_SCORE,
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``closeness`` and ``rejected``, computed from the text alone.

    ``score`` is the cosine similarity, and ``closeness`` is its ratio to the expected score for
    that language and text length. Texts below `min_closeness` are rejected. Texts with no letters
    are labelled ``und``, score 0 and are rejected. Ties between languages are broken
    alphabetically. Operates per row (see the package docstring) and does not shuffle.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> dict:
        predictions = map(broadcast_model.value.identify, decode_strings(texts))
        return dict(zip(("lang_pred", "score", "closeness"), zip(*predictions)))

    scored = with_text_metrics(
        documents, predict_batch, "lang_pred string, score double, closeness double"
    )
    is_rejected = (F.col("closeness") < min_closeness) | (
        F.col("lang_pred") == UNDETERMINED
    )
    return scored.withColumn("rejected", is_rejected)


def filter_known_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_closeness: float = MIN_RELATIVE_SCORE,
) -> DataFrame:
    """Return the rows not rejected by `with_language`, with only their original columns."""
    row_col = temp_column_name()
    scored = with_language(
        documents.select("text", F.struct("*").alias(row_col)), model, min_closeness
    )
    return scored.filter("NOT rejected").select(f"{row_col}.*")


def _sample_per_language(
    labelled: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Return the `sample_size` rows with the lowest ``draw`` hash for each language.

    Prefiltering limits the shuffle to about twice that many rows per language, at any input size.
    """
    counts = labelled.groupBy("lang").count().limit(max_languages + 1).toArrow()
    if len(counts) > max_languages:
        raise ValueError(
            f"a model holds {MAX_CENTROIDS} centroids, for {max_languages} languages"
        )
    with_counts = labelled.join(
        F.broadcast(labelled.sparkSession.createDataFrame(counts)), "lang"
    )
    candidates = with_counts.filter(
        f"draw / pow(2, 64) + 0.5D <= {2 * sample_size + 50} / count"
    )
    sample = top_per_group(
        candidates, ["lang"], sample_size, [F.col("draw"), F.col("text")], "rank"
    )
    return sample.select("lang", "rank", "text")


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _count_ngrams(text: str) -> _Vector:
    """Count hashed n-grams after lowercasing and collapsing runs of non-letters to one space."""
    code_points = np.maximum(normalise_code_points(f" {text} ", "LM"), SPACE)
    code_points = code_points[
        np.append(True, (code_points[1:] != SPACE) | (code_points[:-1] != SPACE))
    ]
    hashes, features = code_points * _HASH_FACTOR, []
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_FACTOR
        if length in NGRAM_LENGTHS:
            features.append(hashes >> (32 - _FEATURE_BITS))
    counts = np.bincount(np.concatenate(features))
    indices = np.flatnonzero(counts > 0)
    return _Vector(indices, counts[indices].astype(np.float32))


def _to_feature_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return arrays.from_binary(rows, np.float32)[0].reshape(-1, _NUM_FEATURES)


def _count_document_frequencies(examples: pa.Table) -> pa.Table:
    """Return the example count and per-feature document frequencies for one language."""
    doc_freqs = np.zeros(_NUM_FEATURES, np.float32)
    for text in decode_strings(examples["text"]):
        doc_freqs[_count_ngrams(text).features] += 1
    return pa.table({"texts": [len(examples)], "holders": [doc_freqs.tobytes()]})


def _fit_centroids(
    idf: np.ndarray, centroid_count: int, examples: pa.Table
) -> pa.Table:
    """Fit centroids with spherical k-means, initialised by round-robin assignment."""
    counts = [
        _count_ngrams(text) for text in decode_strings(examples.sort_by("rank")["text"])
    ]
    vectors = [count_vector.weighted(idf) for count_vector in counts]
    centroid_count = min(centroid_count, max(len(vectors) // _EXAMPLES_PER_CENTROID, 1))
    assignments = np.arange(len(vectors)) % centroid_count
    for _ in range(_ITERATIONS):
        cluster_sums = np.zeros((assignments.max() + 1, _NUM_FEATURES), np.float32)
        for vector, cluster in zip(vectors, assignments):
            cluster_sums[cluster, vector.features] += vector.values
        centroids = np.ascontiguousarray(
            cluster_sums.T / np.linalg.norm(cluster_sums, axis=1)
        )
        cosines = np.array([vector.cosines(centroids) for vector in vectors])
        sizes = np.bincount(cosines.argmax(axis=1))
        valid_clusters = np.flatnonzero(
            sizes * centroid_count >= _MIN_CLUSTER_RATIO * len(vectors)
        )
        _, assignments = np.unique(
            cosines[:, valid_clusters].argmax(axis=1), return_inverse=True
        )

    lengths = np.array([count_vector.values.sum() for count_vector in counts])
    dispersion = _estimate_dispersion(vectors, lengths, cluster_sums.sum(axis=0))
    metadata = {"lang": examples["lang"][0].as_py(), "scatter": dispersion}
    return pa.Table.from_pylist(
        [{**metadata, "centroid": centroid.tobytes()} for centroid in centroids.T]
    )


def _estimate_dispersion(
    vectors: list[_Vector], lengths: np.ndarray, vector_sum: np.ndarray
) -> float:
    """Return the median dispersion implied by the examples' leave-one-out cosine similarities."""
    dot_products = np.array(
        [vector.cosines(vector_sum) for vector in vectors], np.float64
    )
    leave_one_out_sq_norms = (
        float(vector_sum @ vector_sum) - 2 * dot_products + 1
    ).clip(min=1)
    cosines_squared = ((dot_products - 1) ** 2 / leave_one_out_sq_norms).clip(1e-3, 1)
    return float(np.median(lengths * (1 / cosines_squared - 1)))

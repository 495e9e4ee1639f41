"""Score document quality using count-based heuristics and the fraction of text that is content.

A conditional random field labels each non-blank line as content or boilerplate, so ambiguous lines,
such as short ones, tend to take their neighbours' label. The features are structural rather than
lexical, so one model works for all languages with space-delimited words.
"""

from collections.abc import Iterator
from functools import partial
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.line_chains import ChainModel, ChainBatch
from tallyhouse.llm.tables import (
    select_texts_with_id,
    deduplicate_by_id,
    with_text_metrics,
)
from tallyhouse.llm.text import NEWLINE, Texts, hash_ranges

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
EXAMPLES_PER_CLASS = 1000
LINES_PER_EXAMPLE = 12

FEATURES = (
    "constant",
    "length",
    "symbols_per_word",
    "exclamations_per_word",
    "capital_share",
    "digit_share",
    "short_word_share",
    "repeated_word_share",
    "echoed_word_share",
    "ends_sentence",
    "is_duplicate",
)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, boilerplate_lines array<int>"
)


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    lines_per_example: int = LINES_PER_EXAMPLE,
) -> ChainModel:
    """Fit a line classifier from document-level labels: a ``quality`` of 1 or 0 per ``doc_id``.

    Lines from good documents are treated as content and lines from bad ones as boilerplate. Each
    training chain concatenates a segment from each class, so label transitions are also learned.
    Null labels are ignored, and conflicts resolve to the lower quality. If either class has no
    examples, the model labels every line as content. Use `ChainBatch` to train on true line labels.

    Args:
        examples_per_class: Maximum sample size per class. Sampled by ``doc_id`` hash.
        lines_per_example: Maximum number of consecutive lines sampled from each document.
    """
    doc_labels = (
        labels.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "CAST(quality AS INT) > 0 AS is_good"
        )
        .join(select_texts_with_id(documents), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.expr("min(is_good) AS is_good"))
    )
    positives, negatives = (
        doc_labels.filter(condition)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_class)
        for condition in ("is_good", "NOT is_good")
    )
    sample = deduplicate_by_id(
        select_texts_with_id(documents).join(
            F.broadcast(positives.union(negatives)), "doc_id"
        )
    )
    with_features = with_text_metrics(
        sample, partial(_sample_line_features, lines_per_example), "features binary"
    )
    segments = {True: [], False: []}
    for _, is_good, features in sorted(
        with_features.select("doc_id", "is_good", "features").collect()
    ):
        if features:
            segments[is_good].append(np.frombuffer(features).reshape(-1, len(FEATURES)))
    if not all(segments.values()):
        return ChainModel(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    return ChainBatch(
        list(_build_training_chains(segments[True], segments[False]))
    ).fit()


def with_quality(
    documents: DataFrame,
    model: ChainModel,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Add quality metrics and filter flags to each row. Words are split on ASCII whitespace.

    Operates per row (see the package docstring) and does not shuffle. Texts with no words get zero
    metrics and are not kept. Lines and word n-grams are compared by 64-bit hash.

    Returns:
        The input rows with these added columns:

        - ``n_words``: number of words.
        - ``word_chars``: number of characters in words.
        - ``n_symbols``: number of symbols.
        - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: number of words covered by an 8-gram that repeats in the text.
        - ``content_share``: fraction of word characters that are in content lines.
        - ``boilerplate_lines``: zero-based indices of the boilerplate lines.
        - ``base_failed``: whether the text has too few words or too many repeated words.
        - ``kept``: whether the text passes the base checks and meets `min_content_share`.
    """
    is_repetitive = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        with_text_metrics(
            documents, partial(_compute_quality_metrics, model), _METRICS_SCHEMA
        )
        .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} OR {is_repetitive}"))
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("content_share") >= min_content_share),
        )
    )


class _LineStats:
    """Counts and features for the non-blank lines in a batch of texts, grouped by text."""

    def __init__(self, column: pa.Array):
        texts = Texts.of(column)
        data = texts.data
        words = texts.words()
        in_word = ~texts.is_blank()
        word_starts, word_ends = arrays.find_true_runs(in_word)
        line_offsets = np.append(0, np.flatnonzero(data == NEWLINE) + 1)
        words_before = np.searchsorted(word_starts, line_offsets)
        non_blank = np.flatnonzero(np.diff(words_before))
        starts = line_offsets[non_blank]
        word_offsets = np.unique(words_before)
        text_indices = texts.owners(starts)

        def count_bytes(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, starts, dtype=np.int64)

        def count_between(low: str, high: str) -> np.ndarray:
            return count_bytes((data >= ord(low)) & (data <= ord(high)))

        self.offsets = np.searchsorted(starts, texts.offsets)
        self.numbers = (
            non_blank - np.searchsorted(line_offsets, texts.offsets)[text_indices]
        )
        self.words = np.diff(word_offsets)
        self.characters = count_bytes(in_word & (data >> 6 != 0b10))
        self.symbols = count_bytes(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        )

        ngram_groups = arrays.HashGroups(
            words.ngrams(REPEAT_WINDOW) + arrays.mix64(words.owners)
        )
        is_repeated = words.within(
            ngram_groups.spread(ngram_groups.sizes > 1), REPEAT_WINDOW
        )
        self.repeated_words = arrays.sums(is_repeated, word_offsets)
        line_groups = arrays.HashGroups(
            hash_ranges(data, starts, line_offsets[non_blank + 1])
            + arrays.mix64(text_indices)
        )
        self.is_duplicate = line_groups.spread(line_groups.first(starts)) < starts

        repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (
            words.places > 0
        )
        features = {
            "constant": np.ones(len(starts)),
            "length": np.log10(self.words),
            "symbols_per_word": np.minimum(self.symbols / self.words, 1),
            "exclamations_per_word": np.minimum(
                count_between("!", "!") / self.words, 1
            ),
            "capital_share": count_between("A", "Z") / self.characters,
            "digit_share": count_between("0", "9") / self.characters,
            "short_word_share": arrays.sums(word_ends - word_starts < 4, word_offsets)
            / self.words,
            "repeated_word_share": self.repeated_words / self.words,
            "echoed_word_share": arrays.sums(repeats_previous, word_offsets)
            / self.words,
            "ends_sentence": np.isin(
                data[word_ends[word_offsets[1:] - 1] - 1], list(b'.!?"')
            ),
            "is_duplicate": self.is_duplicate,
        }
        self.features = np.column_stack([features[name] for name in FEATURES])

    def by_text(self) -> Iterator[np.ndarray]:
        """Yield the line feature matrix of each text."""
        return (
            self.features[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )


def _compute_quality_metrics(model: ChainModel, column: pa.Array) -> dict:
    lines = _LineStats(column)
    sum_per_text = partial(arrays.sums, offsets=lines.offsets)
    is_content = np.array(
        [label for features in lines.by_text() for label in model.decode(features)],
        bool,
    )
    word_chars = sum_per_text(lines.characters)
    boilerplate = (
        arrays.lengths_to_offsets(sum_per_text(~is_content)),
        lines.numbers[~is_content],
    )
    return {
        "n_words": sum_per_text(lines.words),
        "word_chars": word_chars,
        "n_symbols": sum_per_text(lines.symbols),
        "n_dup_lines": sum_per_text(lines.is_duplicate),
        "n_repeat_words": sum_per_text(lines.repeated_words),
        "content_share": sum_per_text(lines.characters * is_content)
        / word_chars.clip(min=1),
        "boilerplate_lines": pa.ListArray.from_arrays(*boilerplate),
    }


def _sample_line_features(count: int, column: pa.Array) -> dict:
    """Return the features of up to `count` consecutive lines from the middle of each text."""
    segments = (
        lines[max(len(lines) - count, 0) // 2 :][:count]
        for lines in _LineStats(column).by_text()
    )
    return {"features": [segment.tobytes() for segment in segments]}


def _build_training_chains(
    positives: list[np.ndarray], negatives: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair positive and negative segments in alternating order, oversampling the minority class."""
    for index, *segments in zip(
        range(max(len(positives), len(negatives))), cycle(negatives), cycle(positives)
    ):
        labels = [0, 1] if index % 2 else [1, 0]
        ordered = [segments[label] for label in labels]
        yield np.concatenate(ordered), np.repeat(
            labels, [len(segment) for segment in ordered]
        )

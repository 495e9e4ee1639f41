"""Exact deduplication of long substrings across a corpus, using run-length indexes.

A *window* is a substring of `min_length` bytes in one text. It is a duplicate if an identical
window occurs in a document with a smaller id, or earlier in the same document. The corpus is too
large for one index, so it is first partitioned into blocks that co-locate identical windows:

1. Each window's *anchor* is its minimizer: the fixed-length substring with the smallest hash.
   Identical windows have the same anchor, so a window with a unique anchor needs no indexing.
2. The remaining windows are shuffled to their anchor's *bucket* (the ``home`` column), with
   adjacent windows merged into *segments*.
3. Buckets are packed into blocks, which are highly repetitive. A `RunLengthIndex` is built for
   each block, and long matches in its matching statistics identify the duplicates.

A skewed bucket, such as one for a passage found in a third of all documents, is salted across many
blocks (the ``share`` column). The first occurrences from each block are then compared in another
pass. That pass uses longer anchors, which separate windows that only share a frequent line.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.batches import HashBatches, home
from tallyhouse.llm.run_length_index import MAX_BYTES, RunLengthIndex
from tallyhouse.llm.tables import (
    CorpusWorkspace,
    restore_columns,
    select_texts_with_id,
    deduplicate_by_id,
    temp_column_name,
)
from tallyhouse.llm.text import HASH_FACTOR, Texts
from tallyhouse.operators.groups import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import scratch_table

MIN_LENGTH = 100
BLOCK_BYTES = MAX_BYTES // 4

# Anchors are computed in chunks of this many windows so that the hashes fit in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_MASK = np.uint64(2 * _WINDOWS_PER_CHUNK - 1)


def find_repeated_spans(
    documents: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the ``doc_id`` and maximal duplicate ``spans`` of each document that has any.

    Each span has ``start`` and ``end`` UTF-8 byte offsets. Duplicates may overlap their first
    occurrence but never cross document boundaries. Operates per document (see the package
    docstring). Hashes are used only for partitioning, so collisions cannot affect the result.

    Args:
        block_bytes: Size threshold above which a bucket is split. Does not affect the result.
    """
    if not (2 <= min_length <= 1000 and 40 * min_length <= block_bytes <= BLOCK_BYTES):
        raise ValueError(
            "min_length must be from 2 to 1000, and a block hold 40 times as much"
        )
    passages = select_texts_with_id(documents).selectExpr(
        "doc_id", "0L AS start", "binary(text) AS text"
    )
    anchor_lengths = chain([min_length // 2, min_length * 9 // 10], repeat(min_length))
    with CorpusWorkspace(documents.sparkSession) as workspace:
        duplicate_ranges = []
        for anchor_length in anchor_lengths:
            results = _RepeatSearchPass(min_length, anchor_length, block_bytes).run(
                passages, workspace
            )
            results = workspace.table(f"findings_{len(duplicate_ranges)}", results)
            duplicate_ranges.append(
                results.filter("is_repeat").select("doc_id", "start", "end")
            )
            passages = results.filter("NOT is_repeat").select("doc_id", "start", "text")
            if passages.isEmpty():
                break
        return scratch_table(_merge_spans(union_by_name(duplicate_ranges)))


def strip_repeated_spans(
    documents: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return each ``doc_id`` with any duplicate ``spans`` and the remaining bytes as ``kept``."""
    spans = find_repeated_spans(documents, min_length)
    with_spans = deduplicate_by_id(select_texts_with_id(documents)).join(
        spans, "doc_id", "left"
    )
    remaining_text = _text_outside_spans("spans", b"".join).alias("kept")
    return with_spans.select(
        "doc_id", F.expr("coalesce(spans, array()) AS spans"), remaining_text
    )


def deduplicate_substrings(
    documents: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from each document's text.

    Returns one row per document with all input columns. A character is removed if any of its bytes
    is in a span. Fully duplicated documents are dropped; null and empty texts are left unchanged.
    """
    spans_col = temp_column_name()
    spans = find_repeated_spans(documents, min_length).withColumnRenamed(
        "spans", spans_col
    )
    is_full_duplicate = (
        f"{spans_col}[0].start = 0 AND {spans_col}[0].end = octet_length(text)"
    )
    deduplicated = (
        deduplicate_by_id(documents)
        .join(spans, "doc_id", "left")
        .filter(f"({is_full_duplicate}) IS NOT TRUE")
        .withColumn(
            "text", _text_outside_spans(spans_col, _join_valid_utf8).cast("string")
        )
    )
    return restore_columns(documents, deduplicated)


@dataclass(frozen=True)
class _RepeatSearchPass:
    """One duplicate detection pass over passages (rows of ``doc_id``, ``start`` and ``text``)."""

    window: int
    anchor_length: int
    block_bytes: int

    def run(self, passages: DataFrame, workspace: CorpusWorkspace) -> DataFrame:
        """Return duplicate byte ranges and the passages whose windows need another pass."""
        windows_per_anchor = (self.window - self.anchor_length) // 2 + 1
        batch_bytes = 2 * self.block_bytes * min(windows_per_anchor, 8)
        batches = HashBatches(passages, ["doc_id", "start"], batch_bytes=batch_bytes)
        buckets = workspace.table("homes", batches.find_shared(self._labelled_anchors))
        schema = "home long, doc_id long, start long, text binary"
        segments = workspace.table(
            "stretches", batches.map_with([buckets], self._stretches, schema)
        )

        num_salts = F.expr(
            f"ceil(sum(octet_length(text) + 1) / {self.block_bytes}) AS shares"
        )
        skewed_buckets = segments.groupBy("home").agg(num_salts).filter("shares > 1")
        salted = lookup(
            segments, workspace.table("crowded", skewed_buckets), ["home"]
        ).selectExpr(
            "* EXCEPT (shares)",
            "pmod(xxhash64(doc_id, start), coalesce(shares, 1)) AS share",
            "shares IS NOT NULL AS is_split",
        )
        blocks = HashBatches(
            salted, ["home", "share"], unique=False, batch_bytes=4 * self.block_bytes
        )
        schema = "doc_id long, start long, end long, is_repeat boolean, text binary"
        return blocks.map(self._search, schema)

    def _anchors(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Return each anchor's hash and the range of start positions of its windows."""
        overlap = self.window - 1
        padded = np.append(texts.data, np.zeros(overlap, np.uint8))
        chunks = []
        for start in range(0, len(texts.data), _WINDOWS_PER_CHUNK):
            data = padded[start : start + _WINDOWS_PER_CHUNK + overlap]
            hashes, positions, first_windows = _find_minimizers(
                data, self.anchor_length, self.window
            )
            chunks.append((hashes, positions + start, first_windows + start))
        hashes, positions, first_windows = map(np.concatenate, zip(*chunks))

        distinct = arrays.runs(positions)[:-1]
        positions = positions.clip(max=len(texts.data) - 1)
        hashes = hashes[distinct]
        first_windows = first_windows[distinct]
        text_indices = texts.owners(positions[distinct])
        starts = np.maximum(first_windows, texts.offsets[text_indices])
        stops = np.minimum(
            np.append(first_windows[1:], len(texts.data)),
            texts.ends[text_indices] - overlap,
        )
        is_valid = starts < stops
        return hashes[is_valid], starts[is_valid], stops[is_valid]

    def _labelled_anchors(self, passages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Label anchors by region, where a region's distinct windows fill at most a quarter block.

        Once anchors span whole windows, each pass therefore shrinks a skewed bucket fourfold.
        """
        hashes, starts, _ = self._anchors(Texts.of(passages["text"]))
        return hashes, starts // (self.block_bytes // (4 * self.window))

    def _stretches(self, passages: pa.Table, lookup_results: np.ndarray) -> dict:
        """Assign each window with a shared anchor to one segment, under ten window lengths long."""
        texts = Texts.of(passages["text"])
        hashes, starts, stops = self._anchors(texts)
        lookup_results = arrays.HashGroups(hashes).spread(lookup_results)
        is_shared = lookup_results > 0
        buckets = home(lookup_results[is_shared])
        starts = starts[is_shared]
        stops = stops[is_shared]

        cumulative_gaps = starts - arrays.lengths_to_offsets(stops - starts)[:-1]
        run_offsets = arrays.runs(buckets, cumulative_gaps)
        buckets = buckets[run_offsets[:-1]]
        starts = starts[run_offsets[:-1]]
        stops = stops[run_offsets[1:] - 1]

        max_windows = 9 * self.window
        segment_counts = -((starts - stops) // max_windows)
        starts = np.repeat(starts, segment_counts) + max_windows * arrays.concat_ranges(
            0, segment_counts
        )
        stops = np.minimum(np.repeat(stops, segment_counts), starts + max_windows)
        return {
            "home": np.repeat(buckets, segment_counts),
            "text": self._text_of(texts, starts, stops),
            **self._origins(passages, texts, starts, stops),
        }

    def _search(self, segments: pa.Table) -> dict:
        """Pack whole (bucket, salt) groups into blocks and search each block for duplicates."""
        group_offsets = arrays.runs(
            segments["home"].to_numpy(), segments["share"].to_numpy()
        )
        group_sizes = np.diff(Texts.of(segments["text"]).offsets[group_offsets])
        blocks = (
            segments[group_offsets[group_slice.start] : group_offsets[group_slice.stop]]
            for group_slice in arrays.slice_by_weight(
                group_sizes, self.block_bytes // 2
            )
        )
        results = pa.concat_tables(chain.from_iterable(map(self._search_block, blocks)))
        return dict(zip(results.column_names, results.columns))

    def _search_block(self, segments: pa.Table) -> Iterator[pa.Table]:
        segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        texts = Texts.of(segments["text"])
        is_repeat = _flag_duplicate_windows(RunLengthIndex(texts), self.window)
        is_split = np.repeat(segments["is_split"].to_numpy(), np.diff(texts.offsets))
        is_unresolved = is_split & ~is_repeat & (texts.bytes_left() >= self.window)

        for mask, repeat_flag in ((is_repeat, True), (is_unresolved, False)):
            starts, stops = arrays.find_true_runs(mask)
            count = len(starts)
            doc_ranges = self._origins(segments, texts, starts, stops)
            text = (
                pa.nulls(count, pa.binary())
                if repeat_flag
                else self._text_of(texts, starts, stops)
            )
            yield pa.table(
                {**doc_ranges, "is_repeat": np.full(count, repeat_flag), "text": text}
            )

    def _origins(
        self, rows: pa.Table, texts: Texts, starts: np.ndarray, stops: np.ndarray
    ) -> dict:
        """Map window ranges to their source document ids and byte offsets."""
        text_indices = texts.owners(starts)
        shift = rows["start"].to_numpy()[text_indices] - texts.offsets[text_indices]
        return {
            "doc_id": rows["doc_id"].to_numpy()[text_indices],
            "start": starts + shift,
            "end": stops + shift + self.window - 1,
        }

    def _text_of(self, texts: Texts, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        lengths = stops - starts + self.window - 1
        data = texts.data[arrays.concat_ranges(starts, lengths)]
        return arrays.to_binary(data, arrays.lengths_to_offsets(lengths))


def _flag_duplicate_windows(index: RunLengthIndex, window_size: int) -> np.ndarray:
    """Return a mask of the positions whose window also occurs at an earlier position."""
    match_positions, match_lengths = index.matching_statistics()
    positions = np.arange(len(match_positions))
    roots = arrays.find_chain_roots(
        np.where(match_lengths >= window_size, match_positions, positions)
    )
    first_occurrences = positions.copy()
    np.minimum.at(first_occurrences, roots, positions)
    return first_occurrences[roots] < positions


def _find_minimizers(
    data: np.ndarray, anchor_length: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return each minimizer's hash, its position and the first window that selects it."""
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(anchor_length):
        hashes = hashes[:-step] * pow(HASH_FACTOR, step, 2**64) + hashes[step:]
    min_keys = (hashes * HASH_FACTOR) & ~_POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(window_size - anchor_length + 1):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
    first_windows = arrays.runs(min_keys)[:-1]
    positions = (min_keys[first_windows] & _POSITION_MASK).view(np.int64)
    return arrays.mix64(hashes[positions]), positions, first_windows


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from 1 to `width`, at most doubling each time."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges. None are nested, as each window is flagged only once."""
    starts_expr = "filter(marks, (mark, i) -> i = 0 OR mark.start > marks[i - 1].end)"
    ends_expr = "filter(marks, (mark, i) -> i = size(marks) - 1 OR mark.end < marks[i + 1].start)"
    span_expr = "(first, last) -> named_struct('start', first.start, 'end', last.end)"
    return (
        ranges.groupBy("doc_id")
        .agg(F.expr("sort_array(collect_list(struct(start, end))) AS marks"))
        .selectExpr(
            "doc_id", f"zip_with({starts_expr}, {ends_expr}, {span_expr}) AS spans"
        )
    )


def _text_outside_spans(
    spans_col: str, concat_fn: Callable[[list[bytes]], bytes]
) -> Column:
    """Return the parts of ``text`` outside the spans in `spans_col`, combined with `concat_fn`."""

    def remove_spans(text: bytes | None, spans: list[dict] | None) -> bytes | None:
        if not spans:
            return text
        bounds = [
            0,
            *(span[key] for span in spans for key in ("start", "end")),
            len(text),
        ]
        return concat_fn(
            [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        stripped = [
            remove_spans(text.as_py(), spans.as_py())
            for text, spans in zip(texts, span_lists)
        ]
        return pa.array(stripped, pa.binary())

    return remove_spans_udf(F.col("text").cast("binary"), spans_col)


def _join_valid_utf8(pieces: list[bytes]) -> bytes:
    return "".join(piece.decode(errors="ignore") for piece in pieces).encode()

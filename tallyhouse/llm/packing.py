"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

A *level* is the number of tokens in a partially filled sequence. Each document is placed at the
level that minimises the sum of squared sequence counts per level (Csirik et al., "On the
Sum-of-Squares Algorithm for Bin Packing", 2006). This keeps gaps of all sizes available, so most
documents fill one exactly, without sorting or splitting.

The corpus is hash-partitioned by id into streams, and each stream is packed online by one task.
The output depends only on the documents, not on the cluster or row order.
"""

from collections.abc import Iterable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays, byte_pairs
from tallyhouse.llm.batches import HashBatches
from tallyhouse.llm.tables import select_id_and_text

CAPACITY = 1024
EOS_TOKEN_ID = 0
STREAM_BYTES = 12 << 20
# At the end of a stream, gaps below this fraction of capacity do not justify splitting a document.
PADDING_TOLERANCE = 1 / 128

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


class Piece(NamedTuple):
    """A contiguous token range of a document, where `document` is its index in the stream."""

    document: int
    start: int
    length: int


class SumOfSquaresPacker:
    """Online bin packer that assigns pieces to sequences and never reassigns them.

    Attributes:
        levels: Number of partially filled sequences at each level from 0 to the capacity.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self._sequences: list[list[list[Piece]]] = [[] for _ in self.levels]

    def best_level(self, length: int) -> int:
        """Return the best level for `length` tokens (highest on ties); 0 means a new sequence."""
        source_counts = self.levels[: self.capacity - length + 1]
        target_counts = self.levels[length:]
        removal_cost = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        insertion_cost = 2 * target_counts + 1
        removal_cost[0] = insertion_cost[-1] = 0
        return (
            len(source_counts)
            - 1
            - int(np.argmin((removal_cost + insertion_cost)[::-1]))
        )

    def add(self, piece: Piece) -> None:
        """Add a piece to a sequence. Its length must not exceed the capacity."""
        level = self.best_level(piece.length)
        sequence = self._sequences[level].pop() if level else []
        sequence.append(piece)
        self._sequences[level + piece.length].append(sequence)
        self.levels[level] -= level > 0
        self.levels[level + piece.length] += level + piece.length < self.capacity

    def sequences(self) -> list[list[Piece]]:
        """Return all current sequences in descending order of level."""
        return [sequence for level in reversed(self._sequences) for sequence in level]


def pack_lengths(lengths: Iterable[int], capacity: int) -> list[list[Piece]]:
    """Pack a stream of documents, splitting oversized ones into full sequences and a remainder."""
    packer = SumOfSquaresPacker(capacity)
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, capacity):
            packer.add(Piece(doc_index, start, min(capacity, length - start)))
    return _fill_remaining_gaps(packer.sequences(), capacity)


def _fill_remaining_gaps(
    sequences: list[list[Piece]], capacity: int
) -> list[list[Piece]]:
    """Fill the gaps left at the end of a stream by splitting up the least-filled sequences."""
    for sequence in sequences:
        gap = capacity - sum(piece.length for piece in sequence)
        while gap >= capacity * PADDING_TOLERANCE and sequence is not sequences[-1]:
            doc_index, start, length = sequences[-1].pop()
            moved_tokens = min(gap, length)
            sequence.append(Piece(doc_index, start, moved_tokens))
            gap -= moved_tokens
            if moved_tokens < length:
                sequences[-1].append(
                    Piece(doc_index, start + moved_tokens, length - moved_tokens)
                )
            elif not sequences[-1]:
                sequences.pop()
    return sequences


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = EOS_TOKEN_ID,
    stream_bytes: int = STREAM_BYTES,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and assign every token to exactly one piece.

    Operates per row (see the package docstring), but drops any other input columns. An empty text
    produces only `end_id`.

    Args:
        tokenizer_path: Path to a byte-level BPE tokenizer JSON file. Read only on the driver.

    Returns:
        One row per piece: its ``doc_id``, its ``start`` and ``length`` within the document's
        ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, and its token
        ``ids`` as little-endian 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    byte_pairs.validate_tokenizer_definition(definition)
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)
    texts = select_id_and_text(documents)
    streams = HashBatches(
        texts, ["doc_id", "text"], unique=False, batch_bytes=stream_bytes, spread=1
    )
    return streams.map(
        partial(_pack_stream, broadcast_definition, capacity, end_id), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``doc_ids``, ``lengths`` and padded ``ids``."""
    concat_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            f"rpad({concat_expr}, {4 * capacity:d}, X'{pad_hex}') AS ids",
        )
    )


def _pack_stream(
    definition: Broadcast, capacity: int, end_id: int, documents: pa.Table
) -> dict:
    token_ids, offsets = byte_pairs.worker_encoder(definition).encode(documents["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_tokens = np.diff(offsets) + 1

    sequences = pack_lengths(doc_tokens.tolist(), capacity)
    doc_indices, starts, lengths = np.array(
        [piece for seq in sequences for piece in seq]
    ).T
    seq_offsets = arrays.lengths_to_offsets(np.array([len(seq) for seq in sequences]))
    seq_indices = arrays.owners(seq_offsets)
    piece_offsets = arrays.lengths_to_offsets(lengths)
    source_offsets = arrays.lengths_to_offsets(doc_tokens)[doc_indices] + starts
    packed = np.concatenate(
        [token_ids[pos : pos + length] for pos, length in zip(source_offsets, lengths)]
    )
    return {
        "doc_id": documents["doc_id"].take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "sequence_id": documents["batch"][0].as_py() << 32 | seq_indices,
        "offset": piece_offsets[:-1] - piece_offsets[seq_offsets[seq_indices]],
        "ids": arrays.to_binary(packed, piece_offsets),
    }

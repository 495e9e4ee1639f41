"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

If A is the document-shingle matrix, A times its transpose gives the overlap of every pair of
documents. Only the blocks of that product that can reach the similarity threshold are computed:

1. Drop columns with a single entry, which add no overlap, then rows with too few entries left.
2. Deduplicate rows of equal size that are now identical, if their remaining entries meet the
   threshold. Copies of a template thus count once, whatever dates or serial numbers they contain.
3. Apply prefix filtering: similar rows must share one of their rarest columns, with the prefix
   length set by the row's size. Each row is sent to the home partitions of those columns, and the
   rows in one home form a block.
4. Split large blocks into tiles across tasks. Each task accumulates its tile's overlaps and drops
   pairs below the minimum overlap for their sizes. The remaining pairs are *links*; the task emits
   only their spanning forest and counts, never the pairs themselves.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.batches import MAX_FANOUT, HashBatches, home
from tallyhouse.llm.incidence import IncidenceMatrix
from tallyhouse.llm.tables import (
    CorpusWorkspace,
    restore_columns,
    select_texts_with_id,
    deduplicate_by_id,
)
from tallyhouse.llm.text import Texts
from tallyhouse.operators.graphs import find_connected_components
from tallyhouse.operators.groups import max_row_per_key, union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import scratch_table

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
TILE_ROWS = 4096
TILE_BYTES = 8 << 20

_ROWS_PER_CHUNK = 256
_MATRIX_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, shingles binary, homes array<long>"


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    *,
    count_links: bool = True,
    tile_rows: int = TILE_ROWS,
    batch_bytes: int = MAX_FANOUT,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle
    counts as one shingle, and a text with no words has no links. Operates per document, as described
    in the package docstring. Shingles are compared by their 64-bit hashes.

    Args:
        count_links: Whether to count links, which requires comparing every pair in a group of
            near-duplicates. If false, rows that are already connected are not compared, so the cost
            is linear in the group size. The groups are the same either way.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component)
        and, if `count_links` is set, ``n_links``: the number of other documents directly linked.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    batches = HashBatches(select_texts_with_id(documents), batch_bytes=batch_bytes)
    with CorpusWorkspace(documents.sparkSession) as workspace:
        shared = workspace.table(
            "shared", batches.find_shared(partial(_extract_shingles, shingle_words))
        )
        build_rows = partial(_build_matrix_rows, shingle_words, min_percent)
        matrix = workspace.table(
            "matrix", batches.map_with([shared], build_rows, _MATRIX_SCHEMA)
        )

        candidates = matrix.filter("fingerprint IS NOT NULL")
        aggs = (F.expr("min(doc_id) AS doc_id"), F.expr("count(*) AS copies"))
        fingerprints = workspace.table(
            "distinct", candidates.groupBy("fingerprint").agg(*aggs)
        )
        deduplicated = candidates.join(fingerprints.drop("fingerprint"), "doc_id").drop(
            "fingerprint"
        )
        block_rows = workspace.table("rows", deduplicated).selectExpr(
            "*", "explode(homes) AS home"
        )

        product = _BlockProduct(workspace, min_percent, tile_rows, batch_bytes)
        links = (
            product.all_links(block_rows)
            if count_links
            else product.connecting_links(block_rows)
        )
        summary = workspace.table(
            "outcomes", _summarise_fingerprint_links(fingerprints, links)
        )
        members = lookup(candidates.drop("shingles", "homes"), summary, ["fingerprint"])
        groups = union_by_name(
            [members, matrix.filter("fingerprint IS NULL")]
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
        )
        return scratch_table(groups if count_links else groups.drop("n_links"))


def remove_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep one full row, for the smallest id, from each group in `find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(
        documents, shingle_words, min_percent, count_links=False
    )
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    return restore_columns(
        documents, deduplicate_by_id(documents).join(duplicate_ids, "doc_id", "anti")
    )


class _BlockProduct:
    """Finds links among matrix rows that have been exploded to one row per home partition.

    Each output row has a ``doc_id``, a ``partner`` in the same component, and ``n_links``.
    """

    def __init__(
        self, workspace: CorpusWorkspace, percent: int, tile_rows: int, batch_bytes: int
    ):
        self._workspace = workspace
        self._percent = percent
        self._batch_bytes = batch_bytes
        self._row_share = (
            f"greatest(1 / {tile_rows}, octet_length(shingles) / {TILE_BYTES})"
        )

    def all_links(self, block_rows: DataFrame) -> DataFrame:
        """Find all links by multiplying each block by its own transpose."""
        return self._multiply("links", block_rows, left="true", right="true")

    def connecting_links(self, block_rows: DataFrame) -> DataFrame:
        """Find enough links to determine the connected components.

        First compare each block against one tile's width of pivot rows. Then compare the rows
        still outside the block's largest component against the whole block.
        """
        strip_counts = block_rows.groupBy("home").agg(
            F.expr(f"{self._strips('true')} AS strips")
        )
        large_blocks = self._workspace.table("large", strip_counts.filter("strips > 1"))
        is_pivot = "pmod(xxhash64(doc_id), coalesce(strips, 1)) = 0"
        links = self._multiply(
            "pivots", lookup(block_rows, large_blocks, ["home"]), "true", is_pivot
        )
        if large_blocks.isEmpty():
            return links

        rows = lookup(
            lookup(block_rows, large_blocks, ["home"], "semi"),
            _find_component_roots(links),
            ["doc_id"],
        )
        rows = rows.withColumn("root", F.coalesce("root", "doc_id"))
        largest = max_row_per_key(
            rows.groupBy("home", "root").count(), ["home"], ["count"]
        )
        largest = self._workspace.table(
            "largest", largest.selectExpr("home", "root AS main")
        )
        rows = lookup(rows, largest, ["home"])
        return links.union(self._multiply("loose", rows, "root != main", "true"))

    def _strips(self, predicate: str) -> str:
        """Build a SQL aggregate for how many strips a block's rows matching `predicate` need."""
        return f"least(ceil(sum({self._row_share}) FILTER (WHERE {predicate})), count_if({predicate}))"

    def _multiply(
        self, name: str, block_rows: DataFrame, left: str, right: str
    ) -> DataFrame:
        """In each block, multiply the rows matching predicate `left` by those matching `right`."""
        predicates = {"height": left, "width": right}
        dimensions = (
            F.expr(f"{self._strips(pred)} AS {dim}") for dim, pred in predicates.items()
        )
        grids = block_rows.groupBy("home").agg(
            F.expr("count(*) AS row_count"), *dimensions
        )
        grids = self._workspace.table(
            "grids", grids.filter("row_count > 1 AND height * width > 0")
        )

        row_tiles = (
            "IF(line IS NULL, array(), sequence(line * width, (line + 1) * width - 1))"
        )
        column_tiles = (
            "IF(strip IS NULL, array(), sequence(strip, height * width - 1, width))"
        )
        earlier_homes = "transform(filter(homes, each -> each < home), each -> lpad(hex(each), 16, '0'))"
        tiles = (
            lookup(block_rows, grids, ["home"], "inner", sizes=lambda: grids)
            .withColumn(
                "line", F.expr(f"IF({left}, pmod(xxhash64(1, doc_id), height), NULL)")
            )
            .withColumn(
                "strip", F.expr(f"IF({right}, pmod(xxhash64(1, doc_id), width), NULL)")
            )
            .withColumn(
                "tile", F.expr(f"explode(array_union({row_tiles}, {column_tiles}))")
            )
            .selectExpr(
                *("home", "tile", "doc_id", "n_shingles", "copies", "shingles"),
                f"unhex(array_join({earlier_homes}, '')) AS earlier_homes",
                "line <=> tile div width AS is_left",
                "strip <=> tile % width AS is_right",
            )
        )
        batches = HashBatches(
            tiles,
            ["home", "tile"],
            payload="shingles",
            unique=False,
            batch_bytes=self._batch_bytes,
        )
        schema = "doc_id long, partner long, n_links long"
        return self._workspace.table(
            name, batches.map(partial(_link_tiles, self._percent), schema)
        )


def _find_component_roots(links: DataFrame) -> DataFrame:
    return find_connected_components(links.select("doc_id", "partner")).toDF(
        "doc_id", "root"
    )


def _summarise_fingerprint_links(
    fingerprints: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the component id and link count shared by all documents with each fingerprint."""
    link_counts = links.groupBy("doc_id").agg(F.expr("sum(n_links) AS n_links"))
    return (
        fingerprints.join(_find_component_roots(links), "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .selectExpr(
            "fingerprint",
            "coalesce(root, doc_id) AS component_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )


def _extract_shingles(
    length: int, documents: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct shingle hashes with its row index, sorted by hash."""
    words = Texts.of(documents["text"]).ascii_lower().words()
    is_end = words.places >= np.minimum(words.counts, length)[words.owners] - 1
    groups = arrays.HashGroups(words.ngrams(length)[is_end])
    hashes = np.repeat(groups.keys, groups.sizes)
    doc_indices = words.owners[is_end][groups.places]
    distinct = arrays.runs(hashes, doc_indices)[:-1]
    return hashes[distinct], doc_indices[distinct]


def _meets_jaccard_threshold(
    overlaps: np.ndarray, summed_sizes: np.ndarray, percent: int
) -> np.ndarray:
    return (100 + percent) * overlaps >= percent * summed_sizes


def _build_matrix_rows(
    length: int, percent: int, documents: pa.Table, answers: np.ndarray
) -> dict:
    """Return each document's size and, for candidates, its shared shingles and prefix homes."""
    hashes, doc_indices = _extract_shingles(length, documents)
    answers = np.repeat(answers, np.diff(arrays.runs(hashes)))
    sizes = np.bincount(doc_indices, minlength=len(documents))
    min_overlap = -(-sizes * percent // 100)
    is_candidate = np.bincount(
        doc_indices[answers > 0], minlength=len(sizes)
    ) >= min_overlap.clip(1)

    entries = np.flatnonzero(is_candidate[doc_indices])
    entries = entries[np.lexsort((answers[entries], doc_indices[entries]))]
    hashes = hashes[entries]
    doc_indices = doc_indices[entries]
    answers = answers[entries]
    offsets = arrays.lengths_to_offsets(sizes * is_candidate)
    is_shared = answers > 0

    in_prefix = is_shared & (
        arrays.concat_ranges(0, np.diff(offsets)) <= (sizes - min_overlap)[doc_indices]
    )
    assignments = np.stack([doc_indices[in_prefix], home(answers[in_prefix])])
    assigned_docs, homes = np.unique(
        assignments[:, arrays.runs(*assignments)[:-1]], axis=1
    )

    # If the shared shingles alone meet the threshold, fingerprint only the count of the others.
    shared_suffices = _meets_jaccard_threshold(
        arrays.sums(is_shared, offsets), 2 * sizes, percent
    )
    features = np.where(shared_suffices[doc_indices] & ~is_shared, np.uint64(1), hashes)
    row_offsets = np.arange(len(sizes) + 1)
    hash_sums = np.column_stack(
        [arrays.sums(x, offsets) for x in (features, arrays.mix64(features))]
    )
    fingerprints = arrays.to_binary(hash_sums, 2 * row_offsets)
    return {
        "doc_id": documents["doc_id"],
        "n_shingles": sizes,
        "fingerprint": fingerprints.take(
            pa.array(row_offsets[:-1], mask=~is_candidate)
        ),
        "shingles": arrays.to_binary(
            hashes[is_shared], arrays.lengths_to_offsets(is_shared)[offsets]
        ),
        "homes": pa.ListArray.from_arrays(
            np.searchsorted(assigned_docs, row_offsets), homes
        ),
    }


def _link_tiles(percent: int, rows: pa.Table) -> dict:
    """Multiply every tile in a batch and return a partner and link count for each linked row."""
    (rows,) = rows.combine_chunks().to_batches()
    doc_ids, sizes, copies = (
        rows[name].to_numpy() for name in ("doc_id", "n_shingles", "copies")
    )
    shingles = rows["shingles"]
    earlier_homes = rows["earlier_homes"]
    partners = np.arange(len(rows))
    link_counts = np.zeros(len(rows), np.int64)

    for start, stop, all_left, right in _iter_tiles(rows):
        right_matrix = IncidenceMatrix(shingles.take(right))
        roots = np.arange(stop - start)
        for chunk_start in range(0, len(all_left), _ROWS_PER_CHUNK):
            left = all_left[chunk_start : chunk_start + _ROWS_PER_CHUNK]
            overlaps = IncidenceMatrix(shingles.take(left)).overlaps(right_matrix)
            is_link = _meets_jaccard_threshold(
                overlaps, sizes[left, None] + sizes[right], percent
            )
            is_link &= left[:, None] != right
            if not is_link.any():
                continue
            src, dst = np.nonzero(is_link)
            roots = _union_components(roots, left[src] - start, right[dst] - start)
            # Two rows may share several homes; count their link only in the first.
            earlier_overlaps = IncidenceMatrix(earlier_homes.take(left)).overlaps(
                IncidenceMatrix(earlier_homes.take(right))
            )
            link_counts[left] = (is_link & (earlier_overlaps == 0)) @ copies[right]
        partners[start:stop] = roots + start

    linked_indices = np.flatnonzero((link_counts > 0) | (doc_ids[partners] != doc_ids))
    return {
        "doc_id": doc_ids[linked_indices],
        "partner": doc_ids[partners[linked_indices]],
        "n_links": link_counts[linked_indices],
    }


def _iter_tiles(
    rows: pa.RecordBatch,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield each tile's start and stop offsets and the indices of its left and right rows."""
    side_masks = [
        rows[name].to_numpy(zero_copy_only=False) for name in ("is_left", "is_right")
    ]
    for start, stop in pairwise(
        arrays.runs(rows["home"].to_numpy(), rows["tile"].to_numpy())
    ):
        yield start, stop, *(
            start + np.flatnonzero(mask[start:stop]) for mask in side_masks
        )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges and return each node's root (the smallest member)."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        roots = arrays.find_chain_roots(roots)
    return roots

"""Detect benchmark contamination in documents, even when an item's sentences are reordered.

A *seed* is a token n-gram of the minimum tile length, so every tile consists of shared seeds.

1. A single scan reduces each document to its *excerpt*: the tokens of seeds that match a Bloom
   filter of the benchmark. Most documents have none, and identical excerpts are deduplicated.
2. Excerpts and items are joined on seeds. Pairs whose seeds cover enough of the item are kept.
3. Greedy string tiling measures the coverage, using each token on either side at most once.

The Bloom filter is capped in size and is only an optimization, so the benchmark can be any size.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.tables import (
    CorpusWorkspace,
    restore_columns,
    map_batches,
    select_texts_with_id,
    iter_text_slices,
)
from tallyhouse.llm.text import Texts, WordHashes
from tallyhouse.llm.tiling import find_greedy_tiles
from tallyhouse.operators.joins import skew_join, lookup
from tallyhouse.sources.scratch import scratch_table

MIN_TILE_TOKENS = 5
MIN_COVERAGE = 0.5
# Caps the broadcast Bloom filter at 32 MB.
MAX_FILTER_WORDS = 1 << 22

# Each seed sets four bits in one 64-bit word. These shifts extract the bit positions from its hash.
_PROBE_SHIFTS = (40, 46, 52, 58)
_TILES_TYPE = "array<struct<item_start: long, doc_start: long, length: long>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_tile_tokens: int = MIN_TILE_TOKENS,
) -> DataFrame:
    """Find (document, benchmark item) pairs whose tiles cover at least `min_coverage` of the item.

    Tokens are case-insensitive runs of letters and digits, so punctuation and layout are ignored.
    `benchmark` has a nullable ``item_id`` and a ``text``; items shorter than a tile never match.
    Rows with a null ``doc_id`` are dropped. If either table has duplicate ids, all their texts are
    checked and the best match is reported. Other columns are ignored.

    Returns:
        ``doc_id``, ``item_id``, the ``coverage`` from 0 to 1, and the ``tiles`` with their
        ``item_start``, ``doc_start`` and ``length`` in tokens.
    """
    if min_tile_tokens < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile_tokens must be positive, and min_coverage above 0 and at most 1"
        )
    spark = documents.sparkSession
    token_schema = "tokens array<long>, seeds array<long>"
    with CorpusWorkspace(spark) as workspace:
        item_lookup = benchmark.selectExpr("item_id", "CAST(text AS STRING) AS text")
        item_lookup = item_lookup.withColumn("item", F.xxhash64("text"))
        texts = item_lookup.select("item", "text").distinct()
        tokenize = partial(_tokenize_items, min_tile_tokens)
        items = workspace.table(
            "items", _map_slices(texts, tokenize, f"item long, {token_schema}")
        )

        bloom = spark.sparkContext.broadcast(_build_bloom_filter(items))
        candidates = _map_slices(
            select_texts_with_id(documents),
            lambda batch: _extract_candidate_excerpts(
                bloom.value, min_tile_tokens, batch
            ),
            f"doc_id long, places array<long>, {token_schema}",
        )
        candidates = workspace.table(
            "suspects", candidates.withColumn("excerpt", F.xxhash64("tokens"))
        )
        excerpts = workspace.table(
            "excerpts", candidates.drop("doc_id", "places").distinct()
        )

        pairs = _join_seeds(excerpts, items, min_tile_tokens, min_coverage)
        pairs = workspace.table("pairs", pairs)
        tiled = workspace.table("tiled", _tile(pairs, excerpts, items, min_tile_tokens))
        matches = tiled.filter(F.col("coverage") >= min_coverage)
        matches = workspace.table(
            "found", matches.join(item_lookup.drop("text").distinct(), "item")
        )

        doc_tiles = F.transform(
            "tiles",
            lambda tile: tile.withField(
                "doc_start", F.get("places", tile["doc_start"])
            ),
        )
        return scratch_table(
            skew_join(
                candidates.select("doc_id", "excerpt", "places"), matches, ["excerpt"]
            )
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("coverage", doc_tiles.alias("tiles"))).alias("best"))
            .select("doc_id", "item_id", "best.*")
        )


def build_contamination_report(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag and its match count, ``n_items``.

    ``item_id`` and ``coverage`` describe the highest-coverage match; ties go to the smallest id.
    """
    top_match = F.expr("min(struct(-coverage AS negated, item_id)) AS worst")
    summary = matches.groupBy("doc_id").agg(F.expr("count(*) AS n_items"), top_match)
    return (
        select_texts_with_id(documents)
        .select("doc_id")
        .distinct()
        .join(summary, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "worst.item_id",
            "coalesce(-worst.negated, 0D) AS coverage",
        )
    )


def remove_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or appears in `matches`, preserving all columns."""
    valid_docs = documents.filter("doc_id IS NOT NULL")
    matched_ids = matches.select("doc_id").distinct()
    return restore_columns(documents, valid_docs.join(matched_ids, "doc_id", "anti"))


def _map_slices(df: DataFrame, func: Callable[..., dict], schema: str) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        return (func(batch[span]) for span in iter_text_slices(batch["text"]))

    return map_batches(df, process_batch, schema)


def _to_list_array(
    words: WordHashes, values: np.ndarray, mask: np.ndarray
) -> pa.ListArray:
    """Collect the per-word `values` selected by `mask` into one list per text."""
    indices = np.flatnonzero(mask)
    offsets = np.searchsorted(indices, words.offsets)
    return pa.ListArray.from_arrays(offsets, values[indices].view(np.int64))


def _tokenize_items(seed_length: int, items: pa.RecordBatch) -> dict:
    words = Texts.of(items["text"]).tokens()
    return {
        "item": items["item"],
        "tokens": pa.ListArray.from_arrays(words.offsets, words.hashes.view(np.int64)),
        "seeds": _to_list_array(
            words, words.ngrams(seed_length), words.places >= seed_length - 1
        ),
    }


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    seeds = items.selectExpr("explode(seeds) AS seed")
    bloom = np.zeros(min(4 << seeds.count().bit_length(), MAX_FILTER_WORDS), np.int64)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    by_word = seeds.groupBy(F.expr(f"seed & {len(bloom) - 1} AS word"))
    nonzero_words = by_word.agg(F.expr(f"bit_or({bits}) AS bits")).toArrow()
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom.view(np.uint64)


def _extract_candidate_excerpts(
    bloom: np.ndarray, seed_length: int, documents: pa.RecordBatch
) -> dict:
    """Extract excerpts from documents with Bloom filter hits. A zero token delimits each run."""
    words = Texts.of(documents["text"]).tokens()
    seeds = words.ngrams(seed_length)
    bits = bloom[seeds & (len(bloom) - 1)]
    is_hit = words.places >= seed_length - 1
    for shift in _PROBE_SHIFTS:
        is_hit &= bits >> (seeds >> shift & 63) & 1 == 1
    in_seed = words.within(is_hit, seed_length)
    in_excerpt = in_seed | (np.roll(in_seed, 1) & (words.places > 0))
    columns = {
        "doc_id": documents["doc_id"],
        "places": _to_list_array(words, words.places, in_excerpt),
        "tokens": _to_list_array(words, words.hashes * in_seed, in_excerpt),
        "seeds": _to_list_array(words, seeds, is_hit),
    }
    candidate_indices = np.flatnonzero(arrays.sums(is_hit, words.offsets))
    return {name: column.take(candidate_indices) for name, column in columns.items()}


def _join_seeds(
    excerpts: DataFrame, items: DataFrame, length: int, min_coverage: float
) -> DataFrame:
    """Return (``excerpt``, ``item``) pairs whose shared seeds reach `min_coverage` of the item."""
    item_seeds = items.selectExpr(
        "item", "size(tokens) AS size", "posexplode(seeds) AS (start, seed)"
    )
    excerpt_seeds = excerpts.selectExpr(
        "excerpt", "size(tokens) AS reach", "explode(array_distinct(seeds)) AS seed"
    )
    increments = f"transform(starts, (start, i) -> least(start - get(starts, i - 1), {length:d}))"
    n_covered = F.expr(f"aggregate({increments}, 0, (so_far, gain) -> so_far + gain)")
    return (
        skew_join(excerpt_seeds, scratch_table(item_seeds), ["seed"])
        .filter(F.col("reach") / F.col("size") >= min_coverage)
        .groupBy("excerpt", "item", "size")
        .agg(F.expr("sort_array(collect_list(start)) AS starts"))
        .filter(n_covered / F.col("size") >= min_coverage)
        .select("excerpt", "item")
    )


def _tile(
    pairs: DataFrame, excerpts: DataFrame, items: DataFrame, min_length: int
) -> DataFrame:
    @F.udf(_TILES_TYPE, useArrow=True)
    def find_tiles(item: list[int], excerpt: list[int]) -> list[dict]:
        return [tile._asdict() for tile in find_greedy_tiles(item, excerpt, min_length)]

    joined = lookup(
        pairs, items.selectExpr("item", "tokens AS item_tokens"), ["item"], "inner"
    )
    joined = lookup(joined, excerpts.drop("seeds"), ["excerpt"], "inner")
    n_covered = "aggregate(tiles.length, 0L, (so_far, length) -> so_far + length)"
    return joined.withColumn("tiles", find_tiles("item_tokens", "tokens")).selectExpr(
        "excerpt", "item", "tiles", f"{n_covered} / size(item_tokens) AS coverage"
    )

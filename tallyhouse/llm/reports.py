"""Reports that run each text operator over a full corpus directory with default parameters.

The directory contains the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``.
Texts and token ids are reported as digests, so that two runs can be compared cheaply.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    backoff,
    decontamination,
    jaccard,
    languages,
    packing,
    quality,
    repeats,
    sharding,
    web_archives,
    word_pieces,
)
from tallyhouse.llm.tables import read_table
from tallyhouse.sources import files
from tallyhouse.sources.scratch import create_scratch_folder

SHARD_COUNT = 8
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"

_IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 <=> 1"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    removed_bytes_expr = (
        "aggregate(spans, 0L, (so_far, span) -> so_far + span.end - span.start)"
    )
    return repeats.strip_repeated_spans(
        read_table(spark, corpus, "documents")
    ).selectExpr(
        "doc_id",
        f"octet_length(coalesce(kept, X'')) + {removed_bytes_expr} AS n_bytes",
        f"{removed_bytes_expr} AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(coalesce(kept, X''), 256) AS kept_sha256",
    )


def fluency_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return backoff.score_documents(read_table(spark, corpus, "documents"))


def token_counts(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the words and greedy word-piece tokens in each document."""
    path = resolve_tokenizer_path(WORD_PIECE_VOCABULARY, tokenizers)
    counter = word_pieces.PieceCounter.from_sentencepiece(path)
    counts_df = word_pieces.with_token_counts(
        read_table(spark, corpus, "documents"), counter
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def packed_pieces(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Report the training sequence and offset that each document piece is packed into."""
    path = resolve_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizers)
    pieces = packing.pack_documents(read_table(spark, corpus, "documents"), path)
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    position_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", *position_cols, "ids"
    )


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's near-duplicate group and link count."""
    return jaccard.find_near_duplicate_groups(read_table(spark, corpus, "documents"))


def archived_pages(
    spark: SparkSession, corpus: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new directory and report the records read back."""
    target = target or files.join_path(create_scratch_folder(spark), "archives")
    web_archives.write_pages(read_table(spark, corpus, "pages"), target)
    digests = web_archives.read_captures(spark, target).selectExpr(
        "* EXCEPT (url, payload)",
        "CAST(octet_length(payload) AS BIGINT) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    resolved_df = web_archives.resolve_revisits(
        digests, "payload_bytes", "payload_digest"
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def predicted_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` third."""
    documents = read_table(spark, corpus, "documents").withColumn(
        "held_out", F.expr(_IS_HELD_OUT)
    )
    model = languages.fit_language_model(documents.filter("NOT held_out"))
    predictions = languages.with_language(documents, model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "closeness", "rejected"
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's quality metrics, content share and quality filter result."""
    documents = read_table(spark, corpus, "documents")
    model = quality.fit_line_model(documents, read_table(spark, corpus, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = quality.with_quality(documents, model)
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def document_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's shard and slot, and its ``grown_shard`` if one shard were added."""
    digests = read_table(spark, corpus, "documents").selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    grown_shard = sharding.compute_shard("doc_id", SHARD_COUNT + 1).alias("grown_shard")
    sharded_df = sharding.assign_shards(digests, SHARD_COUNT)
    return sharded_df.select(*digests.columns, "shard", "slot", grown_shard)


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and its highest-coverage item."""
    documents = read_table(spark, corpus, "documents")
    leaks = decontamination.find_contamination(
        documents, read_table(spark, corpus, "benchmark")
    )
    return decontamination.build_contamination_report(documents, leaks)

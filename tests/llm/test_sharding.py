"""Tests for slot numbering and for SQL jump consistent hashing against a big-integer reference."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.llm import reports, sharding
from tests.llm.corpora import documents, edge_case_documents, read_parquet_rows
from tests.support import table


def expected_shard(state, shard_count):
    shard, next_shard = 0, 0
    while next_shard < shard_count:
        shard = next_shard
        state = (state * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((state >> 33) + 1)))
    return shard


def assert_slots_are_contiguous(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_jump_hash_wraps_on_64_bit_overflow(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 8, 9, 1000, sharding.MAX_SHARDS]
    seeds = [0, 1, -1, 2**32 - 1, 2**63 - 1, -(2**63), 2**32 - 1 - 2**63, 2**63 - 2**32]
    seeds += [rng.randrange(-(2**63), 2**63) for _ in range(500)]
    df = table(spark, zip(seeds), seed="bigint")
    actual = df.select(
        *(sharding.jump_hash(F.col("seed"), count) for count in shard_counts)
    ).collect()
    assert actual == [
        tuple(expected_shard(seed, count) for count in shard_counts) for seed in seeds
    ]


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    moved_df = sharding.find_rows_to_move(spark.range(50_000).toDF("doc_id"), 8, 10)
    moved_counts = dict(moved_df.groupBy("new_shard").count().collect())
    assert moved_counts.keys() == {8, 9} and all(
        4700 < count < 5300 for count in moved_counts.values()
    )


def test_document_shards_on_sample_corpus(spark, sample_feeds):
    result_df = reports.document_shards(spark, sample_feeds)
    actual = result_df.collect()
    rows = read_parquet_rows(sample_feeds, "documents", "doc_id", "text")
    encoded = ((doc_id, text.encode()) for doc_id, text in rows)
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "key") for doc_id, data in encoded
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert {row.shard for row in actual} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in actual)
    assert_slots_are_contiguous(actual)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_assign_shards_handles_edge_cases_and_empty_input(spark):
    actual = sharding.assign_shards(
        documents(spark, edge_case_documents() * 2), 3
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        edge_case_documents() * 2
    )
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row.doc_id for row in actual}
    )
    assert {row["count"] for row in actual} == {"count"}
    assert_slots_are_contiguous(actual)
    assert sharding.assign_shards(documents(spark, []), 3).collect() == []


def test_skewed_key_is_written_in_slot_order(spark, tmp_path):
    df = spark.range(900).selectExpr("id AS doc_id", "IF(id % 3 = 0, 0, id) AS source")
    sharding.write_shards(
        sharding.assign_shards(df, 2, key="source"), str(tmp_path / "shards")
    )
    shard_sizes = []
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        parts = (
            pq.ParquetFile(path).read() for path in sorted(shard_dir.glob("*.parquet"))
        )
        slots = [slot for part in parts for slot in part["slot"].to_pylist()]
        assert slots == list(range(len(slots)))
        shard_sizes.append(len(slots))
    assert len(shard_sizes) == 2 and sum(shard_sizes) == 900

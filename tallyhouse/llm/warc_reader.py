"""Read plain and gzipped WARC files in parallel, verifying every record boundary.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
task therefore only reports *candidates*: offsets that look like a record start, along with the
offset where the next record would start. The real records are those on the chain that begins at the
file's first byte. Pointer jumping finds that chain, first within each task's byte range and then
across ranges, in a number of steps logarithmic in the file size. No payload is shuffled.

In a gzipped file the candidates are gzip members, usually one per record. A file that was
compressed as a whole is a single member, which one task reads as a stream.

Executors read byte ranges through `pyarrow.fs`, which supports local and mounted filesystems, HDFS
and the common object stores.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import arrays, warc_records
from tallyhouse.llm.tables import CorpusWorkspace, map_batches
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import scratch_table

RANGE_BYTES = 16 << 20

_LINKS_SCHEMA = "path string, size long, offset long, successor long"
_RECORDS_SCHEMA = "path string, offset long, headers map<string, string>, http_head binary, payload binary"


class CorruptArchiveError(ValueError):
    """Raised when the chain of valid records stops before the end of the file."""

    def __init__(self, path: str, offset: int):
        self.path, self.offset = path, offset
        super().__init__(f"{path} has no complete WARC record at byte {offset}")


def read_records(
    spark: SparkSession,
    path: str,
    *,
    salvage: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read the records from a WARC 1.0 or 1.1 file, or from a directory of such files.

    Gzip is detected from a file's magic bytes; a gzipped record reports the offset of its member.
    A record may span multiple byte ranges, and an empty file has no records. Raises
    `CorruptArchiveError` if a file is truncated, fails a checksum or contains non-WARC data. If
    `salvage` is set, the records or members before the corruption are returned instead.

    Returns:
        Each record's ``path`` and ``offset``, its ``headers`` keyed by lowercase name (last value
        for duplicates), and its block, split into ``http_head`` (null unless HTTP) and ``payload``.
    """
    files_df = spark.read.format("binaryFile").load(path)
    archives = files_df.selectExpr(
        "_metadata.file_path AS path", "length AS size"
    ).filter("size > 0")
    ranges = archives.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {range_bytes:d}L)) AS start"
    )
    with CorpusWorkspace(spark) as workspace:
        links = workspace.table(
            "links",
            _map_byte_ranges(ranges, partial(_scan, range_bytes), _LINKS_SCHEMA),
        )
        spans = scratch_table(_find_reachable_links(links, workspace))
    if not salvage:
        _validate_archives_complete(archives, spans)
    return _map_byte_ranges(spans.drop("size"), _read_span, _RECORDS_SCHEMA)


def _map_byte_ranges(
    ranges: DataFrame, read_fn: Callable[..., Iterator[dict]], schema: str
) -> DataFrame:
    """Repartition the byte ranges and call `read_fn` with each row as keyword arguments."""

    def read_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        return (columns for row in batch.to_pylist() for columns in read_fn(**row))

    repartitioned_df = ranges.repartition(
        get_shuffle_partitions(ranges.sparkSession), *ranges.columns
    )
    return map_batches(repartitioned_df, read_batch, schema)


def _open(path: str) -> pa.NativeFile:
    uri = urlsplit(path)
    if uri.scheme == "file":
        return pyarrow.fs.LocalFileSystem().open_input_file(unquote(uri.path))
    filesystem, file_path = pyarrow.fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", path)
    )
    return filesystem.open_input_file(file_path)


def _scan(range_bytes: int, path: str, size: int, start: int) -> Iterator[dict]:
    """Link each candidate in a range to the offset where its chain exits the range or breaks."""
    with _open(path) as file:
        source = warc_records.FileRange(
            file, start, range_bytes + warc_records.MAX_HEADER_BYTES
        )
        candidates = list(
            warc_records.find_record_candidates(source, start + range_bytes)
        )
    offsets, next_offsets = np.array(candidates, np.int64).reshape(-1, 2).T
    next_indices = np.searchsorted(offsets, next_offsets)
    last_indices = arrays.find_chain_roots(
        np.where(np.isin(next_offsets, offsets), next_indices, np.arange(len(offsets)))
    )
    yield {
        "path": [path] * len(offsets),
        "size": [size] * len(offsets),
        "offset": offsets,
        "successor": next_offsets[last_indices],
    }


def _find_reachable_links(links: DataFrame, workspace: CorpusWorkspace) -> DataFrame:
    """Return the links reachable from the start of each file, at most one per byte range.

    In each iteration, every reachable link marks its target as reachable, and all pointers then
    jump twice as far. A dangling pointer is set to a sentinel offset past the end of the file,
    unique per link to avoid join key skew.
    """
    join_keys = ["path", "offset"]
    entry_points = links.selectExpr(
        "path", "explode(array(0L, successor)) AS offset"
    ).distinct()
    initial_exprs = ("*", "successor AS pointer", "offset = 0 AS is_reached")
    state = workspace.table(
        "chain_0",
        links.join(entry_points, join_keys, "semi").selectExpr(*initial_exprs),
    )
    for step in count(1):
        if state.filter("offset = 0 AND pointer < size").isEmpty():
            break
        reached_offsets = state.filter("is_reached").selectExpr(
            "path", "pointer AS offset", "true AS is_hit"
        )
        next_pointers = state.selectExpr(
            "path", "offset AS pointer", "pointer AS onward"
        )
        next_state = (
            state.join(reached_offsets.distinct(), join_keys, "left")
            .join(next_pointers, ["path", "pointer"], "left")
            .selectExpr(
                *links.columns,
                "coalesce(onward, size + offset) AS pointer",
                "is_reached OR is_hit IS NOT NULL AS is_reached",
            )
        )
        state = workspace.table(f"chain_{step % 2}", next_state)
    return state.filter("is_reached").select(*links.columns)


def _validate_archives_complete(archives: DataFrame, spans: DataFrame) -> None:
    reached_offsets = archives.withColumn("successor", F.lit(0)).unionByName(
        spans.drop("offset")
    )
    chain_ends = reached_offsets.groupBy("path", "size").agg(
        F.expr("max(successor) AS end")
    )
    first_corrupt = (
        chain_ends.filter("end < size").selectExpr("min(struct(path, end))").first()[0]
    )
    if first_corrupt:
        raise CorruptArchiveError(*first_corrupt)


def _read_span(path: str, offset: int, successor: int) -> Iterator[dict]:
    """Parse a verified span of complete records, yielding batches of about `RANGE_BYTES`."""
    column_names = ("path", "offset", "headers", "http_head", "payload")
    rows = []
    buffered_bytes = 0
    with _open(path) as file:
        source = warc_records.FileRange(file, offset, successor - offset)
        for record_offset, record in warc_records.records(source):
            rows.append((path, record_offset, *record.contents()))
            buffered_bytes += record.size
            if buffered_bytes >= RANGE_BYTES:
                yield dict(zip(column_names, zip(*rows)))
                rows, buffered_bytes = [], 0
    if rows:
        yield dict(zip(column_names, zip(*rows)))

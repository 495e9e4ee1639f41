"""Store web pages as WARC 1.1 files, deduplicating large payloads."""

import gzip
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.shipping import ship_library
from tallyhouse.llm.warc_reader import read_records
from tallyhouse.llm.warc_records import BLANK_LINE
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import Workspace, scratch_table

MIN_SHARED_BYTES = 1000

# Profile URI that the WARC spec defines for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FALLBACK_URL = "about:blank"


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_shared_bytes: int = MIN_SHARED_BYTES,
    captured_at: datetime | None = None,
    *,
    compress: bool = False,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    When pages share a payload of at least `min_shared_bytes`, the page with the highest id is
    written as a response and the others as revisits of it. A page with a null id is always a
    response. Duplicate rows produce duplicate records, null html becomes an empty string, a null
    url becomes ``about:blank``, and extra columns are ignored. Files are committed by Spark's
    built-in writer, so task retries are safe.

    Args:
        compress: Write each record as a separate gzip member, so that files remain splittable.
    """
    hashed_pages = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        f"{_sanitise_url('CAST(url AS STRING)')} AS url",
        "coalesce(CAST(html AS STRING), '') AS html",
    ).selectExpr("*", "sha1(html) AS digest")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with Workspace(pages.sparkSession) as workspace:
        large_pages = hashed_pages.filter(
            f"octet_length(html) >= {min_shared_bytes:d} AND page_id IS NOT NULL"
        )
        revisits = _find_revisits(
            workspace.table("large", large_pages.drop("html")), workspace
        )
        # Each page matches at most one row. Pages are not shuffled if revisits can be broadcast.
        records = hashed_pages.join(revisits, ["page_id", "digest"], "left").selectExpr(
            _record(warc_date)
        )
        _write_records(records.toDF("record"), output_dir, compress)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from WARC files, each with its own stored ``payload``.

    The other columns are ``page_id``, ``url``, ``record_type``, ``record_id`` and, for a revisit,
    the ``original_id`` of the record that it refers to.
    """
    return (
        read_records(spark, path)
        .selectExpr(
            "try_cast(headers['page-id'] AS BIGINT) AS page_id",
            "headers['warc-target-uri'] AS url",
            "headers['warc-type'] AS record_type",
            "headers['warc-record-id'] AS record_id",
            "headers['warc-refers-to'] AS original_id",
            "payload",
        )
        .filter("record_type IN ('response', 'revisit')")
    )


def resolve_revisits(captures: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its original response, whose page id becomes ``refers_to``.

    The columns can be the payload itself or values derived from it, which is much cheaper. They are
    null for a revisit whose response is not in `captures`.
    """
    captures = scratch_table(captures)
    responses, revisits = (
        captures.filter(f"record_type {op} 'revisit'") for op in ("!=", "=")
    )
    originals = (
        responses.withColumn("original_id", F.col("record_id"))
        .join(revisits.select("original_id").distinct(), "original_id", "semi")
        .groupBy("original_id")
        .agg(
            F.max(F.struct(F.col("page_id").alias("refers_to"), *columns)).alias(
                "original"
            )
        )
        .select("original_id", "original.*")
    )
    resolved = lookup(
        revisits.drop(*columns), scratch_table(originals), ["original_id"]
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _find_revisits(large_pages: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the ``page_id``, ``digest`` and ``original`` page of each revisit."""
    agg_exprs = ("min(page_id) AS least_id", "max(struct(page_id, url)) AS original")
    shared_digests = (
        large_pages.groupBy("digest")
        .agg(*map(F.expr, agg_exprs))
        .filter("least_id < original.page_id")
    )
    duplicates = lookup(
        large_pages, workspace.table("shared", shared_digests), ["digest"], "inner"
    )
    revisits = duplicates.filter("page_id < original.page_id").select(
        "page_id", "digest", "original"
    )
    return workspace.table("revisits", revisits.distinct())


def _write_records(records: DataFrame, output_dir: str, compress: bool) -> None:
    """Write records with the text writer, using the line separator as each one's trailing bytes."""
    if compress:
        ship_library(records.sparkSession)
        gzip_member = F.udf(_gzip_without_last_byte, "binary", useArrow=True)(
            F.col("record").cast("binary")
        )
        records = records.select(gzip_member.cast("string"))
    line_sep = "\0" if compress else BLANK_LINE.decode()
    records.write.text(output_dir, compression="none", lineSep=line_sep)


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero, the most significant byte of the size field.

    For records of 16 MB or more that byte is non-zero, so an empty gzip member is appended first.
    """
    member = gzip.compress(record + BLANK_LINE, compresslevel=6, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _sanitise_url(url_expr: str) -> str:
    """Build SQL that percent-encodes whitespace in a URL to prevent header injection."""
    for char in "\t\n\r ":
        url_expr = f"replace({url_expr}, chr({ord(char)}), '%{ord(char):02X}')"
    return f"coalesce(nullif({url_expr}, ''), '{_FALLBACK_URL}')"


def _record_id(page_id_expr: str, url_expr: str) -> str:
    """Build SQL for a name-based UUID, so a revisit can derive its original's id without a lookup."""
    hash_expr = f"md5(concat_ws(' ', {page_id_expr}, {url_expr}, digest))"
    uuid_format_args = (
        "'(.{8})(.{4}).(.{3}).(.{3})(.{12})', '<urn:uuid:$1-$2-3$3-8$4-$5>'"
    )
    return f"regexp_replace({hash_expr}, {uuid_format_args})"


def _record(warc_date: str) -> str:
    def if_revisit(value: str, otherwise: str = "NULL") -> str:
        return f"IF(original IS NULL, {otherwise}, {value})"

    http_headers = (
        r"concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n', "
        r"'Content-Length: ', octet_length(html), '\r\n\r\n')"
    )
    body = if_revisit("''", "html")
    warc_headers = {
        "WARC-Type": if_revisit("'revisit'", "'response'"),
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": f"'{warc_date}'",
        "WARC-Target-URI": "url",
        "WARC-Payload-Digest": "concat('sha1:', digest)",
        "WARC-Profile": if_revisit(f"'{_REVISIT_PROFILE}'"),
        "WARC-Refers-To": if_revisit(_record_id("original.page_id", "original.url")),
        "WARC-Refers-To-Target-URI": if_revisit("original.url"),
        "WARC-Refers-To-Date": if_revisit(f"'{warc_date}'"),
        "Page-ID": "page_id",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": f"octet_length({http_headers}) + octet_length({body})",
    }
    header_lines = ", ".join(
        f"concat('{name}: ', {value})" for name, value in warc_headers.items()
    )
    return rf"concat(concat_ws('\r\n', 'WARC/1.1', {header_lines}), '\r\n\r\n', {http_headers}, {body})"

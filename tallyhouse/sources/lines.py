"""Read text files with line numbers, so that errors can point to the malformed line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.sources import files
from tallyhouse.sources.scratch import scratch_table

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read numbered lines from ``<name>.parquet``, falling back to text files under ``<name>``."""
    parquet_path = files.join_path(folder, f"{name}.parquet")
    if files.exists(spark, parquet_path):
        return spark.read.schema(LINE_SCHEMA).parquet(parquet_path)
    return number_lines(spark, files.join_path(folder, name))


def number_lines(
    spark: SparkSession, path: str | list[str], separator: str | None = None
) -> DataFrame:
    """Read text files and number their lines, starting from 1 in each file.

    Large files are read in blocks by multiple tasks. Each task numbers the lines within its block,
    and only the per-block line counts are shuffled to compute each block's offset. If `separator`
    is omitted, all standard line endings are recognized.
    """
    block_keys = ["file_name", "block_start"]
    lines = scratch_table(
        spark.read.text(path, lineSep=separator).selectExpr(
            "_metadata.file_name AS file_name",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    cumulative_count = (
        "sum(row_count) OVER (PARTITION BY file_name ORDER BY block_start)"
    )
    block_offsets = scratch_table(
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("row_count"), F.max("serial").alias("last_serial"))
        .selectExpr(
            *block_keys, "row_count", f"{cumulative_count} - last_serial AS shift"
        )
    )
    with_offsets = lookup(
        lines,
        block_offsets.drop("row_count"),
        block_keys,
        "inner",
        sizes=lambda: block_offsets,
    )
    return with_offsets.selectExpr(
        "file_name", "serial + shift AS line_no", "line_text"
    )

"""Distribute a full load for a partitioned write, minimizing small files and shuffled rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.quoting import identifier
from tallyhouse.operators.skew import get_heaviest_keys, key_sizes
from tallyhouse.session import settings, get_conf_bytes
from tallyhouse.sources import files

# Minimum number of rows a task must hold for one partition to justify a separate output file.
ROWS_PER_RUN = 50_000
# Maximum concurrent file writers per task. A task only sorts its rows if it has more partitions.
OPEN_FILES = 128
# Limits the size of that sort: Parquet rows take over ten times their on-disk size in memory.
TASK_BYTES = 16 << 20

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def gathered(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield `rows` clustered by `column`. Write the result inside the ``with`` block.

    If a Parquet file already holds many rows with the same value, as in a date-sorted extract,
    those rows stay in the task that reads them. All other rows are shuffled, regardless of volume.
    """
    spark = rows.sparkSession
    max_partition_bytes = min(
        get_conf_bytes(spark, _MAX_PARTITION_BYTES_SETTING), TASK_BYTES
    )
    source_df = _with_file_metadata(rows, max_partition_bytes)
    if source_df is None:
        yield rows.hint("rebalance", column)
        return
    with settings(
        spark,
        {
            _MAX_PARTITION_BYTES_SETTING: str(max_partition_bytes),
            _MAX_FILE_WRITERS_SETTING: str(OPEN_FILES),
        },
    ):
        key_counts = key_sizes(source_df, ["_file", "_block", column])
        clustered_keys = get_heaviest_keys(
            key_counts.filter(f"row_count >= {ROWS_PER_RUN}"), "row_count"
        )
        clustered_df, unclustered_df = (
            source_df.join(F.broadcast(clustered_keys), ["_file", column], how).select(
                *map(identifier, rows.columns)
            )
            for how in ("semi", "anti")
        )
        yield clustered_df.union(unclustered_df.hint("rebalance", column))


def _with_file_metadata(rows: DataFrame, max_partition_bytes: int) -> DataFrame | None:
    """Add ``_file`` and ``_block`` to rows read directly from large Parquet input, else return None."""
    paths = list(map(unquote, rows.inputFiles()))
    is_parquet = all(path.endswith(".parquet") for path in paths)
    if not is_parquet or files.fits_size_limit(
        rows.sparkSession, paths, max_partition_bytes
    ):
        return None
    try:
        metadata = rows.metadataColumn("_metadata")
        return rows.withColumns(
            {"_file": metadata.file_path, "_block": metadata.file_block_start}
        )
    except AnalysisException:
        return None

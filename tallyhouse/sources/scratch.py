"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import WarehouseError
from tallyhouse.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_workspace: ContextVar["Workspace | None"] = ContextVar(
    "passing_results", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's configured checkpoint folder.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise WarehouseError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint folder. It is deleted on application exit."""
    return files.TemporaryFolder(spark, get_checkpoint_folder(spark), "tallyhouse").path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame and truncate its lineage."""
    if _active_workspace.get():
        return scratch_table(rows)
    folder = get_checkpoint_folder(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


class Workspace:
    """Named scratch tables. Recurring jobs reuse the names so that old data does not accumulate.

    The tables are deleted on application exit or, if used as a context manager, when the block ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = files.TemporaryFolder(
            spark, get_checkpoint_folder(spark), "tallyhouse"
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the named scratch table with `rows` and read it back."""
        path = files.join_path(self._folder.path, name)
        rows.write.mode("overwrite").parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but writes Parquet so that downstream joins get accurate size statistics."""
    return (_active_workspace.get() or Workspace(rows.sparkSession)).table(
        uuid.uuid4().hex, rows
    )


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints and scratch tables this thread created inside the block."""
    with Workspace(spark) as workspace:
        token = _active_workspace.set(workspace)
        try:
            yield
        finally:
            _active_workspace.reset(token)

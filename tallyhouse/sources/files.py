"""File utilities for any file system available through the cluster's Hadoop configuration."""

import json
import uuid
from collections.abc import Iterable
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tallyhouse.errors import WarehouseError


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if the file already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def move_parts(spark: SparkSession, source: str, target: str) -> None:
    """Move Spark's uniquely named part files from `source` to `target`."""
    fs, pattern = _resolve(spark, join_path(source, "part-*"))
    for status in fs.globStatus(pattern) or []:
        _, target_path = _resolve(spark, join_path(target, status.getPath().getName()))
        if not fs.rename(status.getPath(), target_path):
            raise WarehouseError(f"cannot move the files of {source} to {target}")


class TemporaryFolder:
    """A uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = join_path(parent, f"{label}_{uuid.uuid4().hex}")
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def fits_size_limit(spark: SparkSession, paths: Iterable[str], limit: int) -> bool:
    """Return whether the total size of the files and folders is at most `limit` bytes."""
    for path in paths:
        fs, hadoop_path = _resolve(spark, path)
        limit -= fs.getContentSummary(hadoop_path).getLength()
        if limit < 0:
            return False
    return True


def parquet_row_count(spark: SparkSession, path: str) -> int:
    """Read a Parquet file's row count from its footer, without running a Spark job."""
    parquet, (_, hadoop_path) = spark._jvm.org.apache.parquet.hadoop, _resolve(
        spark, path
    )
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRecordCount()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata fingerprint that changes when a file or folder is redelivered."""
    fs, hadoop_path = _resolve(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    metadata = (
        summary.getFileCount(),
        summary.getLength(),
        status.getModificationTime(),
    )
    return f"{status.getPath().toString()} {metadata}"


class Journal:
    """A commit log of versioned JSON entries in a folder. The latest entry is the current state.

    Each entry is written to a temporary file and then renamed, so readers never see a partial write.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._seen = 0

    def _entry(self, version: int) -> str:
        return join_path(self._folder, f"{version:012d}.json")

    def last(self) -> tuple[int, dict[str, Any]]:
        """Return the version and content of the latest entry, or ``(0, {})`` if there is none.

        Versions are contiguous, so an exponential search finds it without listing the folder.
        """
        version, stride = self._seen, 1
        while stride:
            if exists(self._spark, self._entry(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if not version:
            return 0, {}
        self._seen = version
        fs, hadoop_path = _resolve(self._spark, self._entry(version))
        with closing(fs.open(hadoop_path)) as stream:
            return version, json.loads(stream.readAllBytes())

    def add(self, version: int, content: dict[str, Any]) -> None:
        """Commit an entry. Fails if another job has already committed this version."""
        fs, temp_path = _resolve(
            self._spark, join_path(self._folder, f"{uuid.uuid4().hex}.draft")
        )
        _, entry_path = _resolve(self._spark, self._entry(version))
        write_bytes(
            self._spark, temp_path.toString(), json.dumps(content, indent=1).encode()
        )
        if fs.exists(entry_path) or not fs.rename(temp_path, entry_path):
            raise WarehouseError(f"another job is writing to {self._folder}")

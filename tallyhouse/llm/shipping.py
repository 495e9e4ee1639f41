"""Distribute the library to executors that do not have it installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import tallyhouse
from tallyhouse.sources import files
from tallyhouse.sources.scratch import create_scratch_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source files to current and future executors, once per application."""
    package_dir = Path(tallyhouse.__file__).parent
    context = spark.sparkContext
    with _lock:
        # If the package is not a directory, it was already shipped as an archive via --py-files.
        if context in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = files.qualify_path(
            spark,
            files.join_path(create_scratch_folder(spark), "tallyhouse_sources.zip"),
        )
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
        _shipped_contexts.add(context)

"""Helpers for the operators' input document tables and large intermediate tables."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.quoting import identifier
from tallyhouse.llm import arrays
from tallyhouse.llm.shipping import ship_library
from tallyhouse.session import settings
from tallyhouse.sources import files
from tallyhouse.sources.scratch import Workspace

SLICE_BYTES = 512 << 10

_LOW_DISK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(files.join_path(corpus_dir, f"{name}.parquet"))


class CorpusWorkspace(Workspace):
    """A workspace that writes zstd-compressed scratch tables and cleans up their shuffle files."""

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named scratch table with `df` and read it back."""
        with settings(df.sparkSession, _LOW_DISK_CONF):
            return super().table(name, df)


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to their standard types, plus any `extra_cols`."""
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def select_texts_with_id(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Apply `select_id_and_text` and drop rows with a null id."""
    return select_id_and_text(documents, *extra_cols).where("doc_id IS NOT NULL")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each id. A join on the id can reuse this shuffle.

    Ties are broken by the remaining columns, in order and compared as strings, so that a retried
    task keeps the same row.
    """
    extra_cols = (
        identifier(name) for name in documents.columns if name not in ("doc_id", "text")
    )
    tiebreakers = (F.col(name).cast("string").desc() for name in extra_cols)
    row_num_col = temp_column_name()
    window = Window.partitionBy("doc_id").orderBy(F.desc("text"), *tiebreakers)
    ranked_df = documents.where("doc_id IS NOT NULL").withColumn(
        row_num_col, F.row_number().over(window)
    )
    return ranked_df.where(f"{row_num_col} = 1").drop(row_num_col)


def restore_columns(documents: DataFrame, df: DataFrame) -> DataFrame:
    """Select the columns of `documents` from `df`, restoring the order a join may have changed."""
    return df.select(*map(identifier, documents.columns))


def make_table_builder(schema: str) -> Callable[[dict], pa.Table]:
    """Return an executor-side function that builds an Arrow table with the given Spark schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(columns, arrow_schema)


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a column into slices of about `slice_bytes` bytes to bound memory usage."""
    return arrays.slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, slice_bytes
    )


def map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `batch_fn` to each Arrow batch and build a DataFrame from the column dicts it yields."""
    ship_library(df.sparkSession)
    build_table = make_table_builder(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in batch_fn(batch):
                yield from build_table(columns).to_batches()

    return df.mapInArrow(process_batches, schema)


def with_text_metrics(
    documents: DataFrame,
    compute_metrics: Callable[[pa.Array], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by calling `compute_metrics` on each slice of the texts."""
    ship_library(documents.sparkSession)
    build_table = make_table_builder(schema)
    metrics_type = StructType.fromDDL(schema)
    metrics_col = temp_column_name()

    @F.arrow_udf(metrics_type)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        tables = [
            build_table(compute_metrics(texts[chunk]))
            for chunk in iter_text_slices(texts, slice_bytes)
        ]
        return pa.concat_tables(tables).to_struct_array().combine_chunks()

    # Mark the UDF nondeterministic so that a filter on a new column does not evaluate it twice.
    metrics_expr = metrics_udf.asNondeterministic()(F.col("text").cast("string"))
    columns = {name: F.col(metrics_col)[name] for name in metrics_type.names}
    return (
        documents.withColumn(metrics_col, metrics_expr)
        .withColumns(columns)
        .drop(metrics_col)
    )

"""Writing small deliveries and comparing results."""

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import compress
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.crosscheck import expand_placeholders
from tallyhouse.operators import joins, skew
from tallyhouse.schemas import (
    COUNTRY_CODES,
    CUSTOMER_UPDATES,
    FEEDS,
    NEXT_PRODUCTS,
    SALES_UPDATES,
    STAR_TABLES,
)
from tallyhouse.session import settings

_LINES_SCHEMA = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
_TABLE_SCHEMAS = {
    feed.name: feed.delivered_types
    for feed in (*FEEDS, NEXT_PRODUCTS, CUSTOMER_UPDATES, SALES_UPDATES, COUNTRY_CODES)
} | {"sales_csv": _LINES_SCHEMA, "cust_csv": _LINES_SCHEMA}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(
    types: Mapping[str, str], rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Rows given as tuples, or as mappings that leave out their nulls."""
    schema = pa.schema({name: _ARROW_TYPES[kind] for name, kind in types.items()})
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], **types: str
) -> DataFrame:
    """A DataFrame of literal rows."""
    return spark.createDataFrame(
        create_arrow_table(types, rows),
        ", ".join(f"{name} {kind}" for name, kind in types.items()),
    )


def create_fact_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """A fact table of rows that name only the columns that matter."""
    return table(spark, rows, **STAR_TABLES["fact_sales"])


def write_feed(path: Path, name: str, rows: Iterable[Sequence | Mapping]) -> None:
    """Write rows of the named feed as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(_TABLE_SCHEMAS[name], rows), path)


def write_feeds(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """A folder with all feeds as Parquet; those that are not given are empty."""
    for name in _TABLE_SCHEMAS:
        write_feed(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_csv_feeds(folder: Path, **tables: Iterable[Sequence]) -> str:
    """A folder with just the given feeds, as CSV files with headers."""
    folder.mkdir(exist_ok=True)
    for feed in FEEDS:
        if feed.name in tables:
            with open(
                folder / feed.file_name, "w", newline="", encoding="utf-8"
            ) as file:
                csv.writer(file).writerows([feed.columns, *tables[feed.name]])
    return str(folder)


def read_feed_rows(folder: str, name: str) -> list[dict]:
    """The rows of a Parquet feed."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def run_sql(folder: str, statement: str) -> pa.Table:
    """The result of a DuckDB statement, which may use placeholders, over a folder of feeds."""
    with duckdb.connect() as connection:
        for name in _TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(expand_placeholders(statement)))


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Rows of any origin as plain tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*rows.to_pydict().values())
    return [tuple(row) for row in rows]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: pa.Table | Iterable
) -> None:
    """The same rows, as often, in any order. Doubles may differ in their last digits."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(map(_values_equal, found, wanted)), (
            found,
            wanted,
        )
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(actual: DataFrame, folder: str, statement: str) -> None:
    """The columns and rows that a DuckDB statement gives."""
    expected = run_sql(folder, statement)
    assert actual.columns == expected.column_names, (
        actual.columns,
        expected.column_names,
    )
    assert_same_rows(actual, expected)


def get_last_physical_plan(spark: SparkSession) -> str:
    """The physical plan of the last action, which for a write cannot be had from `explain`."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().physicalPlanDescription()


def _sort_key(row: tuple) -> tuple:
    """Exact values first, so that doubles that differ slightly cannot change the order."""
    is_double = [isinstance(value, float) and not math.isnan(value) for value in row]
    exact = [None if double else repr(value) for value, double in zip(row, is_double)]
    return repr(exact), list(compress(row, is_double))


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Make a few rows behave like huge tables: nothing is broadcast and heavy keys are split."""
    with (
        patch.multiple(skew, SAMPLE_FRACTION=0.5, HEAVY_ROWS=8),
        patch.multiple(joins, ROWS_PER_TILE=3),
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield

"""Synthetic test documents and pure Python reference implementations of the basic rules."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import llm
from tests.support import table

# Names that the operators use for intermediate and output columns.
CLASHING_NAMES = (
    "batch start end home spans tokens count score rejected kept n_words shard slot draw digest"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghié") -> str:
    """Generate ``num_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return null, empty, blank and very long texts, duplicate texts, rows and ids, and a null id."""
    long_text = random_text(1, 40_000)
    duplicate_text = random_text(2, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "oNE"),
        (6, long_text),
        (7, f"{random_text(3, 20)}\n{long_text[-3000:]}"),
        (8, duplicate_text),
        (8, duplicate_text),
        (-9, duplicate_text),
        (10, random_text(4, 30)),
        (10, random_text(5, 30)),
        (10, None),
        (None, random_text(6, 30)),
        (11, "x" * 5000),
        (12, "日本語の文章。" * 40 + "\x00 É 😀"),
        (2**62, "echo " * 300),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ids and texts, with extra columns to expose name collisions."""
    extra_columns = {name: F.lit(name) for name in [*CLASHING_NAMES, "odd name.x"]}
    return table(spark, rows, doc_id="bigint", text="string").withColumns(extra_columns)


def max_text_by_id(rows: Iterable[Sequence]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null id, ordered by id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return words((text or "").translate(_LOWER))


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def run_reference_sql(query_name: str, data_dir: str, table_name: str) -> pa.Table:
    """Run one of the package's SQL queries in DuckDB against a Parquet table in ``data_dir``."""
    statement = (
        Path(llm.__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return pa.table(connection.sql(statement))

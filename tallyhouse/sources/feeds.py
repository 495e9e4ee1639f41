"""Locate and read source feed files.

A feed arrives as CSV with a header or as Parquet, either as a single file or as a folder with the
same name. Both formats are read into the feed's delivered types, without cleaning the values.
"""

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import MissingColumnError, MissingFeedError
from tallyhouse.functions import csv_fields
from tallyhouse.functions.missing import has_value, require_parsed
from tallyhouse.functions.quoting import identifier, literal, to_schema_ddl
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.schemas import Feed, ColumnKind
from tallyhouse.sources import files
from tallyhouse.sources.csv_files import read_csv

_INTEGER_PATTERN = literal(r"^[+-]?[0-9]++\z")
_NUMBER_PATTERN = literal(
    r"(?i)^[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity)\z"
)


def locate_feeds(spark: SparkSession, folders: Mapping[Feed, str]) -> dict[Feed, str]:
    """Return each feed's path in its folder. Raises `MissingFeedError` listing all missing files."""
    paths = {feed: _find(spark, folder, feed) for feed, folder in folders.items()}
    missing = [
        files.join_path(folders[feed], feed.file_name)
        for feed in paths
        if not paths[feed]
    ]
    if missing:
        raise MissingFeedError(missing)
    return paths


def _find(spark: SparkSession, folder: str, feed: Feed) -> str | None:
    names = (f"{feed.name}.parquet", feed.file_name, feed.file_name.lower())
    paths = (files.join_path(folder, name) for name in names)
    return next((path for path in paths if files.exists(spark, path)), None)


def is_csv(path: str) -> bool:
    """Return whether a feed path refers to CSV rather than Parquet."""
    return path.rstrip("/").lower().endswith(".csv")


def read_feed(
    spark: SparkSession,
    path: str,
    feed: Feed,
    rules: Rules = DEFAULT_RULES,
    *,
    extra_columns: bool = False,
) -> DataFrame:
    """Read a feed's raw rows, resolving columns by name regardless of order or case.

    With `extra_columns`, undeclared columns are included after the declared ones. Raises
    `MissingColumnError` if a declared column is missing.
    """
    if not is_csv(path):
        if extra_columns:
            return _reorder_columns(spark.read.parquet(path), path, feed)
        _require_columns(spark, path, feed, files.fingerprint(spark, path))
        return spark.read.schema(to_schema_ddl(feed.delivered_types)).parquet(path)
    raw_df = _reorder_columns(read_csv(spark, [path], feed.columns), path, feed)
    if not extra_columns:
        return cast_fields(raw_df.select(*feed.columns), feed, rules)
    return cast_fields(_cast_extra_columns(raw_df, feed, rules), feed, rules)


@lru_cache(maxsize=256)
def _require_columns(
    spark: SparkSession, path: str, feed: Feed, fingerprint: str
) -> None:
    """Check Parquet files for the feed's columns. Cached by `fingerprint`, as it runs a Spark job."""
    _reorder_columns(spark.read.parquet(path), path, feed)


def _cast_extra_columns(df: DataFrame, feed: Feed, rules: Rules) -> DataFrame:
    """Cast undeclared CSV columns to the type configured in `rules`, or else to an inferred type.

    The inferred type is ``bigint`` for integers with no missing values, ``double`` for other
    numeric columns, and ``string`` otherwise.
    """
    configured_types = {
        name.lower(): dtype for name, dtype in rules.column_types.items()
    }
    types = {
        name: configured_types.get(name.lower())
        for name in df.columns[len(feed.columns) :]
    }
    if untyped_columns := [name for name, dtype in types.items() if not dtype]:
        inferred_types = df.selectExpr(
            *(_infer_type_expr(identifier(name), rules) for name in untyped_columns)
        )
        types.update(zip(untyped_columns, inferred_types.first()))

    def cast_column(name: str) -> Column:
        column = identifier(name)
        error_message = f"unreadable value in {name}"
        parsed = f"try_cast({column} AS {types[name]})"
        return F.expr(require_parsed(parsed, column, error_message, rules.null_tokens))

    return df.withColumns({name: cast_column(name) for name in types})


def _infer_type_expr(column: str, rules: Rules) -> str:
    is_present = has_value(column, rules.null_tokens)
    is_integer = f"{is_present} AND {column} RLIKE {_INTEGER_PATTERN} AND try_cast({column} AS BIGINT) IS NOT NULL"
    return f"""CASE WHEN any({is_present} AND {column} NOT RLIKE {_NUMBER_PATTERN}) THEN 'string'
                    WHEN any(NOT ({is_integer})) THEN 'double' ELSE 'bigint' END"""


def _reorder_columns(df: DataFrame, path: str, feed: Feed) -> DataFrame:
    source_columns = {name.lower(): identifier(name) for name in df.columns}
    missing = [name for name in feed.columns if name not in source_columns]
    if missing:
        raise MissingColumnError(path, missing)
    declared_columns = [
        f"{source_columns.pop(name)} AS {name}" for name in feed.columns
    ]
    return df.selectExpr(*declared_columns, *source_columns.values())


def cast_fields(df: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cast CSV strings to the feed's delivered types. An unparseable number fails the job."""
    return df.selectExpr(
        *(
            (
                f"{_cast_field_expr(name, feed.columns[name], rules)} AS {name}"
                if name in feed.columns
                else identifier(name)
            )
            for name in df.columns
        )
    )


def _cast_field_expr(name: str, kind: ColumnKind, rules: Rules) -> str:
    if kind.delivered_type == "string":
        return name
    if kind is ColumnKind.COMPACT_DATE:
        date_number = csv_fields.parse_date_number(name)
        return f"CASE WHEN {has_value(name, rules.null_tokens)} THEN {date_number} END"
    if kind is ColumnKind.WHOLE:
        parsed = csv_fields.parse_integer(name)
    else:
        parsed = f"try_cast({name} AS {kind.delivered_type})"
    return require_parsed(
        parsed, name, f"unreadable value in {name}", rules.null_tokens
    )

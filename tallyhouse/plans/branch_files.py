"""Load the branches' CSV files, which differ in layout and may contain malformed lines.

Spark's CSV reader applies one header to all files and does not report where a malformed line is.
Here each line is joined with the header of its own file, and is either loaded or quarantined with
its file name, line number and reject reason. These files have no multiline records.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import csv_fields
from tallyhouse.functions.missing import has_value
from tallyhouse.functions.quoting import literal, literal_list
from tallyhouse.operators.groups import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.schemas import CUSTOMERS, SALES, Feed, ColumnKind
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import cast_fields
from tallyhouse.sources.lines import read_lines
from tallyhouse.sources.scratch import scratch_table
from tallyhouse.sources.store import TableStore, store_table
from tallyhouse.warehouse.cleaning import clean, invalid_date_conditions

# Maps the name under which branch files are delivered to the feed that defines their schema.
BRANCH_FEEDS = {"sales_csv": SALES, "cust_csv": CUSTOMERS}

_IS_DATA_LINE = "line_no != 1 AND line_text != ''"


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header into column ``names``, null if it is empty or badly quoted."""
    names = f"transform({csv_fields.split_fields('header')}, name -> {csv_fields.unquote('name')})"
    return (
        lines.filter("line_no = 1")
        .selectExpr(
            "file_name", f"nullif({csv_fields.strip_bom('line_text')}, '') AS header"
        )
        .selectExpr("file_name", f"{names} AS names")
    )


def _missing_columns_expr(feed: Feed) -> str:
    return f"array_except(array({literal_list(feed.columns)}), names)"


def check_headers(lines: DataFrame, feed: Feed) -> DataFrame:
    """Report each file's missing and extra columns, data line count, and whether it is loadable."""
    extra_columns = f"filter(names, name -> name NOT IN ({literal_list(feed.columns)}))"
    return (
        lines.groupBy("file_name")
        .agg(F.expr(f"count_if({_IS_DATA_LINE}) AS data_lines"))
        .join(_parse_headers(lines), "file_name", "left")
        .withColumn("names", F.expr("coalesce(names, array())"))
        .selectExpr(
            "file_name",
            f"array_join({_missing_columns_expr(feed)}, ',') AS missing_columns",
            f"array_join({extra_columns}, ',') AS extra_columns",
            "data_lines",
            f"size({_missing_columns_expr(feed)}) = 0 AS loadable",
        )
    )


def parse_lines(
    lines: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse each data line into string fields and its first reject ``reason``, if any.

    The result is materialized, so that loading and quarantining do not each parse the lines again.
    """
    layouts = scratch_table(
        _parse_headers(lines)
        .filter(f"array_size({_missing_columns_expr(feed)}) = 0")
        .selectExpr(
            "file_name",
            "size(names) AS width",
            *(
                f"int(array_position(names, '{name}')) AS place_{name}"
                for name in feed.columns
            ),
        )
    )
    field_exprs = [
        f"{csv_fields.unquote(f'try_element_at(fields, place_{name})')} AS {name}"
        for name in feed.columns
    ]
    return scratch_table(
        lookup(lines.filter(_IS_DATA_LINE), layouts, ["file_name"])
        .selectExpr("*", f"{csv_fields.split_fields('line_text')} AS fields")
        .selectExpr("*", *field_exprs)
        .selectExpr("*", f"{_reject_reason_expr(feed, rules)} AS reason")
        .selectExpr(
            "file_name",
            "line_no",
            "reason",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
            *feed.columns,
        )
    )


def _reject_reason_expr(feed: Feed, rules: Rules) -> str:
    checks = {
        ColumnKind.WHOLE: csv_fields.is_plain_whole,
        ColumnKind.MONEY: csv_fields.is_plain_amount,
    }
    invalid_numbers = [
        f"({has_value(name, rules.null_tokens)} AND NOT {checks[feed.columns[name]](name)})"
        for name in feed.columns_of(*checks)
    ]
    invalid_dates = invalid_date_conditions(feed, rules).values()
    return f"""
        CASE WHEN width IS NULL THEN 'header'
             WHEN fields IS NULL THEN 'quoting'
             WHEN size(fields) > width THEN 'extra_fields'
             WHEN {" OR ".join(invalid_numbers) or "false"} THEN 'number'
             WHEN {" OR ".join(invalid_dates) or "false"} THEN 'date'
        END"""


def get_accepted_rows(
    parsed: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the valid lines of `parse_lines` as typed, cleaned rows with file and line number."""
    location = "struct(file_name, line_no) AS place"
    valid_lines = parsed.filter("reason IS NULL").selectExpr(location, *feed.columns)
    cleaned = clean(cast_fields(valid_lines, feed, rules), feed, rules, strict=False)
    return cleaned.selectExpr("place.*", *feed.columns)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines of `parse_lines` with their file, line number and reject reason."""
    return parsed.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )


def load_branch_files(
    source: str, name: str, store: TableStore, rules: Rules = DEFAULT_RULES
) -> dict[str, int]:
    """Replace the tables ``<name>_rows`` and ``<name>_rejects``, and return their row counts."""
    feed = BRANCH_FEEDS[name]
    parsed = parse_lines(read_lines(store.spark, source, name), feed, rules)
    accepted = get_accepted_rows(parsed, feed, rules)
    rejected = get_rejected_lines(parsed)
    return store.replace({f"{name}_rows": accepted, f"{name}_rejects": rejected})


def _map_branch_feeds(
    spark: SparkSession, source: str, transform: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Apply `transform` to each branch feed's lines and union the results with a ``table_name``."""

    def map_feed(name: str) -> DataFrame:
        result = transform(read_lines(spark, source, name), BRANCH_FEEDS[name])
        return result.selectExpr(f"{literal(name)} AS table_name", "*")

    return union_by_name(
        run_concurrently(spark, *(partial(map_feed, name) for name in BRANCH_FEEDS))
    )


def csv_header_check(spark: SparkSession, source: str) -> DataFrame:
    """Check the header of every branch file against its feed's columns, before loading."""
    return _map_branch_feeds(spark, source, check_headers)


def csv_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine the invalid lines of all branch files in ``csv_rejects``, and return them."""

    def find_rejects(lines: DataFrame, feed: Feed) -> DataFrame:
        return get_rejected_lines(parse_lines(lines, feed, Rules.of(spark)))

    return store_table(
        _map_branch_feeds(spark, source, find_rejects), "csv_rejects", target
    )


def csv_sales_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the branches' sales files and return the staged order lines."""
    store = TableStore(spark, target)
    load_branch_files(source, "sales_csv", store, Rules.of(spark))
    return store.read("sales_csv_rows")


def csv_customer_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the branches' customer files and return the staged customers."""
    store = TableStore(spark, target)
    load_branch_files(source, "cust_csv", store, Rules.of(spark))
    return store.read("cust_csv_rows")

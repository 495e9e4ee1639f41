"""Per-feed data profiling: column statistics, primary key checks and date validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.missing import null_if_missing
from tallyhouse.functions.quoting import literal, literal_list
from tallyhouse.functions.text import strip_token
from tallyhouse.operators.groups import union_by_name
from tallyhouse.rules import DEFAULT_RULES, Rules
from tallyhouse.schemas import CUSTOMER_UPDATES, FEEDS, LOCATIONS, Feed, ColumnKind
from tallyhouse.warehouse.cleaning import clean_column_expr, normalise_nulls
from tallyhouse.warehouse.delivery import FeedBatch

# Column widths declared by the source systems. Codes and date strings use the narrow width.
WIDE_TEXT, NARROW_TEXT = 255, 10
CODE_COLUMNS = ("cst_marital_status", "cst_gndr", "prd_line", "gen", "maintenance")


def profile_columns(
    df: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count missing, distinct, padded and over-length values in each column of a raw feed.

    All metrics are derived from per-column value counts, which are computed in a single pass.
    """
    types = feed.delivered_types
    stack_args = ", ".join(
        _profile_cell_expr(i, name, types[name]) for i, name in enumerate(types)
    )
    value_counts = (
        normalise_nulls(df, rules)
        .selectExpr(
            f"stack({len(types)}, {stack_args}) AS (place, text, whole, amount)"
        )
        .groupBy("place", "text", "whole", "amount")
        .count()
        .selectExpr("*", "text IS NULL AND whole IS NULL AND amount IS NULL AS missing")
    )
    placeholder_rows = df.sparkSession.range(len(types), numPartitions=1).selectExpr(
        "int(id) AS place", "0L AS count", "true AS missing"
    )
    widths = ", ".join(
        _declared_width(name, kind) for name, kind in feed.columns.items()
    )
    width = f"CAST(array({widths})[place] AS INT)"
    string_metrics = {
        "padded_count": "sum(IF(startswith(text, ' ') OR endswith(text, ' '), count, 0))",
        "max_length": "max(length(text))",
        "too_long_count": f"sum(IF(length(text) > {width}, count, 0))",
    }
    return (
        union_by_name([value_counts, placeholder_rows])
        .groupBy("place")
        .agg(
            F.expr(f"{literal(feed.name)} AS table_name"),
            F.expr(f"array({literal_list(types)})[place] AS column_name"),
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(missing, count, 0)) AS missing_count"),
            F.expr("count_if(NOT missing) AS distinct_count"),
            *(
                F.expr(f"IF({width} IS NULL, NULL, {metric_expr}) AS {name}")
                for name, metric_expr in string_metrics.items()
            ),
        )
        .drop("place")
    )


def _profile_cell_expr(index: int, name: str, sql_type: str) -> str:
    """Build one ``stack`` row: the column index, then its value in the field matching its type."""
    value_exprs = (
        name if field_type == sql_type else f"CAST(NULL AS {field_type})"
        for field_type in ("string", "bigint", "double")
    )
    return f"{index}, {', '.join(value_exprs)}"


def _declared_width(name: str, kind: ColumnKind) -> str:
    if kind.delivered_type != "string":
        return "NULL"
    return str(NARROW_TEXT if kind.is_date or name in CODE_COLUMNS else WIDE_TEXT)


def feed_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count missing, distinct, padded and over-length values in every column of the feeds."""
    batch = FeedBatch(spark, source)
    return union_by_name(
        profile_columns(batch.raw(feed), feed, batch.rules) for feed in FEEDS
    )


def audit_key(df: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return a one-row summary of null, duplicate and conflicting primary keys in a raw feed.

    A key is conflicting if its rows are not all identical.
    """
    df = normalise_nulls(df, rules)
    if feed is LOCATIONS:
        df = df.withColumn(feed.key, F.expr(strip_token(feed.key, "-")))
    has_key = f"{feed.key} IS NOT NULL"
    values = f"struct({', '.join(name for name in feed.columns if name != feed.key)})"
    return (
        df.groupBy(feed.key)
        .agg(
            F.expr("count(*) AS key_rows"),
            F.expr(f"min({values}) < max({values}) AS conflicts"),
        )
        .selectExpr(
            f"{literal(feed.name)} AS table_name",
            "coalesce(sum(key_rows), 0) AS row_count",
            f"coalesce(sum(IF({has_key}, 0, key_rows)), 0) AS null_key_rows",
            f"count_if({has_key}) AS distinct_keys",
            f"count_if({has_key} AND key_rows > 1) AS repeated_keys",
            f"count_if({has_key} AND conflicts) AS conflicting_keys",
            f"coalesce(max(IF({has_key}, key_rows, 0)), 0) AS max_rows_per_key",
        )
        .selectExpr("*", "null_key_rows = 0 AND repeated_keys = 0 AS key_holds")
    )


def declared_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check that each feed's declared primary key is unique and non-null, and count violations."""
    batch = FeedBatch(spark, source)
    return union_by_name(
        audit_key(batch.raw(feed), feed, batch.rules) for feed in FEEDS
    )


def audit_dates(df: DataFrame, feed: Feed, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return missing, valid and invalid counts and the range for each date column of a raw feed."""
    parse_exprs, metric_exprs = [], []
    for name in feed.date_columns:
        kind = feed.columns[name]
        parse_exprs.append(
            f"{null_if_missing(name, kind.delivered_type, rules.null_tokens)} AS {name}"
        )
        parse_exprs.append(f"{clean_column_expr(feed, name, rules)} AS {name}_day")
        metric_exprs.append(f"""struct(
                {literal(feed.name)} AS table_name,
                {literal(name)} AS column_name,
                count(*) - count({name}) AS missing_count,
                count({name}_day) AS valid_count,
                count({name}) - count({name}_day) AS invalid_count,
                min({name}_day) AS first_date,
                max({name}_day) AS last_date,
                {kind is ColumnKind.STRICT_DATE} AND count({name}) > count({name}_day) AS blocks_load
            )""")
    return df.selectExpr(*parse_exprs).selectExpr(
        f"inline(array({', '.join(metric_exprs)}))"
    )


def date_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report, before loading, which dates would become null and which would fail the load."""
    batch = FeedBatch(spark, source)
    feeds_with_dates = [
        feed for feed in (*FEEDS, CUSTOMER_UPDATES) if feed.date_columns
    ]
    return union_by_name(
        audit_dates(batch.raw(feed), feed, batch.rules) for feed in feeds_with_dates
    )

"""Quoting and escaping for Spark SQL identifiers and literals."""

from collections.abc import Iterable, Mapping


def literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def literal_list(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def identifier(name: str) -> str:
    """Quote a column or table name so it can contain any character."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def to_schema_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{identifier(name)} {sql_type}" for name, sql_type in column_types.items()
    )

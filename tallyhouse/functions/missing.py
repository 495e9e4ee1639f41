"""SQL expressions for detecting and normalizing missing values in feeds."""

from collections.abc import Sequence

from tallyhouse.functions.quoting import literal, literal_list

# Null markers written by spreadsheets and export tools, matched against the full, untrimmed field.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def has_value(text: str, tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Check that a raw string is neither null nor a null token."""
    return f"({text} IS NOT NULL AND {text} NOT IN ({literal_list(tokens)}))"


def null_if_missing(
    value: str, sql_type: str, tokens: Sequence[str] = NULL_TOKENS
) -> str:
    """Replace null tokens in strings and NaN in doubles with null."""
    if sql_type == "string":
        return f"CASE WHEN {value} NOT IN ({literal_list(tokens)}) THEN {value} END"
    if sql_type == "double":
        return f"nanvl({value}, NULL)"
    return value


def require_parsed(
    parsed: str, text: str, message: str, tokens: Sequence[str] = NULL_TOKENS
) -> str:
    """Return the parsed value, failing the job if a non-missing input could not be parsed."""
    error_expr = f"raise_error(concat({literal(message + ': ')}, {text}))"
    return (
        f"CASE WHEN {has_value(text, tokens)} THEN coalesce({parsed}, {error_expr}) END"
    )

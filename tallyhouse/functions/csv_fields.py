"""SQL expressions for splitting CSV lines and parsing numeric fields."""

from tallyhouse.functions.quoting import literal

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_LINE_PATTERN = literal(rf"^{_FIELD}(?:,{_FIELD})*+\z")
_FIELD_AND_COMMA = literal(f"({_FIELD}),")

_INTEGER_PATTERN = literal(r"^-?[0-9]{1,18}(?:\.0+)?\z")
_AMOUNT_PATTERN = literal(r"^-?[0-9]{1,18}(?:\.[0-9]+)?\z")
_UNPADDED_INTEGER_PATTERN = literal(r"^-?[1-9][0-9]{0,17}(?:\.0+)?\z")
_ZERO_FRACTION_PATTERN = literal(r"^[^.]*\.0* *\z")


def strip_bom(line: str) -> str:
    """Strip the byte order mark from the first line of a file."""
    return rf"regexp_replace({line}, r'^\x{{FEFF}}', '')"


def is_well_quoted(line: str) -> str:
    """Check that a line is a complete record with no stray or unclosed quotes."""
    return f"""(NOT contains({line}, '"') OR {line} RLIKE {_LINE_PATTERN})"""


def split_fields(line: str) -> str:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',') """
        f"WHEN {line} RLIKE {_LINE_PATTERN} "
        f"THEN regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA}, 1) END"
    )


def unquote(field: str) -> str:
    """Strip enclosing quotes and unescape inner quotes in a field from `split_fields`."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def is_plain_whole(text: str) -> str:
    """Check for up to 18 digits with an optional minus sign and optional all-zero fraction."""
    return f"({text} RLIKE {_INTEGER_PATTERN})"


def is_plain_amount(text: str) -> str:
    """Check for up to 18 digits with an optional minus sign and optional fraction."""
    return f"({text} RLIKE {_AMOUNT_PATTERN})"


def parse_integer(text: str) -> str:
    """Parse an integer, accepting exported values such as ``12.0``. Return null if invalid."""
    return (
        f"CASE WHEN NOT contains({text}, '.') THEN try_cast({text} AS BIGINT) "
        f"WHEN {text} RLIKE {_ZERO_FRACTION_PATTERN} "
        f"THEN try_cast(substring_index({text}, '.', 1) AS BIGINT) END"
    )


def parse_date_number(text: str) -> str:
    """Parse yyyyMMdd text as an integer. Return 0 (an invalid date) if padded or malformed."""
    number = f"CAST(substring_index({text}, '.', 1) AS BIGINT)"
    return f"IF({text} RLIKE {_UNPADDED_INTEGER_PATTERN}, {number}, 0)"

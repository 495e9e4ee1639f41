"""SQL expressions for date parsing and calendar arithmetic."""

from datetime import date

from tallyhouse.functions.quoting import literal

# Sales and birth dates outside this range are sentinel values, such as 9999-12-31. The bounds
# match the nanosecond timestamp range, so reporting tools can load every stored date.
MIN_DATE = date(1677, 9, 22)
MAX_DATE = date(2262, 4, 11)

_ISO_DATE_PATTERN = literal(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")


def date_literal(value: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{value.isoformat()}'"


def parse_date(text: str, date_format: str | None = None) -> str:
    """Parse a date in the given format (default: strict yyyy-MM-dd). Return null if invalid."""
    if date_format:
        return f"try_to_date({text}, {literal(date_format)})"
    return (
        f"CASE WHEN {text} RLIKE {_ISO_DATE_PATTERN} THEN try_cast({text} AS DATE) END"
    )


def parse_bounded_date(text: str, date_format: str | None = None) -> str:
    """Parse a date like `parse_date`, also returning null outside the supported range."""
    parsed = parse_date(text, date_format)
    in_range = f"{parsed} BETWEEN {date_literal(MIN_DATE)} AND {date_literal(MAX_DATE)}"
    return f"CASE WHEN {in_range} THEN {parsed} END"


def parse_compact_date(date_int: str) -> str:
    """Convert a yyyyMMdd integer to a date. Return null if invalid or out of range.

    This runs three times for every order line, so it uses integer arithmetic, which is several
    times faster than formatting the number and parsing the string.
    """
    in_range = f"{date_int} >= {MIN_DATE:%Y%m%d} AND {date_int} <= {MAX_DATE:%Y%m%d}"
    timestamp_args = (
        f"{date_int} div 10000, {date_int} div 100 % 100, {date_int} % 100, 0, 0, 0"
    )
    return f"CASE WHEN {in_range} THEN CAST(try_make_timestamp_ntz({timestamp_args}) AS DATE) END"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'MONTH')"


def calendar_months_between(start: str, end: str) -> str:
    """Count the calendar months between two dates, ignoring the day of the month."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def age_in_years(birth_date: str, as_of: str) -> str:
    """Compute age as of a date. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = f"month({as_of}) * 100 + day({as_of}) < month({birth_date}) * 100 + day({birth_date})"
    return f"(year({as_of}) - year({birth_date}) - CAST({before_birthday} AS INT))"

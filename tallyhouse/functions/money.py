"""SQL expressions for aggregating and formatting monetary amounts.

Source amounts are doubles, whose sum depends on row order. Totals are kept as decimals so they
are deterministic on any cluster, and are cast back to double only in the final step.
"""

_CENTS_SPLIT_BASE = 2**27


def money_sum(amount: str) -> str:
    """Sum double amounts into a decimal with scale 8. Return null if all inputs are null.

    The high and low bits of the cents and the rare fractional cents are summed as three
    integers, so the cost of decimal arithmetic is paid once per group instead of per row. Totals
    can have up to 25 digits before the decimal point.
    """
    cents = f"rint(({amount}) * 100D)"
    fraction = f"rint((({amount}) - {cents} / 100D) * 1E8)"
    high = f"rint({cents} / {_CENTS_SPLIT_BASE}D)"
    low = f"{cents} - {high} * {_CENTS_SPLIT_BASE}D"
    high_sum, low_sum, fraction_sum = (
        f"sum(CAST({part} AS BIGINT))" for part in (high, low, fraction)
    )
    rounded_sum = f"CAST(({high_sum} * {_CENTS_SPLIT_BASE}BD + {low_sum}) * 0.01BD AS DECIMAL(28, 2))"
    return f"({rounded_sum} + {fraction_sum} * 1E-8BD)"


def as_decimal(amount: str) -> str:
    """Cast a double amount to decimal."""
    return f"CAST({amount} AS DECIMAL(26, 8))"


def round_to_cents(total: str) -> str:
    """Round a decimal total to the nearest cent, with ties away from zero."""
    return f"round({total}, 2)"


def to_double_or_zero(total: str) -> str:
    """Cast a decimal total to double, replacing null with 0."""
    return f"coalesce(CAST({total} AS DOUBLE), 0D)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def average_amount(total: str, count: str) -> str:
    """Divide a decimal total by a row count with at least cent precision. Return 0 for no rows."""
    return f"coalesce(try_divide(CAST({total} AS DECIMAL(33, 8)), {count}), 0)"


def format_money(total: str) -> str:
    """Format a decimal amount as currency, such as ``$1,234.50``, using half-even rounding."""
    return f"concat('$', format_number(bround({total}, 2), 2))"


def format_count(count: str) -> str:
    """Format a count with thousands separators, such as ``1,234``."""
    return f"format_number({count}, 0)"

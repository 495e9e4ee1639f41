"""SQL expressions for names, codes and the join keys between the two source systems."""

from collections.abc import Mapping

from tallyhouse.functions.quoting import literal


def full_name(first_name: str, last_name: str) -> str:
    """Concatenate first and last name with a space. Return null if either is null."""
    return f"concat({first_name}, ' ', {last_name})"


def recode(text: str, mapping: Mapping[str, str]) -> str:
    """Map values to codes by exact match, leaving unmapped values unchanged."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {text} {cases} ELSE {text} END"


def strip_token(key: str, token: str) -> str:
    """Remove all occurrences of a token from a key."""
    return f"replace({key}, {literal(token)}, '')"


def category_key(product_key: str, num_segments: int) -> str:
    """Derive the ERP category key from a product key prefix, e.g. AA-BB-X1 becomes AA_BB."""
    return f"replace(substring_index({product_key}, '-', {num_segments:d}), '-', '_')"


def join_matching_labels(conditions: Mapping[str, str]) -> str:
    """Build a comma-separated string of the labels whose condition is true, preserving order."""
    cases = (
        f"CASE WHEN {cond} THEN {literal(label)} END"
        for label, cond in conditions.items()
    )
    return f"concat_ws(',', {', '.join(cases)})"

"""Source system conventions that can be configured per deployment."""

import json
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import SparkSession

from tallyhouse.functions.missing import NULL_TOKENS

RULES_SETTING = "spark.tallyhouse.rules"


@dataclass(frozen=True)
class Rules:
    """Configuration for parsing raw values and joining CRM rows to ERP rows.

    Attributes:
        null_tokens: Strings treated as null when they match the entire field.
        date_layout: Spark date format for create, start, end and birth dates; None for yyyy-MM-dd.
        key_token: Substring that the ERP adds to customer keys in its demographics feed.
        category_segments: Number of leading product key segments that form the category key.
        match_null_keys: Whether CRM-to-ERP joins are null-safe, so that null keys match.
            These rows form a Cartesian product, so disable this for feeds with many null keys.
        column_types: SQL types of additional CSV columns, by name. Unlisted ones are inferred.
    """

    null_tokens: tuple[str, ...] = NULL_TOKENS
    date_layout: str | None = None
    key_token: str = "NASA"
    category_segments: int = 2
    match_null_keys: bool = True
    column_types: dict[str, str] = field(default_factory=dict, hash=False)

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        """Return the default rules with any JSON overrides from the session config applied."""
        overrides = json.loads(spark.conf.get(RULES_SETTING, "{}"))
        return cls(
            **overrides
            | {"null_tokens": tuple(overrides.get("null_tokens", NULL_TOKENS))}
        )

    def as_settings(self) -> dict[str, str]:
        """Serialise these rules as Spark session config."""
        return {RULES_SETTING: json.dumps(asdict(self))}

    def __post_init__(self) -> None:
        if not self.null_tokens:
            raise ValueError(
                "null_tokens must hold at least one value, such as the empty text"
            )
        if self.category_segments < 1:
            raise ValueError("category_segments must be at least 1")


DEFAULT_RULES = Rules()

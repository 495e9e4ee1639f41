"""Tests for deduplicating documents by ID."""

from pyspark.sql import functions as F

from tallyhouse.llm.tables import deduplicate_by_id
from tests.support import table


def test_tie_break_on_equal_text_is_independent_of_row_order(spark):
    rows = [
        (1, "b", None),
        (1, "b", "books"),
        (1, "a", "wiki"),
        (1, "b", "web"),
        (1, "b", "news"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        documents_df = table(
            spark, ordered_rows, doc_id="bigint", text="string", source="string"
        )
        tags = F.create_map(F.lit("source"), "source").alias("odd name.x")
        deduped_df = deduplicate_by_id(
            documents_df.select("doc_id", "text", tags).coalesce(1)
        )
        assert deduped_df.collect() == [(1, "b", {"source": "web"})]

"""Find all pairs of texts at edit distance 1 without an all-pairs comparison.

Two distinct texts are at edit distance 1 if and only if deleting a character from one gives the
other, or deleting the character at the same position in both gives the same text. Joining on
hashes of these deletions therefore yields only true matches, barring hash collisions, even when
one block contains a third of all rows.
"""

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import checkpoint

# Chunk length in characters. Deletions are generated per chunk and the rest of the text is hashed
# once, so a text with thousands of characters is not copied for every deletion.
STRETCH = 64


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` of texts in the same block with edit distance exactly 1.

    Args:
        texts: Rows with a unique ``id``, a blocking key ``block`` and a ``text`` that is unique
            within its block. This DataFrame is read several times. An edit inserts, deletes or
            replaces one code point.
    """
    signatures = _deletion_signatures(texts)
    candidates = checkpoint(
        signatures.toDF("signature", "id_a", "gap_a")
        .join(signatures.toDF("signature", "id_b", "gap_b").hint("merge"), "signature")
        .filter("id_a < id_b AND (gap_a = gap_b OR gap_a = 0 OR gap_b = 0)")
        .select("id_a", "id_b")
        .distinct()
    )
    with_text_a = lookup(candidates, _side(texts, "a"), ["id_a"], "inner")
    with_both_texts = lookup(with_text_a, _side(texts, "b"), ["id_b"], "inner")
    no_hash_collision = "block_a = block_b AND levenshtein(text_a, text_b, 1) = 1"
    return with_both_texts.filter(no_hash_collision).select("id_a", "id_b")


def _side(texts: DataFrame, suffix: str) -> DataFrame:
    return texts.selectExpr(
        *(f"{name} AS {name}_{suffix}" for name in ("id", "block", "text"))
    )


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """For each chunk, hash the unmodified text (``gap`` 0) and every single-character deletion."""

    def context_hash_expr(width: int) -> str:
        return (
            f"xxhash64(block, left(text, skipped), substr(text, skipped + {width} + 1))"
        )

    chunks = texts.selectExpr(
        "*", f"explode(sequence(0, length(text), {STRETCH})) AS skipped"
    ).selectExpr(
        "id",
        f"substr(text, skipped + 1, {STRETCH + 1}) AS stretch",
        f"{context_hash_expr(STRETCH)} AS around_whole",
        f"{context_hash_expr(STRETCH + 1)} AS around_gap",
    )
    original_hash = f"xxhash64(around_whole, left(stretch, {STRETCH}))"
    deletion_hash = (
        "xxhash64(around_gap, concat(left(stretch, gap - 1), substr(stretch, gap + 1)))"
    )
    return chunks.selectExpr(
        "*", f"explode(sequence(0, least(length(stretch), {STRETCH}))) AS gap"
    ).selectExpr(
        f"IF(gap = 0, {original_hash}, {deletion_hash}) AS signature", "id", "gap"
    )

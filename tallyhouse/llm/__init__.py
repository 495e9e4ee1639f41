"""Text preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Each
operator documents which of two modes it uses to handle duplicate rows and null ids:

Row by row
    Rows are processed independently, so duplicates and null ids are preserved in the output.
    Extra columns pass through, and an output column overwrites an input column of the same name.

By document
    Documents are compared with each other, so each needs a unique id. Rows with a null id are
    dropped, and the rest are deduplicated by id, keeping the maximum text value. Extra columns
    are ignored regardless of name. When an entire row is retained, ties are broken by the
    greatest values in the extra columns.

Null text is treated as an empty string, and empty input produces empty output. Text is never
truncated: a document larger than a batch is processed whole, in memory proportional to its length.
"""

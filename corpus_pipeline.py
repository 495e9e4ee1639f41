"""From raw documents to packed training sequences, in five stages.

Each stage consumes the previous stage's output. All but the last preserve their input columns,
including any extra ones, and every stage accepts an empty DataFrame.

    spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    decontamination,
    jaccard,
    languages,
    packing,
    repeats,
    reports,
)
from tallyhouse.llm.tables import CorpusWorkspace, read_table
from tallyhouse.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop rows whose text matches no known language.

    Texts that are null or contain no letters are dropped. A null ``lang`` does not exclude a row.
    If no row is labelled, every text containing a letter is kept. Rows are not deduplicated.
    """
    model = languages.fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return languages.filter_known_languages(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    Texts with no words are never treated as duplicates.
    """
    return jaccard.remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long substrings, keeping the first occurrence, and recompute ``n_chars``.

    Documents emptied by deduplication are dropped; texts that were already null or empty are kept.
    Null and duplicate ids are handled as in `drop_near_duplicates`.
    """
    deduplicated = repeats.deduplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table or have a null id.

    All other rows are unchanged, including those with null, empty or duplicate text.
    """
    contamination = decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.remove_contaminated(docs, contamination)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, treating null text as empty, and return the packed sequence segments."""
    tokenizer = reports.resolve_tokenizer_path(reports.BYTE_PAIR_TOKENIZER)
    return reports.with_checksums(packing.pack_documents(docs, tokenizer))


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared directory and deleted once the next
    stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_stack = ExitStack()
    for name, stage in STAGES:
        with previous_stack, ExitStack() as current_stack:
            workspace = current_stack.enter_context(CorpusWorkspace(spark))
            docs = workspace.table(name, stage(spark, docs, sf_dir))
            previous_stack = current_stack.pop_all()
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the padded sequences")
    args = parser.parse_args()
    segments = run(build_session("corpus pipeline"), args.corpus)
    packing.assemble_sequences(segments).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Run a text operator on a corpus directory and write its report as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tallyhouse.llm import reports
from tallyhouse.session import build_session

REPORTS = (
    reports.predicted_languages,
    reports.quality_verdicts,
    reports.fluency_scores,
    reports.near_duplicates,
    reports.repeated_passages,
    reports.benchmark_leaks,
    reports.token_counts,
    reports.packed_pieces,
    reports.document_shards,
    reports.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        help_text = inspect.getdoc(report)
        subparser = subparsers.add_parser(
            report.__name__, help=help_text, description=help_text
        )
        subparser.add_argument(
            "corpus", help="folder with documents.parquet and the other tables"
        )
        subparser.add_argument("output", help="new folder for the report")
        subparser.set_defaults(report=report)
    options = parser.parse_args(argv)
    spark = build_session(options.report.__name__)
    options.report(spark, options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()

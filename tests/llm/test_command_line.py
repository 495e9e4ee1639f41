"""Test the command-line interface for the text operators."""

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm import reports
from tallyhouse.llm.__main__ import REPORTS, main


def test_writes_report_and_fails_if_output_exists(spark, small_feeds, tmp_path):
    output_path = str(tmp_path / "report")
    main(["document_shards", small_feeds, output_path])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["document_shards", small_feeds, output_path])
    expected = reports.document_shards(spark, small_feeds).collect()
    assert sorted(spark.read.parquet(output_path).collect()) == sorted(expected)


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {report.__name__ for report in REPORTS} <= set(
        capsys.readouterr().out.split()
    )

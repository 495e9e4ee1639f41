"""Tests for country name standardization, using a synthetic reference table."""

import pytest

from tallyhouse.analytics.markets import sales_by_unified_country
from tallyhouse.masterdata.countries import unify_country_spellings
from tests.support import assert_same_rows, write_feeds

COUNTRY_REFERENCE_ROWS = [
    *[("US", "United States")] * 2,
    (" usa", "United States"),
    ("UK", "United Kingdom"),
    ("NA", "Namibia"),
    ("CG", "Congo"),
    ("cg", "Montenegro"),
    ("XX", "N/A"),
    (None, "Curaçao"),
]
# (raw spelling, expected country, expected status, row count)
CASES = [
    ("United Kingdom", "United Kingdom", "matched", 50),
    (" united STATES ", "United States", "matched", 2),
    ("US", "United States", "matched", 50),
    ("UK", "United Kingdom", "matched", 2),
    ("USA", "United States", "matched", 1),
    ("NA", "Namibia", "matched", 1),
    ("curaçao", "Curaçao", "matched", 1),
    ("Curacao", "CURACAO", "unknown", 1),
    ("XX", "XX", "unknown", 1),
    ("cg", "CG", "ambiguous", 3),
    (" ", None, "missing", 1),
    (None, None, "missing", 1),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    locations = list(
        enumerate(spelling for spelling, _, _, count in CASES for _ in range(count))
    )
    return write_feeds(
        tmp_path_factory.mktemp("countries"),
        country_codes=COUNTRY_REFERENCE_ROWS,
        loc_a101=[
            (f"K-{customer_id}", spelling) for customer_id, spelling in locations
        ],
        cust_info=[(customer_id, f"K{customer_id}") for customer_id, _ in locations],
        sales_details=[
            {"sls_cust_id": customer_id, "sls_sales": 1.0}
            for customer_id, _ in locations
        ],
    )


def test_matching_uses_reference_table_regardless_of_frequency(spark, source):
    assert_same_rows(unify_country_spellings(spark, source), CASES)


def test_aliases_override_reference_table(spark, source):
    mapping_df = unify_country_spellings(
        spark, source, {"CG": "Congo", "uk": "Ukraine"}
    )
    assert_same_rows(
        mapping_df.filter("spelling IN ('cg', 'UK')"),
        [("cg", "Congo", "matched", 3), ("UK", "Ukraine", "matched", 2)],
    )


def test_report_merges_matched_spellings_and_flags_unresolved(spark, source):
    report_df = sales_by_unified_country(spark, source, {"Curacao": "Curaçao"})
    assert_same_rows(
        report_df.select("country", "status", "total_sales"),
        [
            ("United States", "matched", 53.0),
            ("United Kingdom", "matched", 52.0),
            ("Curaçao", "matched", 2.0),
            ("Namibia", "matched", 1.0),
            ("CG", "ambiguous", 3.0),
            ("XX", "unknown", 1.0),
            (None, "missing", 2.0),
        ],
    )

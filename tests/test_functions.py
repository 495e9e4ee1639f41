"""Tests for column-level parsing, cleaning and formatting expressions."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tallyhouse.functions import csv_fields, dates, money, text
from tallyhouse.functions.quoting import literal
from tallyhouse.rules import Rules
from tallyhouse.schemas import CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS
from tallyhouse.warehouse.cleaning import clean_column_expr
from tests.support import table


def assert_expression_results(spark, expression, cases, **schema):
    df = table(spark, [(value,) for value in cases], **(schema or {"value": "string"}))
    assert (
        dict(zip(cases, (row[0] for row in df.selectExpr(expression).collect())))
        == cases
    )


def test_parse_date_requires_valid_date_in_exact_format(spark):
    invalid = [
        "2023-02-29",
        "2024-1-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "0000-01-01",
        "2024",
        None,
    ]
    valid = {"2024-02-29": date(2024, 2, 29), "9999-12-31": date(9999, 12, 31)}
    assert_expression_results(
        spark, dates.parse_date("value"), dict.fromkeys(invalid) | valid
    )


def test_parse_bounded_date_enforces_range_but_allows_future_dates(spark):
    valid = {
        day: date.fromisoformat(day)
        for day in ("1677-09-22", "2050-01-01", "2262-04-11")
    }
    invalid = dict.fromkeys(["1677-09-21", "2262-04-12", "unknown"])
    assert_expression_results(spark, dates.parse_bounded_date("value"), valid | invalid)


def test_date_format_is_configurable(spark):
    rules = Rules(date_layout="dd/MM/yyyy")
    cases = {"14/03/1979": date(1979, 3, 14), "1979-03-14": None}
    assert_expression_results(
        spark, clean_column_expr(DEMOGRAPHICS, "bdate", rules), cases, bdate="string"
    )


def test_parse_compact_date_accepts_only_valid_dates(spark):
    years = (1677, 1900, 2000, 2023, 2024, 2262)
    cases = dict.fromkeys(
        year * 10000 + month_day for year in years for month_day in range(1400)
    )
    cases |= dict.fromkeys([None, 0, -20240101, 2011011, 99991231, 2**62])
    for day in (
        date(year, 1, 1) + timedelta(offset) for year in years for offset in range(366)
    ):
        if dates.MIN_DATE <= day <= dates.MAX_DATE:
            cases[int(f"{day:%Y%m%d}")] = day
    assert_expression_results(
        spark, dates.parse_compact_date("value"), cases, value="bigint"
    )


def test_invalid_create_date_raises_with_column_name(spark):
    strict_expr = clean_column_expr(CUSTOMERS, "cst_create_date", strict=True)
    assert_expression_results(
        spark, strict_expr, {"N/A": None, None: None}, cst_create_date="string"
    )
    with pytest.raises(PySparkException, match="invalid date in cst_create_date: soon"):
        assert_expression_results(
            spark, strict_expr, {"soon": None}, cst_create_date="string"
        )


def test_leap_day_birthday_falls_on_march_1_in_non_leap_years(spark):
    cases = {date(2023, 2, 28): 22, date(2023, 3, 1): 23, date(2024, 2, 29): 24}
    assert_expression_results(
        spark, dates.age_in_years("DATE '2000-02-29'", "value"), cases, value="date"
    )


@pytest.mark.parametrize(
    ("feed", "column", "cases"),
    [
        (
            CUSTOMERS,
            "cst_firstname",
            {" Ada ": "Ada", "Ada\t": "Ada\t", " ": "", " NA ": "NA"},
        ),
        (CUSTOMERS, "cst_key", {"NA": None, "": None, "na": "na", " K ": " K "}),
        (PRODUCTS, "prd_cost", {None: 0.0, float("nan"): 0.0, 12.0: 12.0}),
        (DEMOGRAPHICS, "gen", {"Male": "M", "Female": "F", "male": "male", None: None}),
        (LOCATIONS, "cid", {"CK-1-2": "CK12", "-": "", "N-A": "NA", "-NaN": None}),
        (CATEGORIES, "maintenance", {"Yes": "true", "No": "false", "No ": "No "}),
    ],
)
def test_column_cleaning_rules(spark, feed, column, cases):
    assert_expression_results(
        spark,
        clean_column_expr(feed, column),
        cases,
        **{column: feed.delivered_types[column]},
    )


def test_null_tokens_are_configurable(spark):
    country_expr = clean_column_expr(LOCATIONS, "cntry", Rules(null_tokens=("", "?")))
    assert_expression_results(
        spark, country_expr, {"NA": "NA", "?": None}, cntry="string"
    )


def test_key_and_name_expressions(spark):
    assert_expression_results(
        spark,
        text.strip_token("value", "NASA"),
        {"NASACK1": "CK1", "CKNASA1NASA": "CK1"},
    )
    assert_expression_results(
        spark, text.category_key("value", 1), {"AA-BB-X1": "AA", None: None}
    )
    assert_expression_results(
        spark,
        text.category_key("value", 2),
        {"AA-BB-X1": "AA_BB", "AA": "AA", "-": "_"},
    )
    assert_expression_results(
        spark, text.full_name("'Ada'", "value"), {"King": "Ada King", None: None}
    )


def test_literal_escapes_quotes_and_backslashes(spark):
    raw_value = "it's \\ a \\' test"
    assert_expression_results(spark, f"value = {literal(raw_value)}", {raw_value: True})


@pytest.mark.parametrize(
    "amounts",
    [
        ["0.1"] * 10,
        ["1.005", "-0.015", "0.00000001"],
        ["1234567890123.45", "0.01", "-0.07"],
    ],
)
def test_money_sum_uses_decimal_arithmetic(spark, amounts):
    df = table(
        spark, [(None,), *((float(amount),) for amount in amounts)], value="double"
    )
    assert df.selectExpr(money.money_sum("value")).first()[0] == sum(
        map(Decimal, amounts)
    )


def test_rounding_and_number_formatting(spark):
    amount = money.as_decimal("value")
    assert_expression_results(
        spark,
        money.round_to_cents(amount),
        {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")},
    )
    format_cases = {
        "1234.5": "$1,234.50",
        "-0.75": "$-0.75",
        "0.125": "$0.12",
        "0.135": "$0.14",
    }
    assert_expression_results(spark, money.format_money(amount), format_cases)
    assert_expression_results(
        spark,
        money.format_count("value"),
        {0: "0", 1234567: "1,234,567"},
        value="bigint",
    )


def test_splits_and_unquotes_csv_fields(spark):
    fields_expr = f"transform({csv_fields.split_fields('value')}, one -> {csv_fields.unquote('one')})"
    long_value = 'a "long", remark ' * 5000
    cases = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","say ""hi""",c\\,""': ["a,b", 'say "hi"', "c\\", ""],
        '"' + long_value.replace('"', '""') + '"': [long_value],
        'a"b': None,
        '"a"b': None,
        '"open': None,
    }
    assert_expression_results(spark, fields_expr, cases)


def test_parse_integer_preserves_precision(spark):
    cases = {
        "12": 12,
        "-12.00": -12,
        "123456789012345678.0": 123456789012345678,
        "12.5": None,
    }
    assert_expression_results(spark, csv_fields.parse_integer("value"), cases)

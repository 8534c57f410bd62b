"""Tests for column expressions, focusing on where they differ from Spark's defaults."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, numbers, text
from tallyhouse.functions.conversion import convert_text


@pytest.fixture
def check(table):
    """Return a helper asserting that an expression on column `x` gives the expected outputs."""

    def assert_expression(expression, cases, data_type="string"):
        input_df = table(f"x {data_type}", [(value,) for value in cases])
        assert dict(input_df.select("x", expression).collect()) == cases

    return assert_expression


def test_parse_integer_accepts_only_sign_and_digits(check):
    valid = {"7": 7, " 12 ": 12, "+3": 3, "-5": -5, "007": 7, "2147483647": 2147483647}
    invalid = [None, "", "n/a", "12.0", "1,200", "1e3", "4\n", "\t4", "2147483648", "٣"]
    check(numbers.parse_integer("x", "int"), valid | dict.fromkeys(invalid))


def test_percent_returns_null_for_zero_denominator(check):
    check(numbers.percent(F.lit(1), "x"), {4: 25.0, 0: None, None: None}, "int")


def test_currency_label_handles_null(check):
    check(numbers.currency_label("x"), {76: "$76", 1450: "$1450", None: "$"}, "bigint")


def test_format_thousands_rounds_half_away_from_zero_and_leaves_zero_blank(check):
    cases = {
        1234567.0: "1,234,567",
        2.5: "3",
        -1000.5: "-1,001",
        0.0: "",
        -0.4: "",
        None: None,
    }
    check(numbers.format_thousands("x"), cases, "double")
    check(
        numbers.format_thousands("x"),
        {2**63 - 1: "9,223,372,036,854,775,807"},
        "bigint",
    )


def test_format_fixed_rounds_half_to_even(check):
    cases = {0.125: "0.12", 0.375: "0.38", 47.3: "47.30", 1234.0: "1234.00", None: None}
    check(numbers.format_fixed("x"), cases, "double")


def test_parse_iso_date_returns_null_for_invalid_dates(check):
    invalid = [
        "2019-02-30",
        "2020-1-1",
        "2020",
        "2020-01-01 x",
        "0000-01-01",
        "7/4/2016",
        None,
    ]
    check(
        dates.parse_iso_date("x"),
        {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid),
    )


def test_parse_date_accepts_timestamp_or_formatted_string(check):
    check(
        dates.parse_date("x"),
        {datetime(2021, 3, 4, 23, 59): date(2021, 3, 4)},
        "timestamp_ntz",
    )
    check(
        dates.parse_date("x", "M/d/yyyy"), {"7/4/2016": date(2016, 7, 4), "soon": None}
    )


def test_convert_text_is_stricter_than_cast(check):
    check(
        convert_text(F.col("x"), "date"), {"2021-01-07": date(2021, 1, 7), "2021": None}
    )


def test_split_on_first_separator_preserves_whitespace(check):
    check(
        text.before_first("x", ","),
        {"a , b,c": "a ", "none": "none", "": "", None: None},
    )
    check(
        text.after_first("x", ","),
        {"a , b,c": " b,c", "none": None, "a,": "", None: None},
    )


def test_split_part_indexes_from_right(check):
    cases = {
        "a.b.c": "b",
        "a.b.c.d": "c",
        "a.b.c.d.e": None,
        "a.b.c.d.": None,
        "a..c": None,
    }
    check(text.split_part_from_right("x", ".", 2), cases | {"a": None, None: None})


def test_rtrimmed_length_ignores_only_trailing_spaces(check):
    check(text.rtrimmed_length("x"), {" a  ": 2, "a\t": 2, "\U0001f34b": 1, None: None})


def test_strip_chars_removes_only_leading_and_trailing_characters(check):
    check(text.strip_chars("x", "()"), {"(1990)": "1990", "(II) (2001)": "II) (2001"})


def test_recode_ignores_case_and_trailing_spaces(check):
    cases = {
        "Yes": "Y",
        "no ": "N",
        "Y": "Y",
        " Yes": " Yes",
        "Maybe": "Maybe",
        None: None,
    }
    check(text.recode("x", {"Yes": "Y", "No": "N"}), cases)


def test_format_fixed_handles_very_large_values(check):
    cases = {1e36: f"1{'0' * 36}.00", -1e300: f"-1{'0' * 300}.00", float("inf"): None}
    check(numbers.format_fixed("x"), cases, "double")

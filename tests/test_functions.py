"""Test the column expressions on synthetic boundary values for each rule."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from doortime.functions import dates, names, scores, text
from tests.tables import create_df, values


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on ``given`` maps each dict key to its value."""

    def assert_results(expression, expected: dict) -> None:
        df = create_df(spark, "given string", zip(expected))
        assert dict(df.select("given", expression).collect()) == expected

    return assert_results


def test_trimming_removes_control_characters_but_not_unicode_spaces(check):
    expected = {
        " a b\t\r\n": "a b",
        "\x00\x1fa": "a",
        "\xa0a\u2003": "\xa0a\u2003",
        "é ": "é",
        "u0020\\ ": "u0020\\",
        " \t": None,
        "": None,
        None: None,
    }
    check(text.trimmed("given"), expected)


def test_zip_codes_are_padded_or_truncated(check):
    expected = {"601": "00601", " 601 ": "00601", "12345-6789": "12345", " ": None}
    check(text.five_digit_zip(text.trimmed("given")), expected)


def test_parse_source_date_requires_valid_date_in_exact_format(check):
    invalid_dates = [
        "02/29/2023",
        "1/5/2024",
        "2024-01-05",
        "01/05/24",
        "01/05/2024\n",
        "01/01/0000",
    ]
    expected = {"02/29/2024": date(2024, 2, 29), "10/10/1582": date(1582, 10, 10)}
    check(
        dates.parse_source_date(F.col("given")), expected | dict.fromkeys(invalid_dates)
    )


def test_parse_iso_date_requires_valid_date_in_exact_format(check):
    invalid_dates = [
        "2024-1-5",
        "2024",
        "2024-01-05T00:00",
        " 2024-01-05",
        "2024-02-30",
    ]
    expected = {"2024-01-05": date(2024, 1, 5)}
    check(dates.parse_iso_date(F.col("given")), expected | dict.fromkeys(invalid_dates))


def test_parse_decimal_accepts_only_finite_decimals(check):
    invalid_numbers = [
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x10",
        "1,046",
        "3%",
        "<1",
        " 3",
        ".",
        "٣",
    ]
    expected = {"145": 145.0, "+3.": 3.0, "-.5": -0.5, "1E2": 100.0}
    check(
        scores.parse_decimal(F.col("given")), expected | dict.fromkeys(invalid_numbers)
    )


def test_missing_score_markers_are_case_sensitive(check):
    expected = {
        "Not Available": False,
        "N/A": False,
        None: False,
        "n/a": True,
        "abc": True,
    }
    check(scores.is_available(F.col("given")), expected)


def test_case_count_accepts_only_plain_digits(check):
    expected = {"007": 7, "1,204": 0, "<11": 0, "1234567890": 0, None: 0}
    check(scores.case_count(F.col("given")), expected)


def test_period_order_sorts_by_end_then_start_and_round_trips_end_date(spark):
    boundary_dates = [
        date(1, 1, 1),
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(9999, 12, 31),
    ]
    periods = [(end, start) for end in boundary_dates for start in boundary_dates]
    df = create_df(spark, "end_date date, start_date date", periods)
    df = df.withColumn("period", dates.period_order())
    actual = values(df.select("period", dates.period_end("period"), "start_date"))
    assert [row[1:] for row in actual] == periods


def test_full_spelling_expands_abbreviations_and_keeps_all_words(check):
    expected = {
        "St. Álder's Mem. Hosp": "saintaldersmemorialhospital",
        "SAINT ALDERS MEMORIAL HOSPTAL (East Wing)": "saintaldersmemorialhosptaleastwing",
        " - ": None,
        None: None,
    }
    check(
        names.spelling_variants(
            names.normalized_words("given"), names.NAME_ABBREVIATIONS
        )["in_full"],
        expected,
    )


def test_truncation_lowers_similarity_without_counting_as_typo(check):
    variants = [
        names.spelling_variants(names.normalized_words(column), {})
        for column in ("given", F.lit("abcdefgh"))
    ]
    expected = {
        "ABCD-EFGH": (1, 0),
        "abcd": (0.875, 0),
        "abdefgh": (0.875, 1),
        None: (None, None),
    }
    check(names.fuzzy_similarity(*variants), expected)


def test_phone_numbers_require_exactly_ten_digits(check):
    expected = {
        "(000) 555-0100": "0005550100",
        "555-0100": None,
        "1 000 555 0100": None,
    }
    check(names.phone_digits(F.col("given")), expected)

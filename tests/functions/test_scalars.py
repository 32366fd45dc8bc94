"""Tests for string parsing, contact normalization and time arithmetic. Contacts are synthetic."""

import math
from datetime import date

import pytest

from tests.support import assert_same_rows, parse_datetime, create_df, rows_of
from tierline.functions import contacts, parsing, times
from tierline.functions.sql import literal, quoted

CASES = {
    parsing.read_integer: {
        " 3 ": 3,
        "+007": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ["2147483648", "2.5", "3.0", "1e1", "five", "\t3", "3\n", "٣", "", None]
        ),
    },
    parsing.read_number: {
        "1.25e+02": 125.0,
        " .5": 0.5,
        "7.": 7.0,
        "NaN": math.nan,
        "-Infinity": -math.inf,
        **dict.fromkeys(
            ["12,5", "¤12.5", "1d", "0x1p3", "inf", "nan", ".", "1e", "", None]
        ),
    },
    parsing.read_date: {
        "2024-02-29": date(2024, 2, 29),
        " 2025-03-09T23:30:00-05:00": date(2025, 3, 9),
        "1899-12-31 noon": date(1899, 12, 31),
        **dict.fromkeys(
            ["2025-02-29", "2025-3-9", "2025", "14.03.2025", "2025-03-09x", "", None]
        ),
    },
    parsing.read_time: {
        "2025-03-09": parse_datetime("2025-03-09"),
        "2025-03-09 02:30:00": parse_datetime("2025-03-09T02:30"),
        "2025-03-09T02:30:00.1234567Z": parse_datetime("2025-03-09T02:30:00.123456"),
        "2025-03-09T02:30:00+05:30 ": parse_datetime("2025-03-08T21:00"),
        **dict.fromkeys(
            ["2025-03-09T02:30", "2025-03-09T24:00:00", "2025-03-09Z", "now", None]
        ),
    },
    contacts.comparable_email: {
        " Ä.Oru@Mail.example ": "Ä.oru@mail.example",
        "none": None,
    },
    contacts.comparable_phone: {"+214 (555) 01-00": "2145550100", "555 0100": None},
}


def evaluate_expression(spark, sql, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return rows_of(df.selectExpr("value", f"{sql} AS result"))


def to_expected_rows(results):
    return [{"value": value, "result": result} for value, result in results.items()]


@pytest.mark.parametrize("function", CASES)
def test_strict_parsing_returns_null_for_invalid_input(spark, function):
    assert_same_rows(
        evaluate_expression(spark, function("value"), CASES[function]),
        to_expected_rows(CASES[function]),
    )


def test_normalize_phone_returns_e164_and_is_idempotent(spark):
    expected = {
        "0555 0100": "+2145550100",
        "555-0100 ext. 12": "+2145550100",
        "00215 555 0100": "+2155550100",
        " +215 555 0100": "+2155550100",
        **dict.fromkeys(
            ["+215 555", "+0215 555 0100", "call 555 0100", "1" * 14, None]
        ),
    }
    normalize_expr = contacts.normalize_phone("value", "'214'")
    assert_same_rows(
        evaluate_expression(spark, normalize_expr, expected), to_expected_rows(expected)
    )
    normalized = {number: number for number in expected.values()}
    assert_same_rows(
        evaluate_expression(spark, normalize_expr, normalized),
        to_expected_rows(normalized),
    )


def test_ceil_to_day_rounds_up_except_at_midnight(spark):
    expected = {
        parse_datetime("2025-03-09"): date(2025, 3, 9),
        parse_datetime("2025-03-09T00:00:00.000001"): date(2025, 3, 10),
        parse_datetime("1899-12-31T23:00"): date(1900, 1, 1),
        None: None,
    }
    actual = evaluate_expression(
        spark, times.ceil_to_day("value"), expected, "timestamp_ntz"
    )
    assert_same_rows(actual, to_expected_rows(expected))


def test_hours_between_ignores_session_dst(spark):
    hours = times.hours_between(times.timestamp_literal(date(2025, 3, 9)), "value")
    assert (
        evaluate_expression(
            spark, hours, [parse_datetime("2025-03-10T00:30")], "timestamp_ntz"
        )[0]["result"]
        == 24.5
    )


def test_literals_and_identifiers_escape_special_characters(spark):
    text = "it's a `back\\slash` -- ; \n"
    df = spark.range(1).selectExpr(f"{literal(text)} AS {quoted(text)}")
    assert rows_of(df) == [{text: text}]

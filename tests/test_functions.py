from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from patronage.functions.calendar import days_between, weeks_between
from patronage.functions.cleaning import (
    finite_or_null,
    parse_date_strict,
    parse_number_strict,
    parse_timestamp_strict,
)
from patronage.functions.sql_text import constant, literal
from patronage.functions.text import contains_any, parse_name_list, regex_label
from tests.builders import frame


def evaluate_column(spark, column, data_type, inputs):
    rows = (
        frame(spark, f"v {data_type}", [(value,) for value in inputs])
        .select(column)
        .collect()
    )
    return [row[0] for row in rows]


def test_non_finite_numbers_become_null(spark):
    numbers = [-1.5, nan, inf, -inf, None]
    assert evaluate_column(spark, finite_or_null("v"), "double", numbers) == [
        -1.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_date_accepts_only_valid_iso_dates_without_whitespace(spark):
    invalid = [
        "2021-02-29",
        "2020-2-9",
        " 2020-02-09",
        "2020-02-09\n",
        "0000-01-01",
        "",
    ]
    strings = ["2020-02-29", *invalid]
    assert (
        evaluate_column(spark, parse_date_strict("v"), "string", strings)
        == [date(2020, 2, 29)] + [None] * 6
    )


def test_parse_timestamp_accepts_only_valid_values_regardless_of_session_time_zone(
    spark,
):
    strings = [
        "2021-03-14 02:30:00",
        "2021-03-14 02:30:60",
        "2021-03-14T02:30:00",
        "2021-03-14",
    ]
    expected = [datetime(2021, 3, 14, 2, 30), None, None, None]
    assert (
        evaluate_column(spark, parse_timestamp_strict("v"), "string", strings)
        == expected
    )


def test_parse_number_accepts_only_plain_decimals(spark):
    strings = ["-007.50", "1e3", "+1", "1,5", "1.", "Infinity", "1d"]
    assert (
        evaluate_column(spark, parse_number_strict("v"), "string", strings)
        == [-7.5] + [None] * 6
    )


def test_days_between_counts_full_24_hour_periods(spark):
    times = [
        datetime(2021, 5, 30, 18),
        datetime(2021, 5, 30),
        datetime(2021, 6, 1, 0, 0, 1),
    ]
    assert evaluate_column(
        spark, days_between("v", date(2021, 6, 1)), "timestamp_ntz", times
    ) == [1, 2, -1]


def test_weeks_between_is_not_rounded(spark):
    weeks = weeks_between("v", date(2021, 6, 1))
    assert evaluate_column(spark, weeks, "date", [date(2021, 5, 30)]) == [2 / 7]


def test_contains_any_matches_case_sensitive_literal_substrings(spark):
    strings = ["[AKTIFCOCUK]", "[cocuk]", "[KOSU]", "[]", None]
    matches = evaluate_column(
        spark, contains_any("v", ["COCUK", "K.SU"]), "string", strings
    )
    assert matches == [True, False, False, False, None]


def test_regex_label_uses_first_match_and_preserves_unmatched_values(spark):
    label = regex_label("v", {r"^\d5": "ends", "5": "has"})
    assert evaluate_column(spark, label, "string", ["55", "51", "11", None]) == [
        "ends",
        "has",
        "11",
        None,
    ]


def test_parse_name_list_trims_and_deduplicates(spark):
    strings = ["[A, B C ,A,, ]", "[]", None]
    assert evaluate_column(spark, parse_name_list("v"), "string", strings) == [
        ["A", "B C"],
        [],
        None,
    ]


@pytest.mark.parametrize(
    "value",
    ["it's \\ ${x} \" % \n \U0001f45f", b"\x00\xff", 5e-324, -0.1, date(1, 1, 1), None],
)
def test_literal_round_trips_through_sql(spark, value):
    assert spark.range(1).select(F.expr(literal(value))).first()[0] == value


def test_constant_round_trips(spark):
    value = {"o'clock \\ ${x}": [0.1, 1e-300]}
    assert (
        spark.range(1).select(constant(value, "map<string, array<double>>")).first()[0]
        == value
    )

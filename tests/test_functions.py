import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col

from shelfcast.functions.dates import calendar_parts, hour_start, month_label
from shelfcast.functions.metrics import mape, mape_nonzero, pearson, rmse
from shelfcast.functions.parsing import (
    WHITE_SPACE,
    null_if_missing,
    parse_as,
    parse_date,
    parse_decimal,
    parse_integer,
)
from shelfcast.functions.values import finite, round_units
from tests.support import evaluate_expression, table


def assert_function_results(spark, function, cases, data_type="string"):
    assert evaluate_expression(
        spark, function(col("v")), list(cases), data_type
    ) == list(cases.values())


def evaluate_aggregate(spark, function, pairs):
    return (
        table(spark, "a double, b double", pairs)
        .agg(function(col("a"), col("b")))
        .first()[0]
    )


def test_parse_integer_accepts_only_signed_64_bit_ascii_integers(spark):
    valid = {
        "+4": 4,
        "04": 4,
        " -7 ": -7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "",
        " ",
        "10.0",
        "1e3",
        "1 2",
        "--1",
        "\t7",
        "7\n",
        "٣",
        "9223372036854775808",
        "9" * 500,
        None,
    ]
    assert_function_results(
        spark, parse_integer, valid | {"0" * 40 + "5": 5} | dict.fromkeys(invalid)
    )


def test_parse_integer_optionally_trims_all_ascii_whitespace(spark):
    assert_function_results(
        spark,
        lambda v: parse_integer(v, WHITE_SPACE),
        {"\t7\r\n": 7, "\x0b7\x0c": 7, "\xa07": None, "\x007": None},
    )


def test_parse_decimal_rejects_non_finite_and_malformed_values(spark):
    valid = {
        ".5": 0.5,
        "31.": 31.0,
        "1e3": 1000.0,
        " -2.5E-1 ": -0.25,
        "7": 7.0,
        "1e-999": 0.0,
    }
    invalid = ["nan", "inf", "Infinity", "1e999", "1,200", "12d", "1f", ".", ""]
    assert_function_results(spark, parse_decimal, valid | dict.fromkeys(invalid))


def test_parse_date_rejects_invalid_dates_and_truncates_time(spark):
    leap_day = dict.fromkeys(
        ["2020-02-29", "2020-02-29T23:59:59", "2020-02-29 00:00:00"], date(2020, 2, 29)
    )
    invalid = [
        "2021-02-29",
        "2021-3-1",
        "2021-03",
        " 2021-03-01",
        "2021-03-01T24:00:00",
        "2021-03-01T",
        "0000-01-01",
    ]
    assert_function_results(spark, parse_date, leap_day | dict.fromkeys(invalid))
    assert_function_results(
        spark,
        lambda v: parse_date(v, "dd.MM.yyyy"),
        {"29.02.2020": date(2020, 2, 29), "soon": None},
    )


def test_null_if_missing_requires_exact_match(spark):
    unchanged = {text: text for text in [" NA", "na", "None", "N", "NA,"]}
    assert_function_results(
        spark,
        null_if_missing,
        dict.fromkeys(["", "NA", "N/A", "NaN", "null", "NULL", None]) | unchanged,
    )


def test_parse_as_raises_on_unsupported_type(spark):
    with pytest.raises(ValueError, match="boolean"):
        parse_as(col("v"), "boolean")


def test_finite_returns_null_for_nan_and_infinity(spark):
    assert_function_results(
        spark,
        finite,
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
        "double",
    )


def test_units_round_half_to_even(spark):
    rounding_cases = {0.5: 0, 2.5: 2, 3.5: 4, -2.5: -2, 2.5000001: 3}
    assert_function_results(
        spark,
        round_units,
        rounding_cases | {-(2.0**63): -(2**63), 2.0**63: None, math.nan: None},
        "double",
    )


def test_calendar_parts_at_year_boundaries(spark):
    cases = {
        date(2023, 1, 1): [6, 1, 52, 1, 2023],
        date(2024, 12, 31): [1, 366, 1, 12, 2024],
        date(2021, 1, 1): [4, 1, 53, 1, 2021],
    }
    assert_function_results(
        spark, lambda v: array(*calendar_parts(v).values()), cases, "date"
    )


def test_hour_start_and_month_label_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_function_results(
            spark,
            hour_start,
            {datetime(2021, 3, 14, 2, 30): datetime(2021, 3, 14, 2)},
            "timestamp_ntz",
        )
        assert_function_results(
            spark,
            month_label,
            {datetime(2021, 3, 1, 0, 30): "2021-03"},
            "timestamp_ntz",
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_error_metrics(spark):
    pairs = [(100.0, 110.0), (200.0, 180.0), (None, 5.0), (5.0, None)]
    assert evaluate_aggregate(spark, rmse, pairs) == pytest.approx(15.811388)
    assert evaluate_aggregate(spark, mape, pairs) == pytest.approx(10)
    assert evaluate_aggregate(spark, mape, [(0.0, 1.0)]) == 100 * 2.0**52
    assert evaluate_aggregate(
        spark, mape_nonzero, [(0.0, 1.0), (-10.0, -9.0)]
    ) == pytest.approx(10)
    assert evaluate_aggregate(spark, mape_nonzero, [(0.0, 1.0)]) is None


def test_correlation_uses_complete_pairs_and_is_null_for_constants(spark):
    assert evaluate_aggregate(
        spark, pearson, [(1.0, 2.0), (2.0, 4.0), (3.0, None), (4.0, 9.0)]
    ) == pytest.approx(0.998625)
    assert (
        evaluate_aggregate(
            spark, pearson, [(float(index), 0.1) for index in range(99)] + [(None, 7.0)]
        )
        is None
    )
    assert evaluate_aggregate(spark, pearson, [(1.0, 2.0)]) is None

import math
from datetime import date

import pytest
from pyspark.sql.functions import lit

from riskframes.functions.columns import all_not_null, fill_nulls, argmax_label
from riskframes.functions.dates import parse_iso_date, to_utc_date
from riskframes.functions.numeric import is_finite, is_positive, round_to, sum_money
from tests.comparison import collect_sorted_tuples
from tests.inputs import INF, NAN, parse_utc, make_df


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29 10:00",
        "0000-01-01",
        "",
        None,
    ]
    parsed = evaluate(
        spark, "string", ["2024-02-29", *invalid_dates], parse_iso_date("x")
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        parse_utc("2024-12-31 23:59:59.999999"),
        parse_utc("2025-01-01 00:00"),
        parse_utc("1969-12-31 23:59:59.500"),
    ]
    expected = [date(2024, 12, 31), date(2025, 1, 1), date(1969, 12, 31)]
    assert evaluate(spark, "timestamp", timestamps, to_utc_date("x")) == expected


def test_numeric_checks_reject_nan_and_infinity(spark):
    values = [1.0, 0.0, -1.0, NAN, INF, -INF, None]
    assert evaluate(spark, "double", values, is_finite("x")) == [
        True,
        True,
        True,
        False,
        False,
        False,
        None,
    ]
    assert evaluate(spark, "double", values, is_positive("x")) == [
        True,
        False,
        False,
        False,
        False,
        False,
        None,
    ]


def test_nan_is_not_treated_as_null(spark):
    assert evaluate(spark, "double", [NAN, None], all_not_null(["x"])) == [True, False]
    nan_result, null_result = evaluate(
        spark, "double", [NAN, None], fill_nulls({"x": 1.0})["x"]
    )
    assert math.isnan(nan_result) and null_result == 1


def test_round_to_rounds_half_away_from_zero_and_handles_large_values(spark):
    values = [0.125, -0.125, 2.344, -0.001, 1e300, -INF, None]
    rounded = evaluate(spark, "double", values, round_to("x"))
    assert list(map(repr, rounded)) == [
        "0.13",
        "-0.13",
        "2.34",
        "0.0",
        "1e+300",
        "-inf",
        "None",
    ]


def test_sum_money_is_exact(spark):
    assert (
        spark.range(100_000).agg(sum_money(lit(1_234_567.01))).first()[0]
        == 123_456_701_000
    )
    mixed_magnitude_df = make_df(
        spark, "x double", [(1e15,), (0.01,), (-1e15,), (None,)]
    ).coalesce(1)
    assert mixed_magnitude_df.agg(sum_money("x")).first()[0] == 0.01


@pytest.mark.parametrize("amount", [1e300, INF])
def test_sum_money_includes_amounts_that_overflow_as_cents(spark, amount):
    assert evaluate(spark, "double", [amount, 1.0], sum_money("x")) == [
        pytest.approx(amount)
    ]


def test_argmax_label_skips_nulls_and_breaks_ties_by_label(spark):
    rows = [("g", "c", 2.0), ("g", "b", 2.0), ("g", "a", None), ("h", "a", None)]
    groups = make_df(spark, "k string, id string, x double", rows).groupBy("k")
    assert collect_sorted_tuples(
        groups.agg(argmax_label("id", "x").alias("label"))
    ) == [("g", "b"), ("h", None)]

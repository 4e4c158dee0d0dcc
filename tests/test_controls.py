import pytest

from riskframes.operators import controls
from riskframes.operators.cleaning import clean_trade_book
from riskframes.operators.feed_quality import find_price_spikes
from riskframes.sources.inputs import create_standard_margin_schedule
from tests.comparison import collect_by_key, collect_sorted_tuples
from tests.inputs import make_daily_series_df, day, make_df, make_trade


def test_price_spike_must_deviate_from_previous_and_next_price(spark):
    prices_df = make_daily_series_df(
        spark,
        "commodity_upper",
        "price",
        {"A": [900, 10, 100, 8, 8, 1, 10, 50, 50, 900]},
    )
    assert collect_sorted_tuples(
        find_price_spikes(prices_df), "price_date", "ratio"
    ) == [(day(1), 0.1), (day(2), 10), (day(5), 0.125)]


def test_opposite_mark_deviations_offset_in_net_but_not_in_gross(spark):
    trades = [
        make_trade(str(i), current_price_usd=mark)
        for i, mark in enumerate([101.0, 110.0, 90.0, 0.0, None])
    ]
    book_df = clean_trade_book(
        make_df(
            spark, "trade_contracts", [*trades, make_trade("unpriced", commodity="Co")]
        )
    )
    snapshot_df = make_df(
        spark, "kind string, code string, quote double", [("price", "Ni", 100.0)]
    )
    assert collect_sorted_tuples(controls.verify_marks(book_df, snapshot_df)) == [
        ("Ni", 100, 5, 2, 2, 100, 2_100)
    ]


def test_coverage_uses_lowest_price_in_each_full_close_out_period(spark):
    prices_df = make_daily_series_df(
        spark, "commodity_upper", "price", {"NICKEL": [100, 85, 100, 100, 50]}
    )
    coverage_df = controls.margin_rate_coverage(
        prices_df, create_standard_margin_schedule(spark), close_out_days=2
    )
    assert collect_sorted_tuples(coverage_df) == [
        ("Ni", 0.12, pytest.approx(0.17), 3, 2, 1, 0.5)
    ]


def test_calibration_accepts_seven_to_nineteen_breaches_a_year_at_95_percent(spark):
    schema = "portfolio_id string, method string, tested_days bigint, breaches bigint, expected_breaches double"
    backtest_df = make_df(
        spark,
        schema,
        [("P", "parametric", 252, count, 12.6) for count in (0, 6, 7, 19, 20, 252)],
    )
    verdicts = [
        row.verdict
        for _, row in sorted(
            collect_by_key(controls.var_calibration(backtest_df), "breaches").items()
        )
    ]
    assert verdicts == ["overstates"] * 2 + ["calibrated"] * 2 + ["understates"] * 2

import math

import numpy as np
import pytest

from riskframes.operators import series
from riskframes.operators.feed_quality import find_series_gaps
from tests.comparison import collect_by_key, collect_sorted_tuples
from tests.inputs import make_daily_series_df, day


@pytest.fixture
def prices(spark):
    return lambda **values: make_daily_series_df(
        spark, "commodity_upper", "price", values
    ).dropna()


def test_returns_span_gaps_and_volatility_uses_four_row_window(prices):
    volatility_df = series.with_price_volatility(
        prices(A=[100, 110, None, 99, 99, 198, 99])
    )
    _, returns, volatilities = zip(
        *collect_sorted_tuples(
            volatility_df, "price_date", "daily_return", "volatility_3d"
        )
    )
    assert returns == pytest.approx([None, 0.1, -0.1, 0, 1, -0.5])
    assert volatilities[:2] == (None, None)
    assert volatilities[-1] == pytest.approx(np.std([-0.1, 0, 1, -0.5], ddof=1))


def test_var_is_zero_for_flat_series_and_null_for_short_series(prices):
    var_df = series.unit_var(
        series.with_price_volatility(prices(FLAT=[5, 5, 5], SHORT=[5, 7]))
    )
    assert collect_sorted_tuples(var_df) == [
        ("FLAT", 5, 0, 0, 0),
        ("SHORT", 6, None, None, None),
    ]


def test_annualized_volatility_is_sample_stddev_scaled_by_sqrt_time(spark):
    returns = make_daily_series_df(
        spark,
        "name",
        "r",
        {"A": [None, 0.01, -0.02, 0.015, -0.005, 0], "B": [0.01], "C": [None]},
    )
    result = collect_by_key(series.compute_annualized_volatility(returns, "name", "r"))
    assert result["A"][1:] == pytest.approx((5, 0.01369306394, 0.2173706512))
    assert result["B"][1:] == (1, None, None)
    assert "C" not in result


def test_max_drawdown_reports_peak_trough_and_recovery_dates(prices):
    prices_df = prices(
        FALLS=[100, 120, 90, 110, 80],
        RISES=[100, 101, 105, 110],
        TIES=[8, 8, 4, 6, 4, 8, 4, 9],
        ONE=[1],
    )
    result = collect_by_key(series.compute_max_drawdown(prices_df))
    assert result["FALLS"][1:] == (pytest.approx(1 / 3), day(1), day(4), None)
    assert result["TIES"][1:] == (0.5, day(1), day(2), day(5))
    assert result["RISES"][1:] == result["ONE"][1:] == (0, None, None, None)


def test_risk_metrics_ignore_prices_outside_window(prices):
    metrics = series.compute_series_risk_metrics(
        prices(A=[1000, 100, 110, 99, 99, 1]), as_of=day(4), window_days=3
    ).first()
    assert (metrics.observations, metrics.max_drawdown_pct) == (3, pytest.approx(10))
    assert metrics.daily_volatility == pytest.approx(10 * math.sqrt(252))
    assert (metrics.skewness, metrics.kurtosis) == pytest.approx((0, -1.5))


@pytest.mark.parametrize("decay, days", [(0.94, 20_000), (0.1, 1_500)])
def test_ewma_matches_recurrence_across_blocks(spark, decay, days):
    returns = np.random.default_rng(1).normal(0, 0.02, days)
    returns[390:640] = 0
    expected_variances = [returns[0] ** 2]
    for daily_return in returns[1:]:
        expected_variances.append(
            decay * expected_variances[-1] + (1 - decay) * daily_return**2
        )
    df = make_daily_series_df(
        spark, "commodity_upper", "daily_return", {"A": returns}
    ).selectExpr("*", "1D as price")
    _, actual = zip(
        *collect_sorted_tuples(
            series.ewma_volatility(df, decay), "price_date", "ewma_volatility"
        )
    )
    np.testing.assert_allclose(actual, np.sqrt(expected_variances), rtol=1e-9)


def test_gaps_are_counted_in_market_days(prices):
    gaps = collect_by_key(
        find_series_gaps(
            prices(FULL=[1, 2, None, 3, 4, 5, 6], GAPPY=[7, None, None, None, 7, 8])
        )
    )
    assert gaps["FULL"][3:] == (6, 0, 0, 0, 1)
    assert gaps["GAPPY"][1:] == (day(0), day(5), 3, 2, 2, 1, 2)

import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from riskframes.operators import portfolios, rolling_var, value_at_risk
from riskframes.plans import portfolio_var
from riskframes.settings import HISTORICAL, PARAMETRIC
from riskframes.sources import tables
from tests.comparison import collect_by_key, collect_sorted_tuples
from tests.inputs import NAN, make_daily_series_df, day, make_df

RETURNS_A = [0.01, -0.02, 0.015, -0.005, 0.0]
RETURNS_B = [0.02, -0.01, 0.0, 0.01, -0.02]
SYMMETRIC_RETURNS = [0.01, -0.01, 0.02, -0.02, 0.015, -0.015]
EVENLY_SPACED_RETURNS = [step / 1000 for step in range(-50, 50)]

# Portfolio ID -> (daily returns, confidence level, horizon in days).
CASES = {
    "single": (RETURNS_A, None, None),
    "at 99": ([*RETURNS_A, 0.03, -0.01], 0.99, 1),
    "at 95": ([*RETURNS_A, 0.03, -0.01], 0.95, 1),
    "flat": ([0.0] * 6, 0.99, 1),
    "drift": ([0.01] * 5, 0.99, 1),
    "one day": (SYMMETRIC_RETURNS, 0.99, 1),
    "four days": (SYMMETRIC_RETURNS, 0.99, 4),
    "tied minima": ([step / 50 for step in range(-5, 5)] * 20, 0.99, 1),
    "ladder 99": (EVENLY_SPACED_RETURNS, 0.99, 1),
    "ladder 95": (EVENLY_SPACED_RETURNS, 0.95, 1),
    "ladder 90": (EVENLY_SPACED_RETURNS, 0.90, 1),
    "certain": (EVENLY_SPACED_RETURNS, 1.0, 1),
    "random": (np.random.default_rng(42).normal(0, 0.02, 1000), 0.99, 1),
    "too short": ([0.01], 0.99, 2),
    "coin toss": (RETURNS_A, 0.5, 1),
}


def make_var_inputs(spark, cases):
    returns_df = make_daily_series_df(
        spark,
        "portfolio_id",
        "portfolio_return",
        {name: case[0] for name, case in cases.items()},
    )
    return returns_df, make_df(
        spark, "portfolios", [(name, *case[1:], None) for name, case in cases.items()]
    )


@pytest.fixture(scope="module")
def parametric(spark):
    return collect_by_key(value_at_risk.parametric_var(*make_var_inputs(spark, CASES)))


@pytest.fixture(scope="module")
def historical(spark):
    return collect_by_key(value_at_risk.historical_var(*make_var_inputs(spark, CASES)))


@pytest.mark.parametrize(
    "case, expected",
    {
        "single": 31_854.83,
        "at 99": 36_218.78,
        "at 95": 24_771.64,
        "flat": 0,
        "drift": 10_000,
        "one day": 39_616.28,
        "four days": 79_232.55,
        "too short": None,
    }.items(),
)
def test_parametric_var(parametric, case, expected):
    assert parametric[case].var_usd == expected


def test_parametric_expected_shortfall_with_both_drift_sign_conventions(parametric):
    assert parametric["single"].cvar_usd == 36_494.95
    assert (
        parametric["at 99"].cvar_usd,
        parametric["at 99"].expected_shortfall_usd,
    ) == (47_625.04, 41_910.75)


@pytest.mark.parametrize(
    "case, expected",
    {
        "tied minima": (100_000, 100_000, 0, 2.0),
        "ladder 99": (49_000, 49_500, 1, 1.0),
        "ladder 95": (45_000, 47_500, 5, 5.0),
        "ladder 90": (41_000, 45_500, 9, 10.0),
        "certain": (50_000, 50_000, 0, 0.0),
        "too short": (None, None, None, None),
    }.items(),
)
def test_historical_var(historical, case, expected):
    result = historical[case]
    assert (
        result.var_usd,
        result.cvar_usd,
        result.breaches_last_year,
        result.expected_breaches,
    ) == expected


def test_historical_cvar_exceeds_var(historical):
    assert historical["random"].cvar_usd > historical["random"].var_usd > 0


def test_each_method_excludes_unsupported_confidence_levels(parametric, historical):
    assert set(CASES) - set(parametric) == {"coin toss", "certain"}
    assert set(CASES) - set(historical) == {"coin toss"}


@pytest.mark.parametrize("window", [7, 150])
def test_rolling_historical_var_matches_brute_force_sort(spark, window):
    rng = np.random.default_rng(3)
    cases = {
        "smooth": (rng.normal(0, 0.02, 400), 0.95, 3),
        "ties": (rng.integers(-2, 3, 400) / 64, 0.6, 1),
        "falling": (-np.arange(400) / 1024, 0.99, 2),
    }
    history_df = rolling_var.rolling_historical_var(
        *make_var_inputs(spark, cases), window
    )
    result = collect_by_key(history_df, "portfolio_id", "calculation_date")
    assert len(result) == len(cases) * (401 - window)
    for name, (returns, confidence, horizon) in cases.items():
        for start, sample in enumerate(sliding_window_view(returns, window)):
            horizon_returns = np.sort(sliding_window_view(sample, horizon).sum(axis=1))
            tail = horizon_returns[
                : math.floor((1 - confidence) * len(horizon_returns)) + 1
            ]
            row = result[name, day(start + window - 1)]
            assert (row.var_usd, row.cvar_usd) == pytest.approx(
                np.abs([tail[-1], tail.mean()]) * 1e6, abs=0.0051
            )
            assert row.breaches_last_year == (horizon_returns < tail[-1]).sum()


def test_outlier_does_not_affect_later_parametric_windows(spark):
    returns = np.concatenate(
        [np.random.default_rng(4).normal(0, 0.02, 33), [1e6], np.zeros(25)]
    )
    result_df = rolling_var.rolling_parametric_var(
        *make_var_inputs(spark, {"P": (returns, 0.99, 1)}), window=10
    )
    samples = sliding_window_view(returns, 10)
    expected = (
        np.abs(
            NormalDist().inv_cdf(0.99) * samples.std(axis=1, ddof=1)
            - samples.mean(axis=1)
        )
        * 1e6
    )
    _, actual = zip(*collect_sorted_tuples(result_df, "calculation_date", "var_usd"))
    assert actual == pytest.approx(expected, abs=0.0051)


def test_portfolio_returns_require_daily_return_for_every_holding(spark):
    returns_df = make_daily_series_df(
        spark, "commodity_upper", "daily_return", {"A": [0.5, 0.25], "B": [None, 1.0]}
    )
    weights = [
        *[("added", "a", 1.0)] * 2,
        *(("equal", commodity, None) for commodity in "AB"),
        *(
            ("partly", commodity, weight)
            for commodity, weight in [("A", -1.0), ("B", NAN)]
        ),
        *(("unquoted", commodity, 1.0) for commodity in "AC"),
    ]
    result_df = portfolios.portfolio_returns(
        returns_df,
        portfolios.compute_net_holdings(make_df(spark, "portfolio_weights", weights)),
    )
    expected = [
        ("added", day(0), 1),
        ("added", day(1), 0.5),
        ("equal", day(1), 0.625),
        ("partly", day(1), -0.25),
    ]
    assert collect_sorted_tuples(result_df) == expected


def test_both_methods_share_results_table_and_rerun_is_idempotent(
    spark, awkward_dir, warehouse
):
    start_date = date.today()
    portfolio_var.historical_var(spark, awkward_dir, warehouse.root)
    run_date = warehouse.read(tables.VAR_RESULTS).first().calculation_date
    for _ in range(2):
        portfolio_var.parametric_var(spark, awkward_dir, warehouse.root, run_date)
    assert start_date <= run_date <= date.today()
    assert collect_sorted_tuples(
        warehouse.read(tables.VAR_RESULTS).groupBy("method").count()
    ) == [(HISTORICAL, 11), (PARAMETRIC, 10)]
    assert collect_sorted_tuples(
        warehouse.read(tables.get_rejected_portfolios_table(HISTORICAL)),
        "portfolio_id",
        "errors",
    ) == [
        ("nan", "confidence_level,portfolio_value_usd"),
        ("no horizon", "time_horizon_days"),
        ("percent", "confidence_level"),
    ]

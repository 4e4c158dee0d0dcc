"""Check sketches and iterative fits against brute-force results, since they have no reference SQL."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from riskframes.operators import sketches
from riskframes.operators.factors import market_risk_factors
from riskframes.operators.garch import garch_volatility
from riskframes.operators.portfolios import compute_net_holdings
from riskframes.operators.risk_parity import compute_risk_parity_weights
from riskframes.plans import layers_sql, market_risk, physical_risk
from tests.comparison import collect_by_key, run_sql, collect_sorted_tuples
from tests.inputs import make_daily_series_df, make_df


def make_returns_df(spark, series):
    return make_daily_series_df(spark, "commodity_upper", "daily_return", series)


def assert_percentiles(result_df, values_by_group):
    rows = collect_sorted_tuples(result_df)
    assert len(rows) == 5 * len(values_by_group)
    for group, percentile, count, estimate in rows:
        values = np.array(values_by_group[group])
        assert count == len(values)
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1
        assert values.min() <= estimate <= values.max()


def query_grouped_values(data_dir, sql):
    return dict(zip(*run_sql(data_dir, sql).to_pydict().values()))


def test_return_tails(spark, sample_dir):
    sql = f"""
        SELECT date_trunc('month', price_date)::DATE, list(daily_return) FROM ({layers_sql.DAILY_RETURNS}) GROUP BY 1
    """
    assert_percentiles(
        market_risk.approx_return_tails(spark, sample_dir),
        query_grouped_values(sample_dir, sql),
    )


def test_worst_case_quantiles(spark, awkward_dir):
    sql = f"""
        SELECT coalesce(risk_level, 'ALL'), list(worst_case_usd) FROM ({layers_sql.CONTRACT_RISK})
        WHERE worst_case_usd IS NOT NULL GROUP BY ROLLUP (risk_level)
    """
    assert_percentiles(
        physical_risk.approx_worst_case_quantiles(spark, awkward_dir),
        query_grouped_values(awkward_dir, sql),
    )


def test_percentiles_stay_within_error_bound_after_merging_many_sketches(spark):
    risk_df = spark.range(0, 400_000, numPartitions=40).selectExpr(
        "'Low' as risk_level", "double(id) as worst_case_usd"
    )
    null_worst_case_df = make_df(
        spark, "risk_level string, worst_case_usd double", [("High", None)]
    )
    values = np.arange(400_000)
    assert_percentiles(
        sketches.estimate_worst_case_quantiles(risk_df.union(null_worst_case_df)),
        {"Low": values, "ALL": values},
    )


def test_distinct_counterparty_estimates_are_accurate_at_high_cardinality(spark):
    month = expr("add_months(date '2024-01-01', int(id div 50000))")
    book_df = spark.range(150_000).select(
        lit("Ni").alias("commodity"),
        month.alias("contract_date"),
        expr("string(id % 120000) as counterparty"),
    )
    estimates = collect_sorted_tuples(
        sketches.estimate_distinct_counterparties(book_df)
    )
    np.testing.assert_allclose(
        [row[3:] for row in estimates],
        [[5e4, 5e4], [5e4, 1e5], [5e4, 1.2e5]],
        rtol=0.03,
    )


def compute_garch_loss(returns, alpha, beta):
    squared_residuals = (returns - returns.mean()) ** 2
    long_run_variance = variance = squared_residuals.mean()
    total_loss = 0
    for squared_residual in squared_residuals:
        total_loss += np.log(variance) + squared_residual / variance
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * squared_residual
            + beta * variance
        )
    return total_loss / len(squared_residuals), np.sqrt(variance)


def test_garch_matches_or_beats_grid_search_and_recovers_true_parameters(spark):
    rng = np.random.default_rng(6)
    simulated_returns, variance = [], 1e-4
    for _ in range(4_000):
        simulated_returns.append(rng.normal(0, np.sqrt(variance)))
        variance = 1e-4 * 0.05 + 0.12 * simulated_returns[-1] ** 2 + 0.83 * variance
    series = {
        "PLANTED": simulated_returns,
        "NOISE": rng.normal(0, 0.01, 252),
        "SPIKE": [0.0] * 299 + [9.0] + [0.0] * 9,
    }
    fits = collect_by_key(
        garch_volatility(
            make_returns_df(
                spark,
                {
                    **series,
                    "SHORT": [None, *simulated_returns[:251]],
                    "FLAT": [0.1] * 300,
                },
            )
        )
    )

    assert set(fits) == set(series)
    assert (fits["PLANTED"].alpha, fits["PLANTED"].beta) == pytest.approx(
        (0.12, 0.83), abs=0.03
    )
    grid = np.array([(a / 20, b / 20) for a in range(20) for b in range(20 - a)]).T
    for name, fit in fits.items():
        returns = np.array(series[name])
        assert fit.observations == len(returns)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert (fit.loss, fit.next_volatility) == pytest.approx(
            compute_garch_loss(returns, fit.alpha, fit.beta), rel=1e-9
        )
        assert fit.loss <= compute_garch_loss(returns, *grid)[0].min() + 1e-12


def test_factors_match_leading_eigenvectors_of_full_matrix(spark):
    rng = np.random.default_rng(7)
    matrix = rng.normal(size=(12, 3)) @ rng.normal(size=(3, 300)) + rng.normal(
        size=(12, 300)
    )
    matrix[rng.random(matrix.shape) < 0.05] = np.nan
    series = {
        f"S{i:02}": np.where(np.isnan(row), None, row) for i, row in enumerate(matrix)
    }
    returns_df = make_returns_df(
        spark, {**series, "FLAT": [0.0] * 300, "SHORT": [0.1, 0.2]}
    )
    rows = collect_sorted_tuples(market_risk_factors(returns_df))
    loadings, variance_ratios = np.array([row[2:] for row in rows]).T.reshape(2, 12, 3)

    centred = matrix - np.nanmean(matrix, axis=1, keepdims=True)
    standardised = np.nan_to_num(
        centred / np.nanstd(matrix, axis=1, ddof=1, keepdims=True)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(standardised @ standardised.T)
    leading_eigenvectors = eigenvectors[:, :-4:-1]
    np.testing.assert_allclose(
        loadings,
        leading_eigenvectors * np.sign(leading_eigenvectors.sum(axis=0)),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        variance_ratios[0], eigenvalues[:-4:-1] / eigenvalues.sum()
    )


def test_factors_converge_on_long_pure_noise_series(spark):
    matrix = np.random.default_rng(11).normal(size=(90, 260))
    returns_df = make_returns_df(
        spark, {f"S{i:02}": row for i, row in enumerate(matrix)}
    )
    rows = collect_sorted_tuples(market_risk_factors(returns_df))
    loadings, variance_ratios = np.array([row[2:] for row in rows]).T.reshape(2, 90, 3)
    correlation = np.corrcoef(matrix)
    np.testing.assert_allclose(
        90 * variance_ratios[0], np.linalg.eigvalsh(correlation)[:-4:-1], rtol=1e-6
    )
    np.testing.assert_allclose(
        correlation @ loadings, 90 * variance_ratios * loadings, atol=1e-3
    )


def test_factors_handle_too_few_or_identical_series(spark):
    returns = np.random.default_rng(8).normal(size=260)
    assert market_risk_factors(
        make_returns_df(spark, dict.fromkeys("AB", returns))
    ).isEmpty()
    rows = collect_sorted_tuples(
        market_risk_factors(make_returns_df(spark, dict.fromkeys("ABCD", returns)))
    )
    loadings, variance_ratios = np.array([row[2:] for row in rows]).T.reshape(2, 4, 3)
    np.testing.assert_allclose(loadings[:, 0], 0.5)
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)
    assert variance_ratios[0].tolist() == [pytest.approx(1), 0, 0]
    assert (loadings.sum(axis=0) > -1e-12).all()


def test_risk_parity_equalises_contributions_and_skips_singular_portfolios(spark):
    noise = np.random.default_rng(9).normal(0, 0.01, (4, 60))
    series = {
        "A": noise[0],
        "B": 50 * (noise[0] + noise[1]),
        "C": noise[2] / 100 - noise[0],
        "D": 2 * noise[0],
        "E": np.zeros(60),
        "F": noise[3][:2],
        "G": [None] * 20 + list(noise[3][20:]),
    }
    portfolios = ["A", "AB", "ABC", "AG", "AD", "AE", "AF", "AZ"]
    weights = make_df(
        spark,
        "portfolio_weights",
        [(portfolio, name, -3.0) for portfolio in portfolios for name in portfolio],
    )
    rows = collect_sorted_tuples(
        compute_risk_parity_weights(
            make_returns_df(spark, series), compute_net_holdings(weights)
        )
    )

    assert {row[0] for row in rows} == set(portfolios[:4])
    for portfolio in portfolios[:4]:
        weights, volatility = np.array(
            [row[2:] for row in rows if row[0] == portfolio]
        ).T
        asset_returns = np.array([series[name] for name in portfolio], dtype=float)
        contributions = weights * (
            np.atleast_2d(
                np.cov(asset_returns[:, np.isfinite(asset_returns).all(axis=0)])
            )
            @ weights
        )
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        np.testing.assert_allclose(
            contributions / contributions.sum(), 1 / len(portfolio), rtol=1e-6
        )
        np.testing.assert_allclose(volatility, np.sqrt(contributions.sum()), rtol=1e-6)

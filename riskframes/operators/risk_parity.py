"""Risk parity (equal risk contribution) portfolio weights."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from riskframes.operators.joins import salted_join
from riskframes.operators.portfolios import PORTFOLIO_KEY
from riskframes.operators.series import SERIES_KEY, collect_history
from riskframes.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MIN_EIGENVALUE = 1e-6
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 10_000
_RESULT_SCHEMA = f"{PORTFOLIO_KEY} string, {SERIES_KEY} string, target_weight double, daily_volatility double"


def compute_risk_parity_weights(returns: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute each portfolio's long-only risk parity weights and the resulting volatility.

    Only dates with a return for every holding are used. Portfolios with a singular or near-singular
    covariance matrix are omitted. Those with at least as many holdings as days of history are filtered
    out before grouping, so both dimensions of a task's matrix are bounded by the number of calendar days.
    """
    holding_histories = salted_join(
        holdings,
        collect_history(returns, SERIES_KEY, "daily_return"),
        SERIES_KEY,
        spread_by=PORTFOLIO_KEY,
    )
    eligible = holding_histories.filter(size("returns") > col("holdings")).drop(
        "weight"
    )
    return eligible.groupBy(PORTFOLIO_KEY).applyInArrow(
        _optimize_portfolio_weights, _RESULT_SCHEMA
    )


def _optimize_portfolio_weights(holdings: pa.Table) -> pa.Table:
    num_holdings = holdings["holdings"][0].as_py()
    dates, values = (
        holdings[name].combine_chunks().flatten() for name in ("dates", "returns")
    )
    _, date_indices, date_counts = np.unique(
        dates.cast(pa.int32()).to_numpy(), return_inverse=True, return_counts=True
    )
    returns = values.to_numpy()[date_counts[date_indices] == num_holdings].reshape(
        len(holdings), -1
    )

    weights, volatility = np.empty(0), 0.0
    if returns.shape[1] > num_holdings and np.ptp(returns, axis=1).all():
        correlation = np.atleast_2d(np.corrcoef(returns))
        if np.linalg.eigvalsh(correlation)[0] > _MIN_EIGENVALUE:
            weights = _solve_risk_parity(correlation) / returns.std(axis=1)
            weights /= weights.sum()
            volatility = (weights @ returns).std(ddof=1)
    return (
        holdings.select([PORTFOLIO_KEY, SERIES_KEY])
        .slice(0, len(weights))
        .append_column("target_weight", pa.array(weights))
        .append_column("daily_volatility", pa.array(np.full(len(weights), volatility)))
    )


def _solve_risk_parity(correlation: np.ndarray) -> np.ndarray:
    """Minimize `x'Cx / 2 - sum(log x)` by damped Newton steps, which keep `x` positive (Spinu, 2013)."""
    x = np.full(len(correlation), np.sqrt(len(correlation) / correlation.sum()))
    for _ in range(_MAX_ITERATIONS):
        gradient = correlation @ x - 1 / x
        step = np.linalg.solve(correlation + np.diag(1 / x**2), gradient)
        decrement = np.sqrt(abs(gradient @ step))
        x -= step / (1 + decrement)
        if decrement < _TOLERANCE:
            return x
    raise ArithmeticError("The equal-risk weights did not converge.")

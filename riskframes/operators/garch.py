"""GARCH(1,1) volatility forecasts with variance targeting."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log, sqrt

from riskframes.operators.series import SERIES_KEY, collect_eligible_histories
from riskframes.session import register_pickle_by_value
from riskframes.settings import TRADING_DAYS

register_pickle_by_value(__name__)

_MAX_PERSISTENCE = 0.999
_GRID_DIVISIONS = 20
_REFINING_STEPS = (0.025, 0.025, 0.012, 0.012, 0.006, 0.003, 0.0015)
_SERIES_PER_BATCH = 128
_RESULT_SCHEMA = f"{SERIES_KEY} string, observations bigint, variance double, alpha double, beta double, loss double, next double"


def garch_volatility(
    returns: DataFrame, min_observations: int = TRADING_DAYS
) -> DataFrame:
    """Fit `alpha` and `beta` to each eligible series by Gaussian maximum likelihood and forecast next-day volatility.

    The variance recurrence cannot be expressed as a window function, so each task fits its series with NumPy.
    """
    variance = col("deviation") ** 2 * (1 - 1 / col("observations"))
    histories = collect_eligible_histories(returns, min_observations).withColumn(
        "variance", variance
    )
    fits = histories.select(
        SERIES_KEY, "observations", "variance", "returns"
    ).mapInArrow(_fit_batches, _RESULT_SCHEMA)
    return fits.select(
        SERIES_KEY,
        "observations",
        "alpha",
        "beta",
        (col("loss") + log("variance")).alias("loss"),
        sqrt(col("next") * col("variance")).alias("next_volatility"),
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SERIES_PER_BATCH):
            chunk = batch.slice(start, _SERIES_PER_BATCH)
            fits = _fit_by_grid_search(
                [history.values.to_numpy() for history in chunk["returns"]]
            )
            passthrough = chunk.drop_columns("returns")
            yield pa.record_batch(
                [*passthrough.columns, *fits],
                [*passthrough.column_names, "alpha", "beta", "loss", "next"],
            )


def _fit_by_grid_search(histories: list[np.ndarray]) -> list[np.ndarray]:
    """Run a coarse grid search, since the loss can have several local minima, then refine around the best point."""
    lengths = np.array([len(history) for history in histories])
    squared_residuals = np.ones((lengths.max(), len(histories)))
    for series_index, history in enumerate(histories):
        squared_residuals[: len(history), series_index] = (
            history - history.mean()
        ) ** 2 / history.var()

    alpha, persistence = (
        index[:, None] / _GRID_DIVISIONS for index in np.triu_indices(_GRID_DIVISIONS)
    )
    best_fit = _select_best_candidate(
        squared_residuals, lengths, alpha, persistence - alpha
    )
    alpha_offsets, persistence_offsets = (
        offsets.reshape(-1, 1) for offsets in np.meshgrid([0, -1, 1], [0, -1, 1])
    )
    for step in _REFINING_STEPS:
        alpha, beta = best_fit[:2]
        persistence = np.clip(
            alpha + beta + step * persistence_offsets, 0, _MAX_PERSISTENCE - 1e-12
        )
        alpha = np.clip(alpha + step * alpha_offsets, 0, persistence)
        best_fit = _select_best_candidate(
            squared_residuals, lengths, alpha, persistence - alpha
        )
    return best_fit


def _select_best_candidate(
    squared_residuals: np.ndarray,
    lengths: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> list[np.ndarray]:
    """Return the alpha, beta, loss and next-day variance of each series' lowest-loss candidate.

    `squared_residuals` has shape (days, series) and is normalised by each series' variance.
    `alpha` and `beta` broadcast to (candidates, series).
    """
    variance = np.ones((len(alpha), len(lengths)))
    cumulative_loss, loss, forecast = (np.zeros_like(variance) for _ in range(3))
    omega = 1 - alpha - beta
    for day, squared_residual in enumerate(squared_residuals, start=1):
        cumulative_loss += np.log(variance) + squared_residual / variance
        variance = omega + alpha * squared_residual + beta * variance
        is_last_day = lengths == day
        if is_last_day.any():
            loss[:, is_last_day], forecast[:, is_last_day] = (
                cumulative_loss[:, is_last_day] / day,
                variance[:, is_last_day],
            )
    best_indices = loss.argmin(axis=0), np.arange(len(lengths))
    return [
        np.broadcast_to(values, loss.shape)[best_indices]
        for values in (alpha, beta, loss, forecast)
    ]

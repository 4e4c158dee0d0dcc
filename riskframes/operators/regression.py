"""Linear margin models fitted from aggregates, for the cases that MLlib does not cover.

All models regress `margin_pct` on `quantity_mt` and `contract_price`, with an intercept.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    lit,
    pmod,
    sqrt,
    try_divide,
    upper,
    when,
    xxhash64,
)

from riskframes.functions.numeric import has_variation
from riskframes.operators.series import SERIES_KEY
from riskframes.sources.storage import materialize

FEATURES = ("quantity_mt", "contract_price")
LABEL = "margin_pct"
COEFFICIENTS = ("intercept", "quantity_coef", "price_coef")
SEED = 42

_COLLINEARITY_THRESHOLD = 1 - 1e-12
_MAX_ITERATIONS = 200
_MIN_DAMPING = 1e-9


def hash_to_unit_interval(seed: int = SEED) -> Column:
    """Hash the contract ID to a number in [0, 1) that is deterministic across runs and row orders."""
    return pmod(xxhash64("contract_id", lit(seed)), lit(2**32)) / 2**32


def build_error_metrics(prediction_col: str) -> list[Column]:
    """Return the `rmse` and `r2` aggregate expressions for a prediction column. `r2` is null for a constant label."""
    return _compute_metrics_from_mse(
        avg((col(LABEL) - col(prediction_col)) ** 2), _covariance(LABEL, LABEL)
    )


def fit_least_squares(
    contracts: DataFrame,
    group_cols: Sequence[str] = (),
    max_correlation: float = _COLLINEARITY_THRESHOLD,
) -> DataFrame:
    """Fit one OLS model per group in a single pass, returning `contracts`, the `COEFFICIENTS`, `rmse` and `r2`.

    The fit is null if a feature is constant or the features' absolute correlation exceeds `max_correlation`.
    """
    columns = dict(zip("qpy", (*FEATURES, LABEL)))
    moments = contracts.groupBy(*group_cols).agg(
        count("*").alias("contracts"),
        *(avg(name).alias(symbol) for symbol, name in columns.items()),
        *(
            _covariance(columns[a], columns[b]).alias(a + b)
            for a, b in combinations_with_replacement(columns, 2)
        ),
    )
    # Means of quantity (q), price (p) and label (y), and their covariances.
    q, p, y, qq, qp, qy, pp, py, yy = map(
        col, ("q", "p", "y", "qq", "qp", "qy", "pp", "py", "yy")
    )
    has_unique_solution = (
        (qq > 0) & (pp > 0) & (F.abs(qp) <= max_correlation * sqrt(qq * pp))
    )
    determinant = when(has_unique_solution, qq * pp - qp * qp)
    quantity_coef = (pp * qy - qp * py) / determinant
    price_coef = (qq * py - qp * qy) / determinant
    intercept = y - quantity_coef * q - price_coef * p
    return moments.select(
        *group_cols,
        "contracts",
        *(
            value.alias(name)
            for name, value in zip(COEFFICIENTS, (intercept, quantity_coef, price_coef))
        ),
        *_compute_metrics_from_mse(
            F.abs(yy - quantity_coef * qy - price_coef * py), yy
        ),
    )


def fit_models_by_commodity(contracts: DataFrame, min_contracts: int = 30) -> DataFrame:
    """Fit a separate model for each commodity with at least `min_contracts` contracts."""
    models = fit_least_squares(
        contracts.withColumn(SERIES_KEY, upper("commodity")),
        [SERIES_KEY],
        max_correlation=0.9999,
    )
    return models.filter(col("contracts") >= min_contracts)


def cross_validate(
    contracts: DataFrame, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Return each contract's out-of-fold prediction and the RMSE of its fold."""
    fold = floor(hash_to_unit_interval(seed) * num_folds).cast("int").alias("fold")
    with_folds = materialize(contracts.select("contract_id", *FEATURES, LABEL, fold))
    training = with_folds.withColumn(
        "fold", explode(array_remove(lit(list(range(num_folds))), col("fold")))
    )
    # Safe to broadcast: models and errors have one row per fold.
    models = broadcast(fit_least_squares(training, ["fold"]))
    scored = with_folds.join(models, "fold", "left").select(
        *with_folds.columns, _predict().alias("predicted_margin_pct")
    )
    rmse, _ = build_error_metrics("predicted_margin_pct")
    fold_errors = broadcast(scored.groupBy("fold").agg(rmse.alias("fold_rmse")))
    return scored.join(fold_errors, "fold").select(*scored.columns, "fold_rmse")


def fit_huber_regression(
    contracts: DataFrame, delta: float = 2.0, outlier_threshold: float = 6.0
) -> DataFrame:
    """Fit a Huber regression and return it as one row. Residuals beyond `delta` are penalised linearly.

    MLlib's Huber regression scales its threshold to the data; here it is a fixed number of percentage points.
    """
    training = materialize(contracts.select(*FEATURES, LABEL))
    solution = zip(COEFFICIENTS, _solve_huber_coefficients(training, delta))
    coefficients = {name: lit(value).cast("double") for name, value in solution}
    residual = col(LABEL) - _predict()
    return training.withColumns(coefficients).agg(
        count("*").alias("contracts"),
        *(value.alias(name) for name, value in coefficients.items()),
        avg(_huber_loss(residual, delta)).alias("mean_loss"),
        count_if(F.abs(residual) > outlier_threshold).alias("outliers"),
    )


@dataclass(frozen=True)
class _HuberEvaluation:
    """The Huber loss, negative gradient and curvature matrices at a given set of coefficients."""

    coefficients: np.ndarray
    loss: float
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Return the update: a reweighted least-squares step at damping 1 (always descends), a Newton step near 0."""
        return np.linalg.lstsq(
            self.inlier_curvature + damping * self.outlier_curvature,
            self.descent,
            rcond=1e-14,
        )[0]


def _solve_huber_coefficients(training: DataFrame, delta: float) -> list[float | None]:
    """Minimise the Huber loss on standardised features. Each step takes one aggregation and one 3 x 3 solve."""
    stddevs = (sqrt(_covariance(name, name)) for name in FEATURES)
    label_mean, *moments = training.agg(
        avg(LABEL), *map(avg, FEATURES), *stddevs
    ).first()
    if label_mean is None:
        return [None] * len(COEFFICIENTS)
    means = moments[:2]
    scales = [scale or 1.0 for scale in moments[2:]]
    standardised = (
        (col(name) - mean) / scale for name, mean, scale in zip(FEATURES, means, scales)
    )
    design_matrix = training.select(lit(1.0), *standardised, LABEL).toDF(
        "x0", "x1", "x2", "y"
    )
    x = [col(f"x{index}") for index in range(3)]
    residual = col("error")
    is_inlier = F.abs(residual) <= delta
    weights = is_inlier.cast("double"), when(is_inlier, 0.0).otherwise(
        delta / F.abs(residual)
    )
    aggregates = (
        avg(_huber_loss(residual, delta)),
        array(*(avg(sum(weights) * residual * a) for a in x)),
        *(
            array(*(array(*(avg(weight * a * b) for b in x)) for a in x))
            for weight in weights
        ),
    )

    def evaluate(coefficients: np.ndarray) -> _HuberEvaluation:
        with_residuals = design_matrix.withColumn(
            "error",
            col("y") - sum(a * value for a, value in zip(x, coefficients.tolist())),
        )
        loss, *derivatives = with_residuals.agg(*aggregates).first()
        return _HuberEvaluation(coefficients, loss, *map(np.array, derivatives))

    current = evaluate(np.array([label_mean, 0.0, 0.0]))
    damping = 0.1
    for _ in range(_MAX_ITERATIONS):
        if current.descent @ current.step(_MIN_DAMPING) <= 1e-10 * current.loss:
            break
        candidate = evaluate(current.coefficients + current.step(damping))
        if candidate.loss < current.loss:
            current = candidate
            damping = max(damping / 10, _MIN_DAMPING)
        elif damping < 1:
            damping = min(damping * 4, 1)
        else:
            break
    else:
        raise ArithmeticError("The robust margin model did not converge.")
    slopes = current.coefficients[1:] / scales
    return [float(current.coefficients[0] - slopes @ means), *slopes.tolist()]


def _huber_loss(residual: Column, delta: float) -> Column:
    return when(F.abs(residual) <= delta, residual * residual / 2).otherwise(
        delta * (F.abs(residual) - delta / 2)
    )


def _covariance(left_col: str, right_col: str) -> Column:
    """Return a population covariance aggregate expression that is exactly 0 if either column is constant."""
    return when(
        has_variation(left_col) & has_variation(right_col),
        covar_pop(left_col, right_col),
    ).otherwise(0.0)


def _predict() -> Column:
    intercept, *slopes = map(col, COEFFICIENTS)
    return sum(
        (slope * col(feature) for slope, feature in zip(slopes, FEATURES)), intercept
    )


def _compute_metrics_from_mse(
    mean_squared_error: Column, label_variance: Column
) -> list[Column]:
    r2 = 1 - try_divide(mean_squared_error, label_variance)
    return [sqrt(mean_squared_error).alias("rmse"), r2.alias("r2")]

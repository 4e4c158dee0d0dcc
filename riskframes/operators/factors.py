"""Principal component analysis (PCA) of returns across all price series."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, posexplode

from riskframes.operators.series import SERIES_KEY, collect_eligible_histories
from riskframes.session import register_pickle_by_value
from riskframes.settings import TRADING_DAYS
from riskframes.sources.storage import materialize

register_pickle_by_value(__name__)

_MIN_VARIANCE_SHARE = 1e-9
_ROUNDING_EPSILON = 1e-12
_OVERSAMPLING_DIMENSIONS = 60
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 500


def market_risk_factors(
    returns: DataFrame, num_factors: int = 3, min_observations: int = TRADING_DAYS
) -> DataFrame:
    """Compute each eligible series' loadings on the leading factors, and each factor's explained variance ratio.

    For standardised returns X of shape (days, series), X'X grows quadratically with the number of
    series. XX' has the same nonzero eigenvalues, and its product with a low-dimensional basis is a sum
    over series that Spark can aggregate. Each series is then projected onto the eigenvectors of XX'.

    The result is empty if there are fewer series than factors. A factor that explains no variance is
    an arbitrary unit vector orthogonal to the others.
    """
    histories = materialize(
        collect_eligible_histories(returns, min_observations).drop("deviation")
    )
    series_count, total_variance = histories.agg(
        count("*"), F.sum(col("observations") - 1)
    ).first()
    if series_count < num_factors:
        schema = (
            f"{SERIES_KEY} string, factor int, loading double, explained_share double"
        )
        return returns.sparkSession.createDataFrame([], schema)

    calendar = np.sort(
        histories.select(explode("dates")).distinct().toArrow().column(0).to_numpy()
    )
    eigenvalues, eigenvectors = _compute_top_eigenpairs(
        histories, calendar, num_factors, num_factors + _OVERSAMPLING_DIMENSIONS
    )
    has_variance = eigenvalues >= _MIN_VARIANCE_SHARE * total_variance
    explained_shares = np.where(has_variance, eigenvalues, 0) / total_variance
    projection = eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])
    (reference_batch,) = (
        histories.orderBy(SERIES_KEY)
        .limit(num_factors)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    complement_by_series = dict(
        zip(
            reference_batch[SERIES_KEY].to_pylist(),
            _orthogonal_complement(
                _to_standardised_matrix(reference_batch, calendar) @ projection
            ),
        )
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            complement_loadings = [
                complement_by_series.get(
                    name, np.zeros(num_factors - has_variance.sum())
                )
                for name in batch[SERIES_KEY].to_pylist()
            ]
            loadings = np.hstack(
                [
                    _to_standardised_matrix(batch, calendar) @ projection,
                    complement_loadings,
                ]
            )
            yield pa.record_batch(
                [batch[SERIES_KEY], pa.array(list(loadings))], [SERIES_KEY, "loadings"]
            )

    loadings = histories.mapInArrow(
        project, f"{SERIES_KEY} string, loadings array<double>"
    )
    return loadings.select(
        SERIES_KEY, posexplode("loadings").alias("index", "loading")
    ).select(
        SERIES_KEY,
        (col("index") + 1).alias("factor"),
        "loading",
        lit(explained_shares.tolist())[col("index")].alias("explained_share"),
    )


def _orthogonal_complement(loadings: np.ndarray) -> np.ndarray:
    """Return orthonormal columns orthogonal to `loadings`, each signed to have a non-negative sum."""
    complement = np.linalg.qr(loadings, mode="complete")[0][:, loadings.shape[1] :]
    return complement * np.where(complement.sum(axis=0) < 0, -1, 1)


def _compute_top_eigenpairs(
    histories: DataFrame, calendar: np.ndarray, num_factors: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the largest eigenvalues of XX' and their eigenvectors by subspace iteration in `width` dimensions.

    Eigenvector signs are chosen so that each factor's loadings have a non-negative sum.
    """
    gram_product = np.random.default_rng(0).standard_normal((len(calendar), width))
    for _ in range(_MAX_ITERATIONS):
        basis, _ = np.linalg.qr(gram_product)
        gram_product, coordinate_sums = _multiply_gram_matrix(
            histories, calendar, basis
        )
        eigenvalues, rotation = np.linalg.eigh(basis.T @ gram_product)
        eigenvalues = eigenvalues[::-1][:num_factors]
        rotation = rotation[:, ::-1][:, :num_factors]
        residuals = np.linalg.norm(
            gram_product @ rotation - basis @ rotation * eigenvalues, axis=0
        )
        if (
            residuals <= _TOLERANCE * eigenvalues + _ROUNDING_EPSILON * eigenvalues[0]
        ).all():
            return eigenvalues, basis @ rotation * np.where(
                coordinate_sums @ rotation < 0, -1, 1
            )
    raise ArithmeticError("The risk factors did not converge.")


def _multiply_gram_matrix(
    histories: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute XX' times `basis` and the sum of all series' coordinates in that basis, in a single pass."""
    shape = len(calendar) + 1, basis.shape[1]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            standardised_returns = _to_standardised_matrix(batch, calendar)
            coordinates = standardised_returns @ basis
            total += np.vstack(
                [standardised_returns.T @ coordinates, coordinates.sum(axis=0)]
            )
        yield pa.record_batch({"row": np.arange(len(total)), "values": list(total)})

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(_to_matrix(batch["values"]).sum(axis=0) for batch in batches)
        yield pa.record_batch({"row": [key[0].as_py()], "values": [total]})

    schema = "row bigint, values array<double>"
    matrix_rows = (
        histories.mapInArrow(compute_partial_sums, schema)
        .groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    total = _to_matrix(matrix_rows.sort_by("row")["values"].combine_chunks())
    return total[:-1], total[-1]


def _to_matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _to_standardised_matrix(batch: pa.RecordBatch, calendar: np.ndarray) -> np.ndarray:
    """Convert a batch of histories to a (series, days) matrix of standardised returns, with 0 for missing days."""
    matrix = np.zeros((len(batch), len(calendar)))
    for row, dates, returns in zip(matrix, batch["dates"], batch["returns"]):
        values = returns.values.to_numpy()
        day_indices = np.searchsorted(
            calendar, dates.values.to_numpy(zero_copy_only=False)
        )
        row[day_indices] = (values - values.mean()) / values.std(ddof=1)
    return matrix

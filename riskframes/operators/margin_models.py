"""The margin models that are saved and served, as MLlib pipelines over cleaned physical contracts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskframes.operators.encoding import MeanEncoder
from riskframes.operators.regression import (
    FEATURES,
    LABEL,
    SEED,
    fit_least_squares,
    hash_to_unit_interval,
)

_NAME_BUCKETS = 1 << 20
_ROWS_PER_TASK = 1_000_000
_MIN_TASKS = 8

# The first word of a commodity name is its metal. Hashing bounds the encoder size regardless of cardinality.
_FOREST_INPUT_SQL = f"""
    SELECT *,
        pmod(xxhash64(substring_index(upper(trim(commodity)), ' ', 1)), {_NAME_BUCKETS}) AS metal_hash,
        pmod(xxhash64(upper(trim(commodity))), {_NAME_BUCKETS}) AS commodity_hash,
        coalesce(unix_date(try_cast(start_date AS date)), 0) AS start_day
    FROM __THIS__
"""
_TARGET_ENCODED_COLUMNS = {
    "metal_hash": "metal_margin",
    "commodity_hash": "commodity_margin",
}
FOREST_FEATURES = (
    "metal_margin",
    "commodity_margin",
    "quantity_mt",
    "contract_price",
    "notional_usd",
    "start_day",
)


def with_holdout(
    contracts: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add an `is_test` flag. Unlike `randomSplit`, the split does not depend on how rows are partitioned."""
    return contracts.withColumn("is_test", hash_to_unit_interval(seed) < test_fraction)


def fit_linear(training: DataFrame) -> PipelineModel | None:
    """Fit ordinary least squares of margin on quantity and price. Return None if there is no unique solution."""
    if fit_least_squares(training).first()["intercept"] is None:
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(
        stages=[assembler, LinearRegression(labelCol=LABEL, solver="normal")]
    ).fit(training)


def fit_forest(training: DataFrame, seed: int = SEED) -> PipelineModel | None:
    """Fit a random forest that also uses commodity, metal and start date. Return None if `training` is empty."""
    row_count = training.count()
    if not row_count:
        return None
    forest = RandomForestRegressor(
        labelCol=LABEL,
        numTrees=12,
        maxDepth=7,
        maxBins=64,
        minInstancesPerNode=20,
        featureSubsetStrategy="4",
        bootstrap=False,
        seed=seed,
    )
    preprocessor = SQLTransformer(statement=_FOREST_INPUT_SQL)
    hashed = preprocessor.transform(training)
    # Target-encode each category as its mean margin, smoothed towards the global mean. Unseen ones get the global mean.
    encoder = MeanEncoder.learn(hashed, LABEL, _TARGET_ENCODED_COLUMNS, smoothing=100.0)
    assembler = VectorAssembler(inputCols=list(FOREST_FEATURES), outputCol="features")
    encoded = encoder.transform(hashed).select("contract_id", LABEL, *FOREST_FEATURES)
    # Split points are sampled per partition, so fixed partitioning and row order make training reproducible.
    num_partitions = max(_MIN_TASKS, row_count // _ROWS_PER_TASK)
    repartitioned = encoded.repartition(
        num_partitions, "contract_id"
    ).sortWithinPartitions("contract_id")
    return PipelineModel(
        [
            preprocessor,
            encoder,
            assembler,
            forest.fit(assembler.transform(repartitioned)),
        ]
    )


@dataclass(frozen=True)
class ModelSpec:
    """A model's training function and the metadata recorded with its runs."""

    name: str
    model_type: str
    features: tuple[str, ...]
    fit: Callable[[DataFrame], PipelineModel | None]


LINEAR = ModelSpec("linear_margin", "LinearRegression", FEATURES, fit_linear)
CHALLENGER = ModelSpec(
    "forest_margin", "RandomForestRegressor", FOREST_FEATURES, fit_forest
)


def predict(
    model: PipelineModel | None,
    contracts: DataFrame,
    prediction_col: str = "predicted_margin_pct",
) -> DataFrame:
    """Add the predicted margin percentage, or null if `model` is None."""
    if model is None:
        return contracts.withColumn(prediction_col, lit(None).cast("double"))
    return model.transform(contracts).select(
        *contracts.columns, col("prediction").alias(prediction_col)
    )

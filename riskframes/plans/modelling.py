"""Jobs that train, evaluate and score margin models for physical contracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskframes.operators import regression
from riskframes.operators.margin_models import (
    CHALLENGER,
    LINEAR,
    ModelSpec,
    predict,
    with_holdout,
)
from riskframes.operators.regression import FEATURES, LABEL
from riskframes.operators.rows import split_by_ingestion_time
from riskframes.plans.desk import Desk
from riskframes.settings import HISTORY_CUTOFF
from riskframes.sources import tables
from riskframes.sources.models import Run, load_model, save_run
from riskframes.sources.storage import materialize
from riskframes.sources.warehouse import Warehouse


def train(
    warehouse: Warehouse, spec: ModelSpec, train_df: DataFrame, test_df: DataFrame
) -> Run:
    """Fit a model, evaluate it on the test set, and save it with its run metadata."""
    model = spec.fit(train_df)
    rmse, r2 = (
        predict(model, test_df)
        .agg(*regression.build_error_metrics("predicted_margin_pct"))
        .first()
    )
    run = Run(spec.name, spec.model_type, spec.features, model, rmse, r2)
    save_run(warehouse, run)
    return run


def train_with_holdout(warehouse: Warehouse, contracts: DataFrame) -> DataFrame:
    """Train the linear model on an 80/20 split and return all contracts with predictions and test metrics."""
    split_df = with_holdout(contracts.select("contract_id", *FEATURES, LABEL))
    run = train(
        warehouse, LINEAR, split_df.filter("not is_test"), split_df.filter("is_test")
    )
    metrics = {"rmse": lit(run.rmse).cast("double"), "r2": lit(run.r2).cast("double")}
    return predict(run.model, split_df).withColumns(metrics)


def score(
    warehouse: Warehouse, contracts: DataFrame, run_name: str = LINEAR.name
) -> DataFrame:
    """Predict margins with the latest model saved under `run_name` and overwrite the predictions table."""
    predictions = predict(load_model(warehouse, run_name), contracts)
    margin_usd = col("notional_usd") * col("predicted_margin_pct") / 100
    return warehouse.replace(
        tables.MARGIN_PREDICTIONS,
        predictions.withColumn("predicted_margin_usd", margin_usd),
    )


def margin_model_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the contracts 80/20, fit and save the linear model, and report its holdout error."""
    contracts = materialize(
        Desk(spark, data_dir, output_dir)
        .contracts()
        .select("contract_id", *FEATURES, LABEL)
    )
    return train_with_holdout(Warehouse(spark, output_dir), contracts)


def margin_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Train the linear model on contracts ingested before `cutoff` and score the rest with the saved model."""
    warehouse = Warehouse(spark, output_dir)
    train_df, test_df = _split_contracts_at_cutoff(
        Desk(spark, data_dir, output_dir), cutoff
    )
    train(warehouse, LINEAR, train_df, test_df)
    return score(warehouse, test_df)


def margin_model_challenger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Train linear and random forest models on contracts ingested before `cutoff` and compare them on the rest."""
    warehouse = Warehouse(spark, output_dir)
    train_df, test_df = _split_contracts_at_cutoff(
        Desk(spark, data_dir, output_dir), cutoff
    )
    linear, challenger = (
        train(warehouse, spec, train_df, test_df) for spec in (LINEAR, CHALLENGER)
    )
    predictions = predict(
        challenger.model,
        predict(linear.model, test_df, "linear_margin_pct"),
        "challenger_margin_pct",
    )
    return predictions.select(
        "contract_id", LABEL, "linear_margin_pct", "challenger_margin_pct"
    )


def margin_model_by_commodity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a separate linear model for each commodity with enough contracts."""
    return regression.fit_models_by_commodity(
        Desk(spark, data_dir, output_dir).contracts()
    )


def margin_model_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run 5-fold cross-validation on the linear model so its error estimate does not depend on a single split."""
    return regression.cross_validate(Desk(spark, data_dir, output_dir).contracts())


def margin_model_robust(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a Huber regression, which is robust to outliers such as mistyped margins, and report the outlier count."""
    return regression.fit_huber_regression(
        Desk(spark, data_dir, output_dir).contracts()
    )


def _split_contracts_at_cutoff(
    desk: Desk, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    return split_by_ingestion_time(
        materialize(desk.contracts().drop("customer", "margin_usd", "silver_ts")),
        cutoff,
    )

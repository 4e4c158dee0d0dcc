"""Model persistence and training run tracking."""

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, current_timestamp, desc, lit

from riskframes.sources.tables import MODEL_RUNS
from riskframes.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Run:
    """A training run and its holdout metrics. `model` is None if no model could be fitted to the data."""

    name: str
    model_type: str
    features: tuple[str, ...]
    model: PipelineModel | None
    rmse: float | None
    r2: float | None


def save_run(warehouse: Warehouse, run: Run) -> None:
    """Save the model to a new directory before logging the run, so no record references a partially written model."""
    model_path = None
    if run.model:
        model_path = f"{warehouse.root}/ml/models/{run.name}-{uuid.uuid4().hex}"
        run.model.save(model_path)
    record = {
        "run_name": run.name,
        "model_type": run.model_type,
        "features": ",".join(run.features),
        "rmse": run.rmse,
        "r2": run.r2,
        "model_path": model_path,
        "trained_at": current_timestamp(),
    }
    run_df = warehouse.spark.range(1, numPartitions=1).withColumns(
        {name: lit(value) for name, value in record.items()}
    )
    warehouse.append(MODEL_RUNS, run_df)


def load_model(warehouse: Warehouse, run_name: str) -> PipelineModel | None:
    """Load the model from the latest run with this name, or return None if that run produced no model."""
    latest_run = (
        warehouse.read(MODEL_RUNS)
        .filter(col("run_name") == run_name)
        .orderBy(desc("trained_at"))
        .first()
    )
    if latest_run is None:
        raise LookupError(
            f"No run named {run_name!r} is recorded under {warehouse.root}"
        )
    return (
        PipelineModel.load(latest_run["model_path"])
        if latest_run["model_path"]
        else None
    )

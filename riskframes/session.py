"""SparkSession configuration for the jobs in this library."""

import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid listing every partition a second time after writing a new table.
    "spark.sql.hive.gatherFastStats": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "riskframes", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are left to the deployment config."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors can run its functions without having it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""Jobs that validate typed records and published results, storing valid records and quarantining failures."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframes.concurrency import run_concurrently
from riskframes.operators import validation
from riskframes.operators.series import compute_series_risk_metrics
from riskframes.plans.desk import Desk
from riskframes.settings import VALUATION_DATE
from riskframes.sources import tables
from riskframes.sources.storage import materialize
from riskframes.sources.warehouse import Table, Warehouse


def validate_price_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid price records, quarantine the rest, and return all records with their validation status."""
    validated_df = validation.check_price_records(
        Desk(spark, data_dir).table("price_records")
    )
    warehouse = Warehouse(spark, output_dir)
    results = _store_validation_results(
        warehouse,
        validated_df,
        tables.ACCEPTED_PRICE_RECORDS,
        tables.REJECTED_PRICE_RECORDS,
    )
    return results.drop("volume", "open_usd", "high_usd", "low_usd", "close_usd")


def validate_trade_contracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid trade contracts, quarantine the rest, and return all contracts with their validation status."""
    validated_df = validation.check_trade_contracts(
        Desk(spark, data_dir).table("trade_contracts")
    )
    warehouse = Warehouse(spark, output_dir)
    return _store_validation_results(
        warehouse,
        validated_df,
        tables.ACCEPTED_TRADE_CONTRACTS,
        tables.REJECTED_TRADE_CONTRACTS,
    )


def clean_trade_book(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the validated, deduplicated trade book used by the margin jobs."""
    return Warehouse(spark, output_dir).replace(
        tables.TRADE_BOOK, Desk(spark, data_dir).book()
    )


def validate_risk_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = VALUATION_DATE,
) -> DataFrame:
    """Validate volatilities, exposure shares and confidence levels before publishing, and quarantine failures."""
    desk = Desk(spark, data_dir, output_dir)
    input_dfs = (
        compute_series_risk_metrics(desk.prices(), as_of),
        desk.margins(as_of),
        desk.table("portfolios"),
    )
    validated_df = materialize(validation.validate_results(*input_dfs))
    desk.warehouse.replace(tables.FAILED_RESULTS, validated_df.filter("failed"))
    return validation.summarize_result_checks(validated_df)


def _store_validation_results(
    warehouse: Warehouse, validated_df: DataFrame, accepted: Table, rejected: Table
) -> DataFrame:
    writes = [
        lambda: warehouse.replace(accepted, validated_df.filter("accepted")),
        lambda: warehouse.replace(rejected, validated_df.filter("not accepted")),
    ]
    accepted_df, rejected_df = run_concurrently(warehouse.spark, writes)
    accepted_df = accepted_df.withColumns({"accepted": lit(True), "errors": lit("")})
    return accepted_df.unionByName(rejected_df.withColumn("accepted", lit(False)))

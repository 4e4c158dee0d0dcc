"""Risk and P&L jobs for the physical book that supplement the contract risk table."""

from pyspark.sql import DataFrame, SparkSession

from riskframes.operators import physical_book, sketches
from riskframes.plans.desk import Desk


def customer_risk_tiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's contract counts by risk level and the worst-case loss not covered by margin."""
    return physical_book.aggregate_customer_risk_tiers(
        Desk(spark, data_dir, output_dir).contract_risk()
    )


def contract_entry_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each physical contract's premium and worst-case loss from market data as of its start date."""
    desk = Desk(spark, data_dir, output_dir)
    return physical_book.compute_entry_risk(desk.contracts(), desk.volatility())


def physical_book_daily_pnl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the physical book's market value and P&L for each date in the price history."""
    desk = Desk(spark, data_dir, output_dir)
    return physical_book.compute_daily_pnl(desk.contracts(), desk.prices())


def approx_worst_case_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate worst-case loss quantiles for calibrating the risk level thresholds."""
    return sketches.estimate_worst_case_quantiles(
        Desk(spark, data_dir, output_dir).contract_risk()
    )

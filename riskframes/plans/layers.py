"""Standalone jobs that build and report on the bronze, silver and gold tables for the three feeds.

Each job reads its upstream layer from `output_dir` if it exists, and otherwise derives it from the feeds.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from riskframes.concurrency import run_concurrently
from riskframes.operators import reports
from riskframes.operators.cleaning import (
    clean_contracts,
    clean_fx_rates,
    clean_prices,
    split_by_completeness,
)
from riskframes.operators.series import with_price_volatility
from riskframes.plans.desk import Desk
from riskframes.sources import tables
from riskframes.sources.warehouse import Warehouse

AUDIT_COLUMNS = ("ingestion_ts", "silver_ts", "inserted_by", "written_by")
VOLATILITY_COLUMNS = (
    "commodity_upper",
    "price_date",
    "price",
    "prev_price",
    "daily_return",
    "volatility_3d",
    "volatility_pct",
)
CONTRACT_RISK_COLUMNS = (
    "contract_id",
    "commodity",
    "customer",
    "quantity_mt",
    "notional_usd",
    "margin_usd",
    "pv95",
    "worst_case_usd",
    "risk_level",
)
# The column whose sum serves as each table's control total.
CONTROL_COLUMNS = (
    (tables.PRICE_FEED.bronze, "price_usd"),
    (tables.FX_FEED.bronze, "rate_to_usd"),
    (tables.CONTRACT_FEED.bronze, "quantity_mt"),
    (tables.SILVER_PRICES, "price"),
    (tables.SILVER_FX_RATES, "rate_to_usd"),
    (tables.SILVER_CONTRACTS, "notional_usd"),
    (tables.PRICE_VOLATILITY, "volatility_pct"),
    (tables.UNIT_VAR, "var_95_pct"),
    (tables.CONTRACT_RISK, "worst_case_usd"),
)


def load_bronze(desk: Desk, warehouse: Warehouse) -> None:
    """Overwrite the bronze tables with the feeds' complete rows, and the quarantine tables with the rest."""
    writes = [
        partial(warehouse.replace, table, df)
        for feed in tables.FEEDS
        for table, df in zip(
            (feed.bronze, feed.quarantine),
            split_by_completeness(desk.table(feed.source)),
        )
    ]
    run_concurrently(desk.spark, writes)


def store_volatility(warehouse: Warehouse, prices: DataFrame) -> DataFrame:
    """Rebuild the volatility table from cleaned prices. Its monthly totals are invalidated and rebuilt on demand."""
    warehouse.invalidate(tables.MONTHLY_TOTALS)
    return warehouse.replace(tables.PRICE_VOLATILITY, with_price_volatility(prices))


def compute_layer_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals for the nine bronze, silver and gold tables."""
    return reports.compute_control_totals(
        {
            table.name: (warehouse.read(table), column)
            for table, column in CONTROL_COLUMNS
        }
    )


def bronze_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the three feeds into bronze and return read, loaded and rejected row counts for reconciliation."""
    desk = Desk(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    load_bronze(desk, warehouse)
    counts = (
        desk.table(feed.source)
        .agg(lit(feed.name).alias("table_name"), count("*").alias("rows_read"))
        .withColumn("rows_loaded", warehouse.read(feed.bronze).agg(count("*")).scalar())
        .withColumn(
            "rows_rejected", warehouse.read(feed.quarantine).agg(count("*")).scalar()
        )
        for feed in tables.FEEDS
    )
    return reduce(DataFrame.union, counts)


def silver_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated prices to silver, keeping the earliest ingested valid quote per series and day."""
    desk = Desk(spark, data_dir, output_dir)
    prices = clean_prices(desk.feed(tables.PRICE_FEED))
    desk.warehouse.invalidate(tables.MERGED_LOADS)
    return desk.warehouse.replace(tables.SILVER_PRICES, prices).drop(*AUDIT_COLUMNS)


def silver_fx_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated FX rates to silver, keeping the earliest ingested valid rate per currency and day."""
    desk = Desk(spark, data_dir, output_dir)
    rates = clean_fx_rates(desk.feed(tables.FX_FEED))
    return desk.warehouse.replace(tables.SILVER_FX_RATES, rates).drop(*AUDIT_COLUMNS)


def silver_contracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the first valid version of each physical contract to silver, with its notional and margin."""
    desk = Desk(spark, data_dir, output_dir)
    contracts = clean_contracts(desk.feed(tables.CONTRACT_FEED))
    return desk.warehouse.replace(tables.SILVER_CONTRACTS, contracts).drop(
        *AUDIT_COLUMNS
    )


def gold_price_volatility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each series' daily returns and short-window rolling volatility to gold."""
    desk = Desk(spark, data_dir, output_dir)
    return store_volatility(desk.warehouse, desk.silver_prices()).select(
        *VOLATILITY_COLUMNS
    )


def gold_value_at_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each series' value-at-risk per tonne to gold."""
    desk = Desk(spark, data_dir, output_dir)
    return desk.warehouse.replace(tables.UNIT_VAR, desk.unit_var())


def gold_contract_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each physical contract's worst-case loss and risk level to gold."""
    desk = Desk(spark, data_dir, output_dir)
    return desk.warehouse.replace(tables.CONTRACT_RISK, desk.contract_risk()).select(
        *CONTRACT_RISK_COLUMNS
    )


def contract_risk_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the stored physical contracts by worst-case loss."""
    desk = Desk(spark, data_dir, output_dir)
    return reports.contract_risk_ranking(
        desk.warehouse.read_or_build(tables.CONTRACT_RISK, desk.contract_risk)
    )


def commodity_var_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the stored price series by value-at-risk per tonne."""
    desk = Desk(spark, data_dir, output_dir)
    return reports.commodity_var_ranking(
        desk.warehouse.read_or_build(tables.UNIT_VAR, desk.unit_var)
    )


def book_by_commodity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the stored physical contracts by commodity."""
    desk = Desk(spark, data_dir, output_dir)
    return reports.book_by_commodity(
        desk.warehouse.read_or_build(tables.SILVER_CONTRACTS, desk.contracts)
    )

"""Full refresh pipeline that rebuilds the bronze, silver and gold layers, margin model and reports from raw feeds."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframes.concurrency import run_concurrently
from riskframes.operators import cleaning, physical_book, reports, series
from riskframes.plans.desk import Desk
from riskframes.plans.layers import (
    compute_layer_control_totals,
    load_bronze,
    store_volatility,
)
from riskframes.plans.modelling import train_with_holdout
from riskframes.sources import storage, tables
from riskframes.sources.warehouse import Table, Warehouse


def risk_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all nine layer tables, the margin model and the reports, and return the control totals.

    Each task reads the output of upstream tasks and writes a success marker on completion. A failure
    stops the run. The next call with the same `output_dir` resumes from the first incomplete task,
    or starts a new run if the previous one completed.
    """
    warehouse = Warehouse(spark, output_dir)
    tasks = {
        "bronze": lambda: load_bronze(Desk(spark, data_dir), warehouse),
        "silver": lambda: build_silver(warehouse),
        "gold": lambda: build_gold(warehouse),
        "model": lambda: train_with_holdout(
            warehouse, warehouse.read(tables.SILVER_CONTRACTS)
        ),
        "reports": lambda: publish_reports(warehouse),
    }
    run_dir = _get_or_create_run_folder(warehouse, last_task="reports")
    completed_tasks = storage.list_names(spark, run_dir)
    for name, task in tasks.items():
        if name not in completed_tasks:
            task()
            storage.touch(spark, f"{run_dir}/{name}")
    return compute_layer_control_totals(warehouse).drop("latest_load")


def build_silver(warehouse: Warehouse) -> None:
    """Clean the three bronze tables and write them to the silver layer."""
    warehouse.invalidate(tables.MERGED_LOADS)
    _build_tables_concurrently(
        warehouse,
        (tables.PRICE_FEED.bronze, cleaning.clean_prices, tables.SILVER_PRICES),
        (tables.FX_FEED.bronze, cleaning.clean_fx_rates, tables.SILVER_FX_RATES),
        (
            tables.CONTRACT_FEED.bronze,
            cleaning.clean_contracts,
            tables.SILVER_CONTRACTS,
        ),
    )


def build_gold(warehouse: Warehouse) -> None:
    """Derive volatility, value-at-risk per tonne and contract risk from the silver tables."""
    prices = warehouse.read(tables.SILVER_PRICES)
    contracts = warehouse.read(tables.SILVER_CONTRACTS)
    volatility = store_volatility(warehouse, prices)
    unit_var = warehouse.replace(tables.UNIT_VAR, series.unit_var(volatility))
    # Unlike the table, a materialized copy has size statistics, so Spark can broadcast it if small and avoid a shuffle.
    with storage.materialized(
        unit_var.select(series.SERIES_KEY, "var_95_pct")
    ) as var_lookup:
        warehouse.replace(
            tables.CONTRACT_RISK, physical_book.contract_risk(contracts, var_lookup)
        )


def publish_reports(warehouse: Warehouse) -> None:
    """Write the three dashboard reports. If one fails, the others are still written before the error is raised."""
    _build_tables_concurrently(
        warehouse,
        (
            tables.CONTRACT_RISK,
            reports.contract_risk_ranking,
            tables.CONTRACT_RISK_RANKING,
        ),
        (tables.UNIT_VAR, reports.commodity_var_ranking, tables.COMMODITY_VAR_RANKING),
        (tables.SILVER_CONTRACTS, reports.book_by_commodity, tables.BOOK_BY_COMMODITY),
    )


def _build_tables_concurrently(
    warehouse: Warehouse, *steps: tuple[Table, Callable[[DataFrame], DataFrame], Table]
) -> None:
    def build_table(
        source: Table, transform: Callable[[DataFrame], DataFrame], target: Table
    ) -> None:
        warehouse.replace(target, transform(warehouse.read(source)))

    run_concurrently(warehouse.spark, [partial(build_table, *step) for step in steps])


def _get_or_create_run_folder(warehouse: Warehouse, last_task: str) -> str:
    """Return the marker directory path for the latest run if it is incomplete, otherwise for a new run."""
    runs_dir = f"{warehouse.root}/_refresh_runs"
    run_number = max(map(int, storage.list_names(warehouse.spark, runs_dir)), default=1)
    if storage.exists(warehouse.spark, f"{runs_dir}/{run_number}/{last_task}"):
        run_number += 1
    return f"{runs_dir}/{run_number}"

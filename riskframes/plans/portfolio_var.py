"""Jobs that compute, store and report on parametric and historical portfolio value-at-risk (VaR)."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from riskframes.concurrency import run_concurrently
from riskframes.operators import changes, controls, reports, rolling_var, value_at_risk
from riskframes.operators.validation import validate_portfolios
from riskframes.operators.value_at_risk import RISK_SETTINGS
from riskframes.plans.desk import Desk
from riskframes.settings import (
    HISTORICAL,
    HISTORICAL_WINDOW,
    PARAMETRIC,
    PARAMETRIC_WINDOW,
    FULL_HISTORY_WINDOW,
)
from riskframes.sources import tables

_AMOUNT_COLUMNS = ("var_usd", "var_pct", "cvar_usd")
_CURRENT_VAR_COLUMNS = (
    "portfolio_id",
    "method",
    *RISK_SETTINGS,
    "observations",
    *_AMOUNT_COLUMNS,
)
_ROLLING_VAR_COLUMNS = (
    "portfolio_id",
    "calculation_date",
    "method",
    *RISK_SETTINGS,
    *_AMOUNT_COLUMNS,
)
FULL_HISTORY_VAR_FUNCTIONS = {
    PARAMETRIC: value_at_risk.parametric_var,
    HISTORICAL: value_at_risk.historical_var,
}
_ROLLING_VAR_FUNCTIONS = {
    PARAMETRIC: rolling_var.rolling_parametric_var,
    HISTORICAL: rolling_var.rolling_historical_var,
}


def parametric_var(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Compute each portfolio's variance-covariance VaR and upsert it under `run_date` (default: today)."""
    results = _store_current_var(
        Desk(spark, data_dir, output_dir), PARAMETRIC, run_date or date.today()
    )
    return results.select(
        *_CURRENT_VAR_COLUMNS, "expected_shortfall_usd", "expected_breaches"
    )


def historical_var(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Compute each portfolio's historical VaR and upsert it under `run_date` (default: today)."""
    results = _store_current_var(
        Desk(spark, data_dir, output_dir), HISTORICAL, run_date or date.today()
    )
    return results.select(
        *_CURRENT_VAR_COLUMNS, "breaches_last_year", "expected_breaches"
    )


def rolling_parametric_var(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_days: int = PARAMETRIC_WINDOW,
) -> DataFrame:
    """Compute and upsert each portfolio's daily parametric VaR over a rolling window of returns."""
    desk = Desk(spark, data_dir, output_dir)
    windows = {PARAMETRIC: window_days}
    _upsert_var_history(desk, windows)
    return _read_var_history(desk, windows).select(
        *_ROLLING_VAR_COLUMNS, "expected_breaches"
    )


def rolling_historical_var(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_days: int = HISTORICAL_WINDOW,
) -> DataFrame:
    """Compute and upsert each portfolio's daily historical VaR over a rolling window of returns."""
    desk = Desk(spark, data_dir, output_dir)
    windows = {HISTORICAL: window_days}
    _upsert_var_history(desk, windows)
    return _read_var_history(desk, windows).select(
        *_ROLLING_VAR_COLUMNS, "breaches_last_year", "expected_breaches"
    )


def var_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parametric_window: int = PARAMETRIC_WINDOW,
    historical_window: int = HISTORICAL_WINDOW,
) -> DataFrame:
    """Return the latest stored rolling VaR by portfolio and method."""
    windows = {PARAMETRIC: parametric_window, HISTORICAL: historical_window}
    return reports.summarize_var(
        _get_or_create_var_history(Desk(spark, data_dir, output_dir), windows)
    )


def var_breach_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parametric_window: int = PARAMETRIC_WINDOW,
    historical_window: int = HISTORICAL_WINDOW,
) -> DataFrame:
    """Return the stored rolling VaR history with observed and expected breach counts."""
    windows = {PARAMETRIC: parametric_window, HISTORICAL: historical_window}
    return reports.get_var_breach_history(
        _get_or_create_var_history(Desk(spark, data_dir, output_dir), windows)
    )


def var_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each portfolio's parametric and historical VaR over a grid of confidence levels and time horizons."""
    return value_at_risk.compute_var_grid(
        Desk(spark, data_dir, output_dir).portfolio_returns()
    )


def var_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest each method by counting breaches of the previous day's VaR estimate."""
    desk = Desk(spark, data_dir, output_dir)
    return rolling_var.backtest_var(desk.portfolio_returns(), desk.table("portfolios"))


def var_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    significance: float = 0.05,
) -> DataFrame:
    """Test whether each portfolio's VaR understates or overstates risk at the given significance level."""
    return controls.var_calibration(
        var_backtest(spark, data_dir, output_dir), significance
    )


def set_aside_portfolios(desk: Desk, method: str) -> None:
    """Quarantine portfolios whose settings are invalid for `method`, along with their validation errors."""
    rejected_df = validate_portfolios(desk.table("portfolios"), method).filter(
        "not accepted"
    )
    desk.warehouse.replace(tables.get_rejected_portfolios_table(method), rejected_df)


def _store_current_var(desk: Desk, method: str, run_date: date) -> DataFrame:
    results = FULL_HISTORY_VAR_FUNCTIONS[method](
        desk.portfolio_returns(), desk.table("portfolios")
    )
    updates = _align_to_results_schema(
        results.withColumn("calculation_date", lit(run_date)), FULL_HISTORY_WINDOW
    )
    writes = [
        partial(desk.warehouse.upsert, tables.VAR_RESULTS, updates),
        partial(set_aside_portfolios, desk, method),
    ]
    run_concurrently(desk.spark, writes)
    return _read_var_history(desk, {method: FULL_HISTORY_WINDOW}).filter(
        col("calculation_date") == run_date
    )


def _upsert_var_history(desk: Desk, windows: Mapping[str, int]) -> None:
    """Compute rolling VaR for each method and window size in `windows`, and upsert new or changed rows."""
    table = tables.VAR_RESULTS
    returns = desk.portfolio_returns()
    portfolios = desk.table("portfolios")
    results = (
        _align_to_results_schema(
            _ROLLING_VAR_FUNCTIONS[method](returns, portfolios, days), days
        )
        for method, days in windows.items()
    )
    value_columns = [
        name for name in table.columns if name not in (*table.key, "computed_at")
    ]
    changed_df = changes.get_changed_rows(
        _read_var_history(desk, windows),
        reduce(DataFrame.union, results),
        table.key,
        value_columns,
    )
    desk.warehouse.upsert(table, changed_df)


def _read_var_history(desk: Desk, windows: Mapping[str, int]) -> DataFrame:
    predicate = " or ".join(
        f"method = '{method}' and window_days = {days:d}"
        for method, days in windows.items()
    )
    return desk.warehouse.read(tables.VAR_RESULTS).filter(predicate)


def _get_or_create_var_history(desk: Desk, windows: Mapping[str, int]) -> DataFrame:
    """Read the rolling VaR history, first backfilling any missing (method, window) partitions."""
    existing_partitions = {
        (partition["method"], int(partition["window_days"]))
        for partition in desk.warehouse.partitions(tables.VAR_RESULTS)
    }
    if missing_windows := dict(sorted(windows.items() - existing_partitions)):
        _upsert_var_history(desk, missing_windows)
    return _read_var_history(desk, windows)


def _align_to_results_schema(results: DataFrame, window_days: int) -> DataFrame:
    """Add run metadata and cast to the VaR results schema, filling columns the method does not produce with null."""
    enriched_df = results.withColumns(
        {"window_days": lit(window_days), "computed_at": current_timestamp()}
    )
    source_columns = {name: col(name) for name in enriched_df.columns}
    schema = tables.VAR_RESULTS.columns.items()
    return enriched_df.select(
        [
            source_columns.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in schema
        ]
    )

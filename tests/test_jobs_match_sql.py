"""Compare each job with an exact result to its reference SQL on edge-case data, and the main jobs on sample data."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskframes.plans import (
    closes,
    closes_sql,
    csv_drops,
    csv_drops_sql,
    incremental,
    incremental_sql,
    layers,
    layers_sql,
    margins,
    margins_sql,
    market_risk,
    market_risk_sql,
    modelling,
    modelling_sql,
    physical_risk,
    physical_risk_sql,
    portfolio_var,
    portfolio_var_sql,
    records,
    records_sql,
    refresh,
    refresh_sql,
)
from riskframes.streaming import replay, replay_sql
from tests.comparison import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    refresh.risk_refresh_job: refresh_sql.CONTROL_TOTALS,
    layers.bronze_ingest: layers_sql.BRONZE_INGEST,
    layers.silver_prices: layers_sql.SILVER_PRICES,
    layers.silver_fx_rates: layers_sql.SILVER_FX_RATES,
    layers.silver_contracts: layers_sql.SILVER_CONTRACTS,
    layers.gold_price_volatility: layers_sql.PRICE_VOLATILITY,
    layers.gold_value_at_risk: layers_sql.UNIT_VAR,
    layers.gold_contract_risk: layers_sql.CONTRACT_RISK,
    layers.contract_risk_ranking: layers_sql.CONTRACT_RISK_RANKING,
    layers.commodity_var_ranking: layers_sql.COMMODITY_VAR_RANKING,
    layers.book_by_commodity: layers_sql.BOOK_BY_COMMODITY,
    incremental.gold_volatility_upsert: incremental_sql.VOLATILITY_CHANGES,
    incremental.contract_risk_upsert: incremental_sql.CONTRACT_RISK_CHANGES,
    records.validate_price_records: records_sql.CHECKED_PRICE_RECORDS,
    records.validate_trade_contracts: margins_sql.CHECKED_TRADE_CONTRACTS,
    records.clean_trade_book: margins_sql.TRADE_BOOK,
    records.validate_risk_results: records_sql.RESULT_CHECKS,
    csv_drops.csv_margin_job: csv_drops_sql.CSV_BOOK_MARGINS,
    csv_drops.csv_load_prices: csv_drops_sql.CSV_PRICES,
    csv_drops.csv_load_contracts: csv_drops_sql.CSV_CONTRACTS,
    csv_drops.csv_load_fx: csv_drops_sql.CSV_FX,
    margins.market_snapshot: margins_sql.MARKET_SNAPSHOT,
    margins.book_margins: margins_sql.BOOK_MARGINS,
    margins.exposure_summary: margins_sql.EXPOSURE_SUMMARY,
    margins.margin_snapshot_history: margins_sql.MARGIN_SNAPSHOT_HISTORY,
    margins.top_contracts_by_risk: margins_sql.TOP_CONTRACTS,
    margins.margin_call_alerts: margins_sql.MARGIN_CALL_ALERTS,
    margins.pnl_by_commodity: margins_sql.PNL_BY_COMMODITY,
    margins.fx_normalize_contracts: margins_sql.SETTLEMENT_AMOUNTS,
    margins.margins_at_own_marks: margins_sql.MARGINS_AT_OWN_MARKS,
    physical_risk.customer_risk_tiers: physical_risk_sql.CUSTOMER_RISK_TIERS,
    physical_risk.contract_entry_risk: physical_risk_sql.ENTRY_RISK,
    physical_risk.physical_book_daily_pnl: physical_risk_sql.DAILY_PNL,
    market_risk.series_risk_metrics: market_risk_sql.SERIES_RISK_METRICS,
    market_risk.price_volatility_summary: market_risk_sql.PRICE_VOLATILITY_SUMMARY,
    market_risk.fx_rate_summary: market_risk_sql.FX_RATE_SUMMARY,
    market_risk.max_drawdown: market_risk_sql.MAX_DRAWDOWN,
    market_risk.quote_conflicts: market_risk_sql.QUOTE_CONFLICTS,
    market_risk.metal_proxy_betas: market_risk_sql.METAL_PROXY_BETAS,
    market_risk.price_series_gaps: market_risk_sql.SERIES_GAPS,
    market_risk.ewma_volatility: market_risk_sql.EWMA_VOLATILITY,
    market_risk.price_spikes: market_risk_sql.PRICE_SPIKES,
    portfolio_var.parametric_var: portfolio_var_sql.PARAMETRIC_VAR,
    portfolio_var.historical_var: portfolio_var_sql.HISTORICAL_VAR,
    portfolio_var.rolling_parametric_var: portfolio_var_sql.ROLLING_PARAMETRIC_VAR,
    portfolio_var.rolling_historical_var: portfolio_var_sql.ROLLING_HISTORICAL_VAR,
    portfolio_var.var_summary: portfolio_var_sql.VAR_SUMMARY,
    portfolio_var.var_breach_history: portfolio_var_sql.VAR_BREACH_HISTORY,
    portfolio_var.var_backtest: portfolio_var_sql.VAR_BACKTEST,
    portfolio_var.var_grid: portfolio_var_sql.VAR_GRID,
    portfolio_var.var_calibration: portfolio_var_sql.VAR_CALIBRATION,
    modelling.margin_model_scoring: modelling_sql.NEW_CONTRACT_PREDICTIONS,
    modelling.margin_model_by_commodity: modelling_sql.MODELS_BY_COMMODITY,
    closes.portfolio_risk_job: closes_sql.VAR_CLOSES,
    closes.component_var_history: closes_sql.COMPONENT_HISTORY,
    closes.margin_close_job: closes_sql.MARGIN_CLOSE_TOTALS,
    market_risk.quote_source_scorecard: market_risk_sql.SOURCE_SCORECARD,
    market_risk.dealer_price_bars: market_risk_sql.PRICE_BARS,
    incremental.contract_versions: incremental_sql.CONTRACT_VERSIONS,
    replay.stream_bronze_ingest: replay_sql.DAILY_INGESTION,
    replay.stream_clean_prices: replay_sql.ON_TIME_PRICES,
    replay.stream_price_volatility: layers_sql.PRICE_VOLATILITY,
    replay.stream_contract_risk: replay_sql.RATED_CONTRACTS,
    replay.stream_margin_refresh: replay_sql.LAST_MARGIN_SNAPSHOT,
    replay.stream_first_margin_call: replay_sql.FIRST_MARGIN_CALLS,
    replay.stream_feed_monitor: replay_sql.FEED_MONITOR,
}
JOBS_PER_FOLDER = {
    "awkward_dir": list(REFERENCE_SQL_BY_JOB),
    "sample_dir": [
        layers.contract_risk_ranking,
        margins.book_margins,
        csv_drops.csv_margin_job,
        portfolio_var.var_breach_history,
    ],
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(job, data_dir):
        assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL_BY_JOB[job])

    selected = (
        item.callspec.params.values()
        for item in request.session.items
        if item.module is request.module
    )
    selected = [
        (job, folder)
        for job, folder in selected
        if folder != "sample_dir" or "TEST_DATA_DIR" in os.environ
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (job, folder): pool.submit(compare, job, request.getfixturevalue(folder))
            for job, folder in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job, folder",
    [(job, folder) for folder, jobs in JOBS_PER_FOLDER.items() for job in jobs],
)
def test_job_matches_reference_sql(request, comparisons, job, folder):
    request.getfixturevalue(folder)
    comparisons[job, folder].result()

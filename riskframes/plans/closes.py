"""End-of-day close jobs. Each close overwrites the results for one calculation date and preserves other dates."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from riskframes.concurrency import run_concurrently
from riskframes.functions.numeric import sum_money
from riskframes.operators import (
    attribution,
    changes,
    cleaning,
    margin,
    market,
    reports,
    series,
)
from riskframes.operators.portfolios import (
    PORTFOLIO_KEY,
    compute_recent_portfolio_returns,
)
from riskframes.operators.rows import get_latest_per_key, split_by_ingestion_time
from riskframes.plans import records
from riskframes.plans.desk import Desk
from riskframes.plans.incremental import merge_prices
from riskframes.plans.margins import store_summary
from riskframes.plans.portfolio_risk import store_components
from riskframes.plans.portfolio_var import (
    FULL_HISTORY_VAR_FUNCTIONS,
    set_aside_portfolios,
)
from riskframes.settings import (
    MARGIN_CALL_THRESHOLD,
    HISTORICAL,
    HISTORICAL_WINDOW,
    MONTH_ENDS,
    PARAMETRIC,
    PARAMETRIC_WINDOW,
    VALUATION_DATE,
)
from riskframes.sources import tables
from riskframes.sources.storage import materialize, materialized
from riskframes.sources.warehouse import Table


def margin_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = VALUATION_DATE,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataFrame:
    """Validate inputs, write one date's margin snapshot, summary and dashboard tables, and return their totals."""
    desk = Desk(spark, data_dir, output_dir)
    _store_valid_records(desk)
    return _close_margins(desk, as_of, threshold)


def margin_close_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] = MONTH_ENDS[-2:],
    threshold: float = MARGIN_CALL_THRESHOLD,
    restated_threshold: float = 0.25,
) -> DataFrame:
    """Run the margin close for each date, rerun the last with `restated_threshold`, and return totals per run."""
    desk = Desk(spark, data_dir, output_dir)
    _store_valid_records(desk)
    runs = [*((as_of, threshold) for as_of in dates), (dates[-1], restated_threshold)]
    totals = [
        _close_margins(desk, *run).select(lit(n).alias("run_no"), "*")
        for n, run in enumerate(runs, 1)
    ]
    return reduce(DataFrame.union, totals)


def portfolio_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = VALUATION_DATE,
    parametric_window: int = PARAMETRIC_WINDOW,
    historical_window: int = HISTORICAL_WINDOW,
) -> DataFrame:
    """Write and return parametric and historical VaR, using the silver prices ingested by the end of `as_of`."""
    desk = Desk(spark, data_dir, output_dir)
    _close_portfolios(
        desk,
        _store_returns_as_of(desk, as_of),
        as_of,
        parametric_window,
        historical_window,
    )
    return desk.warehouse.read(tables.VAR_CLOSES).filter(
        col("calculation_date") == as_of
    )


def portfolio_risk_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] = MONTH_ENDS,
    short_window: int = 126,
) -> DataFrame:
    """Run the portfolio close for each date, rerun the last with `short_window`, and return all stored results."""
    desk = Desk(spark, data_dir, output_dir)
    for as_of in dates:
        _close_portfolios(
            desk,
            _store_returns_as_of(desk, as_of),
            as_of,
            PARAMETRIC_WINDOW,
            HISTORICAL_WINDOW,
        )
    _close_portfolios(
        desk,
        desk.warehouse.read(tables.PRICE_RETURNS),
        dates[-1],
        short_window,
        short_window,
    )
    return desk.warehouse.read(tables.VAR_CLOSES)


def component_var_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] = (*MONTH_ENDS, MONTH_ENDS[-1]),
    window_days: int = PARAMETRIC_WINDOW,
) -> DataFrame:
    """Write point-in-time component VaR for each date and return the change per holding between closes."""
    desk = Desk(spark, data_dir, output_dir)
    table = tables.VAR_CONTRIBUTIONS
    holdings = materialize(desk.holdings())
    for as_of in dates:
        store_components(
            desk, _store_returns_as_of(desk, as_of), holdings, as_of, window_days
        )
    history_df = (
        desk.warehouse.read(table)
        .filter(col("window_days") == window_days)
        .drop("window_days")
    )
    return attribution.component_changes(
        history_df, desk.warehouse.dates(table, window_days=window_days)
    )


def _store_valid_records(desk: Desk) -> None:
    warehouse = desk.warehouse

    def write_book() -> None:
        records.validate_trade_contracts(desk.spark, desk.data_dir, warehouse.root)
        warehouse.replace(
            tables.TRADE_BOOK,
            cleaning.clean_trade_book(warehouse.read(tables.ACCEPTED_TRADE_CONTRACTS)),
        )

    write_prices = partial(
        records.validate_price_records, desk.spark, desk.data_dir, warehouse.root
    )
    run_concurrently(desk.spark, [write_book, write_prices])


def _close_margins(desk: Desk, as_of: date, threshold: float) -> DataFrame:
    def write_partition(table: Table, df: DataFrame) -> DataFrame:
        return desk.warehouse.replace_partition(table, df, calculation_date=as_of)

    def compute_totals(
        output_name: str,
        df: DataFrame,
        call_count: Column,
        notional_col: str,
        pnl_col: str,
    ) -> DataFrame:
        return df.agg(
            lit(output_name).alias("output_name"),
            lit(as_of).alias("calculation_date"),
            lit(threshold).alias("call_threshold"),
            count("*").alias("row_count"),
            call_count.cast("bigint").alias("margin_calls"),
            coalesce(sum_money(notional_col), lit(0.0)).alias("total_notional_usd"),
            coalesce(sum_money(pnl_col), lit(0.0)).alias("total_pnl_usd"),
        )

    book = desk.warehouse.read(tables.TRADE_BOOK)
    prices = desk.warehouse.read(tables.ACCEPTED_PRICE_RECORDS)
    rated_book = margin.with_margin_rates(book, desk.table("margin_schedule"))
    snapshot = materialize(
        market.market_snapshot(prices, desk.table("fx_records"), as_of)
    )
    margins = write_partition(
        tables.MARGIN_IMPACTS,
        margin.book_margins(rated_book, snapshot, as_of, threshold),
    )
    write_tasks = [
        lambda: store_summary(desk.warehouse, margins, as_of),
        lambda: write_partition(
            tables.TOP_CONTRACTS, reports.get_top_contracts(margins)
        ),
        lambda: write_partition(
            tables.MARGIN_CALL_ALERTS, reports.get_margin_call_alerts(margins, book)
        ),
        lambda: write_partition(
            tables.PNL_BY_COMMODITY, reports.aggregate_pnl_by_commodity(margins)
        ),
    ]
    summary, top_contracts, alerts, pnl = run_concurrently(desk.spark, write_tasks)
    triggered_count = count_if("margin_call_triggered")
    amount_cols = ("notional_usd", "unrealized_pnl_usd")
    output_totals = [
        compute_totals("book_margins", margins, triggered_count, *amount_cols),
        compute_totals(
            "exposure_summary",
            summary,
            F.sum("margin_calls"),
            "total_notional_usd",
            "total_unrealized_pnl_usd",
        ),
        compute_totals(
            "top_contracts_by_risk", top_contracts, triggered_count, *amount_cols
        ),
        compute_totals("margin_call_alerts", alerts, count("*"), *amount_cols),
        compute_totals(
            "pnl_by_commodity", pnl, lit(None), "total_notional", "total_pnl"
        ),
    ]
    return materialize(reduce(DataFrame.union, output_totals))


def _store_returns_as_of(desk: Desk, as_of: date) -> DataFrame:
    """Merge new loads ingested by the end of `as_of` (UTC) into silver, and write point-in-time returns.

    Deduplication always keeps the earliest quote, so excluding later loads reproduces that day's silver table exactly.
    """
    warehouse = desk.warehouse
    cutoff = datetime.combine(as_of + timedelta(1), time(), timezone.utc)
    ingested_quotes, _ = split_by_ingestion_time(desk.feed(tables.PRICE_FEED), cutoff)
    merged_loads = warehouse.read(tables.MERGED_LOADS)
    with materialized(
        changes.filter_new_loads(
            merged_loads, ingested_quotes.select("ingestion_ts").distinct()
        )
    ) as new_loads:
        # Filter out quotes older than the first new load at scan time to avoid joining the feed's full history.
        (first_load_micros,) = new_loads.agg(unix_micros(F.min("ingestion_ts"))).first()
        scan_filter = col("ingestion_ts") >= timestamp_micros(
            lit(first_load_micros).cast("bigint")
        )
        merge_prices(
            warehouse,
            changes.filter_new_loads(
                merged_loads.filter(scan_filter), ingested_quotes.filter(scan_filter)
            ),
        )
        warehouse.append(tables.MERGED_LOADS, new_loads)
    as_of_prices, _ = split_by_ingestion_time(
        warehouse.read(tables.SILVER_PRICES).filter(col("price_date") <= as_of), cutoff
    )
    return warehouse.replace(
        tables.PRICE_RETURNS, series.with_daily_returns(as_of_prices)
    )


def _close_portfolios(
    desk: Desk,
    returns: DataFrame,
    as_of: date,
    parametric_window: int,
    historical_window: int,
) -> None:
    windows = {PARAMETRIC: parametric_window, HISTORICAL: historical_window}

    def compute_var(daily_returns: DataFrame, method: str) -> DataFrame:
        recent_returns = get_latest_per_key(
            daily_returns, PORTFOLIO_KEY, as_of, windows[method]
        )
        last_dates = daily_returns.groupBy(PORTFOLIO_KEY).agg(
            F.max("price_date").alias("last_return_date")
        )
        run_metadata = {
            "calculation_date": lit(as_of),
            "method": lit(method),
            "window_days": lit(windows[method]),
        }
        var_df = FULL_HISTORY_VAR_FUNCTIONS[method](
            recent_returns, desk.table("portfolios")
        ).join(last_dates, PORTFOLIO_KEY, "left")
        return var_df.withColumns(run_metadata).select(*tables.VAR_CLOSES.columns)

    def write_results() -> None:
        daily_returns = compute_recent_portfolio_returns(
            returns, materialize(desk.holdings()), as_of, max(windows.values())
        )
        with materialized(daily_returns) as materialized_df:
            results_df = compute_var(materialized_df, PARAMETRIC).union(
                compute_var(materialized_df, HISTORICAL)
            )
            desk.warehouse.replace_partitions(tables.VAR_CLOSES, results_df)

    run_concurrently(
        desk.spark,
        [
            write_results,
            *(partial(set_aside_portfolios, desk, method) for method in windows),
        ],
    )

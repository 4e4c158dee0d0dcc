"""Dashboard reports that only select, aggregate or rank results computed by other operators."""

import math
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    try_divide,
)

from riskframes.functions.numeric import finite_or_null, round_to, sum_money
from riskframes.operators.cleaning import get_valid_fx_quotes
from riskframes.operators.rows import (
    get_latest_snapshot,
    filter_trailing_days,
    with_row_rank,
)
from riskframes.operators.series import SERIES_KEY
from riskframes.operators.value_at_risk import RISK_SETTINGS
from riskframes.settings import TRADING_DAYS


def contract_risk_ranking(contract_risk: DataFrame) -> DataFrame:
    """Rank all physical contracts by worst-case loss, descending."""
    report_cols = ["commodity", "notional_usd", "worst_case_usd", "risk_level"]
    ranked = with_row_rank(
        contract_risk.select("contract_id", *report_cols),
        [desc("worst_case_usd"), "contract_id"],
    )
    return ranked.select("contract_id", "row_rank", *report_cols)


def commodity_var_ranking(unit_var: DataFrame) -> DataFrame:
    """Rank all price series by value-at-risk per tonne, descending."""
    report_cols = ["avg_price", "var_95_pct", "cvar_99_pct"]
    ranked = with_row_rank(
        unit_var.select(SERIES_KEY, *report_cols), [desc("var_95_pct"), SERIES_KEY]
    )
    return ranked.select(SERIES_KEY, "row_rank", *report_cols)


def book_by_commodity(contracts: DataFrame) -> DataFrame:
    """Aggregate the physical book by raw commodity name and rank by total notional, descending."""
    per_commodity = contracts.groupBy("commodity").agg(
        count("*").alias("contracts"),
        sum_money("notional_usd").alias("total"),
        avg("margin_pct").alias("avg_margin"),
    )
    ranked = with_row_rank(per_commodity, [desc("total"), "commodity"])
    return ranked.select("commodity", "row_rank", "contracts", "total", "avg_margin")


def get_top_contracts(margins: DataFrame, limit: int = 10) -> DataFrame:
    """Return the largest contracts by notional in the latest margin snapshot."""
    order_by = [desc("notional_usd"), "contract_id"]
    top_contracts = get_latest_snapshot(margins).orderBy(order_by).limit(limit)
    return top_contracts.select(
        "contract_id",
        row_number().over(Window.orderBy(order_by)).cast("bigint").alias("row_rank"),
        "commodity",
        "notional_usd",
        "mark_to_market_usd",
        "unrealized_pnl_usd",
        "margin_required_usd",
        "margin_call_triggered",
        "exposure_contribution_pct",
    )


def get_margin_call_alerts(margins: DataFrame, book: DataFrame) -> DataFrame:
    """Rank the margin calls in the latest snapshot, largest loss first. Earlier snapshots are excluded."""
    report_cols = [
        "commodity",
        "calculation_date",
        "notional_usd",
        "unrealized_pnl_usd",
        "margin_required_usd",
        "margin_buffer_usd",
        "exposure_contribution_pct",
    ]
    detail_cols = ["counterparty", "maturity_date"]
    margin_calls = (
        get_latest_snapshot(margins)
        .filter("margin_call_triggered")
        .select("contract_id", *report_cols)
    )
    alerts = margin_calls.join(
        book.select("contract_id", *detail_cols), "contract_id", "left"
    )
    ranked = with_row_rank(alerts, ["unrealized_pnl_usd", "contract_id"])
    return ranked.select("contract_id", "row_rank", *report_cols, *detail_cols)


def aggregate_pnl_by_commodity(margins: DataFrame) -> DataFrame:
    """Aggregate the latest snapshot by commodity and rank by P&L, ascending. There are at most six rows to rank."""
    amount_cols = {
        "total_notional": "notional_usd",
        "total_mtm": "mark_to_market_usd",
        "total_pnl": "unrealized_pnl_usd",
    }
    sums = (sum_money(column).alias(name) for name, column in amount_cols.items())
    per_commodity = (
        get_latest_snapshot(margins)
        .groupBy("commodity")
        .agg(count("*").alias("contract_count"), *sums)
    )
    return per_commodity.select(
        "commodity",
        row_number()
        .over(Window.orderBy("total_pnl", "commodity"))
        .cast("bigint")
        .alias("row_rank"),
        "contract_count",
        *amount_cols,
        round_to(try_divide(100 * col("total_pnl"), "total_notional"), 4).alias(
            "pnl_pct"
        ),
    )


def summarize_var(var_results: DataFrame) -> DataFrame:
    """Return the value-at-risk results for the latest calculation date, ordered by method."""
    report_cols = [
        "portfolio_id",
        "method",
        *RISK_SETTINGS,
        "calculation_date",
        "var_usd",
        "cvar_usd",
        "var_pct",
    ]
    return (
        get_latest_snapshot(var_results)
        .select(report_cols)
        .orderBy("method", "portfolio_id")
    )


def get_var_breach_history(var_results: DataFrame) -> DataFrame:
    """Return the value-at-risk history with observed and expected breaches, newest first."""
    return var_results.select(
        "portfolio_id",
        "method",
        "calculation_date",
        "confidence_level",
        "var_usd",
        "cvar_usd",
        "breaches_last_year",
        "expected_breaches",
        round_to(try_divide("breaches_last_year", "expected_breaches")).alias(
            "breach_ratio"
        ),
    ).orderBy(desc("calculation_date"), "method", "portfolio_id")


def summarize_price_volatility(returns: DataFrame) -> DataFrame:
    """Summarize return statistics and total price change per series, most volatile first."""
    stddev = stddev_samp("daily_return")
    summary = returns.groupBy(SERIES_KEY).agg(
        count("*").alias("data_points"),
        round_to(avg("daily_return"), 6).alias("avg_daily_return"),
        round_to(stddev, 6).alias("daily_vol"),
        round_to(stddev * math.sqrt(TRADING_DAYS), 4).alias("annualized_vol"),
        round_to(F.min("daily_return"), 6).alias("min_return"),
        round_to(F.max("daily_return"), 6).alias("max_return"),
        round_to(max_by("price", "price_date") - min_by("price", "price_date")).alias(
            "price_change"
        ),
    )
    # A global sort samples its input first. Shuffle the summary to avoid evaluating the upstream windows twice.
    return summary.hint("rebalance").orderBy(desc("annualized_vol"), SERIES_KEY)


def summarize_fx_rates(fx_feed: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Summarize each currency's valid quotes since `days` before `as_of`, lowest average rate first.

    Conflicting and duplicate quotes are included.
    """
    return (
        get_valid_fx_quotes(filter_trailing_days(fx_feed, "date", as_of, days))
        .groupBy("currency")
        .agg(
            round_to(avg("rate_to_usd"), 4).alias("avg_fx_rate"),
            round_to(F.min("rate_to_usd"), 4).alias("min_fx_rate"),
            round_to(F.max("rate_to_usd"), 4).alias("max_fx_rate"),
            count_distinct("price_date").alias("data_points"),
        )
        .orderBy("avg_fx_rate", "currency")
    )


def compute_control_totals(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Compute the row count and the sum of one column's finite values for each `layer.table`.

    For bronze tables, `latest_load` holds the latest ingestion timestamp.
    """
    totals = (
        df.agg(
            lit(name.partition(".")[0]).alias("layer"),
            lit(name.partition(".")[2]).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(finite_or_null(column)), lit(0.0)).alias("control_total"),
            F.max("ingestion_ts" if name.startswith("bronze.") else lit(None)).alias(
                "latest_load"
            ),
        )
        for name, (df, column) in tables.items()
    )
    return reduce(DataFrame.union, totals)

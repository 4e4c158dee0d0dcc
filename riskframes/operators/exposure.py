"""Exposure reports by counterparty, currency, product and maturity, built from `book_margins` output."""

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    grouping_id,
    lit,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    trunc,
    try_divide,
    upper,
    when,
)

from riskframes.functions.columns import is_one_of, argmax_label
from riskframes.functions.loss import ObservedLoss, tail_size
from riskframes.functions.numeric import sum_money
from riskframes.operators.margin import (
    TOTAL_COLUMNS,
    call_count_aggregates,
    margin_summary,
    total_aggregates,
)
from riskframes.operators.rows import get_latest_per_key, repartition_for_parallelism
from riskframes.operators.series import SERIES_KEY, with_daily_returns
from riskframes.settings import (
    ALL,
    COMMODITY_CODES,
    CURRENCIES,
    HISTORICAL_WINDOW,
    HOME_CURRENCY,
    TRADING_DAYS,
)


def counterparty_exposure(margins: DataFrame) -> DataFrame:
    """Return each counterparty's totals, margin call count, share of the book and largest contract."""
    largest_contract = argmax_label("contract_id", "notional_usd").alias(
        "largest_contract_id"
    )
    return margin_summary(margins, ["counterparty"], [largest_contract]).select(
        "counterparty",
        "contract_count",
        "margin_calls",
        *TOTAL_COLUMNS,
        "avg_margin_pct",
        _share_of_book(margins).alias("book_share_pct"),
        "largest_contract_id",
    )


def exposure_breakdown(margins: DataFrame) -> DataFrame:
    """Aggregate totals by commodity, contract type and currency, labelling subtotals 'ALL'.

    Contracts are pre-aggregated per counterparty, so the cube expands those rows instead of the whole book.
    """
    dimensions = ["commodity", "contract_type", "currency"]
    measures = [
        "total_notional_usd",
        "total_unrealized_pnl_usd",
        "total_margin_required_usd",
    ]
    counterparty_totals = margins.groupBy(*dimensions, "counterparty").agg(
        *call_count_aggregates(), *total_aggregates(*measures)
    )
    # A placeholder row ensures the grand total appears even for an empty book.
    placeholder = margins.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("contract_count")
    )
    cube = (
        counterparty_totals.unionByName(placeholder, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(
            F.sum("contract_count").alias("contract_count"),
            F.sum("margin_calls").alias("margin_calls"),
            count_distinct("counterparty").alias("counterparties"),
            *(sum_money(name).alias(name) for name in measures),
            (grouping_id() == 2 ** len(dimensions) - 1).alias("is_grand_total"),
        )
    )
    breakdown = cube.filter((col("contract_count") > 0) | col("is_grand_total")).drop(
        "is_grand_total"
    )
    return breakdown.fillna(ALL).fillna(0)


def maturity_ladder(margins: DataFrame) -> DataFrame:
    """Aggregate contracts maturing after the calculation date by commodity and month, with the margin remaining."""
    monthly_maturities = (
        margins.filter(col("maturity_date") > col("calculation_date"))
        .groupBy("commodity", trunc("maturity_date", "month").alias("maturity_month"))
        .agg(
            count("*").alias("contract_count"),
            F.sum("notional_volume_tonnes").alias("tonnes"),
            sum_money("notional_usd").alias("notional_usd"),
            sum_money("margin_required_usd").alias("margin_released_usd"),
        )
    )
    later_months_window = (
        Window.partitionBy("commodity")
        .orderBy(desc("maturity_month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return monthly_maturities.withColumn(
        "margin_remaining_usd",
        coalesce(F.sum("margin_released_usd").over(later_months_window), lit(0.0)),
    )


def currency_exposure_risk(
    margins: DataFrame, fx_rates: DataFrame, as_of: date, confidence: float = 0.99
) -> DataFrame:
    """Compute exposure and one-day parametric value-at-risk per currency from a trading year of FX returns."""
    traded_rates = fx_rates.filter(is_one_of("currency", CURRENCIES)).withColumnRenamed(
        "rate_to_usd", "price"
    )
    fx_returns = with_daily_returns(
        get_latest_per_key(traded_rates, "currency", as_of, TRADING_DAYS + 1),
        key="currency",
    )
    volatilities = fx_returns.groupBy("currency").agg(
        stddev_samp("daily_return").alias("deviation")
    )
    volatility = when(col("currency") == HOME_CURRENCY, 0.0).otherwise(col("deviation"))
    return (
        margins.groupBy("currency")
        .agg(
            count("*").alias("contract_count"),
            *total_aggregates("total_notional_usd", "total_unrealized_pnl_usd"),
        )
        .join(broadcast(volatilities), "currency", "left")
        .withColumns(
            {
                "share_pct": _share_of_book(margins),
                "fx_volatility": volatility,
                "fx_var_usd": col("total_notional_usd")
                * volatility
                * NormalDist().inv_cdf(confidence),
            }
        )
        .drop("deviation")
    )


def counterparty_var(
    margins: DataFrame,
    returns: DataFrame,
    schedule: DataFrame,
    as_of: date,
    confidence: float = 0.99,
    lookback_days: int = HISTORICAL_WINDOW,
) -> DataFrame:
    """Compute each counterparty's one-day historical value-at-risk and its margin-to-VaR coverage ratio.

    P&L is linear in the notional, so each counterparty's contracts are aggregated to one exposure per
    traded commodity before the scenarios are applied.
    """
    exposures = margins.groupBy("counterparty").agg(
        *total_aggregates("total_notional_usd", "total_margin_required_usd"),
        *_sum_by_commodity("notional_usd"),
    )
    scenario_pnl = transform(
        "moves",
        lambda scenario: sum(col(code) * scenario[code] for code in COMMODITY_CODES),
    )
    loss = ObservedLoss(col("tail"), size("moves"))
    return (
        repartition_for_parallelism(exposures)
        .withColumn(
            "moves", _get_scenario_dates(returns, schedule, as_of, lookback_days)
        )
        .withColumn(
            "tail",
            F.slice(
                sort_array(scenario_pnl),
                1,
                tail_size(lit(confidence), loss.observations),
            ),
        )
        .select(
            "counterparty",
            "total_notional_usd",
            "total_margin_required_usd",
            loss.observations.cast("bigint").alias("scenarios"),
            F.abs(loss.var).alias("var_usd"),
            F.abs(loss.cvar).alias("cvar_usd"),
            try_divide("total_margin_required_usd", F.abs(loss.var)).alias(
                "margin_cover"
            ),
        )
    )


def _get_scenario_dates(
    returns: DataFrame, schedule: DataFrame, as_of: date, lookback_days: int
) -> Column:
    """Collect an array of return structs for the latest `lookback_days` dates with a return for every scheduled commodity."""
    scheduled_series = schedule.select(
        "commodity", upper("commodity_name").alias(SERIES_KEY)
    )
    return (
        returns.select(SERIES_KEY, "price_date", "daily_return")
        .join(scheduled_series, SERIES_KEY)
        .filter(col("price_date") <= as_of)
        .groupBy("price_date")
        .agg(count("daily_return").alias("quoted"), *_sum_by_commodity("daily_return"))
        .filter(col("quoted") == schedule.agg(count("*")).scalar())
        .orderBy(desc("price_date"))
        .limit(lookback_days)
        .agg(collect_list(struct(*COMMODITY_CODES)))
        .scalar()
    )


def _sum_by_commodity(value_column: str) -> list[Column]:
    return [
        F.sum(when(col("commodity") == code, col(value_column)).otherwise(0.0)).alias(
            code
        )
        for code in COMMODITY_CODES
    ]


def _share_of_book(margins: DataFrame) -> Column:
    return try_divide(
        100 * col("total_notional_usd"), margins.agg(sum_money("notional_usd")).scalar()
    )

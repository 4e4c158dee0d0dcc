"""Risk and P&L for physical supply contracts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    lag,
    last,
    lit,
    upper,
    when,
)

from riskframes.functions.columns import argmax_label
from riskframes.functions.dates import parse_iso_date
from riskframes.functions.numeric import round_to, sum_money
from riskframes.operators.joins import asof_join, lookup_join
from riskframes.operators.series import SERIES_KEY
from riskframes.settings import HIGH_RISK_USD, MEDIUM_RISK_USD, Z_SCORE_95


def classify_risk_level(
    worst_case: Column,
    high_threshold: float = HIGH_RISK_USD,
    medium_threshold: float = MEDIUM_RISK_USD,
) -> Column:
    """Classify a worst-case loss as High or Medium if strictly above that threshold, otherwise Low. Null is Low."""
    return (
        when(worst_case > high_threshold, "High")
        .when(worst_case > medium_threshold, "Medium")
        .otherwise("Low")
    )


def contract_risk(
    contracts: DataFrame,
    unit_var: DataFrame,
    high_threshold: float = HIGH_RISK_USD,
    medium_threshold: float = MEDIUM_RISK_USD,
) -> DataFrame:
    """Add each contract's worst-case loss and risk level. Contracts on unquoted commodities are excluded."""
    var_per_tonne = unit_var.select(SERIES_KEY, col("var_95_pct").alias("pv95"))
    return (
        lookup_join(
            contracts.withColumn(SERIES_KEY, upper("commodity")),
            var_per_tonne,
            SERIES_KEY,
        )
        .withColumn("worst_case_usd", round_to(col("quantity_mt") * col("pv95")))
        .withColumn(
            "risk_level",
            classify_risk_level(
                col("worst_case_usd"), high_threshold, medium_threshold
            ),
        )
        .drop(SERIES_KEY)
    )


def aggregate_customer_risk_tiers(risk: DataFrame) -> DataFrame:
    """Aggregate each customer's contract counts per risk level, worst-case loss and loss not covered by margin."""
    worst_case = col("worst_case_usd")
    uncovered_loss = when(
        worst_case.isNotNull(), greatest(worst_case - col("margin_usd"), lit(0.0))
    )
    level_counts = (
        count_if(col("risk_level") == level).alias(f"{level.lower()}_contracts")
        for level in ("High", "Medium", "Low")
    )
    return risk.groupBy("customer").agg(
        *level_counts,
        count_if(worst_case.isNull()).alias("unrated_contracts"),
        sum_money("notional_usd").alias("total_notional_usd"),
        sum_money(worst_case).alias("total_worst_case_usd"),
        sum_money(uncovered_loss).alias("uncovered_usd"),
        argmax_label("contract_id", worst_case).alias("riskiest_contract_id"),
    )


def compute_entry_risk(contracts: DataFrame, volatility: DataFrame) -> DataFrame:
    """Compute each contract's premium over the market price and its worst-case loss as of its start date."""
    market = volatility.withColumns(
        {"market_date": col("price_date"), "market_price": col("price")}
    )
    priced_contracts = asof_join(
        _with_series_key_and_start_date(contracts),
        market,
        SERIES_KEY,
        "start",
        ["market_date", "market_price", "volatility_pct"],
    )
    price = col("market_price")
    return priced_contracts.select(
        "contract_id",
        "market_date",
        "market_price",
        "volatility_pct",
        (100 * (col("contract_price") - price) / price).alias("premium_pct"),
        (col("quantity_mt") * price * Z_SCORE_95 * col("volatility_pct") / 100).alias(
            "entry_worst_case_usd"
        ),
    )


def compute_daily_pnl(contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the book's total market value and P&L for every market day.

    To avoid joining every contract to every day, contracts are netted per series and start date, then
    unioned with that series' price history as events. Each event produces a delta in the book's value,
    and a running sum of the deltas gives the daily totals.
    """
    start_events = (
        _with_series_key_and_start_date(contracts)
        .filter(col("start").isNotNull())
        .groupBy(SERIES_KEY, date_add("start", 1).alias("price_date"))
        .agg(
            count("*").alias("new_contracts"), F.sum("quantity_mt").alias("new_tonnes")
        )
    )
    events = start_events.unionByName(
        prices.select(SERIES_KEY, "price_date", "price"), allowMissingColumns=True
    )

    # A start event has a null price, so it sorts before the same day's quote.
    event_window = Window.partitionBy(SERIES_KEY).orderBy("price_date", "price")
    running_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    positions = events.withColumns(
        {
            "held": coalesce(F.sum("new_contracts").over(running_window), lit(0)),
            "tonnes": coalesce(F.sum("new_tonnes").over(running_window), lit(0.0)),
            "mark": last("price", ignorenulls=True).over(running_window),
        }
    ).filter(col("mark").isNotNull())

    market_value = col("tonnes") * col("mark")
    deltas = positions.select(
        "price_date",
        "price",
        (col("held") - lag("held", 1, 0).over(event_window)).alias("held_step"),
        (market_value - lag(market_value, 1, 0.0).over(event_window)).alias(
            "value_step"
        ),
        (col("tonnes") * (col("price") - lag("mark").over(event_window))).alias("pnl"),
    )
    daily_deltas = deltas.groupBy("price_date").agg(
        count("price").alias("quotes"),
        F.sum("held_step").alias("held_step"),
        F.sum("value_step").alias("value_step"),
        coalesce(F.sum("pnl"), lit(0.0)).alias("pnl_usd"),
    )

    # Only one row per calendar day remains, so an unpartitioned window is safe.
    global_window = Window.orderBy("price_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        "contracts_held": "held_step",
        "market_value_usd": "value_step",
        "cumulative_pnl_usd": "pnl_usd",
    }
    return (
        daily_deltas.withColumns(
            {
                name: F.sum(delta_col).over(global_window)
                for name, delta_col in running_totals.items()
            }
        )
        .filter(col("quotes") > 0)
        .select(
            "price_date",
            "contracts_held",
            "market_value_usd",
            "pnl_usd",
            "cumulative_pnl_usd",
        )
    )


def _with_series_key_and_start_date(contracts: DataFrame) -> DataFrame:
    return contracts.withColumns(
        {SERIES_KEY: upper("commodity"), "start": parse_iso_date("start_date")}
    )

"""Scenario analysis for the trading book. `rated_book` is the output of `with_margin_rates`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, when

from riskframes.functions.numeric import round_to
from riskframes.functions.valuation import compute_valuation
from riskframes.operators.margin import (
    attach_market_data,
    call_count_aggregates,
    total_aggregates,
)
from riskframes.settings import MARGIN_CALL_THRESHOLD, HOME_CURRENCY

PRICE_SHOCKS_PCT = (-30, -20, -10, 0, 10, 20, 30)
FX_SHOCKS_PCT = (-10, 0, 10)


def run_stress_test(
    rated_book: DataFrame,
    snapshot: DataFrame,
    price_shocks: Sequence[int] = PRICE_SHOCKS_PCT,
    fx_shocks: Sequence[int] = FX_SHOCKS_PCT,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataFrame:
    """Aggregate P&L, margin and margin calls by commodity for every combination of price and FX shocks.

    Scenario rows are partially aggregated in the task that generates them, so the exploded rows are never shuffled.
    """
    shocked_price = col("price") * (1 + col("price_shock_pct") / 100)
    fx_factor = when(col("currency") == HOME_CURRENCY, 1.0).otherwise(
        1 + col("fx_shock_pct") / 100
    )
    shocked_valuation = compute_valuation("shocked_price", "shocked_fx", threshold)
    return (
        attach_market_data(rated_book, snapshot)
        .withColumn("called_today", compute_valuation("price", "fx", threshold).called)
        .withColumn("price_shock_pct", explode(lit(list(price_shocks))))
        .withColumn("fx_shock_pct", explode(lit(list(fx_shocks))))
        .withColumns(
            {"shocked_price": shocked_price, "shocked_fx": col("fx") * fx_factor}
        )
        .select("*", *shocked_valuation.reported())
        .groupBy("price_shock_pct", "fx_shock_pct", "commodity")
        .agg(
            *call_count_aggregates(),
            count_if(col("margin_call_triggered") & ~col("called_today")).alias(
                "new_calls"
            ),
            *total_aggregates("total_unrealized_pnl_usd", "total_margin_required_usd"),
        )
    )


def compute_margin_call_headroom(
    rated_book: DataFrame, snapshot: DataFrame, threshold: float = MARGIN_CALL_THRESHOLD
) -> DataFrame:
    """Compute each contract's margin call trigger price and the percentage price drop needed to reach it."""
    price = col("price")
    fx = col("fx")
    strike = col("strike_price_usd")
    total_rate = col("base_rate") + col("buffer_rate")
    trigger_price = strike * fx / (fx + threshold * total_rate)
    return (
        attach_market_data(rated_book, snapshot)
        .filter((strike > 0) & (price > 0) & (total_rate > 0))
        .select(
            "contract_id",
            "commodity",
            "counterparty",
            "price",
            trigger_price.alias("trigger_price"),
            (100 * (price - trigger_price) / price).alias("headroom_pct"),
        )
    )


def attribute_pnl_changes(
    rated_book: DataFrame,
    old_snapshot: DataFrame,
    new_snapshot: DataFrame,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataFrame:
    """Split each contract's P&L change between two market snapshots into price and FX effects.

    Both valuations are computed on the same row, which avoids intermediate rounding and a self-join
    of the book.
    """
    baseline_df = attach_market_data(rated_book, old_snapshot).withColumnsRenamed(
        {"price": "old_price", "fx": "old_fx"}
    )
    old = compute_valuation("old_price", "old_fx", threshold)
    new = compute_valuation("price", "fx", threshold)
    call_state = (
        when(old.called & new.called, "continuing")
        .when(new.called, "new")
        .when(old.called, "cleared")
        .otherwise("none")
    )
    return attach_market_data(baseline_df, new_snapshot).select(
        "contract_id",
        "commodity",
        round_to(new.pnl - old.pnl).alias("pnl_change_usd"),
        round_to((new.mark_to_market - old.mark_to_market) * col("old_fx")).alias(
            "price_effect_usd"
        ),
        round_to(new.mark_to_market * (col("fx") - col("old_fx"))).alias(
            "fx_effect_usd"
        ),
        round_to(new.margin - old.margin).alias("margin_change_usd"),
        call_state.alias("call_state"),
    )

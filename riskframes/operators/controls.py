"""Validate the desk's marks, margin rates and value-at-risk against market data."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, log, upper, when

from riskframes.operators.margin import attach_market_data
from riskframes.operators.series import SERIES_KEY, date_ordered_window


def verify_marks(
    book: DataFrame, snapshot: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Count missing and off-market desk marks per commodity, and total the misstatement in USD.

    A misstatement is positive when the mark is above the market. Commodities without a market price are excluded.
    """
    price_diff = when(
        col("current_price_usd") > 0, col("current_price_usd") - col("price")
    )
    misstatement = price_diff * col("notional_volume_tonnes")
    return (
        attach_market_data(book, snapshot)
        .filter("not price_missing")
        .groupBy("commodity", col("price").alias("market_price"))
        .agg(
            count("*").alias("contract_count"),
            count_if(price_diff.isNull()).alias("unmarked"),
            count_if(F.abs(price_diff) > tolerance * col("price")).alias("off_market"),
            F.sum(misstatement).alias("net_misstatement_usd"),
            F.sum(F.abs(misstatement)).alias("gross_misstatement_usd"),
        )
    )


def margin_rate_coverage(
    prices: DataFrame, schedule: DataFrame, close_out_days: int = 5
) -> DataFrame:
    """Count the close-out periods in which each scheduled commodity's price decline exceeded its margin rates."""
    min_period_price = F.min("price").over(
        date_ordered_window().rowsBetween(1, close_out_days)
    )
    is_full_period = (
        lead("price", close_out_days).over(date_ordered_window()).isNotNull()
    )
    declines = prices.withColumn(
        "fall", when(is_full_period, 1 - min_period_price / col("price"))
    )
    rates = schedule.withColumns(
        {
            SERIES_KEY: upper("commodity_name"),
            "total_rate": col("base_rate") + col("buffer_rate"),
        }
    )
    return (
        declines.select(SERIES_KEY, "fall")
        .join(rates, SERIES_KEY)
        .groupBy("commodity", "base_rate", "total_rate")
        .agg(
            count("fall").alias("periods"),
            count_if(col("fall") > col("base_rate")).alias("beyond_base_rate"),
            count_if(col("fall") > col("total_rate")).alias("beyond_total_rate"),
            F.max("fall").alias("worst_fall"),
        )
    )


def var_calibration(backtest: DataFrame, significance: float = 0.05) -> DataFrame:
    """Apply the proportion-of-failures test (Kupiec, 1995) to the breach counts from `backtest_var`."""

    def likelihood_ratio_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    days = col("tested_days")
    breaches = col("breaches")
    expected = col("expected_breaches")
    statistic = likelihood_ratio_term(breaches, expected) + likelihood_ratio_term(
        days - breaches, days - expected
    )
    verdict = (
        when(statistic <= NormalDist().inv_cdf(significance / 2) ** 2, "calibrated")
        .when(breaches > expected, "understates")
        .otherwise("overstates")
    )
    counts = backtest.select("portfolio_id", "method", days, breaches, expected)
    return counts.withColumns({"likelihood_ratio": statistic, "verdict": verdict})

"""Market risk and data quality jobs for the price and FX rate series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskframes.operators import (
    dealers,
    comovement,
    factors,
    feed_quality,
    garch,
    reports,
    series,
    sketches,
)
from riskframes.operators.cleaning import get_valid_quotes
from riskframes.plans.desk import Desk
from riskframes.settings import TRADING_DAYS, VALUATION_DATE


def series_risk_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = VALUATION_DATE,
    window_days: int = TRADING_DAYS,
) -> DataFrame:
    """Compute volatility, mean return, skewness, kurtosis and drawdown for each series.

    The lookback window defaults to one trading year.
    """
    return series.compute_series_risk_metrics(
        Desk(spark, data_dir, output_dir).prices(), as_of, window_days
    )


def price_volatility_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize return statistics and total price change per series, ranked by descending volatility."""
    return reports.summarize_price_volatility(
        Desk(spark, data_dir, output_dir).returns()
    )


def fx_rate_summary(
    spark: SparkSession, data_dir: str, as_of: date = VALUATION_DATE, days: int = 30
) -> DataFrame:
    """Return the average and range of each currency's recent raw quotes."""
    return reports.summarize_fx_rates(
        Desk(spark, data_dir).table("fx_rates"), as_of, days
    )


def max_drawdown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each series' maximum drawdown, with its peak, trough and recovery dates."""
    return series.compute_max_drawdown(Desk(spark, data_dir, output_dir).prices())


def ewma_volatility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each series' daily exponentially weighted volatility, which is smoother than rolling volatility."""
    return series.ewma_volatility(Desk(spark, data_dir, output_dir).returns())


def garch_volatility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a GARCH(1,1) model to each series with enough history and forecast next-day volatility."""
    return garch.garch_volatility(Desk(spark, data_dir, output_dir).returns())


def market_risk_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the three common factors that drive returns across all series."""
    return factors.market_risk_factors(Desk(spark, data_dir, output_dir).returns())


def metal_proxy_betas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each series' beta to each benchmark metal and identify the best proxy hedge."""
    desk = Desk(spark, data_dir, output_dir)
    return comovement.metal_proxy_betas(desk.returns(), desk.table("margin_schedule"))


def approx_return_tails(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each month's percentiles of daily returns across all series, as a market stress indicator."""
    return sketches.estimate_return_percentiles(
        Desk(spark, data_dir, output_dir).returns()
    )


def quote_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting quotes per series and day, with the difference between the retained and latest prices."""
    return feed_quality.find_quote_conflicts(
        get_valid_quotes(Desk(spark, data_dir).table("commodity_prices"))
    )


def price_series_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each series' missing days and stale prices, which distort returns and shorten portfolio histories."""
    return feed_quality.find_series_gaps(Desk(spark, data_dir, output_dir).prices())


def price_spikes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factor: float = 3.0,
) -> DataFrame:
    """Find single-day spikes in cleaned prices. These pass validation but inflate every volatility estimate."""
    return feed_quality.find_price_spikes(
        Desk(spark, data_dir, output_dir).prices(), factor
    )


def quote_source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each price source on validity, coverage, latency and deviation from the consensus price."""
    return dealers.build_source_scorecard(
        Desk(spark, data_dir).table("commodity_prices")
    )


def dealer_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily, weekly and monthly OHLC bars from dealer records, with volume and mean price."""
    return dealers.build_ohlc_bars(Desk(spark, data_dir).table("price_records"))

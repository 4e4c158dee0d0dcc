"""Returns, volatility and drawdown of daily series.

Inputs have one row per series and day, so each window partition is bounded by the number of
calendar days, regardless of quote volume.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    kurtosis,
    lag,
    last,
    lit,
    row_number,
    skewness,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    when,
)

from riskframes.functions.numeric import round_to, has_variation
from riskframes.operators.rows import get_latest_per_key
from riskframes.settings import (
    Z_SCORE_95,
    Z_SCORE_99,
    TRADING_DAYS,
    VOLATILITY_PRECEDING_ROWS,
)

SERIES_KEY = "commodity_upper"

_MIN_BLOCK_WEIGHT = 1e-200


def date_ordered_window(key: str = SERIES_KEY) -> WindowSpec:
    """Return a window partitioned by `key` and ordered by date."""
    return Window.partitionBy(key).orderBy("price_date")


def cumulative_window(key: str = SERIES_KEY) -> WindowSpec:
    """Return a window from the start of a series through the current row."""
    return date_ordered_window(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def unbounded_window(key: str = SERIES_KEY) -> WindowSpec:
    """Return a window over an entire series. It is ordered only to share a sort with the other windows."""
    return date_ordered_window(key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_daily_returns(prices: DataFrame, key: str = SERIES_KEY) -> DataFrame:
    """Add `prev_price` and `daily_return` relative to the previous row, regardless of date gaps."""
    prev_price = col("prev_price")
    lagged = prices.withColumn(
        "prev_price", lag("price").over(date_ordered_window(key))
    )
    return lagged.withColumn(
        "daily_return", try_divide(col("price") - prev_price, prev_price)
    )


def with_price_volatility(
    prices: DataFrame, preceding: int = VOLATILITY_PRECEDING_ROWS
) -> DataFrame:
    """Add daily returns and their sample standard deviation over the current row and `preceding` earlier rows."""
    stddev = stddev_samp("daily_return").over(
        date_ordered_window().rowsBetween(-preceding, Window.currentRow)
    )
    rolling = with_daily_returns(prices).withColumn("volatility_3d", stddev)
    return rolling.withColumn("volatility_pct", round_to(100 * col("volatility_3d"), 4))


def unit_var(volatility: DataFrame) -> DataFrame:
    """Compute 95% and 99% value-at-risk per series from its average price and average rolling volatility.

    Despite their names, `var_95_pct` and `cvar_99_pct` are USD per tonne.
    """
    return _compute_unit_var(volatility, avg("price"), avg("volatility_pct"))


def aggregate_monthly_totals(volatility: DataFrame) -> DataFrame:
    """Aggregate the counts and sums for `unit_var` by series and month, so they can be updated incrementally."""
    return volatility.groupBy(
        SERIES_KEY, trunc("price_date", "month").alias("month")
    ).agg(
        count("*").alias("days"),
        F.sum("price").alias("price_sum"),
        count("volatility_pct").alias("volatile_days"),
        F.sum("volatility_pct").alias("volatility_sum"),
    )


def compute_unit_var_from_totals(totals: DataFrame) -> DataFrame:
    """Compute `unit_var` from `aggregate_monthly_totals` output, which must cover all months of each series."""
    volatility = try_divide(F.sum("volatility_sum"), F.sum("volatile_days"))
    return _compute_unit_var(totals, F.sum("price_sum") / F.sum("days"), volatility)


def _compute_unit_var(
    df: DataFrame, mean_price: Column, mean_volatility: Column
) -> DataFrame:
    means = df.groupBy(SERIES_KEY).agg(
        mean_price.alias("avg_price"), mean_volatility.alias("avg_vol_pct")
    )
    return means.withColumns(
        {
            name: round_to(col("avg_price") * z_score * col("avg_vol_pct") / 100)
            for name, z_score in (
                ("var_95_pct", Z_SCORE_95),
                ("cvar_99_pct", Z_SCORE_99),
            )
        }
    )


def compute_annualized_volatility(
    returns: DataFrame, key: str, return_col: str, trading_days: int = TRADING_DAYS
) -> DataFrame:
    """Compute daily and annualized volatility, as fractions, for each series with a non-null return."""
    return (
        returns.filter(col(return_col).isNotNull())
        .groupBy(col(key).alias("series_key"))
        .agg(
            count("*").alias("observations"),
            stddev_samp(return_col).alias("daily_volatility"),
        )
        .withColumn(
            "annual_volatility", col("daily_volatility") * math.sqrt(trading_days)
        )
    )


def ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute daily exponentially weighted volatility and the corresponding 95% value-at-risk per tonne.

    The recurrence `v[t] = decay * v[t-1] + (1 - decay) * r[t]^2` is a running sum once each term is
    divided by `decay^t`. That would overflow on a long series, so the sum restarts in blocks over
    which the weight decays to 1e-200. Each block carries over the contributions of the previous two;
    older weights underflow double precision.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie strictly between 0 and 1, not {decay}")
    block_size = math.ceil(math.log(_MIN_BLOCK_WEIGHT, decay))
    position = col("position")
    offset = position % block_size
    weight = F.pow(decay, offset)
    term = when(position == 0, 1.0).otherwise(1 - decay) * F.pow("daily_return", 2)
    block_window = (
        Window.partitionBy(SERIES_KEY, floor(position / block_size))
        .orderBy("price_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_end = last(when(offset == block_size - 1, col("own")), ignorenulls=True)
    prev_block_end = coalesce(
        block_end.over(
            date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(0.0),
    )
    carryover = col("previous_end") + decay**block_size * lag(
        "previous_end", block_size, 0.0
    ).over(date_ordered_window())
    return (
        returns.filter(col("daily_return").isNotNull())
        .withColumn("position", row_number().over(date_ordered_window()) - 1)
        .withColumn("own", weight * F.sum(term / weight).over(block_window))
        .withColumn("previous_end", prev_block_end)
        .withColumn("ewma_volatility", sqrt(col("own") + decay * weight * carryover))
        .withColumn(
            "var_95_per_tonne", col("price") * Z_SCORE_95 * col("ewma_volatility")
        )
        .select(SERIES_KEY, "price_date", "ewma_volatility", "var_95_per_tonne")
    )


def compute_max_drawdown(prices: DataFrame) -> DataFrame:
    """Compute the maximum drawdown of each series, with its peak, trough and recovery dates."""
    price_date = col("price_date")
    drawdown = col("fall")
    trough_date = col("trough_date")
    peak = F.max("price").over(cumulative_window())
    max_drawdown = F.max(drawdown).over(unbounded_window())
    return (
        prices.withColumn("fall", (peak - col("price")) / peak)
        .withColumn("max_drawdown", max_drawdown)
        .filter((drawdown == 0) | (drawdown == col("max_drawdown")))
        .withColumn(
            "trough_date",
            F.min(when(drawdown > 0, price_date)).over(unbounded_window()),
        )
        .groupBy(SERIES_KEY, "max_drawdown")
        .agg(
            F.max(when(price_date < trough_date, price_date)).alias("peak_date"),
            F.max(trough_date).alias("trough_date"),
            F.min(when((price_date > trough_date) & (drawdown == 0), price_date)).alias(
                "recovery_date"
            ),
        )
    )


def compute_series_risk_metrics(
    prices: DataFrame, as_of: date, window_days: int = TRADING_DAYS
) -> DataFrame:
    """Apply `build_return_metrics` to the latest `window_days` returns of each price series up to `as_of`."""
    recent_returns = with_daily_returns(
        get_latest_per_key(prices, SERIES_KEY, as_of, window_days + 1)
    )
    with_peak = recent_returns.withColumn(
        "peak", F.max("price").over(cumulative_window())
    )
    return with_peak.groupBy(SERIES_KEY).agg(
        lit(as_of).alias("calculation_date"),
        lit(window_days).alias("window_days"),
        *build_return_metrics("daily_return", level="price"),
    )


def build_return_metrics(return_col: str, level: str) -> list[Column]:
    """Build aggregate expressions for return statistics and the maximum drawdown of `level` from the `peak` column.

    Despite its name, `daily_volatility` is annualized and in percent. Skewness and excess kurtosis
    are population moments, and require at least three returns that are not all equal.
    """
    has_higher_moments = (count(return_col) >= 3) & has_variation(return_col)
    return [
        count(return_col).alias("observations"),
        avg(return_col).alias("mean_return"),
        (100 * math.sqrt(TRADING_DAYS) * stddev_samp(return_col)).alias(
            "daily_volatility"
        ),
        when(has_higher_moments, skewness(return_col)).alias("skewness"),
        when(has_higher_moments, kurtosis(return_col)).alias("kurtosis"),
        (100 * F.max((col("peak") - col(level)) / col("peak"))).alias(
            "max_drawdown_pct"
        ),
    ]


def collect_history(
    df: DataFrame, key: str | list[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Collect the non-null values of each series into one row with date-ordered `dates` and `returns` arrays.

    The arrays have at most one entry per calendar day: 3 KB for each year of history.
    """
    entries = sort_array(collect_list(struct("price_date", value_col))).alias("days")
    histories = (
        df.filter(col(value_col).isNotNull()).groupBy(key).agg(entries, *aggregates)
    )
    return histories.withColumns(
        {"dates": col("days.price_date"), "returns": col(f"days.{value_col}")}
    ).drop("days")


def collect_eligible_histories(returns: DataFrame, min_observations: int) -> DataFrame:
    """Collect non-constant return histories with at least `min_observations` values, and their standard `deviation`."""
    stddev = when(has_variation("daily_return"), stddev_samp("daily_return")).alias(
        "deviation"
    )
    histories = collect_history(
        returns, SERIES_KEY, "daily_return", count("*").alias("observations"), stddev
    )
    return histories.filter(
        (col("observations") >= min_observations) & (col("deviation") > 0)
    )

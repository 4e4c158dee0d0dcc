"""Daily rolling value-at-risk and its out-of-sample backtest."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from riskframes.functions.loss import NormalLoss, ObservedLoss, tail_size
from riskframes.operators.portfolios import PORTFOLIO_KEY
from riskframes.operators.series import date_ordered_window, unbounded_window
from riskframes.operators.value_at_risk import (
    RISK_SETTINGS,
    collect_portfolio_histories,
    compute_horizon_sums,
    get_valid_risk_settings,
)
from riskframes.settings import (
    HISTORICAL,
    HISTORICAL_WINDOW,
    PARAMETRIC,
    PARAMETRIC_WINDOW,
    TRADING_DAYS,
)

_WINDOWS_PER_BLOCK = 64


def rolling_parametric_var(
    portfolio_returns: DataFrame, portfolios: DataFrame, window: int = PARAMETRIC_WINDOW
) -> DataFrame:
    """Compute parametric value-at-risk for each date with a full trailing window of returns."""
    metrics = NormalLoss(col("mean"), col("deviation")).reported()
    moments = _compute_rolling_moments(portfolio_returns, window).join(
        get_valid_risk_settings(portfolios, PARAMETRIC), PORTFOLIO_KEY
    )
    results = moments.withColumns(
        {"calculation_date": col("price_date"), "observations": lit(window), **metrics}
    )
    return results.select(
        PORTFOLIO_KEY, "calculation_date", *RISK_SETTINGS, "observations", *metrics
    )


def rolling_historical_var(
    portfolio_returns: DataFrame, portfolios: DataFrame, window: int = HISTORICAL_WINDOW
) -> DataFrame:
    """Compute historical value-at-risk for each date with a full trailing window of returns.

    Only horizon returns that fall entirely within the window are used.
    """
    settings = get_valid_risk_settings(portfolios, HISTORICAL).filter(
        col("time_horizon_days") <= window
    )
    samples = (
        collect_portfolio_histories(portfolio_returns)
        .join(settings, PORTFOLIO_KEY)
        .withColumns(
            {
                "values": compute_horizon_sums(),
                "observations": window + 1 - col("time_horizon_days"),
            }
        )
    )
    metrics = ObservedLoss(col("tail"), col("observations")).reported()
    window_end_dates = F.slice("dates", col("start") + window, col("windows"))
    results = (
        _compute_rolling_tails(samples)
        .withColumns(metrics)
        .withColumn("calculation_date", explode(window_end_dates))
    )
    return results.select(
        PORTFOLIO_KEY, "calculation_date", *RISK_SETTINGS, "observations", *metrics
    )


def backtest_var(
    portfolio_returns: DataFrame,
    portfolios: DataFrame,
    parametric_window: int = PARAMETRIC_WINDOW,
    historical_window: int = HISTORICAL_WINDOW,
    recent_days: int = TRADING_DAYS,
) -> DataFrame:
    """Count how often the daily return breached the one-day value-at-risk estimated from the preceding days."""
    settings = get_valid_risk_settings(portfolios, PARAMETRIC)
    date_window = date_ordered_window(PORTFOLIO_KEY)
    total_days = count("*").over(unbounded_window(PORTFOLIO_KEY))
    with_next_day = portfolio_returns.withColumns(
        {
            "tested_date": lead("price_date").over(date_window),
            "tested_return": lead("portfolio_return").over(date_window),
            "days_after": total_days - row_number().over(date_window) - 1,
        }
    )
    parametric_threshold = col("mean") - col("z") * col("deviation")
    parametric = (
        _compute_rolling_moments(with_next_day, parametric_window)
        .join(settings, PORTFOLIO_KEY)
        .withColumns(
            {
                "method": lit(PARAMETRIC),
                "breached": col("tested_return") < parametric_threshold,
            }
        )
    )

    samples = collect_portfolio_histories(portfolio_returns).join(
        settings, PORTFOLIO_KEY
    )
    tails = _compute_rolling_tails(
        samples.withColumns(
            {"values": col("returns"), "observations": lit(historical_window)}
        )
    )
    test_index = col("tested")
    first_test_index = col("start") + historical_window
    test_indices = explode(
        sequence(first_test_index, first_test_index + col("windows") - 1)
    )
    historical = tails.withColumn("tested", test_indices).withColumns(
        {
            "method": lit(HISTORICAL),
            "tested_date": get("dates", test_index),
            "days_after": size("dates") - test_index - 1,
            "breached": get("values", test_index) < array_max("tail"),
        }
    )

    columns = [
        PORTFOLIO_KEY,
        "method",
        "confidence_level",
        "tested_date",
        "days_after",
        "breached",
    ]
    return (
        parametric.select(columns)
        .union(historical.select(columns))
        .filter(col("days_after") >= 0)
        .groupBy(PORTFOLIO_KEY, "method")
        .agg(
            count("*").alias("tested_days"),
            count_if("breached").alias("breaches"),
            count_if(col("breached") & (col("days_after") < recent_days)).alias(
                "recent_breaches"
            ),
            ((1 - F.max("confidence_level")) * count("*")).alias("expected_breaches"),
            (col("breaches") / col("expected_breaches")).alias("breach_ratio"),
            F.max(when(col("breached"), col("tested_date"))).alias("last_breach_date"),
        )
    )


def _compute_rolling_moments(portfolio_returns: DataFrame, window: int) -> DataFrame:
    """Return the rows with a full trailing window, adding its `mean` and sample standard `deviation`.

    Spark re-aggregates a sliding frame for every row, and subtracting cumulative sums would lose
    precision after an outlier. Instead, the series is split into window-sized blocks. Each window is
    then a suffix of one block plus a prefix of the next, and both are running aggregates.
    """
    block_window = Window.partitionBy(PORTFOLIO_KEY, "block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_running_moments(order_by: Column) -> Column:
        frame = block_window.orderBy(order_by)
        mean = avg("portfolio_return").over(frame)
        variance = var_pop("portfolio_return").over(frame)
        return struct(mean.alias("mean"), variance.alias("variance"))

    portfolio_window = Window.partitionBy(PORTFOLIO_KEY).orderBy("block", "number")
    older_weight = (window - 1 - col("number") % window) / window
    mean_diff = col("older.mean") - col("newer.mean")
    within_variance = older_weight * col("older.variance") + (1 - older_weight) * col(
        "newer.variance"
    )
    variance = (
        within_variance + older_weight * (1 - older_weight) * mean_diff * mean_diff
    )
    return (
        portfolio_returns.withColumn(
            "number", row_number().over(date_ordered_window(PORTFOLIO_KEY)) - 1
        )
        .withColumn("block", floor(col("number") / window))
        .withColumn("to_block_end", compute_running_moments(desc("number")))
        .withColumn("newer", compute_running_moments(asc("number")))
        .withColumn("older", lag("to_block_end", window - 1).over(portfolio_window))
        .filter(col("number") >= window - 1)
        .select(
            *portfolio_returns.columns,
            (col("newer.mean") + older_weight * mean_diff).alias("mean"),
            sqrt(try_divide(variance * window, lit(window - 1))).alias("deviation"),
        )
    )


def _compute_rolling_tails(samples: DataFrame) -> DataFrame:
    """Compute the sorted lower `tail` of each window of `observations` consecutive `values`.

    Each output row covers `windows` consecutive windows that share a tail, beginning at index `start`.

    Sorting every window would repeat most of the work. Adjacent windows overlap, and the tail of their
    overlap gives an upper bound for each window's tail. Each block of windows is therefore sorted once,
    and the tail is recomputed only when one of the few values at or below that bound enters or leaves.
    """
    values = col("values")
    window_size = col("observations")
    start = col("start")
    first = col("first")
    last = col("last")
    upper_bound = col("ceiling")
    tail_count = tail_size("confidence_level", window_size)
    max_start = size(values) - window_size
    block_starts = when(
        max_start >= 0, sequence(lit(0), max_start, lit(_WINDOWS_PER_BLOCK))
    )
    overlap = F.slice(values, last + 1, greatest(window_size - (last - first), lit(0)))
    candidate_indices = F.filter(
        sequence(first, last + window_size - 1),
        lambda i: upper_bound.isNull() | (values[i] <= upper_bound),
    )
    candidates = transform(
        candidate_indices, lambda i: struct(values[i].alias("value"), i.alias("at"))
    )
    window_candidates = F.filter(
        "candidates",
        lambda candidate: candidate["at"].between(start, start + window_size - 1),
    )
    change_points = flatten(
        transform(
            "candidates",
            lambda candidate: array(
                candidate["at"] - window_size + 1, candidate["at"] + 1
            ),
        )
    )
    starts = array_union(
        array(first), F.filter(change_points, lambda i: i.between(first, last))
    )
    return (
        samples.withColumn("first", explode(block_starts))
        .withColumn("last", least(first + _WINDOWS_PER_BLOCK - 1, max_start))
        .withColumn("ceiling", try_element_at(sort_array(overlap), tail_count))
        .withColumn("candidates", sort_array(candidates))
        .withColumn("starts", sort_array(starts))
        .select("*", posexplode_outer("starts").alias("turn", "start"))
        .withColumn(
            "windows", coalesce(get("starts", col("turn") + 1), last + 1) - start
        )
        .withColumn("tail", F.slice(window_candidates["value"], 1, tail_count))
    )

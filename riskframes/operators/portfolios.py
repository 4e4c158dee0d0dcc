"""Aggregate asset returns into portfolio returns.

Portfolio returns are defined only on complete dates, meaning dates on which every holding has a return.

Joining holdings to daily returns would shuffle one row per holding per day. Instead, returns are packed
into monthly arrays (the `tile` and `portfolio_tile` columns) indexed by zero-based day of month (`slot`).
A regular aggregation sums them element-wise, so even a portfolio that holds every series buffers only one
array per month. Missing returns are NaN, which propagates through the sum and marks the date as incomplete.

For trailing windows, the latest complete dates are computed first, using bitmaps with one bit per day.
Each holding is then shuffled once, with only its returns for those dates.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    array_repeat,
    arrays_zip,
    bit_and,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_from_unix_date,
    dayofmonth,
    desc,
    expr,
    first,
    flatten,
    getbit,
    greatest,
    inline,
    isnan,
    lit,
    map_from_entries,
    map_keys,
    posexplode_outer,
    product,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    try_element_at,
    unix_date,
    upper,
    when,
    zip_with,
)

from riskframes.functions.numeric import finite_or_null
from riskframes.operators.joins import (
    SALT_COLUMN,
    lookup_join,
    salt_join_inputs,
    salted_join,
)
from riskframes.operators.rows import get_latest_per_key, repartition_for_parallelism
from riskframes.operators.series import (
    SERIES_KEY,
    collect_history,
    build_return_metrics,
    cumulative_window,
)
from riskframes.settings import TRADING_DAYS
from riskframes.sources.storage import materialize

PORTFOLIO_KEY = "portfolio_id"

# Maximum number of returns collected into a single portfolio row (2 MB).
MAX_RETURNS_PER_ROW = 1 << 18


def compute_net_holdings(weights: DataFrame) -> DataFrame:
    """Return one row per portfolio and series, with its net `weight` and the portfolio's `holdings` count.

    Weights of duplicate rows are summed and are not normalised. A portfolio with no finite weights
    falls back to equal weighting.
    """
    positions = weights.groupBy(
        PORTFOLIO_KEY, upper("commodity").alias(SERIES_KEY)
    ).agg(F.sum(finite_or_null("weight")).alias("weight"))
    holding_counts = positions.groupBy(PORTFOLIO_KEY).agg(
        count("*").alias("holdings"), count("weight").alias("weighted")
    )
    weight = when(col("weighted") == 0, 1 / col("holdings")).otherwise(
        coalesce("weight", lit(0.0))
    )
    positions_with_counts = lookup_join(
        positions, holding_counts, PORTFOLIO_KEY, "left"
    )
    return positions_with_counts.select(
        PORTFOLIO_KEY, SERIES_KEY, weight.alias("weight"), "holdings"
    )


def portfolio_returns(returns: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute `portfolio_return`, the weighted sum of holding returns, per `portfolio_id` and `price_date`.

    The output is partitioned by portfolio, so per-portfolio windows and aggregations need no further shuffle.
    """
    portfolio_arrays = repartition_for_parallelism(
        _build_monthly_portfolio_arrays(
            _build_monthly_holding_arrays(
                _build_monthly_series_arrays(returns), holdings
            )
        ),
        PORTFOLIO_KEY,
    )
    return _explode_complete_dates(portfolio_arrays).select(
        PORTFOLIO_KEY, "price_date", "portfolio_return"
    )


def compute_holding_returns(returns: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return one row per holding and complete date, with its `daily_return` and the `portfolio_return`."""
    daily_rows = _explode_complete_dates(
        _join_holding_and_portfolio_arrays(returns, holdings)
    )
    holding_return = col("tile")[col("slot")].alias("daily_return")
    return daily_rows.select(
        *holdings.columns, "price_date", holding_return, "portfolio_return"
    )


def collect_holding_histories(returns: DataFrame, holdings: DataFrame) -> DataFrame:
    """Collect each holding's `returns` on complete dates into an array, aligned by date within its portfolio."""
    complete_date_returns = F.filter(
        "tile", lambda _, day_index: ~isnan(col("portfolio_tile")[day_index])
    )
    monthly_returns = sort_array(
        collect_list(struct("month", complete_date_returns.alias("returns")))
    )
    grouped_by_holding = _join_holding_and_portfolio_arrays(returns, holdings).groupBy(
        *holdings.columns
    )
    return grouped_by_holding.agg(flatten(monthly_returns["returns"]).alias("returns"))


def split_by_portfolio_size(
    holdings: DataFrame, window_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split holdings into (small, large) portfolios by whether their window fits within `MAX_RETURNS_PER_ROW`."""
    fits_in_row = col("holdings") * window_days <= MAX_RETURNS_PER_ROW
    return holdings.filter(fits_in_row), holdings.filter(~fits_in_row)


def collect_recent_windows(
    returns: DataFrame, holdings: DataFrame, window_days: int
) -> DataFrame:
    """Return one row per portfolio, with its latest `window_days` complete `dates` and the matching `returns`.

    `members` lists each holding with its `own_returns` on those dates. See `split_by_portfolio_size` for the
    row size limit.
    """

    def add_weighted_returns(acc: Column, holding: Column) -> Column:
        return zip_with(
            acc,
            holding["own_returns"],
            lambda partial_sum, holding_return: partial_sum
            + holding["weight"] * holding_return,
        )

    valid_returns = returns.filter(
        col("daily_return").isNotNull() & ~isnan("daily_return")
    )
    holdings_with_bitmaps = materialize(
        lookup_join(
            holdings,
            _build_complete_date_bitmaps(valid_returns, holdings, window_days),
            PORTFOLIO_KEY,
        )
    )
    window_returns = F.slice("returns", col("skipped") + 1, size("returns"))
    holding_returns = F.filter(
        window_returns,
        lambda _, index: _is_complete_date(col("dates")[index + col("skipped")]),
    )
    holding = struct(
        *(name for name in holdings.columns if name != PORTFOLIO_KEY),
        holding_returns.alias("own_returns"),
    )
    zeros = array_repeat(lit(0.0), size(col("members")[0]["own_returns"]))
    salted_holdings, replicated_returns = salt_join_inputs(
        holdings_with_bitmaps, valid_returns, SERIES_KEY, spread_by=PORTFOLIO_KEY
    )
    return (
        salted_holdings.join(
            collect_history(
                replicated_returns, [SERIES_KEY, SALT_COLUMN], "daily_return"
            ),
            [SERIES_KEY, SALT_COLUMN],
        )
        .withColumn(
            "skipped", (array_position("dates", col("first_day")) - 1).cast("int")
        )
        .groupBy(PORTFOLIO_KEY)
        .agg(
            sort_array(collect_list(holding)).alias("members"),
            first("complete").alias("complete"),
        )
        .withColumn("dates", _get_latest_dates(window_days))
        .withColumn("returns", aggregate("members", zeros, add_weighted_returns))
        .drop("complete")
    )


def compute_recent_portfolio_returns(
    returns: DataFrame, holdings: DataFrame, as_of: date, window_days: int
) -> DataFrame:
    """Compute each portfolio's returns for its latest `window_days` complete dates on or before `as_of`."""
    returns_as_of = returns.filter(col("price_date") <= as_of)
    small_portfolios, large_portfolios = split_by_portfolio_size(holdings, window_days)
    exploded_returns = inline(arrays_zip("dates", "returns")).alias(
        "price_date", "portfolio_return"
    )
    recent_returns = collect_recent_windows(
        returns_as_of, small_portfolios, window_days
    ).select(PORTFOLIO_KEY, exploded_returns)
    if large_portfolios.isEmpty():
        return recent_returns
    return recent_returns.union(
        get_latest_per_key(
            portfolio_returns(returns_as_of, large_portfolios),
            PORTFOLIO_KEY,
            as_of,
            window_days,
        )
    )


def compute_portfolio_risk_metrics(
    returns: DataFrame, as_of: date, window_days: int = TRADING_DAYS
) -> DataFrame:
    """Apply `build_return_metrics` to the latest portfolio returns, measuring drawdown on one unit invested."""
    return (
        get_latest_per_key(returns, PORTFOLIO_KEY, as_of, window_days)
        .withColumn(
            "value",
            product(1 + col("portfolio_return")).over(cumulative_window(PORTFOLIO_KEY)),
        )
        .withColumn(
            "peak",
            greatest(F.max("value").over(cumulative_window(PORTFOLIO_KEY)), lit(1.0)),
        )
        .groupBy(PORTFOLIO_KEY)
        .agg(*build_return_metrics("portfolio_return", level="value"))
    )


def _build_complete_date_bitmaps(
    returns: DataFrame, holdings: DataFrame, window_days: int
) -> DataFrame:
    """Return each portfolio's window start (`first_day`) and `complete` dates, as one bitmap per 64-day block."""
    block = shiftright(unix_date("price_date"), 6).alias("block")
    series_bitmaps = returns.groupBy(SERIES_KEY, block).agg(
        expr("bit_or(shiftleft(1L, unix_date(price_date) & 63)) as days")
    )
    latest_first_window = Window.partitionBy(PORTFOLIO_KEY).orderBy(desc("block"))
    return (
        salted_join(holdings, series_bitmaps, SERIES_KEY, spread_by=PORTFOLIO_KEY)
        .groupBy(PORTFOLIO_KEY, "block")
        .agg(when(count("*") == F.max("holdings"), bit_and("days")).alias("days"))
        .filter(col("days") != 0)
        .withColumn(
            "later_days",
            F.sum(bit_count("days")).over(latest_first_window) - bit_count("days"),
        )
        .filter(col("later_days") < window_days)
        .groupBy(PORTFOLIO_KEY)
        .agg(map_from_entries(collect_list(struct("block", "days"))).alias("complete"))
        .withColumn("first_day", array_min(_get_latest_dates(window_days)))
    )


def _is_complete_date(day: Column) -> Column:
    epoch_day = unix_date(day)
    return (
        getbit(
            try_element_at("complete", shiftright(epoch_day, 6)),
            epoch_day.bitwiseAND(63),
        )
        == 1
    )


def _get_latest_dates(num_dates: int) -> Column:
    def get_block_dates(block: Column) -> Column:
        return transform(sequence(64 * block, 64 * block + 63), date_from_unix_date)

    complete_dates = F.filter(
        flatten(transform(sort_array(map_keys("complete")), get_block_dates)),
        _is_complete_date,
    )
    return reverse(F.slice(reverse(complete_dates), 1, max(num_dates, 0)))


def _build_monthly_array(build_element_sql: Callable[[int], str]) -> Column:
    return expr(
        f"array({', '.join(build_element_sql(day_index) for day_index in range(31))})"
    )


def _build_monthly_series_arrays(returns: DataFrame) -> DataFrame:
    # Aggregate each array element directly. Collecting a month's returns into a list would re-sort all rows in the task.
    monthly_array = _build_monthly_array(
        lambda day_index: f"coalesce(max(if(slot = {day_index}, daily_return, null)), double('nan'))"
    )
    return (
        returns.filter(col("daily_return").isNotNull())
        .withColumn("slot", dayofmonth("price_date") - 1)
        .groupBy(SERIES_KEY, trunc("price_date", "month").alias("month"))
        .agg(monthly_array.alias("tile"))
    )


def _build_monthly_holding_arrays(
    series_arrays: DataFrame, holdings: DataFrame
) -> DataFrame:
    salted_holdings, replicated_arrays = salt_join_inputs(
        holdings, series_arrays, SERIES_KEY, spread_by=PORTFOLIO_KEY
    )
    # A broadcast join or partition coalescing would defeat the salting: one task would buffer a series' arrays
    # for every portfolio that holds it.
    return (
        repartition_for_parallelism(salted_holdings, SERIES_KEY, SALT_COLUMN)
        .hint("shuffle_hash")
        .join(replicated_arrays, [SERIES_KEY, SALT_COLUMN])
        .drop(SALT_COLUMN)
    )


def _build_monthly_portfolio_arrays(holding_arrays: DataFrame) -> DataFrame:
    weighted_sum = _build_monthly_array(
        lambda day_index: f"sum(weight * tile[{day_index}])"
    ).alias("portfolio_tile")
    has_all_holdings = (count("*") == F.max("holdings")).alias("all_quoted")
    # Repartition first: map-side aggregation would buffer an array for every portfolio holding any of the task's series.
    grouped_by_month = holding_arrays.repartition(PORTFOLIO_KEY, "month").groupBy(
        PORTFOLIO_KEY, "month"
    )
    return (
        grouped_by_month.agg(weighted_sum, has_all_holdings)
        .filter("all_quoted")
        .drop("all_quoted")
    )


def _join_holding_and_portfolio_arrays(
    returns: DataFrame, holdings: DataFrame
) -> DataFrame:
    # Both sides of the join need the series arrays. The rebalance adds a reusable exchange, so they are computed once.
    holding_arrays = _build_monthly_holding_arrays(
        _build_monthly_series_arrays(returns).hint("rebalance", SERIES_KEY), holdings
    )
    return lookup_join(
        holding_arrays,
        _build_monthly_portfolio_arrays(holding_arrays),
        [PORTFOLIO_KEY, "month"],
    )


def _explode_complete_dates(monthly_arrays: DataFrame) -> DataFrame:
    exploded = monthly_arrays.select(
        "*", posexplode_outer("portfolio_tile").alias("slot", "portfolio_return")
    )
    return exploded.filter(~isnan("portfolio_return")).withColumn(
        "price_date", date_add("month", "slot")
    )

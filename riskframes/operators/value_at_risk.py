"""Value-at-risk for multiple portfolios, each computed over its full history of `portfolio_returns`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    stddev_samp,
    transform,
    when,
)

from riskframes.functions.columns import fill_nulls
from riskframes.functions.loss import NormalLoss, ObservedLoss, tail_size
from riskframes.functions.normal import normal_quantile
from riskframes.operators.portfolios import PORTFOLIO_KEY
from riskframes.operators.rows import repartition_for_parallelism
from riskframes.operators.series import collect_history
from riskframes.operators.validation import validate_portfolios
from riskframes.settings import HISTORICAL, PARAMETRIC, PORTFOLIO_DEFAULTS

RISK_SETTINGS = tuple(PORTFOLIO_DEFAULTS)


def get_valid_risk_settings(portfolios: DataFrame, method: str) -> DataFrame:
    """Return the portfolio risk settings that are valid for `method`, with defaults applied.

    For the parametric method, also add the normal quantile `z`.
    """
    valid_settings = (
        validate_portfolios(portfolios, method)
        .filter("accepted")
        .select(PORTFOLIO_KEY, *RISK_SETTINGS)
    )
    return (
        valid_settings.withColumn("z", normal_quantile("confidence_level"))
        if method == PARAMETRIC
        else valid_settings
    )


def collect_portfolio_histories(
    portfolio_returns: DataFrame, *aggregates: Column
) -> DataFrame:
    """Collect each portfolio's history into one row with `dates` and `returns` arrays."""
    return collect_history(
        portfolio_returns, PORTFOLIO_KEY, "portfolio_return", *aggregates
    )


def compute_horizon_sums() -> Column:
    """Compute the rolling sums of `time_horizon_days` consecutive returns for a `collect_portfolio_histories` row.

    A window frame cannot do this, because its length would have to be the same for every portfolio.
    Returns are accessed by index, since a `slice` inside a lambda copies the whole history each time.
    """
    horizon_days = col("time_horizon_days")
    returns = col("returns")

    def sum_over_horizon(_: Column, start: Column) -> Column:
        return aggregate(
            sequence(start, start + horizon_days - 1),
            lit(0.0),
            lambda acc, i: acc + returns[i],
        )

    start_returns = F.slice(
        returns, 1, greatest(size(returns) - horizon_days + 1, lit(0))
    )
    return when(horizon_days == 1, returns).otherwise(
        transform(start_returns, sum_over_horizon)
    )


def compute_horizon_returns(
    portfolio_returns: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Compute overlapping returns over each portfolio's holding period, summed rather than compounded."""
    horizon_days = col("time_horizon_days")
    horizons = portfolios.withColumns(fill_nulls(PORTFOLIO_DEFAULTS)).filter(
        horizon_days >= 1
    )
    histories = collect_portfolio_histories(portfolio_returns).join(
        horizons, PORTFOLIO_KEY
    )
    return histories.select(
        "*", posexplode(compute_horizon_sums()).alias("start", "horizon_return")
    ).select(
        PORTFOLIO_KEY,
        col("dates")[col("start") + horizon_days - 1].alias("price_date"),
        col("dates")[col("start")].alias("first_date"),
        horizon_days,
        "horizon_return",
    )


def parametric_var(portfolio_returns: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compute variance-covariance value-at-risk and expected shortfall; null with fewer than two observations.

    Over dates with a return for every holding, `sqrt(w' C w)` equals the standard deviation of the
    portfolio's returns, so no covariance matrix is built.
    """
    moments = portfolio_returns.groupBy(PORTFOLIO_KEY).agg(
        count("*").alias("observations"), *_build_moment_aggregates()
    )
    return (
        get_valid_risk_settings(portfolios, PARAMETRIC)
        .join(moments, PORTFOLIO_KEY, "left")
        .withColumns(
            {
                **fill_nulls({"observations": 0}),
                **NormalLoss(col("mean"), col("deviation")).reported(),
            }
        )
        .drop("z", "mean", "deviation")
    )


def historical_var(portfolio_returns: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Compute value-at-risk as an exact quantile of observed horizon returns, and expected shortfall as the tail mean."""
    settings = get_valid_risk_settings(portfolios, HISTORICAL)
    histories = repartition_for_parallelism(settings, PORTFOLIO_KEY).join(
        collect_portfolio_histories(portfolio_returns), PORTFOLIO_KEY, "left"
    )
    return (
        _with_tail(
            histories.withColumn("ascending", sort_array(compute_horizon_sums()))
        )
        .select(*settings.columns, "observations", "tail")
        .withColumns(ObservedLoss(col("tail"), col("observations")).reported())
        .drop("tail")
    )


def compute_var_grid(
    portfolio_returns: DataFrame,
    confidence_levels: Sequence[float] = (0.95, 0.975, 0.99),
    horizons: Sequence[int] = (1, 5, 10),
    portfolio_value: float = PORTFOLIO_DEFAULTS["portfolio_value_usd"],
) -> DataFrame:
    """Compute parametric and historical value-at-risk for each combination of confidence level and horizon.

    All portfolios use the same `portfolio_value` so that their results are comparable.
    """
    grid = (
        collect_portfolio_histories(portfolio_returns, *_build_moment_aggregates())
        .filter(col("deviation").isNotNull())
        .withColumn("time_horizon_days", explode(lit(list(horizons))))
        .withColumn("ascending", sort_array(compute_horizon_sums()))
        .withColumn("confidence_level", explode(lit(list(confidence_levels))))
        .withColumns(
            {
                "z": normal_quantile("confidence_level"),
                "portfolio_value_usd": lit(portfolio_value),
            }
        )
    )
    metrics_by_method = {
        "parametric": NormalLoss(col("mean"), col("deviation")).reported(),
        "historical": ObservedLoss(col("tail"), col("observations")).reported(),
    }
    metric_cols = (
        metrics[metric].alias(f"{method}_{metric}")
        for method, metrics in metrics_by_method.items()
        for metric in ("var_usd", "cvar_usd")
    )
    return _with_tail(grid).select(
        PORTFOLIO_KEY, "confidence_level", "time_horizon_days", *metric_cols
    )


def _build_moment_aggregates() -> list[Column]:
    return [
        avg("portfolio_return").alias("mean"),
        stddev_samp("portfolio_return").alias("deviation"),
    ]


def _with_tail(df: DataFrame) -> DataFrame:
    observations = coalesce(array_size("ascending"), lit(0)).cast("bigint")
    tail = F.slice("ascending", 1, tail_size("confidence_level", observations))
    return df.withColumns({"observations": observations, "tail": tail})

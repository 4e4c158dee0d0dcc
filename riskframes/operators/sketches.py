"""Approximate aggregations using mergeable sketches, which stay compact regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    nullif,
    percentile_approx,
    trunc,
)

from riskframes.settings import ALL

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
_HLL_BITS = 14


def estimate_return_percentiles(
    returns: DataFrame, levels: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of daily returns per month, pooled across all series."""
    by_month = returns.groupBy(trunc("price_date", "month").alias("month_start"))
    return _estimate_percentiles(
        by_month,
        "daily_return",
        levels,
        count="observations",
        estimate="return_estimate",
    )


def estimate_worst_case_quantiles(
    contract_risk: DataFrame, levels: Sequence[int] = (10, 50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of worst-case contract losses per risk level and overall ('ALL')."""
    grouped = contract_risk.rollup("risk_level")
    return _estimate_percentiles(
        grouped,
        "worst_case_usd",
        levels,
        count="contracts",
        estimate="worst_case_estimate",
    ).fillna(ALL)


def estimate_distinct_counterparties(book: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct non-empty counterparties per commodity, with about 1% error."""
    sketch = hll_sketch_agg(nullif("counterparty", lit("")), _HLL_BITS)
    monthly_sketches = book.groupBy(
        "commodity", trunc("contract_date", "month").alias("month_start")
    ).agg(F.count("*").alias("contracts"), sketch.alias("sketch"))
    cumulative_window = (
        Window.partitionBy("commodity")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly_sketches.withColumns(
        {
            "counterparties": hll_sketch_estimate("sketch"),
            "counterparties_to_date": hll_sketch_estimate(
                hll_union_agg("sketch").over(cumulative_window)
            ),
        }
    ).drop("sketch")


def _estimate_percentiles(
    grouped: GroupedData,
    value_col: str,
    levels: Sequence[int],
    count: str,
    estimate: str,
) -> DataFrame:
    aggregated = grouped.agg(
        F.count(value_col).alias(count),
        percentile_approx(
            value_col, [level / 100 for level in levels], _RANK_ACCURACY
        ).alias("estimates"),
    )
    per_level = explode(map_from_arrays(lit(list(levels)), "estimates")).alias(
        "percentile_level", estimate
    )
    return aggregated.select("*", per_level).select(
        *aggregated.columns[:-2], "percentile_level", count, estimate
    )

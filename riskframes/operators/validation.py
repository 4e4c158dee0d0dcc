"""Data quality checks for records and results. Failures are reported per row and never fail the job."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    isnan,
    lit,
    struct,
    when,
)

from riskframes import settings
from riskframes.functions.columns import fill_nulls, is_one_of
from riskframes.functions.numeric import is_finite, is_positive

RESULT_CHECKS = ("volatility", "exposure", "confidence")


def apply_validation_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add an `accepted` flag and `errors`, the comma-separated names of rules that evaluate to false or null."""
    rule_results = {name: rule.eqNullSafe(True) for name, rule in rules.items()}
    errors = concat_ws(
        ",", *(when(~passed, name) for name, passed in rule_results.items())
    )
    return df.withColumns(
        {"accepted": reduce(and_, rule_results.values()), "errors": errors}
    )


def check_price_records(records: DataFrame) -> DataFrame:
    """Apply defaults to dealer price records and validate their required fields."""
    rules = {
        "price_id": col("price_id").isNotNull(),
        "commodity": is_one_of("commodity", settings.COMMODITY_CODES),
        "price_date": col("price_date").isNotNull(),
        "price_usd": is_positive("price_usd"),
    }
    return apply_validation_rules(
        records.withColumns(fill_nulls(settings.PRICE_RECORD_DEFAULTS)), rules
    )


def check_trade_contracts(contracts: DataFrame) -> DataFrame:
    """Apply defaults to trading contracts and validate their required fields."""
    rules = {
        "contract_id": col("contract_id").isNotNull(),
        "contract_type": is_one_of("contract_type", settings.CONTRACT_TYPES),
        "commodity": is_one_of("commodity", settings.COMMODITY_CODES),
        "notional_volume_tonnes": is_positive("notional_volume_tonnes"),
        "contract_date": col("contract_date").isNotNull(),
        "maturity_date": col("maturity_date").isNotNull(),
        "counterparty": col("counterparty").isNotNull(),
        "currency": is_one_of("currency", settings.CURRENCIES),
    }
    return apply_validation_rules(
        contracts.withColumns(fill_nulls(settings.TRADE_CONTRACT_DEFAULTS)), rules
    )


def validate_portfolios(portfolios: DataFrame, method: str) -> DataFrame:
    """Apply defaults to portfolio risk settings and validate them for the given value-at-risk method.

    A confidence level of 1 selects the worst observation in the historical method, but has no finite normal quantile.
    """
    confidence = col("confidence_level")
    within_upper_bound = {
        settings.PARAMETRIC: confidence < 1,
        settings.HISTORICAL: confidence <= 1,
    }[method]
    rules = {
        "confidence_level": (confidence > 0.5) & within_upper_bound,
        "time_horizon_days": col("time_horizon_days") >= 1,
        "portfolio_value_usd": is_finite("portfolio_value_usd"),
    }
    return apply_validation_rules(
        portfolios.withColumns(fill_nulls(settings.PORTFOLIO_DEFAULTS)), rules
    )


def validate_results(
    series_metrics: DataFrame, margins: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Run range checks on volatility, exposure and confidence level.

    Each `check_name` has one row per `failed` (`row_key`, `value`) pair and one summary row for any
    passing values. `figures` is the number of values that a row represents.
    """
    value = col("value")
    portfolios = portfolios.withColumns(fill_nulls(settings.PORTFOLIO_DEFAULTS))
    checks = (
        (
            series_metrics.select("commodity_upper", "daily_volatility"),
            (value >= 0) & ~isnan(value),
        ),
        (
            margins.select("contract_id", "exposure_contribution_pct"),
            value.between(0, 100),
        ),
        (
            portfolios.select("portfolio_id", "confidence_level"),
            (value > 0.5) & (value <= 1),
        ),
    )
    check_results = (
        df.toDF("row_key", "value").withColumns(
            {"check_name": lit(name), "failed": ~in_range.eqNullSafe(True)}
        )
        for name, (df, in_range) in zip(RESULT_CHECKS, checks)
    )
    failure_cols = (
        when(col("failed"), col(name)).alias(name) for name in ("row_key", "value")
    )
    grouped = reduce(DataFrame.union, check_results).groupBy(
        "check_name", "failed", *failure_cols
    )
    return grouped.agg(count("*").alias("figures"))


def summarize_result_checks(check_results: DataFrame) -> DataFrame:
    """Count checked and failed rows for each check in `validate_results`, including checks with no rows."""

    def count_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("figures"))), lit(0))

    check_counts = (
        struct(
            lit(name).alias("check_name"),
            count_rows(col("check_name") == name).alias("rows_checked"),
            count_rows((col("check_name") == name) & col("failed")).alias(
                "rows_failed"
            ),
        )
        for name in RESULT_CHECKS
    )
    summary = check_results.agg(array(*check_counts).alias("tallies")).select(
        inline("tallies")
    )
    return summary.withColumn("passed", col("rows_failed") == 0)

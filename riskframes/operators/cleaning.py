"""Validate, cast and deduplicate raw feeds, always keeping the earliest delivery of each key."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    current_timestamp,
    datediff,
    desc,
    lit,
    row_number,
    trunc,
    upper,
    xxhash64,
)

from riskframes import settings
from riskframes.functions.columns import all_not_null
from riskframes.functions.dates import parse_iso_date, to_utc_date
from riskframes.functions.numeric import (
    finite_or_null,
    is_finite,
    is_positive,
    round_to,
)
from riskframes.operators.rows import get_top_n_per_key
from riskframes.operators.validation import check_trade_contracts
from riskframes.sources.inputs import (
    CONTRACT_FEED_SCHEMA,
    FX_FEED_SCHEMA,
    PRICE_FEED_SCHEMA,
    TRADE_CONTRACT_SCHEMA,
)

# The date comes first because series names share long prefixes, which makes them slow to sort by.
QUOTE_KEY = ("price_date", "commodity_upper")
QUOTE_PRECEDENCE = ("ingestion_ts", "price", "commodity", "unit")
FX_PRECEDENCE = ("ingestion_ts", "rate_to_usd")
CONTRACT_TERMS = (
    "commodity",
    "quantity_mt",
    "contract_price",
    "margin_pct",
    "customer",
    "start_date",
)
CONTRACT_PRECEDENCE = ("ingestion_ts", *CONTRACT_TERMS)


def split_by_completeness(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed into complete rows and rows with any null field, without modifying either."""
    is_complete = all_not_null(feed.columns)
    return feed.filter(is_complete), feed.filter(~is_complete)


def is_valid_quote() -> Column:
    """Return whether a price feed row is complete, with a valid date and a positive price. Never null."""
    return (
        all_not_null(PRICE_FEED_SCHEMA)
        & is_positive("price_usd")
        & parse_iso_date("date").isNotNull()
    )


def quote_delay_days() -> Column:
    """Return the days from market date to UTC ingestion date for a valid price feed row."""
    return datediff(to_utc_date("ingestion_ts"), col("date").try_cast("date"))


def get_valid_quotes(feed: DataFrame) -> DataFrame:
    """Return valid price quotes with typed columns and a series key. The key ignores case but is not trimmed."""
    return feed.filter(is_valid_quote()).select(
        upper("commodity").alias("commodity_upper"),
        col("date").try_cast("date").alias("price_date"),
        "commodity",
        col("price_usd").alias("price"),
        "unit",
        "source",
        "ingestion_ts",
    )


def repartition_by_series_month(quotes: DataFrame) -> DataFrame:
    """Range-partition quotes by month and series, co-locating adjacent series and months.

    A single shuffle then serves both `series_day_window` and a write partitioned by month. Rows that
    stay clustered this way also compress to less than half the size in later shuffles.
    """
    series_key = upper("commodity")
    repartitioned = quotes.drop("commodity_upper").repartitionByRange(
        trunc("price_date", "month"), series_key
    )
    return repartitioned.withColumn("commodity_upper", series_key).select(
        quotes.columns
    )


def series_day_window() -> WindowSpec:
    """Return a window per series and day, for use after `repartition_by_series_month`. The hash only speeds up the sort."""
    month = trunc("price_date", "month")
    return Window.partitionBy(
        xxhash64("commodity_upper", month), month, "commodity_upper", "price_date"
    )


def clean_prices(feed: DataFrame) -> DataFrame:
    """Deduplicate valid quotes to one per series and day, range-partitioned by month and series."""
    # Series are interleaved in the feed. Clustering their quotes first greatly reduces the shuffle size.
    quotes = repartition_by_series_month(
        get_valid_quotes(feed)
        .drop("source")
        .sortWithinPartitions(F.hash("commodity", "unit"))
    )
    ranked = quotes.withColumn(
        "position", row_number().over(series_day_window().orderBy(*QUOTE_PRECEDENCE))
    )
    return _with_audit_columns(
        ranked.filter(col("position") == 1).drop("position"),
        settings.PRICE_QUALITY_SCORE,
    )


def get_daily_prices(feed: DataFrame) -> DataFrame:
    """Return only the key and `price` of `clean_prices`, without shuffling the commodity and unit tie-breakers."""
    quotes = get_valid_quotes(feed).select(*QUOTE_KEY, "ingestion_ts", "price")
    return get_top_n_per_key(quotes, QUOTE_KEY, ["ingestion_ts", "price"]).drop(
        "ingestion_ts"
    )


def get_valid_fx_quotes(feed: DataFrame) -> DataFrame:
    """Return the valid quotes in the FX feed. Currency codes are not normalised."""
    is_valid = (
        all_not_null(FX_FEED_SCHEMA)
        & is_positive("rate_to_usd")
        & parse_iso_date("date").isNotNull()
    )
    return (
        feed.filter(is_valid)
        .withColumn("price_date", col("date").try_cast("date"))
        .drop("date")
    )


def clean_fx_rates(feed: DataFrame) -> DataFrame:
    """Deduplicate valid FX rates to one per currency and day. Missing days are not filled."""
    deduplicated = get_top_n_per_key(
        get_valid_fx_quotes(feed), ["price_date", "currency"], FX_PRECEDENCE
    )
    return _with_audit_columns(deduplicated, settings.FX_QUALITY_SCORE)


def get_valid_contracts(feed: DataFrame) -> DataFrame:
    """Return the contract feed rows that are complete and have finite numeric values."""
    all_finite = (
        is_finite("quantity_mt") & is_finite("contract_price") & is_finite("margin_pct")
    )
    return feed.filter(all_not_null(CONTRACT_FEED_SCHEMA) & all_finite)


def clean_contracts(feed: DataFrame) -> DataFrame:
    """Deduplicate valid physical contracts and add their notional and margin in USD.

    In this feed `margin_pct` is a percentage, and the notional uses the contract price.
    """
    deduplicated = get_top_n_per_key(
        get_valid_contracts(feed), ["contract_id"], CONTRACT_PRECEDENCE
    )
    with_notional = deduplicated.withColumn(
        "notional_usd", round_to(col("quantity_mt") * col("contract_price"))
    )
    with_margin = with_notional.withColumn(
        "margin_usd", round_to(col("notional_usd") * col("margin_pct") / 100)
    )
    return _with_audit_columns(with_margin, settings.CONTRACT_QUALITY_SCORE)


def clean_trade_book(contracts: DataFrame) -> DataFrame:
    """Return the latest valid booking of each trading contract, with defaults applied.

    Here `margin_pct` is a fraction, so it is renamed `margin_rate`; it is never rescaled.
    """
    optional_numeric_columns = (
        "strike_price_usd",
        "current_price_usd",
        "fx_rate",
        "margin_pct",
    )
    validated = check_trade_contracts(
        contracts.withColumns(
            {name: finite_or_null(name) for name in optional_numeric_columns}
        )
    )
    tie_breakers = [
        asc_nulls_last(name)
        for name in TRADE_CONTRACT_SCHEMA
        if name not in ("contract_id", "contract_date")
    ]
    accepted = validated.filter("accepted").select(*TRADE_CONTRACT_SCHEMA)
    latest = get_top_n_per_key(
        accepted, ["contract_id"], [desc("contract_date"), *tie_breakers]
    )
    return latest.withColumnRenamed("margin_pct", "margin_rate")


def _with_audit_columns(df: DataFrame, quality_score: float) -> DataFrame:
    return df.withColumns(
        {"quality_score": lit(quality_score), "silver_ts": current_timestamp()}
    )

"""Consolidate and compare quotes from multiple price sources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    median,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from riskframes.functions.numeric import is_positive
from riskframes.operators.cleaning import QUOTE_KEY, is_valid_quote, get_valid_quotes
from riskframes.operators.rows import compute_exact_medians, get_top_n_per_key
from riskframes.operators.validation import check_price_records
from riskframes.sources.storage import materialize

MIN_CONSENSUS_SOURCES = 3


def build_ohlc_bars(records: DataFrame) -> DataFrame:
    """Build daily, weekly and monthly OHLC bars from the accepted price records, with volume and VWAP.

    Exact duplicates are dropped. Weeks and months are rolled up from daily bars, so records are aggregated only once.
    """

    def positive_or_null(name: str) -> Column:
        return when(is_positive(name), col(name))

    def first_valid_price(date_order: Column, name: str) -> Column:
        return F.min(
            when(
                is_positive(name),
                struct(date_order, "ingested_at", col(name).alias("price")),
            )
        )

    accepted = (
        check_price_records(records)
        .filter("accepted")
        .select(records.columns)
        .distinct()
    )
    daily_bars = accepted.groupBy("commodity", "price_date").agg(
        F.count("*").alias("records"),
        F.sum(positive_or_null("volume")).alias("volume"),
        F.sum(positive_or_null("volume") * col("price_usd")).alias("turnover"),
        first_valid_price(unix_date("price_date"), "open_usd").alias("open"),
        F.max(positive_or_null("high_usd")).alias("high_usd"),
        F.min(positive_or_null("low_usd")).alias("low_usd"),
        first_valid_price(-unix_date("price_date"), "close_usd").alias("close"),
    )
    period_starts = array(
        "price_date", trunc("price_date", "week"), trunc("price_date", "month")
    )
    periods = explode(
        map_from_arrays(lit(["day", "week", "month"]), period_starts)
    ).alias("period", "period_start")
    return (
        daily_bars.select("*", periods)
        .groupBy("commodity", "period", "period_start")
        .agg(
            F.sum("records").alias("records"),
            coalesce(F.sum("volume"), lit(0.0)).alias("volume"),
            try_divide(F.sum("turnover"), F.sum("volume")).alias("vwap_usd"),
            F.min("open")["price"].alias("open_usd"),
            F.max("high_usd").alias("high_usd"),
            F.min("low_usd").alias("low_usd"),
            F.min("close")["price"].alias("close_usd"),
        )
    )


def build_source_scorecard(feed: DataFrame) -> DataFrame:
    """Score each source on validity, coverage, timeliness and percentage deviation from the median of all sources.

    Only a source's earliest quote per series and day is used, so resends add no weight and each window
    partition has one row per source. A consensus requires at least three sources.
    """
    rows_with_source = feed.filter(col("source").isNotNull())
    quotes = get_valid_quotes(rows_with_source).drop("commodity", "unit")
    quote_window = Window.partitionBy(*QUOTE_KEY)
    source_count = F.count("*").over(quote_window)
    consensus = median("price").over(quote_window)
    deviation_pct = 100 * F.abs(col("price") - consensus) / consensus
    contributions = materialize(
        get_top_n_per_key(
            quotes, [*QUOTE_KEY, "source"], ["ingestion_ts", "price"]
        ).select(
            "source",
            (source_count == 1).alias("sole"),
            (col("ingestion_ts") == F.min("ingestion_ts").over(quote_window)).alias(
                "first"
            ),
            when(source_count >= MIN_CONSENSUS_SOURCES, deviation_pct).alias(
                "deviation"
            ),
            xxhash64(*QUOTE_KEY).alias("tie_break"),
        )
    )
    count_aggregates = {
        "contributions": F.count("*"),
        "sole_contributions": count_if("sole"),
        "first_contributions": count_if("first"),
        "compared": F.count("deviation"),
    }
    scores = contributions.groupBy("source").agg(
        *(count.alias(name) for name, count in count_aggregates.items()),
        avg("deviation").alias("mean"),
        F.max("deviation").alias("max"),
    )
    quote_counts = rows_with_source.groupBy("source").agg(
        F.count("*").alias("quotes"), count_if(~is_valid_quote()).alias("invalid")
    )
    medians = compute_exact_medians(contributions, "source", "deviation", "tie_break")
    return (
        quote_counts.join(scores, "source", "left")
        .join(medians, "source", "left")
        .select(
            "source",
            "quotes",
            col("invalid").alias("invalid_quotes"),
            *(coalesce(name, lit(0)).alias(name) for name in count_aggregates),
            *(
                col(name).alias(f"{name}_deviation_pct")
                for name in ("median", "mean", "max")
            ),
        )
    )

"""Data quality checks for the price feed: conflicting duplicates, gaps and price spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from riskframes.operators.cleaning import QUOTE_KEY
from riskframes.operators.series import (
    SERIES_KEY,
    date_ordered_window,
    cumulative_window,
)


def find_quote_conflicts(quotes: DataFrame) -> DataFrame:
    """Find conflicting prices per series and day in `get_valid_quotes` output, comparing the kept price to the latest.

    Quotes are pre-aggregated by price and by source, so counting a heavily skewed day is spread across tasks.
    """
    price_counts = quotes.groupBy(*QUOTE_KEY, "price").agg(
        count("*").alias("quotes"),
        F.min("ingestion_ts").alias("first"),
        F.max("ingestion_ts").alias("last"),
    )
    price_stats = price_counts.groupBy(*QUOTE_KEY).agg(
        F.sum("quotes").alias("quote_count"),
        count("*").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min(struct("first", "price"))["price"].alias("kept_price"),
        F.min(struct(-unix_micros("last"), "price"))["price"].alias("latest_price"),
    )
    source_counts = quotes.groupBy(*QUOTE_KEY).agg(
        count_distinct("source").alias("distinct_sources")
    )
    conflicts = price_stats.filter(col("distinct_prices") > 1).join(
        source_counts, list(QUOTE_KEY)
    )
    return conflicts.select(
        SERIES_KEY,
        "price_date",
        "quote_count",
        "distinct_prices",
        "distinct_sources",
        "min_price",
        "max_price",
        "kept_price",
        "latest_price",
        (100 * (col("latest_price") - col("kept_price")) / col("kept_price")).alias(
            "revision_pct"
        ),
    )


def find_series_gaps(prices: DataFrame) -> DataFrame:
    """Report each series' missing market days and longest stale-price run. A market day is any date with a quote."""
    # The calendar has one row per date, which bounds both the unpartitioned window and the broadcast.
    days_remaining = (
        row_number().over(Window.orderBy(desc("price_date"))).cast("bigint") - 1
    )
    calendar = broadcast(
        prices.select("price_date").distinct().withColumn("days_left", days_remaining)
    )
    gap_days = coalesce(
        lag("days_left").over(date_ordered_window()) - col("days_left") - 1, lit(0)
    )
    price_changed = ~col("price").eqNullSafe(lag("price").over(date_ordered_window()))
    last_change_row = F.max(when(col("moved"), col("number"))).over(cumulative_window())
    return (
        prices.join(calendar, "price_date")
        .withColumns(
            {
                "skipped": gap_days,
                "moved": price_changed,
                "number": row_number().over(date_ordered_window()),
            }
        )
        .withColumn("flat_run", col("number") - last_change_row + 1)
        .groupBy(SERIES_KEY)
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            count("*").alias("quoted_days"),
            F.sum("skipped").alias("missing_days"),
            F.max("skipped").alias("longest_gap"),
            F.min("days_left").alias("days_behind"),
            F.max("flat_run").cast("bigint").alias("longest_flat_run"),
        )
    )


def find_price_spikes(prices: DataFrame, factor: float = 3.0) -> DataFrame:
    """Find prices at least `factor` times above or below both adjacent prices, which are likely data entry errors.

    `ratio` is the price divided by whichever adjacent price is closer in value.
    """
    adjacent_prices = {
        "prev_price": lag("price").over(date_ordered_window()),
        "next_price": lead("price").over(date_ordered_window()),
    }
    ratio_to_max = col("price") / greatest(*adjacent_prices)
    ratio_to_min = col("price") / least(*adjacent_prices)
    return (
        prices.select(SERIES_KEY, "price_date", "price")
        .withColumns(adjacent_prices)
        .withColumn(
            "ratio",
            when(ratio_to_max >= factor, ratio_to_max).when(
                ratio_to_min <= 1 / factor, ratio_to_min
            ),
        )
        .dropna()
    )

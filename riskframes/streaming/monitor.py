"""Health metrics for the price feed, per refresh interval."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    upper,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from riskframes.operators.cleaning import is_valid_quote, quote_delay_days
from riskframes.operators.series import SERIES_KEY
from riskframes.settings import LATENESS_DAYS, REFRESH_INTERVAL
from riskframes.sources.storage import materialized
from riskframes.sources.tables import FEED_MONITOR, FEED_COUNTS
from riskframes.sources.warehouse import Warehouse
from riskframes.streaming.runner import append_idempotent, for_each_batch


def count_quotes_by_interval(quotes: DataFrame) -> DataFrame:
    """Count quotes per interval and series. Invalid quotes are grouped under a null series key."""
    delay = when(is_valid_quote(), quote_delay_days())
    interval = window("ingestion_ts", REFRESH_INTERVAL)["start"].alias("interval_start")
    return (
        quotes.select(
            interval, upper("commodity").alias(SERIES_KEY), delay.alias("delay")
        )
        .groupBy(
            "interval_start",
            when(col("delay").isNotNull(), col(SERIES_KEY)).alias(SERIES_KEY),
        )
        .agg(
            count("*").alias("quotes"),
            count_if(col("delay") > LATENESS_DAYS).alias("late_quotes"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def summarize_feed_health(quote_counts: DataFrame) -> DataFrame:
    """Aggregate per-series counts into total, invalid and late quotes and series coverage per interval."""
    return quote_counts.groupBy("interval_start").agg(
        F.sum("quotes").alias("quotes"),
        F.sum(when(col(SERIES_KEY).isNull(), col("quotes")).otherwise(0)).alias(
            "invalid_quotes"
        ),
        F.sum("late_quotes").alias("late_quotes"),
        F.max("max_delay_days").alias("max_delay_days"),
        count_distinct(SERIES_KEY).alias("series_quoted"),
    )


def monitor_quotes(quotes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert one `summarize_feed_health` row per interval. Loads may arrive out of order.

    Each micro-batch is scanned once and its counts are stored, so no streaming state or watermark is needed.
    """

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        with materialized(count_quotes_by_interval(batch_df)) as batch_counts:
            append_idempotent(warehouse, FEED_COUNTS, batch_counts, write_id)
            intervals = batch_counts.select("interval_start").distinct()
            stored_counts = warehouse.read(FEED_COUNTS, near=intervals).join(
                intervals, "interval_start", "left_semi"
            )
            warehouse.upsert(FEED_MONITOR, summarize_feed_health(stored_counts))

    return for_each_batch(quotes, warehouse, "monitor_quotes", process_batch)

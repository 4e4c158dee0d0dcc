"""Streaming jobs that evaluate dealer price records against a static trading book from `with_margin_rates`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_date, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from riskframes.functions.columns import is_one_of
from riskframes.operators.margin import book_margins
from riskframes.operators.margin_calls import find_first_calls
from riskframes.operators.market import (
    RECORD_PRECEDENCE,
    market_snapshot,
    filter_valid_prices,
)
from riskframes.plans.incremental import upsert_by_precedence
from riskframes.settings import MARGIN_CALL_THRESHOLD, COMMODITY_CODES
from riskframes.sources import storage, tables
from riskframes.sources.warehouse import Warehouse
from riskframes.streaming.runner import for_each_batch


def refresh_margins(
    records: DataFrame,
    warehouse: Warehouse,
    rated_book: DataFrame,
    fx_records: DataFrame,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataStreamWriter:
    """After each micro-batch, revalue the book as of the latest price date and overwrite that date's snapshot.

    Streaming state holds the latest record per traded commodity, so a commodity missing from a batch keeps
    its price and a late record never overwrites a newer one. All other codes are grouped into one extra
    row, since they can only advance the valuation date.
    """
    traded_commodity = when(is_one_of("commodity", COMMODITY_CODES), col("commodity"))
    precedence = struct(
        (-unix_date("price_date")).alias("age"), *RECORD_PRECEDENCE, "price_date"
    )
    latest_records = (
        filter_valid_prices(records)
        .groupBy(traded_commodity.alias("commodity"))
        .agg(F.min(precedence).alias("record"))
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with storage.materialized(batch_df.select("commodity", "record.*")) as prices:
            (as_of,) = prices.agg(F.max("price_date")).first()
            if as_of:
                margins = book_margins(
                    rated_book,
                    market_snapshot(prices, fx_records, as_of),
                    as_of,
                    threshold,
                )
                warehouse.replace_partition(
                    tables.MARGIN_IMPACTS, margins, calculation_date=as_of
                )

    return for_each_batch(
        latest_records, warehouse, "refresh_margins", process_batch
    ).outputMode("complete")


def alert_first_calls(
    records: DataFrame,
    warehouse: Warehouse,
    rated_book: DataFrame,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataStreamWriter:
    """Write one alert per contract, in the micro-batch that triggers its first margin call.

    Contracts alerted before the batch's earliest ingestion timestamp are skipped. A backfilled load can
    move an alert to an earlier timestamp.
    """

    def process_batch(batch_df: DataFrame, _: str) -> None:
        (min_ingestion_micros,) = batch_df.agg(
            unix_micros(F.min("ingested_at"))
        ).first()
        prior_alerts = warehouse.read(tables.MARGIN_ALERTS).filter(
            unix_micros("alert_ts") < min_ingestion_micros
        )
        margin_calls = find_first_calls(
            rated_book.join(prior_alerts, "contract_id", "left_anti"),
            batch_df,
            threshold,
        )
        upsert_by_precedence(
            warehouse,
            tables.MARGIN_ALERTS,
            margin_calls,
            ["alert_ts", "price_date", "price_usd"],
        )

    return for_each_batch(records, warehouse, "alert_first_calls", process_batch)

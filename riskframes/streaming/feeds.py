"""Streaming jobs for the three feeds. Each returns a writer; the caller sets the trigger and starts it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from riskframes.operators.cleaning import (
    clean_prices,
    is_valid_quote,
    quote_delay_days,
    split_by_completeness,
)
from riskframes.plans.incremental import (
    merge_contracts,
    merge_prices,
    update_risk_ratings,
    update_volatility,
)
from riskframes.settings import LATENESS_DAYS
from riskframes.sources import tables
from riskframes.sources.storage import materialized
from riskframes.sources.warehouse import Table, Warehouse
from riskframes.streaming.runner import append_idempotent, for_each_batch


def ingest_bronze(
    rows: DataFrame, warehouse: Warehouse, feed: tables.Feed
) -> DataStreamWriter:
    """Append each feed row exactly once: complete rows to bronze, incomplete rows to quarantine.

    Loads already ingested by a batch job are skipped.
    """

    def append_new_loads(table: Table, df: DataFrame, write_id: str) -> None:
        batch_ingested_df = warehouse.read(table, near=df).filter(
            col("write_id").isNull()
        )
        with materialized(
            batch_ingested_df.select("ingestion_ts").distinct()
        ) as existing_loads:
            append_idempotent(
                warehouse,
                table,
                df.join(existing_loads, "ingestion_ts", "left_anti"),
                write_id,
            )

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        for table, df in zip(
            (feed.bronze, feed.quarantine), split_by_completeness(batch_df)
        ):
            append_new_loads(table, df, write_id)

    return for_each_batch(rows, warehouse, f"bronze_{feed.name}", process_batch)


def clean_quotes(
    quotes: DataFrame, warehouse: Warehouse, lateness_days: int = LATENESS_DAYS
) -> DataStreamWriter:
    """Merge the earliest on-time quote per series and day into silver, and route late quotes to their own table.

    Each micro-batch is compared only with the monthly partitions it has on-time quotes for, so older keys
    add no cost. Spark's built-in streaming deduplication would keep an arbitrary duplicate within a batch,
    and a single future-dated quote would advance the watermark past on-time quotes.
    """

    def process_batch(batch_df: DataFrame, write_id: str) -> None:
        is_late = quote_delay_days() > lateness_days
        append_idempotent(
            warehouse,
            tables.LATE_QUOTES,
            batch_df.filter(is_late & is_valid_quote()),
            write_id,
        )
        merge_prices(warehouse, batch_df.filter(~is_late))

    return for_each_batch(quotes, warehouse, "clean_quotes", process_batch)


def track_volatility(quotes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Update volatility and value-at-risk per tonne, recomputing subsequent history when a quote arrives late."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        update_volatility(warehouse, clean_prices(batch_df))

    return for_each_batch(quotes, warehouse, "track_volatility", process_batch)


def rate_contracts(contracts: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Rate each physical contract once, using its first version and the stored value-at-risk table.

    Amendments can arrive at any time, so each micro-batch's contract IDs are looked up in the silver
    and gold tables to avoid unbounded streaming state.
    """
    if not warehouse.exists(tables.UNIT_VAR):
        raise LookupError(
            f"{tables.UNIT_VAR.name} must be stored first, or every contract would pass as unquoted."
        )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        merge_contracts(warehouse, batch_df)
        update_risk_ratings(warehouse, batch_df)

    return for_each_batch(contracts, warehouse, "rate_contracts", process_batch)

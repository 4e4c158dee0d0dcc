"""Backfill the streaming jobs by replaying an input table in ingestion order."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from riskframes.concurrency import run_concurrently
from riskframes.functions.dates import to_utc_date
from riskframes.operators.changes import filter_new_loads
from riskframes.operators.market import get_daily_fx_rates
from riskframes.plans.desk import Desk
from riskframes.plans.layers import (
    AUDIT_COLUMNS,
    CONTRACT_RISK_COLUMNS,
    VOLATILITY_COLUMNS,
)
from riskframes.settings import MARGIN_CALL_THRESHOLD, LATENESS_DAYS
from riskframes.sources import storage, tables
from riskframes.sources.inputs import INPUT_SCHEMAS, to_ddl
from riskframes.sources.storage import materialize
from riskframes.sources.warehouse import Warehouse
from riskframes.streaming import feeds, margins, monitor
from riskframes.streaming.runner import read_input_stream

StreamJob = Callable[[DataFrame, Warehouse], DataStreamWriter]


def replay(
    desk: Desk, warehouse: Warehouse, source: str, job: StreamJob, batches: int = 3
) -> None:
    """Copy an input table's new loads, including backfills, to the landing directory and run `job` on them.

    Rows are written in `batches` equal ranges of ingestion time, so a load is never split. The stream
    stops after each range and resumes from its checkpoint, as a scheduled job would.
    """
    spark = desk.spark
    landing_dir = f"{warehouse.root}/landing/{source}"
    ts_col = "ingested_at" if "ingested_at" in INPUT_SCHEMAS[source] else "ingestion_ts"
    storage.make_folder(spark, landing_dir)
    pending_df = desk.table(source)
    if storage.list_names(spark, landing_dir):
        pending_df = filter_new_loads(
            spark.read.schema(to_ddl(INPUT_SCHEMAS[source])).parquet(
                f"{landing_dir}/*"
            ),
            pending_df,
            ts_col,
        )
    row_count, min_ts, max_ts = pending_df.agg(
        count("*"), unix_micros(F.min(ts_col)), unix_micros(F.max(ts_col))
    ).first()

    def run_available_now() -> None:
        stream = read_input_stream(spark, f"{landing_dir}/*", source)
        job(stream, warehouse).trigger(availableNow=True).start().awaitTermination()

    if not row_count:
        run_available_now()
        return
    batch_index = (
        floor((unix_micros(ts_col) - min_ts) / ((max_ts - min_ts) // batches + 1))
        if max_ts is not None
        else lit(0)
    )
    for i in range(batches):
        storage.append_atomically(
            pending_df.filter(coalesce(batch_index, lit(0)) == i), landing_dir
        )
        run_available_now()


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the three feeds into bronze, and count the loaded and quarantined rows per UTC day."""
    desk = Desk(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)

    def ingest(feed: tables.Feed) -> DataFrame:
        replay(desk, warehouse, feed.source, partial(feeds.ingest_bronze, feed=feed))
        loaded_df = warehouse.read(feed.bronze).withColumn("loaded", lit(True))
        rejected_df = warehouse.read(feed.quarantine).withColumn("loaded", lit(False))
        return (
            loaded_df.union(rejected_df)
            .groupBy(
                lit(feed.name).alias("table_name"),
                to_utc_date("ingestion_ts").alias("load_date"),
            )
            .agg(
                count_if("loaded").alias("rows_loaded"),
                count_if(~col("loaded")).alias("rows_rejected"),
            )
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(ingest, feed) for feed in tables.FEEDS]),
    )


def stream_clean_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness_days: int = LATENESS_DAYS,
) -> DataFrame:
    """Stream the price feed into silver, routing late quotes to a separate table."""
    warehouse = Warehouse(spark, output_dir)
    job = partial(feeds.clean_quotes, lateness_days=lateness_days)
    replay(Desk(spark, data_dir), warehouse, "commodity_prices", job)
    # A batch job may have written late quotes to the same table.
    is_on_time = datediff(to_utc_date("ingestion_ts"), "price_date") <= lateness_days
    return warehouse.read(tables.SILVER_PRICES).filter(is_on_time).drop(*AUDIT_COLUMNS)


def stream_price_volatility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the price feed into the volatility and value-at-risk tables, recomputing history for late quotes."""
    warehouse = Warehouse(spark, output_dir)
    replay(Desk(spark, data_dir), warehouse, "commodity_prices", feeds.track_volatility)
    return warehouse.read(tables.PRICE_VOLATILITY).select(*VOLATILITY_COLUMNS)


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the price feed and report volume, invalid and late quotes, and series count per 15-minute window."""
    warehouse = Warehouse(spark, output_dir)
    replay(Desk(spark, data_dir), warehouse, "commodity_prices", monitor.monitor_quotes)
    return warehouse.read(tables.FEED_MONITOR)


def stream_contract_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the physical contracts into the contract risk table, rating each once."""
    desk = Desk(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.read_or_build(tables.UNIT_VAR, desk.unit_var)
    replay(desk, warehouse, "physical_contracts", feeds.rate_contracts)
    return (
        warehouse.read(tables.CONTRACT_RISK)
        .select(*CONTRACT_RISK_COLUMNS)
        .drop("quantity_mt")
    )


def stream_margin_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataFrame:
    """Revalue the trading book as price records stream in, and return the latest snapshot."""
    desk = Desk(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    table = tables.MARGIN_IMPACTS
    book = materialize(desk.rated_book())
    fx_rates = materialize(get_daily_fx_rates(desk.table("fx_records")))
    job = partial(
        margins.refresh_margins,
        rated_book=book,
        fx_records=fx_rates,
        threshold=threshold,
    )
    replay(desk, warehouse, "price_records", job)
    return warehouse.read_latest(table).select(table.key_first).drop("computed_at")


def stream_first_margin_call(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataFrame:
    """Stream price records and raise one alert per contract, for the first record that triggers a margin call."""
    desk = Desk(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    job = partial(
        margins.alert_first_calls,
        rated_book=materialize(desk.rated_book()),
        threshold=threshold,
    )
    replay(desk, warehouse, "price_records", job)
    return warehouse.read(tables.MARGIN_ALERTS)

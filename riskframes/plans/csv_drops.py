"""Ingestion and margin calculation jobs for CSV files delivered by another trading desk.

`csv_sweep` and `csv_margins` read a directory with `prices`, `fx` and `contracts` subdirectories. The
other jobs first restore the CSV files from the `csv_lines` archive.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit

from riskframes.concurrency import run_concurrently
from riskframes.operators.cleaning import clean_trade_book
from riskframes.operators.margin import book_margins, with_margin_rates
from riskframes.operators.market import market_snapshot
from riskframes.operators.validation import check_trade_contracts
from riskframes.plans.desk import Desk
from riskframes.plans.margins import store_summary
from riskframes.settings import MARGIN_CALL_THRESHOLD, VALUATION_DATE
from riskframes.sources import storage, tables
from riskframes.sources.csv_files import (
    list_files,
    parse_lines,
    read_lines,
    restore_csv_files,
)
from riskframes.sources.inputs import create_standard_margin_schedule
from riskframes.sources.warehouse import Warehouse

LAYOUTS = (tables.PRICE_CSV, tables.FX_CSV, tables.CONTRACT_CSV)


def load_csv(warehouse: Warehouse, layout: tables.CsvLayout, folder: str) -> DataFrame:
    """Overwrite a layout's bronze table with the well-formed lines in `folder`, and quarantine malformed lines."""
    lines = _with_ingestion_timestamp(
        parse_lines(read_lines(warehouse.spark, folder), layout.fields)
    )
    # Invalidate the ingestion ledger first so it never lists files whose rows have been overwritten.
    warehouse.invalidate(tables.CSV_LEDGER)
    write_tasks = [
        lambda: warehouse.replace(layout.bronze, lines.filter("well_formed")),
        lambda: warehouse.replace(layout.quarantine, lines.filter("not well_formed")),
    ]
    bronze_df, _ = run_concurrently(warehouse.spark, write_tasks)
    return bronze_df.drop("file_name")


def ingest_new_files(warehouse: Warehouse, folders: Mapping[str, str]) -> DataFrame:
    """Load the files in `folders` that are not yet in the ingestion ledger, and return the updated ledger.

    Rows are upserted by file name and the ledger is written last, so retrying an interrupted run
    reloads its files without creating duplicates.
    """
    ledger = warehouse.read(tables.CSV_LEDGER)
    batch_id = (ledger.agg(F.max("loaded_by")).first()[0] or 0) + 1

    def load_new_files(layout: tables.CsvLayout) -> DataFrame:
        folder = folders[layout.name]
        ingested_files = ledger.filter(col("layout") == layout.name)
        new_files = list_files(warehouse.spark, folder).join(
            ingested_files, "file_name", "left_anti"
        )
        paths = [path for (path,) in new_files.select("file_path").collect()]
        parsed_df = _with_ingestion_timestamp(
            parse_lines(read_lines(warehouse.spark, folder, paths), layout.fields)
        )
        with storage.materialized(parsed_df) as lines:
            warehouse.upsert(
                layout.bronze, lines.filter("well_formed"), key=["file_name"]
            )
            warehouse.upsert(
                layout.quarantine, lines.filter("not well_formed"), key=["file_name"]
            )
            return storage.materialize(
                _count_lines_per_file(lines).withColumn("layout", lit(layout.name))
            )

    load_tasks = [
        partial(load_new_files, layout) for layout in LAYOUTS if layout.name in folders
    ]
    if load_tasks:
        line_counts = reduce(
            DataFrame.union, run_concurrently(warehouse.spark, load_tasks)
        )
        warehouse.upsert(
            tables.CSV_LEDGER, line_counts.withColumn("loaded_by", lit(batch_id))
        )
    return warehouse.read(tables.CSV_LEDGER)


def compute_csv_book_margins(
    warehouse: Warehouse,
    folders: Mapping[str, str],
    schedule: DataFrame,
    as_of: date,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataFrame:
    """Value the book from the 'prices', 'fx' and 'contracts' CSVs, overwriting the margins and summary for `as_of`."""
    load_tasks = [
        partial(load_csv, warehouse, layout, folders[layout.name]) for layout in LAYOUTS
    ]
    prices, fx_rates, contracts = run_concurrently(warehouse.spark, load_tasks)
    warehouse.replace(
        tables.REJECTED_CSV_CONTRACTS,
        check_trade_contracts(contracts).filter("not accepted"),
    )
    rated_book = with_margin_rates(clean_trade_book(contracts), schedule)
    margins = book_margins(
        rated_book, market_snapshot(prices, fx_rates, as_of), as_of, threshold
    )
    stored_margins = warehouse.replace_partition(
        tables.MARGIN_IMPACTS, margins, calculation_date=as_of
    )
    store_summary(warehouse, stored_margins, as_of)
    return stored_margins.drop("computed_at")


def csv_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new CSV files from `prices`, `fx` and `contracts` under `data_dir`, and return line counts per file."""
    folders = {
        name: folder
        for name, folder in _get_layout_folders(data_dir).items()
        if storage.exists(spark, folder)
    }
    return ingest_new_files(Warehouse(spark, output_dir), folders)


def csv_margins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = VALUATION_DATE,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataFrame:
    """Compute margins at the standard rates from the CSV files in `prices`, `fx` and `contracts` under `data_dir`."""
    warehouse = Warehouse(spark, output_dir)
    return compute_csv_book_margins(
        warehouse,
        _get_layout_folders(data_dir),
        create_standard_margin_schedule(spark),
        as_of,
        threshold,
    )


def csv_load_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived price files into a typed bronze table."""
    return _load_archived(Desk(spark, data_dir, output_dir), tables.PRICE_CSV)


def csv_load_fx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived FX rate files into a typed bronze table."""
    return _load_archived(Desk(spark, data_dir, output_dir), tables.FX_CSV)


def csv_load_contracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived contract files into a typed bronze table."""
    return _load_archived(Desk(spark, data_dir, output_dir), tables.CONTRACT_CSV)


def csv_margin_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = VALUATION_DATE,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataFrame:
    """Compute the trading book's margins from the archived CSV files."""
    desk = Desk(spark, data_dir, output_dir)
    restored_folders = run_concurrently(
        spark, [partial(_restore_archived_files, desk, layout) for layout in LAYOUTS]
    )
    folders = {layout.name: folder for layout, folder in zip(LAYOUTS, restored_folders)}
    return compute_csv_book_margins(
        desk.warehouse, folders, desk.table("margin_schedule"), as_of, threshold
    )


def _get_layout_folders(folder: str) -> dict[str, str]:
    return {layout.name: f"{folder}/{layout.name}" for layout in LAYOUTS}


def _with_ingestion_timestamp(lines: DataFrame) -> DataFrame:
    return lines.withColumn("ingested_at", current_timestamp())


def _count_lines_per_file(lines: DataFrame) -> DataFrame:
    well_formed = col("well_formed")
    return lines.groupBy("file_name").agg(
        count("*").alias("lines_read"),
        count_if(well_formed).alias("rows_loaded"),
        count_if(~well_formed).alias("lines_quarantined"),
        count_if(well_formed.isNull()).alias("lines_skipped"),
    )


def _load_archived(desk: Desk, layout: tables.CsvLayout) -> DataFrame:
    return load_csv(desk.warehouse, layout, _restore_archived_files(desk, layout)).drop(
        "ingested_at"
    )


def _restore_archived_files(desk: Desk, layout: tables.CsvLayout) -> str:
    return restore_csv_files(
        desk.table("csv_lines"), layout.name, storage.create_scratch_path(desk.spark)
    )

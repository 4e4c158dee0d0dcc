"""Jobs that compute trading book margins and report on the stored margin snapshots."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskframes.operators import margin, market, reports
from riskframes.plans.desk import Desk
from riskframes.settings import MARGIN_CALL_THRESHOLD, MONTH_ENDS, VALUATION_DATE
from riskframes.sources import tables
from riskframes.sources.warehouse import Warehouse


def market_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = VALUATION_DATE
) -> DataFrame:
    """Return the latest commodity prices and FX rates as of the given date."""
    return Desk(spark, data_dir).snapshot(as_of)


def book_margins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = VALUATION_DATE,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataFrame:
    """Mark the trading book to market and write the snapshot of margins and margin calls for `as_of`."""
    desk = Desk(spark, data_dir, output_dir)
    margins = desk.margins(as_of, threshold)
    return desk.warehouse.replace_partition(
        tables.MARGIN_IMPACTS, margins, calculation_date=as_of
    ).drop("computed_at")


def store_summary(warehouse: Warehouse, margins: DataFrame, as_of: date) -> DataFrame:
    """Aggregate the margins and overwrite only the `as_of` partition of the exposure summary."""
    return warehouse.replace_partition(
        tables.EXPOSURE_SUMMARY, margin.margin_summary(margins), calculation_date=as_of
    )


def exposure_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = VALUATION_DATE,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataFrame:
    """Write book-level exposure and margin totals for `as_of`."""
    return store_summary(
        Warehouse(spark, output_dir),
        Desk(spark, data_dir).margins(as_of, threshold),
        as_of,
    )


def margins_at_own_marks(
    spark: SparkSession, data_dir: str, threshold: float = MARGIN_CALL_THRESHOLD
) -> DataFrame:
    """Compute each contract's margin from its recorded price and FX rate, without using a market feed."""
    return margin.compute_margins_at_recorded_marks(
        Desk(spark, data_dir).rated_book(), threshold
    )


def fx_normalize_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each contract's settlement amount to USD at the latest rate as of its maturity date."""
    desk = Desk(spark, data_dir)
    return market.compute_settlement_amounts(desk.book(), desk.fx_rates())


def store_snapshots(
    desk: Desk,
    warehouse: Warehouse,
    book: DataFrame,
    dates: Sequence[date],
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> None:
    """Value a cleaned book on each of `dates` and overwrite only those snapshot partitions in a single write."""
    book_with_rates = margin.with_margin_rates(book, desk.table("margin_schedule"))
    if snapshots := [
        margin.book_margins(book_with_rates, desk.snapshot(as_of), as_of, threshold)
        for as_of in set(dates)
    ]:
        warehouse.replace_partitions(
            tables.MARGIN_IMPACTS, reduce(DataFrame.union, snapshots)
        )


def margin_snapshot_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] = MONTH_ENDS,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataFrame:
    """Backfill margin snapshots and return the table, which has exactly one snapshot per calculation date.

    After the final period close, the previous period is restated to pick up late-arriving records.
    """
    desk = Desk(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    book = warehouse.replace(tables.TRADE_BOOK, desk.book())
    store_snapshots(desk, warehouse, book, dates, threshold)
    store_snapshots(desk, warehouse, book, dates[-2:-1], threshold)
    snapshots = warehouse.read(tables.MARGIN_IMPACTS).select(
        tables.MARGIN_IMPACTS.key_first
    )
    return snapshots.drop("price_missing", "fx_missing", "computed_at")


def top_contracts_by_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the largest contracts by notional in the latest stored snapshot."""
    return reports.get_top_contracts(
        _get_or_create_latest_snapshot(
            Desk(spark, data_dir), Warehouse(spark, output_dir)
        ),
        limit,
    )


def margin_call_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return margin calls in the latest stored snapshot, ranked by largest loss, with counterparty and maturity."""
    desk = Desk(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    snapshot = _get_or_create_latest_snapshot(desk, warehouse)
    return reports.get_margin_call_alerts(
        snapshot, warehouse.read_or_build(tables.TRADE_BOOK, desk.book)
    )


def pnl_by_commodity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate notional, mark-to-market and P&L by commodity for the latest stored snapshot."""
    return reports.aggregate_pnl_by_commodity(
        _get_or_create_latest_snapshot(
            Desk(spark, data_dir), Warehouse(spark, output_dir)
        )
    )


def _get_or_create_latest_snapshot(desk: Desk, warehouse: Warehouse) -> DataFrame:
    """Return the latest stored snapshot, first backfilling month-end snapshots if the table does not exist."""
    if not warehouse.exists(tables.MARGIN_IMPACTS):
        store_snapshots(
            desk,
            warehouse,
            warehouse.read_or_build(tables.TRADE_BOOK, desk.book),
            MONTH_ENDS,
        )
    return warehouse.read_latest(tables.MARGIN_IMPACTS)

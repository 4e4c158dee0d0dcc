"""Access to the input tables, warehouse layers and cleaned datasets used by most jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, broadcast, col, upper

from riskframes.operators import (
    cleaning,
    margin,
    market,
    physical_book,
    portfolios,
    series,
)
from riskframes.settings import MARGIN_CALL_THRESHOLD
from riskframes.sources import storage, tables
from riskframes.sources.inputs import get_input_path, read_input
from riskframes.sources.sizing import configure_shuffle_partitions, configure_task_sizes
from riskframes.sources.warehouse import Table, Warehouse

# Broadcast an input table's series names only if the table's size on disk is within this limit.
_MAX_NAMING_BYTES = 16 << 20
# Estimated size of a portfolio with a few years of daily returns, versus about 50 bytes in its input table.
_PORTFOLIO_BYTES = 8 << 10


@dataclass(frozen=True)
class Desk:
    """Build lazy DataFrames over the tables in `data_dir`. Only table sizes are looked up eagerly.

    Prices, FX rates and physical contracts are read from the silver layer under `output_dir` if it exists,
    falling back to bronze and then to the raw feeds.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str | None = None

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse at `output_dir`, or a new empty one if `output_dir` is not set."""
        return Warehouse(self.spark, self.output_dir)

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.data_dir, name)

    def feed(self, feed: tables.Feed) -> DataFrame:
        """Read the price, FX or contract feed from bronze, falling back to its raw input table."""
        return self._stored_or(feed.bronze, lambda: self.table(feed.source)).drop(
            "write_id"
        )

    def silver_prices(self) -> DataFrame:
        """Return one quote per series and date, with all silver columns."""
        return self._stored_or(
            tables.SILVER_PRICES,
            lambda: cleaning.clean_prices(self.feed(tables.PRICE_FEED)),
        )

    def prices(self, series_source: tuple[str, str] | None = None) -> DataFrame:
        """Return one price per series and date.

        `series_source` is an optional (input table, column) pair listing the required series. If that table
        is small enough to broadcast, other series are filtered out before any shuffle; otherwise all are kept.
        """

        def filter_series(df: DataFrame, series_col: str) -> DataFrame:
            if (
                not series_source
                or storage.size(
                    self.spark, get_input_path(self.data_dir, series_source[0])
                )
                > _MAX_NAMING_BYTES
            ):
                return df
            series_names = (
                self.table(series_source[0])
                .select(upper(series_source[1]).alias("wanted"))
                .distinct()
            )
            return df.join(
                broadcast(series_names), upper(series_col) == col("wanted"), "left_semi"
            )

        if self._has(tables.SILVER_PRICES):
            configure_task_sizes(self.spark, self.warehouse.path(tables.SILVER_PRICES))
            return filter_series(self.silver_prices(), series.SERIES_KEY).select(
                *cleaning.QUOTE_KEY, "price"
            )
        return cleaning.get_daily_prices(
            filter_series(self.feed(tables.PRICE_FEED), "commodity")
        )

    def returns(self) -> DataFrame:
        """Return prices with their daily returns."""
        return series.with_daily_returns(self.prices())

    def metal_returns(self) -> DataFrame:
        """Compute daily returns for the metals in the margin schedule. Other series may be included."""
        return series.with_daily_returns(
            self.prices(("margin_schedule", "commodity_name"))
        )

    def held_returns(self) -> DataFrame:
        """Compute daily returns for the series held by any portfolio. Other series may be included."""
        return series.with_daily_returns(
            self.prices(("portfolio_weights", "commodity"))
        )

    def volatility(self) -> DataFrame:
        """Return prices with their daily returns and rolling volatility."""
        return series.with_price_volatility(self.prices())

    def unit_var(self) -> DataFrame:
        """Compute VaR per tonne for each series."""
        return series.unit_var(self.volatility())

    def fx_rates(self) -> DataFrame:
        """Return one FX rate per currency and date."""
        return self._stored_or(
            tables.SILVER_FX_RATES,
            lambda: cleaning.clean_fx_rates(self.feed(tables.FX_FEED)),
        )

    def contracts(self) -> DataFrame:
        """Return the deduplicated physical contracts."""
        feed = tables.CONTRACT_FEED
        return self._stored_or(
            tables.SILVER_CONTRACTS, lambda: cleaning.clean_contracts(self.feed(feed))
        )

    def contract_risk(self) -> DataFrame:
        """Return the physical contracts with their worst-case outcome and risk level."""
        return physical_book.contract_risk(self.contracts(), self.unit_var())

    def book(self) -> DataFrame:
        """Return the valid, deduplicated trade contracts."""
        return cleaning.clean_trade_book(self.table("trade_contracts"))

    def rated_book(self) -> DataFrame:
        """Return the trading book with its margin rates."""
        return margin.with_margin_rates(self.book(), self.table("margin_schedule"))

    def snapshot(self, as_of: date) -> DataFrame:
        """Return the prices and FX rates in effect on `as_of`."""
        return market.market_snapshot(
            self.table("price_records"), self.table("fx_records"), as_of
        )

    def margins(
        self, as_of: date, threshold: float = MARGIN_CALL_THRESHOLD
    ) -> DataFrame:
        """Compute the trading book's valuations and margins on `as_of`."""
        return margin.book_margins(
            self.rated_book(), self.snapshot(as_of), as_of, threshold
        )

    def holdings(self) -> DataFrame:
        """Return net weights per portfolio and series, sizing the session's shuffle partitions for their returns."""
        weights = self.table("portfolio_weights")
        (portfolio_count,) = weights.agg(
            approx_count_distinct(portfolios.PORTFOLIO_KEY)
        ).first()
        configure_shuffle_partitions(self.spark, portfolio_count * _PORTFOLIO_BYTES)
        return portfolios.compute_net_holdings(weights)

    def portfolio_returns(self) -> DataFrame:
        """Compute each portfolio's daily returns."""
        return portfolios.portfolio_returns(self.held_returns(), self.holdings())

    def _has(self, table: Table) -> bool:
        return bool(self.output_dir) and self.warehouse.exists(table)

    def _stored_or(self, table: Table, fallback: Callable[[], DataFrame]) -> DataFrame:
        return self.warehouse.read(table) if self._has(table) else fallback()

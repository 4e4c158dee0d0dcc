"""Mark-to-market valuation and margin requirements for the trading book.

A `book` is the output of `clean_trade_book`, so it only contains traded commodities and currencies.
Market data and margin rates are filtered to those few codes before they are broadcast, so joining
them never shuffles the book.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    isnull,
    lit,
)

from riskframes import settings
from riskframes.functions.columns import fill_nulls, is_one_of
from riskframes.functions.numeric import nonzero_or, round_to, sum_money
from riskframes.functions.valuation import compute_valuation
from riskframes.settings import MARGIN_CALL_THRESHOLD, COMMODITY_CODES, CURRENCIES

TOTAL_COLUMNS = {
    "total_notional_usd": "notional_usd",
    "total_mtm_usd": "mark_to_market_usd",
    "total_unrealized_pnl_usd": "unrealized_pnl_usd",
    "total_margin_required_usd": "margin_required_usd",
    "total_margin_buffer_usd": "margin_buffer_usd",
}


def with_margin_rates(book: DataFrame, margin_schedule: DataFrame) -> DataFrame:
    """Add `base_rate` and `buffer_rate`. A contract's own non-zero rate overrides the scheduled base rate."""
    rates = margin_schedule.filter(is_one_of("commodity", COMMODITY_CODES)).select(
        "commodity", "base_rate", "buffer_rate"
    )
    return book.join(broadcast(rates), "commodity", "left").withColumns(
        {
            "base_rate": nonzero_or(
                "margin_rate", coalesce("base_rate", lit(settings.FALLBACK_BASE_RATE))
            ),
            "buffer_rate": coalesce("buffer_rate", lit(settings.FALLBACK_BUFFER_RATE)),
        }
    )


def attach_market_data(book: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add `price` and `fx` from `market_snapshot` output. Missing values are flagged and default to 0 and 1."""

    def select_quotes(kind: str, codes: Sequence[str]) -> DataFrame:
        return snapshot.filter((col("kind") == kind) & is_one_of("code", codes)).select(
            "code", "quote"
        )

    return (
        book.join(
            broadcast(
                select_quotes("price", COMMODITY_CODES).toDF("commodity", "price")
            ),
            "commodity",
            "left",
        )
        .join(
            broadcast(select_quotes("fx", CURRENCIES).toDF("currency", "fx")),
            "currency",
            "left",
        )
        .withColumns({"price_missing": isnull("price"), "fx_missing": isnull("fx")})
        .withColumns(fill_nulls({"price": 0.0, "fx": 1.0}))
    )


def book_margins(
    rated_book: DataFrame,
    snapshot: DataFrame,
    calculation_date: date,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataFrame:
    """Add each contract's valuation, margin call flag and exposure contribution to `with_margin_rates` output."""
    priced_book = attach_market_data(rated_book, snapshot)
    valuation = compute_valuation("price", "fx", threshold)
    book_notional = priced_book.agg(
        nonzero_or(F.sum(valuation.notional), lit(1.0))
    ).scalar()
    return priced_book.select(
        "*", *valuation.reported(), book_notional.alias("book_notional")
    ).withColumns(
        {
            "exposure_contribution_pct": round_to(
                100 * col("notional_usd") / col("book_notional")
            ),
            "calculation_date": lit(calculation_date),
            "computed_at": current_timestamp(),
        }
    )


def compute_margins_at_recorded_marks(
    rated_book: DataFrame, threshold: float = MARGIN_CALL_THRESHOLD
) -> DataFrame:
    """Value each contract at its recorded price and FX rate, excluding contracts without a positive price."""
    valuation = compute_valuation("current_price_usd", "fx_rate", threshold)
    return rated_book.filter(col("current_price_usd") > 0).select(
        "contract_id", "commodity", *valuation.reported()
    )


def call_count_aggregates() -> list[Column]:
    """Return the `contract_count` and `margin_calls` aggregate expressions for margin rows."""
    return [
        count("*").alias("contract_count"),
        count_if("margin_call_triggered").alias("margin_calls"),
    ]


def total_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions for the named `TOTAL_COLUMNS`. Each is 0 when there are no margin rows."""
    return [
        coalesce(sum_money(TOTAL_COLUMNS[name]), lit(0.0)).alias(name) for name in names
    ]


def margin_summary(
    margins: DataFrame,
    group_cols: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute counts, totals, average margin and any `extra_aggs` per group, or for the whole book."""
    summary = margins.groupBy(*group_cols).agg(
        *call_count_aggregates(), *total_aggregates(*TOTAL_COLUMNS), *extra_aggs
    )
    avg_margin_pct = (
        100
        * col("total_margin_required_usd")
        / greatest("total_notional_usd", lit(1.0))
    )
    return summary.withColumn("avg_margin_pct", round_to(avg_margin_pct, 4))

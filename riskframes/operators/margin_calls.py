"""Margin calls over the lifetime of each contract. A `rated_book` is the output of `with_margin_rates`."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    month,
    pmod,
    row_number,
    sequence,
    unix_date,
    when,
    xxhash64,
    year,
)

from riskframes.functions.columns import is_one_of
from riskframes.functions.numeric import round_to
from riskframes.functions.valuation import VALUATION_COLUMNS, compute_valuation
from riskframes.operators.joins import lookup_join
from riskframes.operators.market import filter_valid_prices
from riskframes.operators.rows import get_top_n_per_key
from riskframes.settings import MARGIN_CALL_THRESHOLD, COMMODITY_CODES

_SPAN_DAYS = [2**level for level in range(10)]
_SHARES_PER_DAY = 1_000


def summarise_lifetime_calls(
    rated_book: DataFrame,
    market: DataFrame,
    until: date,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataFrame:
    """Revalue each contract on every market day it is active through `until`, and summarise its margin calls.

    `market` is the output of `build_daily_market_snapshots`. The daily valuations are never stored,
    sorted or shuffled. They are aggregated directly into one row for each day on which the margin
    call status changes, and one row for all other days.
    """
    valuation = compute_valuation("price", "fx", threshold)
    prev_valuation = compute_valuation("prev_price", "prev_fx", threshold)
    was_called = (
        (col("prev_price_date") >= col("contract_date")) & prev_valuation.called
    ).eqNullSafe(True)
    transitions = (
        _join_active_market_days(
            rated_book.withColumn("maturity_date", least("maturity_date", lit(until))),
            market,
        )
        .groupBy(
            "contract_id",
            when(valuation.called != was_called, col("day_number")).alias("turn"),
        )
        .agg(
            count("day_number").alias("days"),
            count_if(valuation.called).alias("calls"),
            F.max("day_number").alias("last_day"),
            F.min(when(valuation.called, col("price_date"))).alias("first_call"),
            F.min(valuation.pnl).alias("pnl"),
            F.max(valuation.margin).alias("margin"),
        )
    )
    transition_window = Window.partitionBy("contract_id").orderBy("turn")
    lifetime_window = transition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_transition = coalesce(
        lead("turn").over(transition_window),
        F.max("last_day").over(lifetime_window) + 1,
    )
    return (
        transitions.withColumn(
            "episode", when(col("calls") > 0, next_transition - col("turn"))
        )
        .groupBy("contract_id")
        .agg(
            F.sum("days").alias("valued_days"),
            F.sum("calls").alias("call_days"),
            count("episode").alias("call_episodes"),
            coalesce(F.max("episode"), lit(0)).cast("bigint").alias("longest_episode"),
            F.min("first_call").alias("first_call_date"),
            round_to(F.min("pnl")).alias("worst_pnl_usd"),
            round_to(F.max("margin")).alias("peak_margin_usd"),
        )
    )


def _join_active_market_days(book: DataFrame, market: DataFrame) -> DataFrame:
    """Left-join contracts to the market days on which they are active, including the previous market day's data."""

    def to_month_index(date_col: str) -> Column:
        return year(date_col) * 12 + month(date_col)

    market_window = Window.partitionBy("commodity", "currency").orderBy("price_date")
    market_days = market.withColumns(
        {
            "month": to_month_index("price_date"),
            "day_number": row_number().over(market_window),
            **{
                f"prev_{name}": lag(name).over(market_window)
                for name in ("price_date", "price", "fx")
            },
        }
    )
    active_months = sequence(
        to_month_index("contract_date"),
        greatest(to_month_index("contract_date"), to_month_index("maturity_date")),
    )
    contract_months = book.withColumn("month", explode(active_months))
    key_conditions = [
        col(f"book.{name}") == col(f"days.{name}")
        for name in ("commodity", "currency", "month")
    ]
    is_active = col("price_date").between(col("contract_date"), col("maturity_date"))
    # Safe to broadcast: `build_daily_market_snapshots` returns at most 60 rows per calendar day.
    return contract_months.alias("book").join(
        broadcast(market_days.alias("days")), [*key_conditions, is_active], "left"
    )


def find_first_calls(
    rated_book: DataFrame,
    price_records: DataFrame,
    threshold: float = MARGIN_CALL_THRESHOLD,
) -> DataFrame:
    """Find the earliest ingested price record dated within each contract's lifetime that triggers a margin call.

    Checking every record against every contract would be quadratic. The call condition is linear in
    the price, so within any date span the first record to meet it must set a new low or high. Each
    ingestion batch is first aggregated to its price range per commodity and day. Only ranges that set
    a new extreme are kept, for aligned spans of 1, 2, 4, ... days (dyadic intervals), and each contract
    is joined to just the few spans that cover its lifetime.
    """

    def triggers_call(price_col: str) -> Column:
        return compute_valuation(price_col, "fx_rate", threshold).called.eqNullSafe(
            True
        )

    low_triggers_call = triggers_call("low")
    day_keys = ["commodity", "price_date"]
    batch_keys = [*day_keys, "ingested_at"]
    span_keys = ["commodity", "span_days", "span"]
    valid_prices = filter_valid_prices(price_records).filter(
        is_one_of("commodity", COMMODITY_CODES)
    )
    price_ranges = valid_prices.groupBy(*batch_keys).agg(
        F.min("price_usd").alias("low"), F.max("price_usd").alias("high")
    )
    # Salt to pre-filter skewed days in parallel. A batch that sets no extreme in its salt bucket sets none overall.
    salted_ranges = price_ranges.withColumn(
        "share", pmod(xxhash64("ingested_at"), lit(_SHARES_PER_DAY))
    )
    span_ranges = (
        _filter_new_extremes(
            _filter_new_extremes(salted_ranges, [*day_keys, "share"]), day_keys
        )
        .withColumn("span_days", explode(lit(_SPAN_DAYS)))
        .withColumn("span", floor(unix_date("price_date") / col("span_days")))
    )
    # An open-ended contract may mature in 9999; there is no need to generate spans past the last price date.
    last_price_date = valid_prices.agg(F.max("price_date")).scalar()
    capped_book = rated_book.withColumn(
        "maturity_date",
        least("maturity_date", coalesce(last_price_date, "contract_date")),
    )
    first_call_per_span = (
        lookup_join(
            _explode_lifetime_spans(capped_book),
            _filter_new_extremes(span_ranges, span_keys),
            span_keys,
        )
        .filter(
            (low_triggers_call | triggers_call("high"))
            & ~triggers_call("earlier_low")
            & ~triggers_call("earlier_high")
        )
        .select(
            "contract_id",
            "counterparty",
            "fx_rate",
            *VALUATION_COLUMNS,
            *batch_keys,
            "low",
        )
    )
    first_call_batch = get_top_n_per_key(
        first_call_per_span, ["contract_id"], ["ingested_at", "price_date"]
    )

    # A rising price only triggers a call for contracts with a negative rate; these need the batch's individual records.
    alert_cols = [
        "contract_id",
        "commodity",
        "counterparty",
        col("ingested_at").alias("alert_ts"),
        "price_date",
    ]
    falling_price_calls = first_call_batch.filter(low_triggers_call).select(
        *alert_cols, col("low").alias("price_usd")
    )
    rising_price_calls = (
        first_call_batch.filter(~low_triggers_call)
        .join(valid_prices, batch_keys)
        .filter(triggers_call("price_usd"))
    )
    return falling_price_calls.unionByName(
        rising_price_calls.groupBy(*alert_cols).agg(
            F.min("price_usd").alias("price_usd")
        )
    )


def _filter_new_extremes(
    price_ranges: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Keep rows that set a new low or high in ingestion order, adding the preceding running low and high."""
    ingestion_window = Window.partitionBy(*partition_cols).orderBy(
        "ingested_at", "price_date"
    )
    preceding_window = ingestion_window.rowsBetween(Window.unboundedPreceding, -1)
    with_extremes = price_ranges.withColumns(
        {
            "earlier_low": F.min("low").over(preceding_window),
            "earlier_high": F.max("high").over(preceding_window),
        }
    )
    return with_extremes.filter(
        "earlier_low is null or low < earlier_low or high > earlier_high"
    )


def _explode_lifetime_spans(book: DataFrame) -> DataFrame:
    """Explode each contract into the largest aligned spans that together cover its lifetime exactly."""
    span_days = col("span_days")
    start_span = ceil(unix_date("contract_date") / span_days)
    end_span = floor((unix_date("maturity_date") + 1) / span_days)
    # Pairs of spans are covered by the next larger size, which can leave one unpaired span at either end.
    unpaired_spans = array(
        when(start_span % 2 != 0, start_span), when(end_span % 2 != 0, end_span - 1)
    )
    spans = when(
        span_days == _SPAN_DAYS[-1], sequence(start_span, end_span - 1)
    ).otherwise(unpaired_spans)
    with_span_sizes = book.withColumn("span_days", explode(lit(_SPAN_DAYS)))
    return with_span_sizes.filter(start_span < end_span).withColumn(
        "span", explode(spans)
    )

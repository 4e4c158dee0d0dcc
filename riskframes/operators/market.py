"""Point-in-time commodity prices and exchange rates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, when

from riskframes.functions.columns import all_not_null, is_one_of
from riskframes.functions.numeric import is_positive
from riskframes.operators.joins import asof_join
from riskframes.operators.rows import get_top_n_per_key
from riskframes.settings import COMMODITY_CODES, CURRENCIES, HOME_CURRENCY

# Deduplication order for same-day price records: earliest ingested, then lowest price.
RECORD_PRECEDENCE = ("ingested_at", "price_usd")


def filter_valid_prices(records: DataFrame) -> DataFrame:
    """Keep price records that have a commodity code, a date and a positive price."""
    valid_records = records.filter(
        all_not_null(["commodity", "price_date"]) & is_positive("price_usd")
    )
    return valid_records.select("commodity", "price_date", "price_usd", "ingested_at")


def get_daily_fx_rates(fx_records: DataFrame) -> DataFrame:
    """Return the lowest valid rate per foreign currency and date."""
    is_valid = (
        col("price_date").isNotNull()
        & is_positive("rate_to_usd")
        & (col("currency") != HOME_CURRENCY)
    )
    return (
        fx_records.filter(is_valid)
        .groupBy("currency", "price_date")
        .agg(F.min("rate_to_usd").alias("rate_to_usd"))
    )


def market_snapshot(
    price_records: DataFrame, fx_records: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest price per commodity and rate per currency on or before `as_of`, with no staleness limit.

    Columns are `kind` ('price' or 'fx'), `code`, `quote` and `quote_date`. USD is always included at a rate of 1.
    """
    within_cutoff = col("price_date") <= as_of
    latest_first = desc("price_date")
    prices = get_top_n_per_key(
        filter_valid_prices(price_records).filter(within_cutoff),
        ["commodity"],
        [latest_first, *RECORD_PRECEDENCE],
    )
    rates = get_top_n_per_key(
        get_daily_fx_rates(fx_records).filter(within_cutoff),
        ["currency"],
        [latest_first],
    )
    home_currency_row = fx_records.sparkSession.range(1, numPartitions=1)
    return (
        prices.select(lit("price"), "commodity", "price_usd", "price_date")
        .union(rates.select(lit("fx"), "currency", "rate_to_usd", "price_date"))
        .union(
            home_currency_row.select(
                lit("fx"), lit(HOME_CURRENCY), lit(1.0), lit(as_of)
            )
        )
        .toDF("kind", "code", "quote", "quote_date")
    )


def get_daily_closing_prices(price_records: DataFrame, until: date) -> DataFrame:
    """Deduplicate valid prices to one record per traded commodity and date, through `until`."""
    in_scope = is_one_of("commodity", COMMODITY_CODES) & (col("price_date") <= until)
    return get_top_n_per_key(
        filter_valid_prices(price_records).filter(in_scope),
        ["price_date", "commodity"],
        RECORD_PRECEDENCE,
    )


def build_daily_market_snapshots(
    price_records: DataFrame, fx_records: DataFrame, until: date
) -> DataFrame:
    """Build a snapshot for every price date, with `price` and `fx` for each traded commodity and currency.

    Both code lists are fixed, so there are at most 60 rows per calendar day. A missing rate defaults to 1.
    """
    prices_by_currency = get_daily_closing_prices(price_records, until).withColumn(
        "currency", explode(lit(list(CURRENCIES)))
    )
    return asof_join(
        prices_by_currency,
        get_daily_fx_rates(fx_records),
        "currency",
        "price_date",
        ["rate_to_usd"],
    ).select(
        "commodity",
        "currency",
        "price_date",
        col("price_usd").alias("price"),
        coalesce("rate_to_usd", lit(1.0)).alias("fx"),
    )


def convert_to_usd(
    df: DataFrame, rates: DataFrame, amount_col: str, date_col: str
) -> DataFrame:
    """Add `rate_date`, `rate_to_usd` and `amount_usd`, using the latest daily rate as of each row's date.

    Future rates are never used: all three are null if a foreign currency has no rate on or before that date.
    """
    dated_rates = rates.withColumn("rate_date", col("price_date"))
    rate = when(col("currency") == HOME_CURRENCY, 1.0).otherwise(col("rate_to_usd"))
    foreign_rates = dated_rates.filter(col("currency") != HOME_CURRENCY)
    with_rates = asof_join(
        df, foreign_rates, "currency", date_col, ["rate_date", "rate_to_usd"]
    )
    return with_rates.withColumns(
        {"rate_to_usd": rate, "amount_usd": col(amount_col) * rate}
    )


def compute_settlement_amounts(book: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each contract's invoice amount in its local currency, and the USD equivalent at maturity."""
    booked_usd = col("notional_volume_tonnes") * col("strike_price_usd")
    local_amount = when(col("fx_rate") > 0, booked_usd / col("fx_rate"))
    invoices = book.select(
        "contract_id", "currency", "maturity_date", local_amount.alias("local_amount")
    )
    converted = convert_to_usd(invoices, rates, "local_amount", "maturity_date")
    return converted.select(*invoices.columns, "rate_date", "rate_to_usd", "amount_usd")

"""Change detection between an incoming delivery and a stored table. Reapplying a delivery yields no changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    datediff,
    desc,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    when,
    xxhash64,
)

from riskframes.operators.cleaning import (
    QUOTE_PRECEDENCE,
    repartition_by_series_month,
    series_day_window,
)
from riskframes.operators.series import (
    SERIES_KEY,
    date_ordered_window,
    with_price_volatility,
)
from riskframes.settings import VOLATILITY_PRECEDING_ROWS
from riskframes.sources.storage import materialize

# Volatility lookback in rows, which is also the number of subsequent rows affected by a price change.
_LOOKBACK_ROWS = VOLATILITY_PRECEDING_ROWS + 1
_DERIVED_COLUMNS = ("prev_price", "daily_return", "volatility_3d", "volatility_pct")


def filter_new_loads(
    stored: DataFrame, incoming: DataFrame, stamp: str = "ingestion_ts"
) -> DataFrame:
    """Return incoming rows from loads that are not yet stored. Each distinct `stamp` value identifies a load."""
    stored_loads = materialize(stored.select(col(stamp).alias("_seen")).distinct())
    return incoming.join(stored_loads, col(stamp).eqNullSafe(col("_seen")), "left_anti")


def get_rows_to_upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Return incoming rows that have a new key or sort strictly before the stored row, which is added as `held`."""
    joined = incoming.join(
        stored.select(*key, struct(*stored.columns).alias("held")), list(key), "left"
    )
    takes_precedence = struct(*precedence) < struct(
        *(f"held.{name}" for name in precedence)
    )
    return joined.filter(col("held").isNull() | takes_precedence)


def get_changed_rows(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return incoming rows that are new or differ from the stored row in any tracked column."""
    joined = incoming.join(
        stored.select(*key, struct(*tracked_columns).alias("as_stored")),
        list(key),
        "left",
    )
    return joined.filter(~struct(*tracked_columns).eqNullSafe(col("as_stored"))).drop(
        "as_stored"
    )


def get_changed_keys(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return inserted, updated and deleted (`gone`) keys. Tracked columns are shuffled only as a 64-bit hash."""
    row_hash = xxhash64(*tracked_columns, *map(isnull, tracked_columns))
    before = stored.select(*key, row_hash.alias("before"))
    after = incoming.select(*key, row_hash.alias("after"))
    changes = before.join(after, list(key), "full").filter(
        ~col("before").eqNullSafe(col("after"))
    )
    return changes.select(*key, col("after").isNull().alias("gone"))


def with_delivery_metadata(prices: DataFrame, number: int | None) -> DataFrame:
    """Set `inserted_by` and `written_by` on cleaned prices to the delivery number."""
    return prices.withColumns(
        dict.fromkeys(["inserted_by", "written_by"], lit(number).cast("int"))
    )


def merge_price_changes(
    stored: DataFrame, prices: DataFrame, number: int | None
) -> DataFrame:
    """Upsert a delivery into the stored prices, flagging rows that are new or take precedence as `changed`."""
    incoming = with_delivery_metadata(prices, number).withColumn("changed", lit(True))
    candidates = repartition_by_series_month(
        stored.withColumn("changed", lit(False)).unionByName(incoming)
    )
    precedence_window = series_day_window().orderBy(*QUOTE_PRECEDENCE, "changed")
    replaces_stored = ~lead("changed").over(precedence_window)
    inserted_by = when(
        replaces_stored, lead("inserted_by").over(precedence_window)
    ).otherwise(col("inserted_by"))
    ranked = candidates.withColumns(
        {"position": row_number().over(precedence_window), "inserted_by": inserted_by}
    )
    return ranked.filter(col("position") == 1).drop("position")


def hash_series_month() -> Column:
    """Return a hash of each row's series and month."""
    return xxhash64(SERIES_KEY, trunc("price_date", "month"))


def get_series_date_ranges(prices: DataFrame) -> DataFrame:
    """Return the earliest (`first_day`) and latest (`last_day`) price date of each series."""
    return prices.groupBy(SERIES_KEY).agg(
        F.min("price_date").alias("first_day"), F.max("price_date").alias("last_day")
    )


def get_affected_months(monthly_totals: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Return the months (as `price_date`) that each series' new prices can change or depend on.

    These are the months in the series' date range, plus enough months on either side to cover the
    rolling window's lookback. They are derived from `monthly_totals` to avoid scanning daily rows.
    """
    month = col("month")
    first_month = trunc("first_day", "month")
    last_month = trunc("last_day", "month")
    distance_window = Window.partitionBy(SERIES_KEY, month < first_month).orderBy(
        F.abs(datediff(month, first_month))
    )
    adjacent_months = (
        monthly_totals.join(date_ranges, SERIES_KEY)
        .filter(~month.between(first_month, last_month))
        .withColumn("days_between", F.sum("days").over(distance_window) - col("days"))
        .filter(col("days_between") < _LOOKBACK_ROWS)
    )
    months_in_range = date_ranges.select(
        SERIES_KEY,
        explode(sequence(first_month, last_month, expr("interval 1 month"))).alias(
            "price_date"
        ),
    )
    return months_in_range.union(adjacent_months.select(SERIES_KEY, "month"))


def volatility_changes(stored: DataFrame, prices: DataFrame) -> DataFrame:
    """Merge cleaned prices into the stored volatility rows, flagging inserted and updated rows as `changed`.

    `stored` must cover the months from `get_affected_months`. Only new quotes and the rows whose lookback
    includes them are recomputed, so other rows keep their values even if the preceding month is absent.
    """
    existing = stored.select(
        *prices.columns, struct(*_DERIVED_COLUMNS).alias("as_stored")
    )
    candidates = existing.unionByName(prices, allowMissingColumns=True)

    # Each day has at most one stored and one incoming quote, so deduplication can reuse the per-series sort.
    series_window = Window.partitionBy(SERIES_KEY).orderBy(
        "price_date", *QUOTE_PRECEDENCE, desc("as_stored")
    )
    is_superseded = col("price_date").eqNullSafe(lag("price_date").over(series_window))
    deduplicated = candidates.withColumn("displaced", is_superseded).filter(
        ~col("displaced")
    )
    is_affected = bool_or(col("as_stored").isNull()).over(
        date_ordered_window().rowsBetween(-_LOOKBACK_ROWS, Window.currentRow)
    )
    is_changed = is_affected & ~struct(*_DERIVED_COLUMNS).eqNullSafe(col("as_stored"))
    merged_columns = {
        name: when(col("changed"), col(name)).otherwise(col("as_stored")[name])
        for name in _DERIVED_COLUMNS
    }
    return (
        with_price_volatility(deduplicated)
        .withColumn("changed", is_changed)
        .withColumns(merged_columns)
        .drop("as_stored", "displaced")
    )


def compare_versions(
    before: DataFrame, after: DataFrame, key: list[str], tracked_columns: list[str]
) -> DataFrame:
    """Add `change_kind` and a `previous` struct holding the old row to the newer version of a table.

    A row is 'inserted', 'updated' if a tracked column differs, or 'unchanged'. Each version must have one row per key.
    Both are partitioned by the first key column only, which keeps each series contiguous for better compression.
    """
    previous_rows = before.select(
        *key,
        struct(*(name for name in before.columns if name not in key)).alias("previous"),
    )
    is_unchanged = struct(*tracked_columns).eqNullSafe(
        struct(*(f"previous.{name}" for name in tracked_columns))
    )
    change_kind = (
        when(col("previous").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    combined = (
        after.withColumn("_newer", lit(True))
        .unionByName(previous_rows, allowMissingColumns=True)
        .repartition(key[0])
    )
    paired = combined.withColumn(
        "previous", lag("previous").over(Window.partitionBy(*key).orderBy("_newer"))
    )
    return paired.filter("_newer").drop("_newer").withColumn("change_kind", change_kind)

"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000
SALT_COLUMN = "_salt"


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup table of any size that has one or a few rows per key.

    Spark broadcasts the lookup if it is small at runtime, and otherwise splits skewed fact
    partitions. Splitting requires both sides to be shuffled for the join itself, so the lookup is
    rebalanced first to discard any partitioning from an upstream aggregate or window.
    """
    return facts.join(lookup.hint("rebalance"), on, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    spread_by: str,
    rows_per_salt: int = 100,
) -> DataFrame:
    """Inner-join facts to a lookup with many or wide rows per key, salting hot keys to spread them across tasks.

    Spark detects skew by input size, so it misses keys with small inputs but high join fan-out. Fact
    rows for a hot key are salted by `spread_by`, and only that key's lookup rows are replicated. The
    broadcast list of hot keys is capped at `MAX_HOT_KEYS` rows; any remaining key holds too small a
    share to matter, and is joined unsalted.
    """
    salted_facts, replicated_lookup = salt_join_inputs(
        facts, lookup, on, spread_by, rows_per_salt
    )
    return salted_facts.join(replicated_lookup, [on, SALT_COLUMN]).drop(SALT_COLUMN)


def salt_join_inputs(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    spread_by: str,
    rows_per_salt: int = 100,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a `salted_join` with `SALT_COLUMN` added, so an aggregate can reuse the join's shuffle."""
    hot_keys = broadcast(
        facts.groupBy(on)
        .agg(least(ceil(count("*") / rows_per_salt), lit(MAX_SALTS)).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), on)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))
    salted_facts = facts.join(hot_keys, on, "left").withColumn(
        SALT_COLUMN, pmod(xxhash64(spread_by), num_salts)
    )
    replicated_lookup = lookup.join(hot_keys, on, "left").withColumn(
        SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.drop("_salts"), replicated_lookup.drop("_salts")


def asof_join(
    facts: DataFrame, history: DataFrame, key: str, day: str, columns: Sequence[str]
) -> DataFrame:
    """Add `columns` from the key's latest history row on or before each fact's `day`, or nulls if none exists.

    `history` must have one row per key and `price_date`. It is forward-filled onto the distinct dates
    in `facts`, so each key's window partition has at most two rows per calendar day, regardless of how
    many facts share that key.
    """
    history_values = history.select(
        key, col("price_date").alias(day), struct(*columns).alias("_found")
    )
    fact_dates = facts.select(key, day).distinct().withColumn("_asked", lit(True))
    forward_fill_window = (
        Window.partitionBy(key)
        .orderBy(day, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    asof_lookup = (
        history_values.unionByName(fact_dates, allowMissingColumns=True)
        .withColumn(
            "_found", last("_found", ignorenulls=True).over(forward_fill_window)
        )
        .filter("_asked")
        .select(key, day, "_found.*")
    )
    return lookup_join(facts, asof_lookup, [key, day], "left")

"""Helpers for filtering, ranking and repartitioning rows."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    monotonically_increasing_id,
    spark_partition_id,
)

from riskframes.functions.columns import ColumnOrName
from riskframes.sources.storage import materialize


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key according to `order_by`.

    For `n` up to 1,000, Spark applies the limit in each map task before the shuffle, so a skewed key
    costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") <= n)
        .drop("_position")
    )


def get_latest_per_key(df: DataFrame, key: str, as_of: date, n: int) -> DataFrame:
    """Return the latest `n` rows per key with a `price_date` on or before `as_of`."""
    return get_top_n_per_key(
        df.filter(col("price_date") <= as_of), [key], [desc("price_date")], n
    )


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows with the latest `calculation_date` across the whole table, not per key."""
    return df.filter(
        col("calculation_date") == df.agg(F.max("calculation_date")).scalar()
    )


def filter_trailing_days(
    df: DataFrame, date_col: str, as_of: date, days: int = 30
) -> DataFrame:
    """Keep rows dated on or after `as_of` minus `days`, with no upper bound. `date_col` holds dates or ISO strings."""
    return df.filter(col(date_col) >= (as_of - timedelta(days)).isoformat())


def split_by_ingestion_time(
    feed: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split a feed into rows ingested before `cutoff` and rows ingested at or after it."""
    is_before_cutoff = col("ingestion_ts") < cutoff
    return feed.filter(is_before_cutoff), feed.filter(~is_before_cutoff)


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the configured shuffle partition count, by `keys` if given, before compute-heavy work.

    Adaptive query execution would otherwise coalesce the partitions, since it only considers their size in bytes.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_row_rank(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add `row_rank`, a global 1-based row number, without moving all rows to a single partition.

    Rows are sorted globally, numbered within each partition, and offset by the sizes of the preceding
    partitions. The sorted rows are materialized first, because range boundaries are sampled and could
    change if the sort were recomputed.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumns(
            {"_task": spark_partition_id(), "_number": monotonically_increasing_id()}
        )
    )
    # One row per partition keeps both the unpartitioned window and the broadcast small.
    partition_sizes = numbered.groupBy("_task").agg(
        count("*").alias("size"), F.max("_number").alias("last")
    )
    offsets = partition_sizes.select(
        "_task",
        (F.sum("size").over(Window.orderBy("_task")) - col("last")).alias("_offset"),
    )
    ranked = numbered.join(broadcast(offsets), "_task")
    return ranked.select(
        *df.columns, (col("_number") + col("_offset")).alias("row_rank")
    )


def compute_exact_medians(
    df: DataFrame, key: str, value_col: str, tiebreaker_col: str
) -> DataFrame:
    """Compute the exact `median` of each key's non-null values by rank, without collecting them in one task.

    `tiebreaker_col` should vary among equal values so that the sort can distribute ties across partitions.
    """
    non_null = df.filter(col(value_col).isNotNull()).select(
        key, value_col, tiebreaker_col
    )
    ranked = with_row_rank(non_null, non_null.columns)
    midpoints = ranked.groupBy(key).agg(
        ((F.min("row_rank") + F.max("row_rank")) / 2).alias("middle")
    )
    median_ranks = midpoints.select(
        explode(array(floor("middle"), ceil("middle"))).alias("row_rank")
    )
    return (
        ranked.join(materialize(median_ranks), "row_rank")
        .groupBy(key)
        .agg(avg(value_col).alias("median"))
    )

"""Incremental table updates whose cost scales with the delivery size rather than the table size.

Each step reads only the partitions the delivery can affect, computes the changes against them,
and upserts the result. Steps are idempotent, so they are safe to rerun after an interruption.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    trunc,
    upper,
)

from riskframes.concurrency import run_concurrently
from riskframes.functions.dates import to_utc_date
from riskframes.operators import changes, cleaning, series, versions
from riskframes.operators.cleaning import (
    CONTRACT_PRECEDENCE,
    CONTRACT_TERMS,
    FX_PRECEDENCE,
)
from riskframes.operators.physical_book import contract_risk
from riskframes.operators.rows import split_by_ingestion_time
from riskframes.operators.series import SERIES_KEY
from riskframes.plans.desk import Desk
from riskframes.plans.layers import compute_layer_control_totals, store_volatility
from riskframes.settings import HISTORY_CUTOFF
from riskframes.sources import tables
from riskframes.sources.storage import materialize, materialized
from riskframes.sources.warehouse import Table, Warehouse

LAYERS = ("bronze", "silver", "gold")

# Maximum number of (series, month) pairs to broadcast as 8-byte hashes.
_MAX_LISTED_MONTHS = 2_000_000


def append_loads(warehouse: Warehouse, feed: tables.Feed, delivery: DataFrame) -> None:
    """Append loads that are not yet stored, writing complete rows to bronze and the rest to quarantine."""

    def append(table: Table, df: DataFrame) -> None:
        if warehouse.exists(table):
            df = changes.filter_new_loads(warehouse.read(table, near=df), df)
        warehouse.upsert(table, df, key=["ingestion_ts"])

    splits = zip(
        (feed.bronze, feed.quarantine), cleaning.split_by_completeness(delivery)
    )
    run_concurrently(
        warehouse.spark, [partial(append, table, df) for table, df in splits]
    )


def count_loads_per_day(warehouse: Warehouse) -> DataFrame:
    """Count the loads and rows in each bronze table per UTC day."""
    daily_counts = (
        warehouse.read(feed.bronze)
        .groupBy(
            lit(feed.name).alias("table_name"),
            to_utc_date("ingestion_ts").alias("load_date"),
        )
        .agg(
            count_distinct("ingestion_ts").alias("loads"), count("*").alias("row_count")
        )
        for feed in tables.FEEDS
    )
    return reduce(DataFrame.union, daily_counts)


def upsert_by_precedence(
    warehouse: Warehouse, table: Table, df: DataFrame, precedence: Sequence[str]
) -> None:
    """Upsert rows that are new or take precedence over the existing row, regardless of delivery order.

    `df` must have one row per key.
    """
    if not warehouse.exists(table):
        warehouse.replace(table, df)
        return
    with materialized(df) as incoming:
        existing = warehouse.read(table, near=incoming).join(
            incoming, list(table.key), "left_semi"
        )
        warehouse.upsert(
            table, changes.get_rows_to_upsert(existing, incoming, table.key, precedence)
        )


def merge_prices(
    warehouse: Warehouse, delivery: DataFrame, number: int | None = None
) -> None:
    """Merge quotes into the silver price table, keeping the earliest quote regardless of delivery order."""
    table = tables.SILVER_PRICES
    cleaned = cleaning.clean_prices(delivery)
    if not warehouse.exists(table):
        warehouse.replace(table, changes.with_delivery_metadata(cleaned, number))
        return
    with materialized(cleaned) as prices:
        _merge_monthly_partitions(
            warehouse,
            table,
            prices,
            lambda existing: changes.merge_price_changes(existing, prices, number),
        )


def merge_fx_rates(warehouse: Warehouse, delivery: DataFrame) -> None:
    """Merge quotes into the silver FX rate table, keeping the earliest quote."""
    upsert_by_precedence(
        warehouse,
        tables.SILVER_FX_RATES,
        cleaning.clean_fx_rates(delivery),
        FX_PRECEDENCE,
    )


def merge_contracts(warehouse: Warehouse, delivery: DataFrame) -> None:
    """Merge contracts into the silver table, which keeps the first version of each and ignores amendments."""
    upsert_by_precedence(
        warehouse,
        tables.SILVER_CONTRACTS,
        cleaning.clean_contracts(delivery),
        CONTRACT_PRECEDENCE,
    )


def merge_contract_versions(warehouse: Warehouse, delivery: DataFrame) -> None:
    """Merge contracts into the SCD Type 2 history, renumbering versions affected by a backfill.

    Resent records are also stored as observations: a backfill between two of them makes the later one a new version.
    """
    history = tables.CONTRACT_VERSIONS
    upsert_by_precedence(
        warehouse,
        tables.CONTRACT_OBSERVATIONS,
        versions.get_contract_observations(delivery),
        CONTRACT_TERMS,
    )
    with materialized(delivery.select("contract_id").distinct()) as ids:
        observations = warehouse.read(tables.CONTRACT_OBSERVATIONS, near=ids).join(
            ids, "contract_id", "left_semi"
        )
        existing = warehouse.read(history, near=ids)
        rebuilt = versions.build_contract_versions(observations)
        # A conflicting row in an existing load can revert an amendment, leaving obsolete versions to delete.
        obsolete = existing.join(ids, "contract_id", "left_semi").join(
            rebuilt, list(history.key), "left_anti"
        )
        with materialized(obsolete) as to_delete:
            warehouse.upsert(
                history,
                changes.get_changed_rows(
                    existing, rebuilt, history.key, list(history.columns)
                ),
            )
            warehouse.delete(history, to_delete)


def update_volatility(
    warehouse: Warehouse, prices: DataFrame, refresh_var: bool = True
) -> None:
    """Merge cleaned prices into the volatility table, recomputing the rows after any late-arriving price.

    If `refresh_var` is set, also update the value-at-risk of the affected series from their monthly totals.
    """
    table = tables.PRICE_VOLATILITY
    totals_table = tables.MONTHLY_TOTALS
    if not warehouse.exists(table):
        store_volatility(warehouse, prices)
        if refresh_var:
            warehouse.upsert(tables.UNIT_VAR, series.unit_var(warehouse.read(table)))
        return
    monthly_totals = warehouse.read_or_build(
        totals_table, lambda: series.aggregate_monthly_totals(warehouse.read(table))
    )
    with (
        materialized(prices.drop("inserted_by", "written_by")) as incoming,
        materialized(
            changes.get_affected_months(
                monthly_totals, changes.get_series_date_ranges(incoming)
            )
        ) as months,
    ):
        _merge_monthly_partitions(
            warehouse,
            table,
            months,
            lambda existing: changes.volatility_changes(existing, incoming),
        )
        affected_series = months.select(SERIES_KEY).distinct()
        # A semi-join would be pushed down below the aggregate, and could then shuffle every daily row.
        recomputed = series.aggregate_monthly_totals(warehouse.read(table, near=months))
        warehouse.upsert(
            totals_table,
            recomputed.join(
                months.withColumnRenamed("price_date", "month"), list(totals_table.key)
            ),
        )
        if refresh_var:
            monthly_totals = warehouse.read(totals_table)
            if warehouse.exists(tables.UNIT_VAR):
                monthly_totals = monthly_totals.join(
                    affected_series, SERIES_KEY, "left_semi"
                )
            warehouse.upsert(
                tables.UNIT_VAR, series.compute_unit_var_from_totals(monthly_totals)
            )


def update_risk_ratings(
    warehouse: Warehouse, contracts: DataFrame, prices: DataFrame | None = None
) -> None:
    """Sync the contract risk table with silver for the IDs in `contracts`.

    If `prices` is given, contracts in those series are also re-rated when their value-at-risk has changed.
    Otherwise, a change in value-at-risk alone does not update an existing rating.
    """
    table = tables.CONTRACT_RISK
    affected_ids = contracts.select("contract_id")
    compare_cols = list(CONTRACT_PRECEDENCE)
    if prices is not None:
        book = warehouse.read(tables.SILVER_CONTRACTS).select(
            "contract_id", upper("commodity").alias(SERIES_KEY)
        )
        affected_series = materialize(prices.select(SERIES_KEY).distinct())
        affected_ids = affected_ids.union(
            book.join(affected_series, SERIES_KEY).select("contract_id")
        )
        compare_cols.append("pv95")

    # The planner has size statistics for a materialized copy but not for a table, so a small copy can be
    # broadcast to avoid shuffling the contracts.
    with (
        materialized(
            warehouse.read(tables.UNIT_VAR).select(SERIES_KEY, "var_95_pct")
        ) as unit_var,
        materialized(affected_ids.distinct().withColumn("affected", lit(True))) as ids,
    ):

        def compute_ratings(keys: DataFrame) -> DataFrame:
            return contract_risk(
                warehouse.read(tables.SILVER_CONTRACTS, near=keys), unit_var
            )

        changed_keys = changes.get_changed_keys(
            warehouse.read(table, near=ids),
            compute_ratings(ids),
            table.key,
            compare_cols,
        )
        with materialized(changed_keys.join(ids, "contract_id", "left")) as stale_keys:
            to_refresh = stale_keys.filter("affected")
            if prices is not None and stale_keys.filter("affected is null").isEmpty():
                # No existing rating needs preserving, so overwrite whole partitions instead of merging by row.
                warehouse.replace_partitions(table, compute_ratings(to_refresh))
            else:
                warehouse.upsert(
                    table,
                    compute_ratings(to_refresh).join(
                        to_refresh, "contract_id", "left_semi"
                    ),
                )
            # A backfilled first version may reference a commodity that has no quotes.
            warehouse.delete(table, to_refresh.filter("gone"))


def update_contract_risk(
    warehouse: Warehouse, quotes: DataFrame, contracts: DataFrame
) -> None:
    """Apply price and contract deliveries, rating new contracts and re-rating those whose value-at-risk changed."""
    updates = [
        lambda: update_volatility(warehouse, cleaning.clean_prices(quotes)),
        lambda: merge_contracts(warehouse, contracts),
    ]
    run_concurrently(warehouse.spark, updates)
    update_risk_ratings(warehouse, contracts, cleaning.get_valid_quotes(quotes))


def ingest_delivery(
    warehouse: Warehouse, delivery: Mapping[str, DataFrame], loaded_at: datetime
) -> None:
    """Ingest the three feeds, keyed by source name, with one ingestion timestamp, skipping loads already stored."""
    timestamped = {
        name: df.withColumn("ingestion_ts", lit(loaded_at))
        for name, df in delivery.items()
    }
    appends = [
        partial(append_loads, warehouse, feed, timestamped[feed.source])
        for feed in tables.FEEDS
    ]
    run_concurrently(warehouse.spark, appends)


def update_silver(warehouse: Warehouse, since: datetime) -> None:
    """Merge bronze loads ingested at or after `since` into the three silver tables."""

    def update(
        feed: tables.Feed,
        table: Table,
        merge_fn: Callable[[Warehouse, DataFrame], None],
    ) -> None:
        merge_fn(
            warehouse,
            warehouse.read_since(
                feed.bronze, _get_incremental_start(warehouse, table, since)
            ).drop("write_id"),
        )

    steps = [
        partial(update, tables.PRICE_FEED, tables.SILVER_PRICES, merge_prices),
        partial(update, tables.FX_FEED, tables.SILVER_FX_RATES, merge_fx_rates),
        partial(update, tables.CONTRACT_FEED, tables.SILVER_CONTRACTS, merge_contracts),
    ]
    run_concurrently(warehouse.spark, steps)


def update_gold(warehouse: Warehouse, since: datetime) -> None:
    """Update the three gold tables from silver rows ingested at or after `since`."""
    _, prices = split_by_ingestion_time(
        warehouse.read(tables.SILVER_PRICES),
        _get_incremental_start(warehouse, tables.PRICE_VOLATILITY, since),
    )
    _, contracts = split_by_ingestion_time(
        warehouse.read(tables.SILVER_CONTRACTS),
        _get_incremental_start(warehouse, tables.CONTRACT_RISK, since),
    )
    update_volatility(warehouse, prices)
    update_risk_ratings(warehouse, contracts, prices)


def refresh_delivery(
    warehouse: Warehouse,
    delivery: Mapping[str, DataFrame],
    loaded_at: datetime,
    layers: Sequence[str] = LAYERS,
) -> DataFrame:
    """Process a delivery through the selected `layers` and return the control totals of the nine tables."""
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(f"Unknown layers: {', '.join(sorted(unknown))}")
    if "bronze" in layers:
        ingest_delivery(warehouse, delivery, loaded_at)
    if "silver" in layers:
        update_silver(warehouse, loaded_at)
    if "gold" in layers:
        update_gold(warehouse, loaded_at)
    return compute_layer_control_totals(warehouse)


def delivery_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: datetime | None = None,
    layers: Sequence[str] = LAYERS,
) -> DataFrame:
    """Process the feeds in `data_dir` through bronze, silver and gold, timestamped with `loaded_at` (default: now).

    Each layer reads the stored upstream layer and can run on its own. To retry a delivery, pass the same `loaded_at`.
    """
    desk = Desk(spark, data_dir, output_dir)
    delivery = {
        feed.source: desk.table(feed.source)
        for feed in tables.FEEDS
        if "bronze" in layers
    }
    return refresh_delivery(
        desk.warehouse, delivery, loaded_at or datetime.now(timezone.utc), layers
    )


def contract_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the physical contracts in `data_dir` into the version history table and return it."""
    desk = Desk(spark, data_dir, output_dir)
    merge_contract_versions(desk.warehouse, desk.table("physical_contracts"))
    return desk.warehouse.read(tables.CONTRACT_VERSIONS)


def gold_volatility_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Rebuild the volatility table as of `cutoff`, upsert later loads, and return each row with its change type."""
    desk = Desk(spark, data_dir, output_dir)
    table = tables.PRICE_VOLATILITY
    output_cols = [*table.key, "price", "prev_price", "daily_return", "volatility_pct"]
    prices, later_prices = map(
        cleaning.clean_prices,
        split_by_ingestion_time(desk.table("commodity_prices"), cutoff),
    )
    compare_cols = ["prev_price", "volatility_pct"]
    baseline = materialize(
        store_volatility(desk.warehouse, prices).select(*table.key, *compare_cols)
    )
    update_volatility(desk.warehouse, later_prices, refresh_var=False)
    updated = desk.warehouse.read(table).select(output_cols)
    return changes.compare_versions(
        baseline, updated, list(table.key), compare_cols
    ).drop("previous")


def contract_risk_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Rebuild the contract risk table as of `cutoff`, upsert later loads, and report risk level changes."""
    desk = Desk(spark, data_dir, output_dir)
    table = tables.CONTRACT_RISK
    output_cols = ["contract_id", "pv95", "worst_case_usd", "risk_level"]
    quotes, later_quotes = split_by_ingestion_time(
        desk.table("commodity_prices"), cutoff
    )
    contracts, later_contracts = split_by_ingestion_time(
        desk.table("physical_contracts"), cutoff
    )

    def write_initial_unit_var() -> DataFrame:
        volatility = store_volatility(desk.warehouse, cleaning.clean_prices(quotes))
        return desk.warehouse.replace(tables.UNIT_VAR, series.unit_var(volatility))

    write_initial_contracts = partial(
        desk.warehouse.replace,
        tables.SILVER_CONTRACTS,
        cleaning.clean_contracts(contracts),
    )
    initial_ratings = contract_risk(
        *run_concurrently(spark, [write_initial_contracts, write_initial_unit_var])
    )
    baseline = materialize(
        desk.warehouse.replace(table, initial_ratings).select(output_cols)
    )
    update_contract_risk(desk.warehouse, later_quotes, later_contracts)
    diff = changes.compare_versions(
        baseline,
        desk.warehouse.read(table).select(output_cols),
        ["contract_id"],
        ["pv95"],
    )
    return diff.select(
        *output_cols,
        col("previous.risk_level").alias("previous_risk_level"),
        "change_kind",
    )


def _merge_monthly_partitions(
    warehouse: Warehouse,
    table: Table,
    months: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Update a daily price table, passing `merge_fn` at least the rows for the (series, month) pairs in `months`.

    A few late-arriving quotes can touch many partitions. Unaffected series are copied without a shuffle, and
    only in partitions where a row changed. If there are too many pairs to broadcast, whole partitions are
    merged instead; months that are not yet stored do not count toward the limit.
    """
    existing = warehouse.read(table, near=months)
    periods = sorted({partition["period"] for partition in warehouse.partitions(table)})
    overlapping_months = months.filter(
        trunc("price_date", "month").cast("string").isin(periods)
    )
    key_hashes = overlapping_months.select(
        changes.hash_series_month().alias("listed")
    ).distinct()

    def filter_by_hash(df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast(key_hashes), changes.hash_series_month() == col("listed"), how
        )

    if (
        key_hashes.count() > _MAX_LISTED_MONTHS
        or filter_by_hash(existing, "left_anti").isEmpty()
    ):
        warehouse.revise(table, merge_fn(existing))
    else:
        warehouse.revise(
            table,
            merge_fn(filter_by_hash(existing, "left_semi")),
            kept=partial(filter_by_hash, how="left_anti"),
        )


def _get_incremental_start(
    warehouse: Warehouse, table: Table, since: datetime
) -> datetime:
    """Return `since` if the table exists, otherwise the Unix epoch to force a full load."""
    return since if warehouse.exists(table) else datetime.fromtimestamp(0, timezone.utc)

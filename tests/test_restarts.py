"""Tests for batch jobs that are interrupted, rerun or receive deliveries out of order."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from riskframes.operators.cleaning import clean_prices
from riskframes.operators.rows import split_by_ingestion_time
from riskframes.operators.series import with_price_volatility, unit_var
from riskframes.plans import csv_drops, incremental, layers_sql, refresh, refresh_sql
from riskframes.plans.desk import Desk
from riskframes.plans.layers import (
    AUDIT_COLUMNS,
    CONTRACT_RISK_COLUMNS,
    VOLATILITY_COLUMNS,
)
from riskframes.settings import HISTORY_CUTOFF
from riskframes.sources import tables
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_tuples
from tests.inputs import parse_utc, day, make_df, write_inputs


def test_refresh_resumes_from_first_incomplete_task(
    spark, awkward_dir, warehouse, stop_before_completing, files_of
):
    def run_refresh():
        return refresh.risk_refresh_job(spark, awkward_dir, warehouse.root)

    stop_before_completing(tables.UNIT_VAR)
    with pytest.raises(InterruptedError):
        run_refresh()
    assert not warehouse.exists(tables.MODEL_RUNS)
    silver_files = files_of(tables.SILVER_PRICES)

    stop_before_completing(tables.CONTRACT_RISK_RANKING)
    with pytest.raises(InterruptedError):
        run_refresh()
    assert warehouse.exists(tables.COMMODITY_VAR_RANKING) and warehouse.exists(
        tables.BOOK_BY_COMMODITY
    )

    assert_matches_sql(run_refresh(), awkward_dir, refresh_sql.CONTROL_TOTALS)
    assert_matches_sql(
        warehouse.read(tables.CONTRACT_RISK_RANKING),
        awkward_dir,
        layers_sql.CONTRACT_RISK_RANKING,
    )
    assert files_of(tables.SILVER_PRICES) == silver_files
    assert warehouse.read(tables.MODEL_RUNS).count() == 1

    assert_matches_sql(run_refresh(), awkward_dir, refresh_sql.CONTROL_TOTALS)
    assert files_of(tables.SILVER_PRICES).isdisjoint(silver_files)


def test_overlapping_deliveries_store_each_load_once(
    spark, warehouse, stop_before_completing
):
    def make_loads(*hours):
        return make_df(
            spark,
            "fx_rates",
            [("n/a", "EUR", 1.0, parse_utc(f"2024-03-05 {hour}:00")) for hour in hours]
            * 2,
        )

    incremental.append_loads(warehouse, tables.FX_FEED, make_loads(11, 12))
    stop_before_completing(tables.FX_FEED.bronze)
    with pytest.raises(InterruptedError):
        incremental.append_loads(warehouse, tables.FX_FEED, make_loads(10, 12, 13))
    for _ in range(2):
        incremental.append_loads(warehouse, tables.FX_FEED, make_loads(10, 12, 13))
    assert collect_sorted_tuples(
        incremental.count_loads_per_day(warehouse), "table_name", "loads", "row_count"
    ) == [("fx_rates", 4, 8)]


def test_backfill_replaces_later_quotes_and_rerun_is_noop(
    spark, awkward_dir, warehouse, files_of
):
    feed = Desk(spark, awkward_dir).table("commodity_prices")
    is_backfill = col("source") == "a"
    files_by_run = []
    for batch_id, batch_df in (
        (1, feed.filter(~is_backfill)),
        (2, feed.filter(is_backfill)),
        (2, feed.filter(is_backfill)),
    ):
        incremental.merge_prices(warehouse, batch_df, batch_id)
        incremental.update_volatility(warehouse, clean_prices(batch_df))
        files_by_run.append(
            (files_of(tables.SILVER_PRICES), files_of(tables.PRICE_VOLATILITY))
        )
    prices = warehouse.read(tables.SILVER_PRICES)
    volatility = warehouse.read(tables.PRICE_VOLATILITY)
    assert_matches_sql(
        prices.drop(*AUDIT_COLUMNS), awkward_dir, layers_sql.SILVER_PRICES
    )
    assert_matches_sql(
        volatility.select(*VOLATILITY_COLUMNS), awkward_dir, layers_sql.PRICE_VOLATILITY
    )
    assert_matches_sql(
        warehouse.read(tables.UNIT_VAR), awkward_dir, layers_sql.UNIT_VAR
    )
    provenance = prices.select("inserted_by", "written_by").distinct()
    assert collect_sorted_tuples(provenance) == [(1, 1), (1, 2), (2, 2)]
    assert files_by_run[0] != files_by_run[1] == files_by_run[2]


def test_contract_update_recovers_from_interruption_between_table_writes(
    spark, awkward_dir, warehouse, stop_before_completing
):
    feeds = (
        Desk(spark, awkward_dir).table(name)
        for name in ("commodity_prices", "physical_contracts")
    )
    initial_dfs, incremental_dfs = zip(
        *(split_by_ingestion_time(feed, HISTORY_CUTOFF) for feed in feeds)
    )
    incremental.update_contract_risk(warehouse, *initial_dfs)
    stop_before_completing(tables.UNIT_VAR)
    with pytest.raises(InterruptedError):
        incremental.update_contract_risk(warehouse, *incremental_dfs)
    incremental.update_contract_risk(warehouse, *incremental_dfs)
    stored_df = warehouse.read(tables.CONTRACT_RISK).select(*CONTRACT_RISK_COLUMNS)
    assert_matches_sql(stored_df, awkward_dir, layers_sql.CONTRACT_RISK)


def test_late_quote_reads_and_rewrites_only_affected_partitions(
    spark, warehouse, files_of
):
    def make_prices(*quotes):
        rows = [
            (
                day(n).isoformat(),
                commodity,
                price,
                "USD/t",
                "dealer",
                parse_utc("2025-01-01"),
            )
            for commodity, n, price in quotes
        ]
        return clean_prices(make_df(spark, "commodity_prices", rows))

    table = tables.PRICE_VOLATILITY
    history = [
        (commodity, offset, 100.0 + offset % 7)
        for commodity in "ABCDEF"
        for offset in range(0, 360, 2)
    ]
    incremental.update_volatility(warehouse, make_prices(*history[1:]))
    incremental.update_volatility(warehouse, make_prices(history[0]))
    files_before = files_of(table)
    # Corrupt the partitions outside May-July so that reading any of them fails the test.
    for file in (
        file for file in files_before if file.parts[0][-5:-3] not in ("05", "06", "07")
    ):
        Path(warehouse.path(table), file).write_bytes(b"unreadable")

    incremental.update_volatility(warehouse, make_prices(("A", 161, 200.0)))
    assert [file.parts[0] for file in files_before - files_of(table)] == [
        "period=2024-06-01"
    ]
    expected = unit_var(with_price_volatility(make_prices(*history, ("A", 161, 200.0))))
    assert_same_rows(warehouse.read(tables.UNIT_VAR).toArrow(), expected.toArrow())


def test_backfill_splits_contract_versions_and_conflicting_record_reverts_split(
    spark, warehouse, stop_before_completing
):
    def merge_versions(*observations):
        rows = [
            (
                "C",
                "Tin",
                tonnes,
                10.0,
                5.0,
                "Acme",
                "2024-01-01",
                parse_utc(f"2024-01-0{n}"),
            )
            for n, tonnes in observations
        ]
        incremental.merge_contract_versions(
            warehouse, make_df(spark, "physical_contracts", rows)
        )
        return collect_sorted_tuples(
            warehouse.read(tables.CONTRACT_VERSIONS),
            "version_no",
            "quantity_mt",
            "notional_change_usd",
        )

    assert merge_versions((1, 1.0), (3, 1.0)) == [(1, 1, None)]
    stop_before_completing(tables.CONTRACT_OBSERVATIONS)
    with pytest.raises(InterruptedError):
        merge_versions((2, 4.0))
    assert merge_versions((2, 4.0)) == [(1, 1, None), (2, 4, 30), (3, 1, -30)]
    assert merge_versions((2, 1.0)) == [(1, 1, None)]


def test_delivery_without_ingestion_timestamps_loads_layer_by_layer(
    spark, warehouse, tmp_path, stop_before_completing
):
    feeds = {
        "commodity_prices": [
            (f"2024-01-0{n}", "Tin", 10.0 * n, "USD/t", "dealer", None)
            for n in (1, 2, 3)
        ],
        "fx_rates": [("2024-01-01", "EUR", 1.1, None), ("2024-01-01", None, 1.1, None)],
        "physical_contracts": [
            ("C", "Tin", 2.0, 10.0, 5.0, "Acme", "2024-01-01", None)
        ],
    }
    input_dir = write_inputs(tmp_path / "delivery", feeds)

    def run_layers(*layers):
        totals = incremental.delivery_refresh(
            spark, input_dir, warehouse.root, parse_utc("2024-02-01"), layers
        )
        return dict(collect_sorted_tuples(totals.groupBy("layer").sum("row_count")))

    assert run_layers("bronze") == {"bronze": 5, "silver": 0, "gold": 0}
    stop_before_completing(tables.UNIT_VAR)
    with pytest.raises(InterruptedError):
        run_layers("silver", "gold")
    assert run_layers(*incremental.LAYERS) == {"bronze": 5, "silver": 5, "gold": 5}
    assert warehouse.read(tables.FX_FEED.quarantine).count() == 1


def test_interrupted_csv_sweep_loads_each_file_exactly_once(
    spark, warehouse, tmp_path, stop_before_completing
):
    def write_csv(file_name, *lines):
        (tmp_path / "fx").mkdir(exist_ok=True)
        (tmp_path / "fx" / file_name).write_text("\n".join(lines) + "\n")

    valid_line = "F1,EUR,2024-01-02,1.1,,,dealer"
    write_csv(
        "first 1+1%.csv",
        ",".join(tables.FX_CSV.fields),
        valid_line,
        "",
        "cut,short",
        valid_line,
    )
    stop_before_completing(tables.FX_CSV.quarantine)
    with pytest.raises(InterruptedError):
        csv_drops.csv_sweep(spark, str(tmp_path), warehouse.root)
    csv_drops.csv_sweep(spark, str(tmp_path), warehouse.root)
    write_csv("second.csv", "END")
    assert collect_sorted_tuples(
        csv_drops.csv_sweep(spark, str(tmp_path), warehouse.root)
    ) == [
        ("fx", "first 1+1%.csv", 1, 5, 2, 1, 2),
        ("fx", "second.csv", 2, 1, 0, 1, 0),
    ]
    assert (
        collect_sorted_tuples(warehouse.read(tables.FX_CSV.bronze), "file_name")
        == [("first 1+1%.csv",)] * 2
    )
    quarantined = collect_sorted_tuples(
        warehouse.read(tables.FX_CSV.quarantine), "file_name", "raw_line"
    )
    assert quarantined == [("first 1+1%.csv", "cut,short"), ("second.csv", "END")]

"""Streaming tests that ingest one file per run, restart between files and inject mid-batch failures."""

import itertools
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskframes.operators.cleaning import clean_trade_book
from riskframes.operators.margin import with_margin_rates
from riskframes.plans.desk import Desk
from riskframes.sources import storage, tables
from riskframes.sources.inputs import INPUT_SCHEMAS, create_standard_margin_schedule
from riskframes.streaming import feeds, margins, monitor
from riskframes.streaming.replay import replay
from riskframes.streaming.runner import read_input_stream
from tests.comparison import collect_sorted_tuples
from tests.inputs import (
    parse_utc,
    day,
    make_df,
    make_price_record,
    to_arrow,
    make_trade,
    write_inputs,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes any given rows to a new landing file and runs a job on all available input."""
    landing_dir = tmp_path / "landing"
    file_counter = itertools.count()
    landing_dir.mkdir()

    def write_and_process(job, source, *rows):
        if rows:
            pq.write_table(
                to_arrow(INPUT_SCHEMAS[source], rows),
                landing_dir / f"{next(file_counter)}.parquet",
            )
        job(read_input_stream(spark, str(landing_dir), source), warehouse).trigger(
            availableNow=True
        ).start().awaitTermination()

    return write_and_process


@pytest.fixture
def book(spark):
    contracts_df = make_df(
        spark, "trade_contracts", [make_trade("NI"), make_trade("CO", commodity="Co")]
    )
    return with_margin_rates(
        clean_trade_book(contracts_df), create_standard_margin_schedule(spark)
    )


def make_quote(day_offset, price, ingested_at, commodity="Nickel"):
    return (
        day(day_offset).isoformat(),
        commodity,
        price,
        "USD/t",
        "dealer",
        parse_utc(ingested_at),
    )


def test_bronze_ingestion_is_exactly_once_after_failure_between_table_writes(
    warehouse, deliver, stop_before_completing
):
    run_stream = partial(
        deliver,
        partial(feeds.ingest_bronze, feed=tables.PRICE_FEED),
        "commodity_prices",
    )
    stop_before_completing(tables.PRICE_FEED.quarantine)
    with pytest.raises(StreamingQueryException):
        run_stream(
            make_quote(0, 1.0, "2024-01-01"),
            make_quote(0, 1.0, "2024-01-01"),
            make_quote(0, None, "2024-01-01"),
        )
    run_stream(make_quote(1, 2.0, "2023-01-01"))
    run_stream()
    assert collect_sorted_tuples(
        warehouse.read(tables.PRICE_FEED.bronze), "price_usd"
    ) == [(1,), (1,), (2,)]
    assert warehouse.read(tables.PRICE_FEED.quarantine).count() == 1


def test_late_quotes_are_quarantined_and_future_dated_quote_does_not_drop_others(
    warehouse, deliver
):
    run_stream = partial(deliver, feeds.clean_quotes, "commodity_prices")
    run_stream(
        make_quote(0, 2.0, "2024-01-01"),
        make_quote(0, 1.0, "2024-01-01"),
        make_quote(300, 3.0, "2024-01-01"),
    )
    run_stream(
        make_quote(0, 0.5, "2024-01-08 23:59"),
        make_quote(1, 4.0, "2024-01-09 23:59"),
        make_quote(2, 5.0, "2024-01-11"),
    )
    run_stream(make_quote(300, 0.5, "2024-10-27"))
    silver_df = warehouse.read(tables.SILVER_PRICES)
    assert collect_sorted_tuples(silver_df, "price_date", "price") == [
        (day(0), 1),
        (day(1), 4),
        (day(300), 3),
    ]
    assert collect_sorted_tuples(warehouse.read(tables.LATE_QUOTES), "price_usd") == [
        (5,)
    ]


def test_late_quote_recomputes_returns_and_var(
    warehouse, deliver, stop_before_completing
):
    run_stream = partial(deliver, feeds.track_volatility, "commodity_prices")
    run_stream(
        make_quote(0, 100.0, "2024-01-01"),
        make_quote(200, 400.0, "2024-07-19"),
        make_quote(0, 7.0, "2024-07-19", "Tin"),
    )
    stop_before_completing(tables.UNIT_VAR)
    with pytest.raises(StreamingQueryException):
        run_stream(make_quote(100, 200.0, "2024-08-01"))
    run_stream()
    returns = collect_sorted_tuples(
        warehouse.read(tables.PRICE_VOLATILITY), "price", "daily_return"
    )
    assert returns == [(7, None), (100, None), (200, 1), (400, 1)]
    assert collect_sorted_tuples(
        warehouse.read(tables.UNIT_VAR), "commodity_upper", "var_95_pct"
    ) == [("NICKEL", 0), ("TIN", None)]


def test_contract_is_rated_once_using_earliest_version(
    spark, warehouse, deliver, stop_before_completing
):
    def make_contract(contract_id, commodity, tonnes, ingested_at):
        return (
            contract_id,
            commodity,
            tonnes,
            1.0,
            5.0,
            "Acme",
            "2024-01-01",
            parse_utc(ingested_at),
        )

    unit_var = to_arrow(tables.UNIT_VAR.columns, [("NICKEL", 1, 1, 10, 14)])
    warehouse.replace(tables.UNIT_VAR, spark.createDataFrame(unit_var))
    run_stream = partial(deliver, feeds.rate_contracts, "physical_contracts")
    stop_before_completing(tables.CONTRACT_RISK)
    with pytest.raises(StreamingQueryException):
        run_stream(
            make_contract("A", "Nickel", 3.0, "2024-01-01"),
            make_contract("B", "Tin", 1.0, "2024-01-01"),
        )
    run_stream()
    run_stream(
        *(
            make_contract(contract_id, "Nickel", 9.0, "2034-01-01")
            for contract_id in "ABC"
        )
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.CONTRACT_RISK), "contract_id", "worst_case_usd"
    ) == [("A", 30), ("C", 90)]
    run_stream(
        make_contract("A", "Tin", 1.0, "2020-01-01"),
        make_contract("C", "Nickel", 2.0, "2020-01-01"),
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.CONTRACT_RISK), "contract_id", "worst_case_usd"
    ) == [("C", 20)]


def test_rate_contracts_raises_when_var_table_is_missing(deliver):
    with pytest.raises(LookupError):
        deliver(feeds.rate_contracts, "physical_contracts")


def test_monitor_merges_window_spanning_batches_into_one_exact_row(
    warehouse, deliver, stop_before_completing
):
    run_stream = partial(deliver, monitor.monitor_quotes, "commodity_prices")
    run_stream(
        make_quote(9, 1.0, "2024-01-10 10:00"),
        make_quote(9, -1.0, "2024-01-10 10:01", "Lead"),
    )
    stop_before_completing(tables.FEED_MONITOR)
    with pytest.raises(StreamingQueryException):
        run_stream(
            make_quote(0, 1.0, "2024-01-10 10:14", "NICKEL"),
            make_quote(9, 1.0, "2024-01-10 10:14", "Tin"),
        )
    run_stream()
    run_stream(make_quote(9, None, "2024-01-10 10:15"))
    assert [
        row[1:] for row in collect_sorted_tuples(warehouse.read(tables.FEED_MONITOR))
    ] == [(4, 1, 1, 9, 2), (1, 1, 0, None, 0)]


def test_monitor_counts_load_arriving_months_out_of_order(warehouse, deliver):
    for ingested_at in ("2024-01-10 10:00", "2024-09-01 10:00", "2024-01-10 10:05"):
        deliver(
            monitor.monitor_quotes, "commodity_prices", make_quote(9, 1.0, ingested_at)
        )
    assert [
        row[1:] for row in collect_sorted_tuples(warehouse.read(tables.FEED_MONITOR))
    ] == [(2, 0, 0, 0, 1), (1, 0, 1, 235, 1)]


def test_margins_retain_prices_and_earlier_snapshots_across_restarts(
    spark, warehouse, deliver, book
):
    job = partial(
        margins.refresh_margins,
        rated_book=book,
        fx_records=make_df(spark, "fx_records", []),
    )
    run_stream = partial(deliver, job, "price_records")
    run_stream(
        make_price_record("Ni", day(5), 10.0, parse_utc("2024-01-06")),
        make_price_record("Co", day(5), 20.0, parse_utc("2024-01-06")),
    )
    run_stream(
        make_price_record("Ni", day(6), 11.0, parse_utc("2024-01-07")),
        make_price_record("Co", day(1), 99.0, parse_utc("2024-01-07")),
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.MARGIN_IMPACTS),
        "calculation_date",
        "contract_id",
        "notional_usd",
    ) == [
        (day(5), "CO", 2_000),
        (day(5), "NI", 1_000),
        (day(6), "CO", 2_000),
        (day(6), "NI", 1_100),
    ]


def test_margin_alert_is_emitted_once_in_triggering_batch(warehouse, deliver, book):
    run_stream = partial(
        deliver, partial(margins.alert_first_calls, rated_book=book), "price_records"
    )
    run_stream(
        make_price_record("Ni", day(5), 100.0, parse_utc("2024-01-06")),
        make_price_record("Co", day(5), 20_000.0, parse_utc("2024-01-06")),
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.MARGIN_ALERTS), "contract_id"
    ) == [("NI",)]
    run_stream(
        *(
            make_price_record(commodity, day(1), 50.0, parse_utc("2024-01-07"))
            for commodity in ("Ni", "Co")
        )
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.MARGIN_ALERTS), "contract_id", "price_usd"
    ) == [("CO", 50), ("NI", 100)]
    run_stream(make_price_record("Ni", day(1), 70.0, parse_utc("2024-01-02")))
    assert collect_sorted_tuples(
        warehouse.read(tables.MARGIN_ALERTS), "contract_id", "price_usd"
    ) == [("CO", 50), ("NI", 70)]


def test_repeated_replay_backfills_missing_loads_regardless_of_age(
    spark, warehouse, tmp_path
):
    afternoon_quotes, morning_quotes = (
        [make_quote(i, 1.0, f"2024-01-0{i + 1} {hour}:00") for i in range(3)]
        for hour in (15, 10)
    )
    job = partial(feeds.ingest_bronze, feed=tables.PRICE_FEED)
    for quotes in (
        afternoon_quotes,
        afternoon_quotes,
        afternoon_quotes + morning_quotes,
    ):
        desk = Desk(
            spark,
            write_inputs(
                tmp_path / f"inputs-{len(quotes)}", {"commodity_prices": quotes}
            ),
        )
        replay(desk, warehouse, "commodity_prices", job, batches=2)
        bronze_df = warehouse.read(tables.PRICE_FEED.bronze).drop("write_id")
        assert collect_sorted_tuples(bronze_df) == collect_sorted_tuples(
            desk.table("commodity_prices")
        )


def test_replay_after_failed_landing_write_creates_no_duplicates(
    spark, warehouse, tmp_path
):
    quotes = [make_quote(i, 1.0, f"2024-01-0{i + 1}") for i in range(4)]
    desk = Desk(spark, write_inputs(tmp_path / "inputs", {"commodity_prices": quotes}))
    failing_df = (
        desk.table("commodity_prices")
        .repartition(4)
        .filter("assert_true(date < '2024-01-04') is null")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        storage.append_atomically(
            failing_df, f"{warehouse.root}/landing/commodity_prices"
        )
    replay(
        desk,
        warehouse,
        "commodity_prices",
        partial(feeds.ingest_bronze, feed=tables.PRICE_FEED),
        batches=1,
    )
    assert warehouse.read(tables.PRICE_FEED.bronze).count() == len(quotes)


def test_stream_with_new_checkpoint_does_not_skip_new_rows(spark, warehouse, tmp_path):
    for price in (1.0, 2.0):
        data_dir = write_inputs(
            tmp_path / str(price),
            {"commodity_prices": [make_quote(0, price, "2024-01-01")]},
        )
        stream_df = read_input_stream(
            spark, f"{data_dir}/commodity_prices.*", "commodity_prices"
        )
        writer = feeds.ingest_bronze(stream_df, warehouse, tables.PRICE_FEED).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=f"{data_dir}/progress").awaitTermination()
    assert collect_sorted_tuples(
        warehouse.read(tables.PRICE_FEED.bronze), "price_usd"
    ) == [(1,), (2,)]

"""Tests for feed cleaning, record validation and CSV ingestion. The invalid rows are synthetic test data."""

from datetime import date

from riskframes.operators import cleaning, validation
from riskframes.plans import csv_drops, records
from riskframes.sources import tables
from riskframes.sources.inputs import TRADE_CONTRACT_SCHEMA
from tests.comparison import collect_by_key, collect_sorted_tuples
from tests.inputs import INF, NAN, parse_utc, day, make_df, make_trade

EARLY = parse_utc("2024-03-05 08:00")
LATE = parse_utc("2024-03-05 09:00")


def test_clean_prices_deduplicates_case_insensitively_keeping_earliest_valid_quote(
    spark,
):
    quotes = [
        ("2024-03-05", "Nickel", NAN, "t", "a", parse_utc("2024-03-05 06:00")),
        ("2024-03-05", "Nickel", 1.0, "t", None, parse_utc("2024-03-05 06:00")),
        ("2024-03-05", "Nickel", 11.0, "t", "a", EARLY),
        ("2024-03-05", "nickel", 10.0, "t", "a", EARLY),
        ("2024-03-05", "NICKEL", 10.0, "t", "a", EARLY),
        ("2024-03-05", "Nickel", 9.0, "t", "a", LATE),
        ("2024-03-05", "Nickel ", 8.0, "t", "a", LATE),
        ("05/03/2024", "Nickel", 7.0, "t", "a", EARLY),
    ]
    cleaned_df = cleaning.clean_prices(make_df(spark, "commodity_prices", quotes * 2))
    assert collect_sorted_tuples(
        cleaned_df, "commodity_upper", "commodity", "price", "quality_score"
    ) == [
        ("NICKEL", "NICKEL", 10.0, 0.95),
        ("NICKEL ", "Nickel ", 8.0, 0.95),
    ]


def test_bronze_completeness_check_rejects_only_rows_with_nulls(spark):
    feed_df = make_df(
        spark, "fx_rates", [("n/a", "", NAN, EARLY), ("2024-03-05", None, 1.0, EARLY)]
    )
    complete_df, incomplete_df = cleaning.split_by_completeness(feed_df)
    assert (
        collect_sorted_tuples(complete_df, "date"),
        collect_sorted_tuples(incomplete_df, "date"),
    ) == ([("n/a",)], [("2024-03-05",)])


def test_clean_contracts_ignores_amendments(spark):
    versions = [
        ("C1", "Nickel", 500.0, 15850.0, 8.5, "", "n/a", EARLY),
        ("C1", "Cobalt", 1.0, 1.0, 1.0, "", "", LATE),
    ]
    cleaned_df = cleaning.clean_contracts(
        make_df(spark, "physical_contracts", versions)
    )
    assert collect_sorted_tuples(
        cleaned_df, "commodity", "notional_usd", "margin_usd"
    ) == [("Nickel", 7_925_000, 673_625)]


def test_clean_trade_book_keeps_latest_valid_booking(spark):
    bookings = [
        make_trade(contract_date=day(1), strike_price_usd=1.0),
        make_trade(contract_date=day(2), strike_price_usd=NAN),
        make_trade(
            contract_date=day(2),
            strike_price_usd=3.0,
            currency=None,
            fx_rate=INF,
            status=None,
            margin_pct=0.11,
        ),
        make_trade(contract_date=day(3), commodity="ni"),
    ]
    book_df = cleaning.clean_trade_book(make_df(spark, "trade_contracts", bookings))
    columns = ("strike_price_usd", "currency", "fx_rate", "status", "margin_rate")
    assert collect_sorted_tuples(book_df, *columns) == [
        (3.0, "USD", 1.0, "active", 0.11)
    ]


def test_trade_validation_lists_all_invalid_fields_in_order(spark):
    contracts = [
        make_trade(),
        make_trade("T2", notional_volume_tonnes=NAN, currency="usd"),
        (None,) * len(TRADE_CONTRACT_SCHEMA),
    ]
    results = collect_by_key(
        validation.check_trade_contracts(make_df(spark, "trade_contracts", contracts))
    )
    assert (results["T1"].accepted, results["T1"].errors) == (True, "")
    assert (results["T2"].accepted, results["T2"].errors) == (
        False,
        "notional_volume_tonnes,currency",
    )
    assert results[None].errors == (
        "contract_id,contract_type,commodity,notional_volume_tonnes,contract_date,maturity_date,counterparty"
    )


def test_splits_price_records_into_accepted_and_rejected_tables(
    spark, awkward_dir, warehouse
):
    results_df = records.validate_price_records(spark, awkward_dir, warehouse.root)
    assert (
        warehouse.read(tables.ACCEPTED_PRICE_RECORDS).count()
        == results_df.filter("errors = ''").count()
        > 0
    )
    assert (
        warehouse.read(tables.REJECTED_PRICE_RECORDS).count()
        == results_df.filter("errors != ''").count()
        > 0
    )


def test_quarantines_out_of_bounds_results_with_row_keys(spark, awkward_dir, warehouse):
    records.validate_risk_results(spark, awkward_dir, warehouse.root)
    assert collect_sorted_tuples(
        warehouse.read(tables.FAILED_RESULTS), "check_name", "row_key"
    ) == [
        ("confidence", "nan"),
        ("confidence", "percent"),
        ("volatility", "TWO DAYS"),
    ]


def test_load_csv_parses_valid_lines_skips_headers_and_quarantines_malformed_lines(
    warehouse, tmp_path
):
    header = "fx_id,currency,price_date,rate_to_usd,bid,ask,source"
    valid_lines = [
        'A,EUR,2024-03-05,1.08,,"","Bank ""X"", Ltd"',
        "B, eur ,,-1,,,",
        '#C,"",,,,,back\\slash',
    ]
    malformed_lines = [
        "D,EUR,2024-03-05,1.08,,",
        "E,EUR,2024-03-05,1.08,,,x,",
        "F,EUR,2024-02-30,1.08,,,x",
        'G,EUR,2024-03-05,"1,08",,,x',
        "END OF FILE",
    ]
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "fx.csv").write_text(
        "\r\n".join([header, *valid_lines, "", header, *malformed_lines])
    )
    loaded_df = csv_drops.load_csv(warehouse, tables.FX_CSV, str(tmp_path / "drop"))
    assert collect_sorted_tuples(loaded_df.drop("ingested_at")) == [
        ("#C", None, None, None, None, None, "back\\slash"),
        ("A", "EUR", date(2024, 3, 5), 1.08, None, None, 'Bank "X", Ltd'),
        ("B", " eur ", None, -1.0, None, None, None),
    ]
    quarantined_df = warehouse.read(tables.FX_CSV.quarantine)
    assert collect_sorted_tuples(quarantined_df, "file_name", "raw_line") == [
        ("fx.csv", line) for line in sorted(malformed_lines)
    ]

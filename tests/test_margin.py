import pytest

from riskframes.operators import margin, reports, what_if
from riskframes.operators.cleaning import clean_trade_book
from riskframes.operators.margin_calls import summarise_lifetime_calls, find_first_calls
from riskframes.operators.market import build_daily_market_snapshots, market_snapshot
from riskframes.plans import margins as margin_jobs
from riskframes.settings import STANDARD_MARGIN_SCHEDULE
from riskframes.sources import tables
from tests.comparison import collect_by_key, collect_sorted_tuples
from tests.inputs import NAN, parse_utc, day, make_df, make_price_record, make_trade

CASES = [
    make_trade("plain"),
    make_trade("foreign", currency="AUD"),
    make_trade("deep loss", strike_price_usd=30_000.0),
    make_trade("small loss", strike_price_usd=20_100.0),
    make_trade("on the boundary", strike_price_usd=20_170.0),
    make_trade("own rate", margin_pct=0.2),
    make_trade("zero rate", margin_pct=0.0),
    make_trade("no strike", strike_price_usd=None),
    make_trade("zero strike", strike_price_usd=0.0),
    make_trade("unpriced", commodity="Li", currency="CHF"),
    make_trade("unscheduled", commodity="Fe"),
]
AMOUNT_COLUMNS = (
    "notional_usd",
    "mark_to_market_usd",
    "unrealized_pnl_usd",
    "margin_required_usd",
    "margin_buffer_usd",
    "margin_call_triggered",
)


def make_contracts_with_margin_rates(spark, contracts):
    schedule = make_df(
        spark,
        "margin_schedule",
        [row for row in STANDARD_MARGIN_SCHEDULE if row[0] != "Fe"],
    )
    return margin.with_margin_rates(
        clean_trade_book(make_df(spark, "trade_contracts", contracts)), schedule
    )


@pytest.fixture(scope="module")
def snapshot(spark):
    quotes = [
        ("price", "Ni", 20_000),
        ("price", "Co", 40_000),
        ("price", "Fe", 20_000),
        ("fx", "AUD", 1.5),
    ]
    return make_df(
        spark, "kind string, code string, quote double", [*quotes, ("fx", "USD", 1)]
    )


@pytest.fixture(scope="module")
def valued(spark, snapshot):
    return collect_by_key(
        margin.book_margins(
            make_contracts_with_margin_rates(spark, CASES), snapshot, day(9)
        ),
        "contract_id",
    )


@pytest.mark.parametrize(
    "case, expected",
    {
        "plain": (2_000_000, 200_000, 200_000, 340_000, 100_000, False),
        "foreign": (2_000_000, 200_000, 300_000, 340_000, 100_000, False),
        "deep loss": (2_000_000, -1_000_000, -1_000_000, 340_000, 100_000, True),
        "small loss": (2_000_000, -10_000, -10_000, 340_000, 100_000, False),
        "on the boundary": (2_000_000, -17_000, -17_000, 340_000, 100_000, False),
        "own rate": (2_000_000, 200_000, 200_000, 500_000, 100_000, False),
        "zero rate": (2_000_000, 200_000, 200_000, 340_000, 100_000, False),
        "no strike": (2_000_000, 0, 0, 340_000, 100_000, False),
        "zero strike": (2_000_000, 0, 0, 340_000, 100_000, False),
        "unpriced": (0, -1_800_000, -1_800_000, 0, 0, True),
        "unscheduled": (2_000_000, 200_000, 200_000, 300_000, 100_000, False),
    }.items(),
)
def test_contract_amounts(valued, case, expected):
    assert tuple(valued[case][column] for column in AMOUNT_COLUMNS) == expected


def test_missing_quotes_are_flagged(valued):
    assert [
        contract_id for contract_id, row in valued.items() if row.price_missing
    ] == ["unpriced"]
    assert [contract_id for contract_id, row in valued.items() if row.fx_missing] == [
        "unpriced"
    ]


def test_book_exposure_contribution_ranking_and_summary(spark, snapshot):
    contracts = [
        make_trade("A"),
        make_trade("B", commodity="Co", notional_volume_tonnes=50.0),
        make_trade("C", notional_volume_tonnes=200.0, strike_price_usd=30_000.0),
    ]
    margins = margin.book_margins(
        make_contracts_with_margin_rates(spark, contracts), snapshot, day(9)
    )
    top_df = reports.get_top_contracts(margins, limit=2)
    assert collect_sorted_tuples(
        top_df, "row_rank", "contract_id", "exposure_contribution_pct"
    ) == [(1, "C", 50), (2, "A", 25)]
    assert collect_sorted_tuples(margin.margin_summary(margins)) == [
        (3, 1, 8e6, -700_000, -700_000, 1_480_000, 460_000, 18.5)
    ]


def test_headroom_is_zero_at_margin_call_threshold(spark, snapshot):
    headroom = collect_by_key(
        what_if.compute_margin_call_headroom(
            make_contracts_with_margin_rates(spark, CASES), snapshot
        )
    )
    assert headroom["on the boundary"].trigger_price == pytest.approx(20_000)
    assert headroom["deep loss"].headroom_pct < 0 < headroom["small loss"].headroom_pct
    assert not {"no strike", "zero strike", "unpriced"} & set(headroom)


def test_snapshot_selects_latest_date_then_earliest_arrival(spark):
    records = [
        make_price_record("Ni", day(1), 1.0, parse_utc("2024-01-01")),
        make_price_record("Ni", day(2), 3.0, parse_utc("2024-01-03")),
        make_price_record("Ni", day(2), 2.0, parse_utc("2024-01-04")),
        make_price_record("Ni", day(3), NAN, parse_utc("2024-01-04")),
        make_price_record("Ni", day(6), 4.0, parse_utc("2024-01-07")),
    ]
    rates = [
        ("X", code, day(1), rate, None, None, "a")
        for code, rate in [("EUR", 1.2), ("EUR", 1.1), ("USD", 0.5)]
    ]
    snapshot = market_snapshot(
        make_df(spark, "price_records", records),
        make_df(spark, "fx_records", rates),
        day(5),
    )
    assert collect_sorted_tuples(snapshot) == [
        ("fx", "EUR", 1.1, day(1)),
        ("fx", "USD", 1, day(5)),
        ("price", "Ni", 3, day(2)),
    ]


def test_alerts_use_only_latest_snapshot(spark, snapshot):
    book = make_contracts_with_margin_rates(spark, [make_trade()])
    old_margins = margin.book_margins(book, snapshot.filter("kind = 'fx'"), day(1))
    assert reports.get_margin_call_alerts(old_margins, book).count() == 1
    assert reports.get_margin_call_alerts(
        old_margins.union(margin.book_margins(book, snapshot, day(2))), book
    ).isEmpty()


def test_call_episodes_are_consecutive_valuation_days_within_contract_lifetime(spark):
    prices_by_day = {0: 10, 1: 10, 2: 99, 30: 10, 31: 9, 70: 10, 71: 99, 72: 10}
    records = [
        make_price_record("Ni", day(offset), price, parse_utc("2024-06-01"))
        for offset, price in prices_by_day.items()
    ]
    market = build_daily_market_snapshots(
        make_df(spark, "price_records", records),
        make_df(spark, "fx_records", []),
        until=day(99),
    )
    lifetimes = {
        "whole": (0, 300),
        "inside": (31, 70),
        "calm": (2, 2),
        "backwards": (70, 1),
    }
    book = [
        make_trade(
            contract_id,
            strike_price_usd=50.0,
            contract_date=day(start),
            maturity_date=day(end),
        )
        for contract_id, (start, end) in lifetimes.items()
    ]
    result = collect_by_key(
        summarise_lifetime_calls(
            make_contracts_with_margin_rates(spark, book), market, until=day(99)
        )
    )
    assert result["whole"][1:] == (8, 6, 3, 3, day(0), -4_100, 1_683)
    assert result["inside"][1:6] == (2, 2, 1, 2, day(31))
    assert result["calm"][1:6] == (1, 0, 0, 0, None)
    assert result["backwards"][1:] == (0, 0, 0, 0, None, None, None)


def test_first_call_is_ordered_by_arrival_time_not_price_date(spark):
    records = [
        make_price_record("Ni", day(400), 1.0, parse_utc("2024-01-01")),
        *(
            make_price_record("Ni", day(20), price, parse_utc("2024-02-01"))
            for price in (17_000, 16_000, 19_000, 25_000)
        ),
        make_price_record("Ni", day(10), 15_000, parse_utc("2024-02-02")),
    ]
    book = [
        make_trade("falls"),
        make_trade("short life", maturity_date=day(10)),
        make_trade("rises", fx_rate=-1.0),
    ]
    book.append(make_trade("safe", strike_price_usd=9.0))
    alerts = find_first_calls(
        make_contracts_with_margin_rates(spark, book),
        make_df(spark, "price_records", records),
    )
    assert collect_sorted_tuples(alerts, "contract_id", "price_date", "price_usd") == [
        ("falls", day(20), 16_000),
        ("rises", day(20), 19_000),
        ("short life", day(10), 15_000),
    ]


def test_rerunning_a_date_overwrites_only_that_date(spark, awkward_dir, warehouse):
    def count_margin_calls(as_of, threshold):
        snapshot = margin_jobs.book_margins(
            spark, awkward_dir, warehouse.root, as_of, threshold
        )
        return snapshot.filter("margin_call_triggered").count()

    first_count = count_margin_calls(day(100), 0.05)
    other_count = count_margin_calls(day(200), 0.05)
    rerun_count = count_margin_calls(day(100), 5.0)
    stored_counts = (
        warehouse.read(tables.MARGIN_IMPACTS)
        .filter("margin_call_triggered")
        .groupBy("calculation_date")
        .count()
    )
    assert first_count != rerun_count
    assert collect_sorted_tuples(stored_counts) == [
        (day(100), rerun_count),
        (day(200), other_count),
    ]

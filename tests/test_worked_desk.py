"""End-to-end job tests on a synthetic trading desk small enough to verify by hand.

On 30 June nickel is priced at 100 (120 in May), copper at 10, and EUR/USD is 2 (1.5 in May).

    contract  firm  tonnes  strike  notional    P&L  margin  margin call
    T1 (USD)  Acme  100 Ni     110    10,000 -1,000   1,700          yes
    T2 (EUR)  Bolt   10 Ni      90     1,000    200     170           no
    T3 (USD)  Acme   50 Cu floating      500      0      60           no

In the price feed, daily returns are 10%, -10% and 0 for nickel, and -20%, 25% and 0 for copper.
Portfolio P holds them with weights 1 and 0.2, giving returns of 6%, -5% and 0.
"""

from datetime import date
from statistics import NormalDist, mean, stdev

import pytest

from riskframes.plans import csv_drops, layers, margins, market_risk, physical_risk
from riskframes.plans.portfolio_var import (
    var_backtest,
    var_breach_history,
    var_grid,
    var_summary,
)
from riskframes.settings import HISTORICAL, PARAMETRIC
from tests.comparison import collect_sorted_tuples
from tests.inputs import parse_utc, day, make_price_record, make_trade, write_inputs

MAY_30 = date(2025, 5, 30)
JUNE_30 = date(2025, 6, 30)
NICKEL = [0.1, -0.1, 0]
COPPER = [-0.2, 0.25, 0]
PORTFOLIO = [0.06, -0.05, 0]
TRADES = [
    make_trade(
        "T1",
        strike_price_usd=110.0,
        current_price_usd=120.0,
        maturity_date=date(2025, 7, 15),
    ),
    (
        "T2",
        "swap",
        "Ni",
        10.0,
        90.0,
        80.0,
        day(0),
        date(2025, 9, 1),
        "Bolt",
        "EUR",
        2.0,
        None,
        "active",
    ),
    make_trade(
        "T3",
        commodity="Cu",
        notional_volume_tonnes=50.0,
        strike_price_usd=None,
        maturity_date=JUNE_30,
    ),
]
MARKS = [
    ("Ni", MAY_30, 120.0),
    ("Ni", JUNE_30, 100.0),
    ("Ni", date(2025, 7, 1), 999.0),
    ("Cu", MAY_30, 10.0),
]
PRICE_RECORDS = [make_price_record(*mark, parse_utc("2025-07-01")) for mark in MARKS]
FX_RECORDS = [
    ("F", "EUR", rate_date, rate, None, None, "dealer")
    for rate_date, rate in ((MAY_30, 1.5), (JUNE_30, 2.0))
]
MARGIN_SCHEDULE = [("Ni", "Nickel", 0.12, 0.05), ("Cu", "Copper", 0.08, 0.04)]


def make_june_date(day_of_month):
    return date(2025, 6, day_of_month)


def make_quotes(commodity, prices, dates):
    return [
        (
            price_date.isoformat(),
            commodity,
            float(price),
            "USD/t",
            "a",
            parse_utc("2025-07-01"),
        )
        for price_date, price in zip(dates, prices)
    ]


def compute_parametric_var(
    returns, confidence=0.9, horizon_days=2, portfolio_value=1_000
):
    return (
        abs(
            NormalDist().inv_cdf(confidence) * stdev(returns) * horizon_days**0.5
            - mean(returns) * horizon_days
        )
        * portfolio_value
    )


def assert_rows(actual_df, *expected, tolerance=1e-9):
    assert collect_sorted_tuples(actual_df) == [
        pytest.approx(row, abs=tolerance) for row in expected
    ]


@pytest.fixture(scope="module")
def desk(spark, tmp_path_factory):
    dates = [make_june_date(day_of_month) for day_of_month in range(2, 6)]
    quotes = make_quotes("Nickel", [100, 110, 99, 99], dates) + make_quotes(
        "Copper", [10, 8, 10, 10], dates
    )
    conflicting_quote = (
        "2025-06-03",
        "NICKEL",
        121.0,
        "USD/t",
        "b",
        parse_utc("2025-07-02"),
    )
    eur_rates = [
        ("2025-05-30", 1.0),
        ("2025-05-31", 1.1),
        ("2025-06-30", 0.99),
        ("2025-09-02", 5.0),
    ]
    csv_rows_by_layout = {
        "contracts": TRADES,
        "prices": [row[:-1] for row in PRICE_RECORDS],
        "fx": FX_RECORDS,
    }
    inputs = {
        "trade_contracts": TRADES,
        "price_records": PRICE_RECORDS,
        "fx_records": FX_RECORDS,
        "margin_schedule": MARGIN_SCHEDULE,
        "commodity_prices": [*quotes, conflicting_quote],
        "fx_rates": [
            (rate_date, "EUR", rate, parse_utc("2025-09-03"))
            for rate_date, rate in [*eur_rates, eur_rates[1]]
        ],
        "physical_contracts": [
            (
                "C1",
                "Nickel",
                10_000.0,
                90.0,
                10.0,
                "Acme",
                "2025-06-04",
                parse_utc("2025-06-04"),
            ),
            (
                "C2",
                "Nickel",
                10.0,
                105.0,
                50.0,
                "Acme",
                "2025-06-01",
                parse_utc("2025-06-04"),
            ),
        ],
        "portfolios": [("P", 0.9, 2, 1_000.0)],
        "portfolio_weights": [("P", "Nickel", 1.0), ("P", "Copper", 0.2)],
        "csv_lines": [
            (
                line_number,
                layout,
                f"{layout}.csv",
                line_number,
                ",".join("" if field is None else str(field) for field in row),
            )
            for layout, rows in csv_rows_by_layout.items()
            for line_number, row in enumerate(rows, 1)
        ],
    }
    return spark, write_inputs(tmp_path_factory.mktemp("worked"), inputs)


def test_margin_call_flags_are_reversed_at_recorded_marks(desk):
    assert_rows(
        margins.margins_at_own_marks(*desk),
        ("T1", "Ni", 12_000, 1_000, 1_000, 2_040, 600, False),
        ("T2", "Ni", 800, -100, -200, 136, 40, True),
    )


def test_csv_margins_match_for_archive_and_directory_sources(desk, tmp_path):
    spark, data_dir = desk
    for layout, lines in (
        spark.read.parquet(f"{data_dir}/csv_lines.parquet").toPandas().groupby("layout")
    ):
        (tmp_path / layout).mkdir()
        (tmp_path / layout / "drop.csv").write_text("\n".join(lines.raw_line))
    for margins_df in (
        csv_drops.csv_margin_job(*desk),
        csv_drops.csv_margins(spark, str(tmp_path)),
    ):
        amounts_df = margins_df.select(
            "contract_id",
            "unrealized_pnl_usd",
            "margin_required_usd",
            "margin_call_triggered",
        )
        assert_rows(
            amounts_df,
            ("T1", -1_000, 1_700, True),
            ("T2", 200, 170, False),
            ("T3", 0, 60, False),
        )


def test_pnl_by_commodity(desk):
    expected = ("Cu", 2, 1, 500, 0, 0, 0), ("Ni", 1, 2, 11_000, -900, -800, -7.2727)
    assert_rows(margins.pnl_by_commodity(*desk), *expected)


def test_invoices_convert_at_latest_fx_rate_before_maturity(desk):
    converted_df = margins.fx_normalize_contracts(*desk).select(
        "contract_id", "local_amount", "rate_date", "amount_usd"
    )
    assert_rows(
        converted_df,
        ("T1", 11_000, None, 11_000),
        ("T2", 450, JUNE_30, 445.5),
        ("T3", None, None, None),
    )


def test_silver_fx_rates_keep_earliest_valid_quote_without_filling_gaps(
    spark, tmp_path
):
    rates = [
        ("2025-06-02", 3.0, 10),
        ("2025-06-02", 2.0, 10),
        ("2025-06-02", 1.0, 11),
        ("2025-06-04", 0.0, 10),
    ]
    quotes = [
        (rate_date, "EUR", rate, parse_utc(f"2025-06-05 {hour}:00"))
        for rate_date, rate, hour in [*rates, ("2025-06-04", 5.0, 12)]
    ]
    silver_df = layers.silver_fx_rates(
        spark, write_inputs(tmp_path, {"fx_rates": quotes})
    )
    assert_rows(
        silver_df,
        ("EUR", make_june_date(2), 2, 0.98),
        ("EUR", make_june_date(4), 5, 0.98),
    )


def test_fx_rate_summary_uses_30_day_lookback_and_includes_duplicates(desk):
    assert_rows(market_risk.fx_rate_summary(*desk), ("EUR", 2.0475, 0.99, 5, 3))


def test_var_per_tonne_customer_risk_tiers_and_book_totals(desk):
    # Nickel's two volatilities are 14.1421 and 10, so its VaR is 102 * 1.65 * 12.07105%.
    assert_rows(
        layers.commodity_var_ranking(*desk),
        ("COPPER", 2, 9.5, 4.26, 6.02),
        ("NICKEL", 1, 102, 20.32, 28.69),
    )
    assert_rows(
        physical_risk.customer_risk_tiers(*desk),
        ("Acme", 0, 1, 1, 0, 901_050, 203_403.2, 113_200, "C1"),
    )
    assert_rows(layers.book_by_commodity(*desk), ("Nickel", 1, 2, 901_050, 30))


def test_entry_risk_is_computed_as_of_start_date_without_lookahead(desk):
    expected_c1 = (
        "C1",
        make_june_date(4),
        99,
        14.1421,
        -100 / 11,
        10_000 * 99 * 1.65 * 0.141421,
    )
    assert_rows(
        physical_risk.contract_entry_risk(*desk), expected_c1, ("C2", *[None] * 5)
    )


def test_price_volatility_summary_and_quote_conflicts(desk):
    nickel_df = market_risk.price_volatility_summary(*desk).where(
        "commodity_upper = 'NICKEL'"
    )
    assert_rows(nickel_df, ("NICKEL", 4, 0, 0.1, 1.5875, -0.1, 0.1, -1))
    assert_rows(
        market_risk.quote_conflicts(*desk),
        ("NICKEL", make_june_date(3), 2, 2, 2, 110, 121, 110, 121, 10),
    )


def test_var_grid_has_null_historical_var_when_horizon_exceeds_history(desk):
    grid_df = var_grid(*desk).where("confidence_level = 0.95")
    expected = [
        (
            horizon_days,
            compute_parametric_var(PORTFOLIO, 0.95, horizon_days, 1e6),
            50_000 if horizon_days == 1 else None,
        )
        for horizon_days in (1, 5, 10)
    ]
    actual_df = grid_df.select(
        "time_horizon_days", "parametric_var_usd", "historical_var_usd"
    )
    assert_rows(actual_df, *expected, tolerance=0.005)


def test_var_summary_and_breach_history_use_rolling_var(desk, warehouse):
    window_sizes = {"parametric_window": 2, "historical_window": 3}
    assert_rows(
        var_summary(*desk, warehouse.root, **window_sizes).select(
            "method", "calculation_date", "var_usd"
        ),
        (HISTORICAL, make_june_date(5), 50),
        (PARAMETRIC, make_june_date(5), compute_parametric_var(PORTFOLIO[1:])),
        tolerance=0.005,
    )
    history_df = var_breach_history(*desk, warehouse.root, **window_sizes)
    assert_rows(
        history_df.select("method", "calculation_date", *history_df.columns[-3:]),
        (HISTORICAL, make_june_date(5), 0, 0.2, 0),
        (PARAMETRIC, make_june_date(4), None, 12.6, None),
        (PARAMETRIC, make_june_date(5), None, 12.6, None),
    )


def test_proxy_beta_of_inverse_series_and_backtest_with_single_breach(spark, tmp_path):
    daily_returns = [-0.2 if i == 280 else 0.01 * (-1) ** i for i in range(1, 300)]
    nickel_prices, inverse_prices = [100.0], [100.0]
    for daily_return in daily_returns:
        nickel_prices.append(nickel_prices[-1] * (1 + daily_return))
        inverse_prices.append(inverse_prices[-1] * (1 - 2 * daily_return))
    dates = [day(i) for i in range(300)]
    inputs = {
        "commodity_prices": make_quotes("Nickel", nickel_prices, dates)
        + make_quotes("Mirror", inverse_prices, dates),
        "margin_schedule": MARGIN_SCHEDULE,
        "portfolios": [("P", None, None, None)],
        "portfolio_weights": [("P", "Nickel", 1.0)],
    }
    data_dir = write_inputs(tmp_path, inputs)
    assert_rows(
        market_risk.metal_proxy_betas(spark, data_dir),
        ("MIRROR", "NICKEL", 299, -1, -2, True),
    )
    assert_rows(
        var_backtest(spark, data_dir),
        ("P", PARAMETRIC, 47, 1, 1, 0.47, 1 / 0.47, day(280)),
    )


def test_dealer_price_bars_and_quote_source_scorecard(spark, tmp_path):
    def make_ohlc_record(day_of_month, price, volume, low, high):
        return (
            "R",
            "Ni",
            make_june_date(day_of_month),
            price,
            None,
            volume,
            low + 1,
            high,
            low,
            high - 1,
            None,
            parse_utc("2025-07-01"),
        )

    def make_quote(source, price, hour, price_date="2025-06-02"):
        return (
            price_date,
            "Tin",
            price,
            "USD/t",
            source,
            parse_utc(f"2025-06-03 {hour}:00"),
        )

    records = [
        make_ohlc_record(1, 5.0, 0.0, 1.0, 9.0),
        make_ohlc_record(2, 10.0, 1.0, 7.0, 12.0),
        *[make_ohlc_record(8, 20.0, 3.0, 15.0, 25.0)] * 2,
    ]
    conflicting_quotes = [
        make_quote("a", 90.0, 10),
        make_quote("b", 100.0, 11),
        make_quote("c", 125.0, 11),
        make_quote("c", 100.0, 12),
    ]
    quotes = [
        *conflicting_quotes,
        make_quote("a", 1.0, 10, "2025-06-03"),
        make_quote("d", 0.0, 10),
    ]
    data_dir = write_inputs(
        tmp_path, {"price_records": records, "commodity_prices": quotes}
    )
    assert_rows(
        market_risk.dealer_price_bars(spark, data_dir).where("period != 'day'"),
        ("Ni", "month", make_june_date(1), 3, 4, 17.5, 2, 25, 1, 24),
        ("Ni", "week", date(2025, 5, 26), 1, 0, None, 2, 9, 1, 8),
        ("Ni", "week", make_june_date(2), 2, 4, 17.5, 8, 25, 7, 24),
    )
    assert_rows(
        market_risk.quote_source_scorecard(spark, data_dir),
        ("a", 2, 0, 2, 1, 2, 1, 10, 10, 10),
        ("b", 1, 0, 1, 0, 0, 1, 0, 0, 0),
        ("c", 2, 0, 1, 0, 0, 1, 25, 25, 25),
        ("d", 1, 1, 0, 0, 0, 0, None, None, None),
    )

"""Tests for the physical book, using a three-day dataset small enough to verify by hand."""

import pytest
from pyspark.sql.functions import col

from riskframes.operators import cleaning, reports, series
from riskframes.operators.margin_models import LINEAR
from riskframes.operators.physical_book import (
    contract_risk,
    compute_daily_pnl,
    classify_risk_level,
)
from riskframes.plans import modelling
from tests.comparison import collect_by_key, collect_sorted_tuples
from tests.inputs import parse_utc, make_daily_series_df, day, make_df

# Commodity -> (daily prices, expected 95% VaR per tonne, expected 99% VaR per tonne).
MARKET = {
    "Nickel": ([15850, 16200, 15900], 757.13, 1069.16),
    "Cobalt": ([28500, 28200, 27800], 120.23, 169.78),
    "Lithium Carbonate": ([7500, 7420, 7350], 10.68, 15.08),
    "MHP": ([420, 415, 425], 17.64, 24.91),
    "Copper": ([9250, 9380, 9180], 382.62, 540.30),
    "Iron Ore": ([105.5, 108.2, 103.8], 8.18, 11.55),
}
# Contract ID -> (commodity, tonnes, price, margin, expected worst-case loss, expected risk level).
BOOK = {
    "CTR001": ("Nickel", 500, 15850, 8.5, 378_565, "Medium"),
    "CTR002": ("Cobalt", 100, 28500, 6.2, 12_023, "Low"),
    "CTR003": ("Lithium Carbonate", 200, 7500, 5.8, 2_136, "Low"),
    "CTR004": ("MHP", 1000, 420, 7.5, 17_640, "Low"),
    "CTR005": ("Copper", 1000, 9250, 4.2, 382_620, "Medium"),
    "CTR006": ("Iron Ore", 50000, 105.5, 3.8, 409_000, "Medium"),
    "CTR007": ("Nickel", 300, 15850, 7.8, 227_139, "Medium"),
    "CTR008": ("Cobalt", 50, 28500, 8.0, 6_011.5, "Low"),
    "CTR009": ("Copper", 2000, 9250, 5.5, 765_240, "Medium"),
    "CTR010": ("Nickel", 800, 15850, 6.0, 605_704, "Medium"),
}
INGESTION_TS = parse_utc("2024-02-01")


@pytest.fixture
def unit_var(spark):
    quotes = [
        (day(offset).isoformat(), commodity, price, "USD/t", "dealer", INGESTION_TS)
        for commodity, (prices, *_) in MARKET.items()
        for offset, price in enumerate(prices)
    ]
    return series.unit_var(
        series.with_price_volatility(
            cleaning.clean_prices(make_df(spark, "commodity_prices", quotes))
        )
    )


@pytest.fixture
def contracts(spark):
    rows = [
        (contract_id, *terms[:4], "Acme", "2024-01-01", INGESTION_TS)
        for contract_id, terms in BOOK.items()
    ]
    return cleaning.clean_contracts(make_df(spark, "physical_contracts", rows))


def test_value_at_risk_per_tonne(unit_var):
    expected = sorted(
        (commodity.upper(), *values[1:]) for commodity, values in MARKET.items()
    )
    assert (
        collect_sorted_tuples(unit_var, "commodity_upper", "var_95_pct", "cvar_99_pct")
        == expected
    )


def test_contracts_are_rated_and_ranked_regardless_of_commodity_case(
    contracts, unit_var
):
    ranking = collect_by_key(
        reports.contract_risk_ranking(contract_risk(contracts, unit_var))
    )
    assert {contract_id: row[-2:] for contract_id, row in ranking.items()} == {
        contract_id: terms[-2:] for contract_id, terms in BOOK.items()
    }
    assert [ranking[contract_id].row_rank for contract_id in BOOK] == [
        5,
        8,
        10,
        7,
        4,
        3,
        6,
        9,
        1,
        2,
    ]


def test_risk_level_thresholds_are_exclusive(spark):
    cases = [
        (None, "Low"),
        (-5e6, "Low"),
        (1e5, "Low"),
        (1e5 + 0.01, "Medium"),
        (1e6, "Medium"),
        (1e6 + 0.01, "High"),
    ]
    levels = make_df(spark, "loss double, level string", cases).withColumn(
        "level", classify_risk_level(col("loss"))
    )
    assert collect_sorted_tuples(levels) == cases


def test_linear_margin_model_on_fixed_holdout(warehouse, contracts):
    is_holdout = col("contract_id").isin("CTR001", "CTR004")
    run = modelling.train(
        warehouse, LINEAR, contracts.filter(~is_holdout), contracts.filter(is_holdout)
    )
    assert (run.rmse, run.r2) == pytest.approx((2.54176, -24.8422), rel=1e-5)


def test_daily_pnl_accrues_from_day_after_start_and_forward_fills_prices(spark):
    prices = make_daily_series_df(
        spark,
        "commodity_upper",
        "price",
        {"A": [10, 11, None, 14], "B": [None, None, 5, None]},
    ).dropna()
    book = [
        ("a", "2024-01-01", 2.0),
        ("A", "2024-01-03", -1.0),
        ("B", "2023-06-01", 10.0),
        ("A", "n/a", 99.0),
    ]
    pnl = compute_daily_pnl(
        make_df(spark, "commodity string, start_date string, quantity_mt double", book),
        prices,
    )
    assert collect_sorted_tuples(pnl) == [
        (day(0), 0, 0, 0, 0),
        (day(1), 1, 22, 2, 2),
        (day(2), 2, 72, 0, 2),
        (day(3), 3, 64, 3, 5),
    ]

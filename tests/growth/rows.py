"""Synthetic quotes, returns and holdings for tests."""

import math

from riskframes.operators.portfolios import compute_net_holdings
from tests.inputs import parse_utc, day, make_df


def make_price_feed(spark, days, price=100.0, loaded="2025-01-01"):
    """Build a price feed with a tin quote for each given day offset in 2024."""
    rows = [
        (day(n).isoformat(), "Tin", price + n % 7, "USD/t", "dealer", parse_utc(loaded))
        for n in days
    ]
    return make_df(spark, "commodity_prices", rows)


def make_returns_with_gaps(spark):
    """Build three return series, each with different missing dates."""
    gaps = {"A": 5, "B": 7, "C": 11}
    rows = [
        (name, day(n), math.sin(n * gap) / 50)
        for name, gap in gaps.items()
        for n in range(200)
        if n % gap
    ]
    return make_df(
        spark, "commodity_upper string, price_date date, daily_return double", rows
    )


def holdings(spark):
    """Build skewed holdings where A is a hot key, so its returns are replicated across several tasks."""
    rows = [
        (f"P{n}", name, 0.1 + n / 500)
        for n in range(210)
        for name in ("A", "BC"[n % 2])
    ]
    return compute_net_holdings(make_df(spark, "portfolio_weights", rows))

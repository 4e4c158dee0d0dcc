"""Allowed values and default parameters for the trading desk."""

from datetime import date, datetime, timezone

# Allowed values for price records and trade contracts.
COMMODITY_CODES = ("Ni", "Co", "Li", "MHP", "Cu", "Fe")
CONTRACT_TYPES = ("physical", "forward", "future", "swap", "option")
CURRENCIES = ("USD", "AUD", "CAD", "CNY", "EUR", "JPY", "GBP", "ZAR", "CHF", "BRL")
HOME_CURRENCY = "USD"

# Label for a rolled-up dimension in a report's subtotal rows.
ALL = "ALL"

# Default values for missing fields.
PRICE_RECORD_DEFAULTS = {"unit": "USD/t", "source": "LME"}
TRADE_CONTRACT_DEFAULTS = {
    "currency": HOME_CURRENCY,
    "fx_rate": 1.0,
    "status": "active",
}
PORTFOLIO_DEFAULTS = {
    "confidence_level": 0.99,
    "time_horizon_days": 1,
    "portfolio_value_usd": 1_000_000.0,
}

# Quality scores assigned to rows in the silver tables.
PRICE_QUALITY_SCORE = 0.95
FX_QUALITY_SCORE = 0.98
CONTRACT_QUALITY_SCORE = 0.95

# Feed refresh interval, and the allowed lateness of a quote in days after its market date.
REFRESH_INTERVAL = "15 minutes"
LATENESS_DAYS = 7

# Per-tonne value-at-risk: preceding rows in the volatility window frame, and the 95% and 99% z-scores.
VOLATILITY_PRECEDING_ROWS = 3
Z_SCORE_95 = 1.65
Z_SCORE_99 = 2.33

# Worst-case loss thresholds in USD above which a physical contract is High or Medium risk.
HIGH_RISK_USD = 1_000_000.0
MEDIUM_RISK_USD = 100_000.0

# Portfolio value-at-risk: method names, and window lengths in trading days.
PARAMETRIC = "parametric"
HISTORICAL = "historical_simulation"
TRADING_DAYS = 252
PARAMETRIC_WINDOW = 252
HISTORICAL_WINDOW = 500
FULL_HISTORY_WINDOW = 0

# The standard margin schedule: code, series name, base rate and volatility buffer.
STANDARD_MARGIN_SCHEDULE = (
    ("Ni", "Nickel", 0.12, 0.05),
    ("Co", "Cobalt", 0.15, 0.08),
    ("Li", "Lithium Carbonate", 0.18, 0.12),
    ("MHP", "MHP", 0.14, 0.07),
    ("Cu", "Copper", 0.08, 0.04),
    ("Fe", "Iron Ore", 0.10, 0.03),
)

# Fallback margin rates for commodities missing from the schedule, and the loss, as a fraction of
# the required margin, above which a margin call is triggered.
FALLBACK_BASE_RATE = 0.10
FALLBACK_BUFFER_RATE = 0.05
MARGIN_CALL_THRESHOLD = 0.05

# Default job dates. Rows ingested before the cutoff are treated as historical data;
# later rows are incremental data.
VALUATION_DATE = date(2025, 6, 30)
MONTH_ENDS = (date(2025, 4, 30), date(2025, 5, 31), date(2025, 6, 30))
HISTORY_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)

"""Batch DuckDB queries over the input tables that give each stream's expected output after a full replay."""

from riskframes.plans.layers_sql import CONTRACT_RISK, FEED_ROWS, VALID_QUOTES
from riskframes.plans.margins_sql import RATED_BOOK, VALUATION

_DELAYED_QUOTES = f"SELECT *, (timezone('UTC', ingestion_ts)::DATE - price_date)::INT AS delay FROM ({VALID_QUOTES})"
_INTERVAL_START = (
    "to_timestamp(floor(epoch(ingestion_ts) / 900) * 900) AS interval_start"
)

DAILY_INGESTION = f"""
SELECT table_name, load_date, count(*) FILTER (complete) AS rows_loaded, count(*) FILTER (NOT complete) AS rows_rejected
FROM ({FEED_ROWS})
GROUP BY ALL
"""

ON_TIME_PRICES = f"""
SELECT commodity_upper, price_date, commodity, price, unit, 0.95::DOUBLE AS quality_score
FROM ({_DELAYED_QUOTES})
WHERE delay <= 7
QUALIFY row_number() OVER (PARTITION BY commodity_upper, price_date ORDER BY ingestion_ts, price, commodity, unit) = 1
"""

FEED_MONITOR = f"""
SELECT interval_start, quotes, quotes - coalesce(valid_quotes, 0) AS invalid_quotes,
    coalesce(late, 0) AS late_quotes, max_delay_days, coalesce(series, 0) AS series_quoted
FROM (SELECT {_INTERVAL_START}, count(*) AS quotes FROM commodity_prices GROUP BY ALL)
LEFT JOIN (
    SELECT {_INTERVAL_START}, count(*) AS valid_quotes, count(*) FILTER (delay > 7) AS late,
        max(delay) AS max_delay_days, count(DISTINCT commodity_upper) AS series
    FROM ({_DELAYED_QUOTES}) GROUP BY ALL
) USING (interval_start)
"""

RATED_CONTRACTS = f"SELECT * EXCLUDE quantity_mt FROM ({CONTRACT_RISK})"

LAST_MARGIN_SNAPSHOT = f"""
WITH prices AS (
    SELECT commodity, first(price_usd ORDER BY price_date DESC, ingested_at, price_usd) AS quote,
        max(price_date) AS quote_date
    FROM price_records
    WHERE commodity IS NOT NULL AND price_date IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
    GROUP BY ALL
),
last_day AS (SELECT max(quote_date) AS calculation_date FROM prices HAVING count(*) > 0),
rates AS (
    SELECT currency, first(rate_to_usd ORDER BY price_date DESC, rate_to_usd) AS rate
    FROM fx_records JOIN last_day ON price_date <= calculation_date
    WHERE currency <> 'USD' AND isfinite(rate_to_usd) AND rate_to_usd > 0
    GROUP BY ALL
),
valued AS (
    SELECT *, coalesce(quote, 0) AS price, coalesce(rate, 1) AS fx, {VALUATION}
    FROM (FROM ({RATED_BOOK}), last_day) LEFT JOIN prices USING (commodity) LEFT JOIN rates USING (currency)
)
SELECT contract_id, calculation_date, commodity, notional_usd, mark_to_market_usd, unrealized_pnl_usd,
    margin_required_usd, margin_buffer_usd, margin_call_triggered,
    round(100 * notional_usd / coalesce(nullif(fsum(notional) OVER (), 0), 1), 2) AS exposure_contribution_pct,
    quote IS NULL AS price_missing, rate IS NULL AND currency <> 'USD' AS fx_missing
FROM valued
"""

FIRST_MARGIN_CALLS = f"""
SELECT contract_id, commodity, counterparty, ingested_at AS alert_ts, price_date, price_usd
FROM (
    SELECT *, price_usd AS price, fx_rate AS fx, {VALUATION}
    FROM ({RATED_BOOK}) JOIN price_records USING (commodity)
    WHERE isfinite(price_usd) AND price_usd > 0 AND price_date BETWEEN contract_date AND maturity_date
)
WHERE margin_call_triggered
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY ingested_at, price_date, price_usd) = 1
"""

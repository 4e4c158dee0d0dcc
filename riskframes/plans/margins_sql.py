"""DuckDB SQL that derives the trading book, its margins and the margin reports from the input tables."""

from riskframes.plans.layers_sql import SILVER_FX_RATES

CHECKED_TRADE_CONTRACTS = """
SELECT * EXCLUDE errors, errors = '' AS accepted, errors
FROM (
    SELECT * REPLACE (
            coalesce(currency, 'USD') AS currency, coalesce(fx_rate, 1) AS fx_rate, coalesce(status, 'active') AS status
        ),
        concat_ws(',',
            if(contract_id IS NULL, 'contract_id', NULL),
            if(contract_type IN ('physical', 'forward', 'future', 'swap', 'option'), NULL, 'contract_type'),
            if(commodity IN ('Ni', 'Co', 'Li', 'MHP', 'Cu', 'Fe'), NULL, 'commodity'),
            if(isfinite(notional_volume_tonnes) AND notional_volume_tonnes > 0, NULL, 'notional_volume_tonnes'),
            if(contract_date IS NULL, 'contract_date', NULL),
            if(maturity_date IS NULL, 'maturity_date', NULL),
            if(counterparty IS NULL, 'counterparty', NULL),
            if(currency NOT IN ('USD', 'AUD', 'CAD', 'CNY', 'EUR', 'JPY', 'GBP', 'ZAR', 'CHF', 'BRL'), 'currency', NULL)
        ) AS errors
    FROM trade_contracts
)
"""

TRADE_BOOK = f"""
FROM (
    SELECT contract_id, contract_type, commodity, notional_volume_tonnes,
        if(isfinite(strike_price_usd), strike_price_usd, NULL) AS strike_price_usd,
        if(isfinite(current_price_usd), current_price_usd, NULL) AS current_price_usd,
        contract_date, maturity_date, counterparty, currency, if(isfinite(fx_rate), fx_rate, 1) AS fx_rate,
        if(isfinite(margin_pct), margin_pct, NULL) AS margin_rate, status
    FROM ({CHECKED_TRADE_CONTRACTS})
    WHERE accepted
)
QUALIFY row_number() OVER (
    PARTITION BY contract_id
    ORDER BY contract_date DESC, contract_type, commodity, notional_volume_tonnes, strike_price_usd,
        current_price_usd, maturity_date, counterparty, currency, fx_rate, margin_rate, status
) = 1
"""

RATED_BOOK = f"""
SELECT book.*, coalesce(nullif(margin_rate, 0), base_rate, 0.10) AS base, coalesce(buffer_rate, 0.05) AS buffer
FROM ({TRADE_BOOK}) AS book LEFT JOIN margin_schedule USING (commodity)
"""

# SELECT expressions that value a RATED_BOOK row using its `price` and `fx` columns.
VALUATION = """
    notional_volume_tonnes * price AS notional,
    (price - coalesce(nullif(strike_price_usd, 0), price)) * notional_volume_tonnes AS mtm,
    mtm * fx AS pnl,
    notional * base + notional * buffer AS margin,
    round(notional, 2) AS notional_usd,
    round(mtm, 2) AS mark_to_market_usd,
    round(pnl, 2) AS unrealized_pnl_usd,
    round(margin, 2) AS margin_required_usd,
    round(notional * buffer, 2) AS margin_buffer_usd,
    pnl < -0.05 * margin AS margin_call_triggered
"""

_MONTH_ENDS = "SELECT unnest([DATE '2025-04-30', DATE '2025-05-31', DATE '2025-06-30']) AS calculation_date"
_AMOUNTS = """
    notional_usd, mark_to_market_usd, unrealized_pnl_usd, margin_required_usd, margin_buffer_usd, margin_call_triggered
"""

MONTH_END_MARKETS = f"""
SELECT calculation_date, 'price' AS kind, commodity AS code,
    first(price_usd ORDER BY price_date DESC, ingested_at, price_usd) AS quote, max(price_date) AS quote_date
FROM price_records JOIN ({_MONTH_ENDS}) ON price_date <= calculation_date
WHERE commodity IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
GROUP BY ALL
UNION ALL
SELECT calculation_date, 'fx', currency, first(rate_to_usd ORDER BY price_date DESC, rate_to_usd), max(price_date)
FROM fx_records JOIN ({_MONTH_ENDS}) ON price_date <= calculation_date
WHERE currency <> 'USD' AND isfinite(rate_to_usd) AND rate_to_usd > 0
GROUP BY ALL
UNION ALL
SELECT calculation_date, 'fx', 'USD', 1, calculation_date FROM ({_MONTH_ENDS})
"""

MARKET_SNAPSHOT = f"SELECT * EXCLUDE calculation_date FROM ({MONTH_END_MARKETS}) WHERE calculation_date = '2025-06-30'"

MONTH_END_VALUATIONS = f"""
WITH markets AS ({MONTH_END_MARKETS})
SELECT book.*, coalesce(prices.quote, 0) AS price, coalesce(rates.quote, 1) AS fx,
    prices.quote IS NULL AS price_missing, rates.quote IS NULL AS fx_missing, {VALUATION},
    round(100 * notional_usd / coalesce(nullif(fsum(notional) OVER (PARTITION BY book.calculation_date), 0), 1), 2)
        AS exposure_contribution_pct
FROM (FROM ({RATED_BOOK}), ({_MONTH_ENDS})) AS book
LEFT JOIN markets AS prices
    ON prices.kind = 'price' AND prices.code = commodity AND prices.calculation_date = book.calculation_date
LEFT JOIN markets AS rates
    ON rates.kind = 'fx' AND rates.code = currency AND rates.calculation_date = book.calculation_date
"""

VALUED_BOOK = f"FROM ({MONTH_END_VALUATIONS}) WHERE calculation_date = '2025-06-30'"

BOOK_MARGINS = f"""
SELECT contract_id, commodity, calculation_date, {_AMOUNTS}, exposure_contribution_pct, price_missing, fx_missing
FROM ({VALUED_BOOK})
"""

MARGIN_SNAPSHOT_HISTORY = f"""
SELECT contract_id, calculation_date, commodity, {_AMOUNTS}, exposure_contribution_pct FROM ({MONTH_END_VALUATIONS})
"""

# SELECT expressions that aggregate contract valuations.
SUMMARY = """
    count(*) AS contract_count,
    count(*) FILTER (margin_call_triggered) AS margin_calls,
    coalesce(round(fsum(notional_usd), 2), 0) AS total_notional_usd,
    coalesce(round(fsum(mark_to_market_usd), 2), 0) AS total_mtm_usd,
    coalesce(round(fsum(unrealized_pnl_usd), 2), 0) AS total_unrealized_pnl_usd,
    coalesce(round(fsum(margin_required_usd), 2), 0) AS total_margin_required_usd,
    coalesce(round(fsum(margin_buffer_usd), 2), 0) AS total_margin_buffer_usd,
    round(100 * total_margin_required_usd / greatest(total_notional_usd, 1), 4) AS avg_margin_pct
"""

EXPOSURE_SUMMARY = (
    f"SELECT DATE '2025-06-30' AS calculation_date, {SUMMARY} FROM ({VALUED_BOOK})"
)

MARGINS_AT_OWN_MARKS = f"""
SELECT contract_id, commodity, {_AMOUNTS}
FROM (SELECT *, current_price_usd AS price, fx_rate AS fx, {VALUATION} FROM ({RATED_BOOK}))
WHERE price > 0
"""

SETTLEMENT_AMOUNTS = f"""
SELECT contract_id, book.currency, maturity_date,
    if(fx_rate > 0, notional_volume_tonnes * strike_price_usd / fx_rate, NULL) AS local_amount,
    if(book.currency = 'USD', NULL, price_date) AS rate_date,
    if(book.currency = 'USD', 1, rates.rate_to_usd) AS rate_to_usd,
    local_amount * if(book.currency = 'USD', 1, rates.rate_to_usd) AS amount_usd
FROM ({TRADE_BOOK}) AS book
ASOF LEFT JOIN ({SILVER_FX_RATES}) AS rates ON book.currency = rates.currency AND maturity_date >= price_date
"""

TOP_CONTRACTS = f"""
SELECT contract_id, row_number() OVER (ORDER BY notional_usd DESC, contract_id) AS row_rank, commodity, notional_usd,
    mark_to_market_usd, unrealized_pnl_usd, margin_required_usd, margin_call_triggered, exposure_contribution_pct
FROM ({VALUED_BOOK})
QUALIFY row_rank <= 10
"""

MARGIN_CALL_ALERTS = f"""
SELECT contract_id, row_number() OVER (ORDER BY unrealized_pnl_usd, contract_id) AS row_rank, commodity,
    calculation_date, notional_usd, unrealized_pnl_usd, margin_required_usd, margin_buffer_usd,
    exposure_contribution_pct, counterparty, maturity_date
FROM ({VALUED_BOOK})
WHERE margin_call_triggered
"""

PNL_BY_COMMODITY = f"""
SELECT commodity, row_number() OVER (ORDER BY total_unrealized_pnl_usd, commodity) AS row_rank, contract_count,
    total_notional_usd AS total_notional, total_mtm_usd AS total_mtm, total_unrealized_pnl_usd AS total_pnl,
    round(100 * total_pnl / nullif(total_notional, 0), 4) AS pnl_pct
FROM (SELECT commodity, {SUMMARY} FROM ({VALUED_BOOK}) GROUP BY commodity)
"""

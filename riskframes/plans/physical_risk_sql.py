"""Brute-force DuckDB SQL queries over the input tables for physical book risk and P&L."""

from riskframes.plans.layers_sql import (
    CONTRACT_RISK,
    PRICE_VOLATILITY,
    SILVER_CONTRACTS,
)

_DATED_CONTRACTS = f"""
SELECT *, upper(commodity) AS commodity_upper, try_cast(start_date AS DATE) AS parsed,
    if(parsed::VARCHAR = start_date AND length(start_date) = 10, parsed, NULL) AS start_day
FROM ({SILVER_CONTRACTS})
"""

CUSTOMER_RISK_TIERS = f"""
SELECT customer, count(*) FILTER (risk_level = 'High') AS high_contracts,
    count(*) FILTER (risk_level = 'Medium') AS medium_contracts, count(*) FILTER (risk_level = 'Low') AS low_contracts,
    count(*) FILTER (worst_case_usd IS NULL) AS unrated_contracts,
    fsum(notional_usd) AS total_notional_usd, fsum(worst_case_usd) AS total_worst_case_usd,
    fsum(greatest(worst_case_usd - margin_usd, 0)) FILTER (worst_case_usd IS NOT NULL) AS uncovered_usd,
    first(contract_id ORDER BY worst_case_usd DESC, contract_id) FILTER (worst_case_usd IS NOT NULL)
        AS riskiest_contract_id
FROM ({CONTRACT_RISK})
GROUP BY customer
"""

ENTRY_RISK = f"""
SELECT contract_id, price_date AS market_date, price AS market_price, volatility_pct,
    100 * (contract_price - price) / price AS premium_pct,
    quantity_mt * price * 1.65 * volatility_pct / 100 AS entry_worst_case_usd
FROM ({_DATED_CONTRACTS}) AS contracts
ASOF LEFT JOIN ({PRICE_VOLATILITY}) AS market
    ON contracts.commodity_upper = market.commodity_upper AND start_day >= price_date
"""

DAILY_PNL = f"""
WITH market AS ({PRICE_VOLATILITY}),
held AS (
    FROM (SELECT DISTINCT price_date AS today FROM market) LEFT JOIN ({_DATED_CONTRACTS}) ON start_day < today
)
SELECT today AS price_date, count(price) AS contracts_held, coalesce(fsum(quantity_mt * price), 0) AS market_value_usd,
    coalesce(fsum(quantity_mt * (price - prev_price)) FILTER (market.price_date = today), 0) AS pnl_usd,
    fsum(pnl_usd) OVER (ORDER BY today) AS cumulative_pnl_usd
FROM held ASOF LEFT JOIN market ON held.commodity_upper = market.commodity_upper AND today >= market.price_date
GROUP BY today
"""

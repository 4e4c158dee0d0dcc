"""DuckDB SQL that detects incremental changes by building each table with and without the post-cutoff loads."""

from riskframes.plans.layers_sql import CONTRACT_RISK, PRICE_VOLATILITY

_BEFORE_CUTOFF = """
WITH commodity_prices AS (FROM main.commodity_prices WHERE ingestion_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
    physical_contracts AS (FROM main.physical_contracts WHERE ingestion_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00')
"""

VOLATILITY_CHANGES = f"""
SELECT commodity_upper, price_date, later.price, later.prev_price, later.daily_return, later.volatility_pct,
    CASE
        WHEN earlier.price IS NULL THEN 'inserted'
        WHEN earlier.prev_price IS DISTINCT FROM later.prev_price THEN 'updated'
        WHEN earlier.volatility_pct IS DISTINCT FROM later.volatility_pct THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM ({PRICE_VOLATILITY}) AS later
LEFT JOIN ({_BEFORE_CUTOFF} FROM ({PRICE_VOLATILITY})) AS earlier USING (commodity_upper, price_date)
"""

CONTRACT_RISK_CHANGES = f"""
SELECT contract_id, later.pv95, later.worst_case_usd, later.risk_level, earlier.risk_level AS previous_risk_level,
    CASE
        WHEN earlier.risk_level IS NULL THEN 'inserted'
        WHEN earlier.pv95 IS DISTINCT FROM later.pv95 THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM ({CONTRACT_RISK}) AS later
LEFT JOIN ({_BEFORE_CUTOFF} FROM ({CONTRACT_RISK})) AS earlier USING (contract_id)
"""

_TERMS = "commodity, quantity_mt, contract_price, margin_pct, customer, start_date"

CONTRACT_VERSIONS = f"""
WITH sightings AS (
    FROM physical_contracts
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(quantity_mt) AND isfinite(contract_price) AND isfinite(margin_pct)
    QUALIFY row_number() OVER (PARTITION BY contract_id, ingestion_ts ORDER BY {_TERMS}) = 1
), starts AS (
    FROM sightings
    QUALIFY ({_TERMS}) IS DISTINCT FROM lag(({_TERMS})) OVER (PARTITION BY contract_id ORDER BY ingestion_ts)
)
SELECT contract_id, row_number() OVER own::INT AS version_no, {_TERMS},
    ingestion_ts AS valid_from, lead(ingestion_ts) OVER own AS valid_to,
    quantity_mt * contract_price - lag(quantity_mt * contract_price) OVER own AS notional_change_usd
FROM starts WINDOW own AS (PARTITION BY contract_id ORDER BY ingestion_ts)
"""

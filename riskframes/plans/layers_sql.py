"""DuckDB SQL that derives the bronze, silver and gold tables and their reports from the input tables."""

FEED_ROWS = """
SELECT *, timezone('UTC', ingestion_ts)::DATE AS load_date
FROM (
    SELECT 'commodity_prices' AS table_name, ingestion_ts,
        (date || commodity || price_usd || unit || source) IS NOT NULL AS complete
    FROM commodity_prices
    UNION ALL
    SELECT 'fx_rates', ingestion_ts, (date || currency || rate_to_usd) IS NOT NULL FROM fx_rates
    UNION ALL
    SELECT 'contracts', ingestion_ts,
        (contract_id || commodity || quantity_mt || contract_price || margin_pct || customer || start_date) IS NOT NULL
    FROM physical_contracts
)
"""

BRONZE_INGEST = f"""
SELECT table_name, count(complete) AS rows_read,
    count(*) FILTER (complete) AS rows_loaded, count(*) FILTER (NOT complete) AS rows_rejected
FROM (VALUES ('commodity_prices'), ('fx_rates'), ('contracts')) AS feeds(table_name)
LEFT JOIN ({FEED_ROWS}) USING (table_name)
GROUP BY ALL
"""

VALID_QUOTES = """
SELECT upper(commodity) AS commodity_upper, try_cast(date AS DATE) AS price_date, commodity,
    price_usd AS price, unit, source, ingestion_ts
FROM commodity_prices
WHERE COLUMNS(*) IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
    AND try_cast(date AS DATE)::VARCHAR = date AND length(date) = 10
"""

SILVER_PRICES = f"""
SELECT commodity_upper, price_date, commodity, price, unit, 0.95::DOUBLE AS quality_score
FROM ({VALID_QUOTES})
QUALIFY row_number() OVER (PARTITION BY commodity_upper, price_date ORDER BY ingestion_ts, price, commodity, unit) = 1
"""

VALID_FX_QUOTES = """
SELECT currency, try_cast(date AS DATE) AS price_date, rate_to_usd, ingestion_ts
FROM fx_rates
WHERE COLUMNS(*) IS NOT NULL AND isfinite(rate_to_usd) AND rate_to_usd > 0
    AND try_cast(date AS DATE)::VARCHAR = date AND length(date) = 10
"""

SILVER_FX_RATES = f"""
SELECT currency, price_date, rate_to_usd, 0.98::DOUBLE AS quality_score
FROM ({VALID_FX_QUOTES})
QUALIFY row_number() OVER (PARTITION BY currency, price_date ORDER BY ingestion_ts, rate_to_usd) = 1
"""

FIRST_CONTRACT_VERSIONS = """
SELECT *, round(quantity_mt * contract_price, 2) AS notional_usd,
    round(notional_usd * margin_pct / 100, 2) AS margin_usd
FROM physical_contracts
WHERE COLUMNS(*) IS NOT NULL AND isfinite(quantity_mt) AND isfinite(contract_price) AND isfinite(margin_pct)
QUALIFY row_number() OVER (
    PARTITION BY contract_id
    ORDER BY ingestion_ts, commodity, quantity_mt, contract_price, margin_pct, customer, start_date
) = 1
"""

SILVER_CONTRACTS = f"SELECT * EXCLUDE ingestion_ts, 0.95::DOUBLE AS quality_score FROM ({FIRST_CONTRACT_VERSIONS})"

PRICE_VOLATILITY = f"""
SELECT *,
    stddev_samp(daily_return) OVER (PARTITION BY commodity_upper ORDER BY price_date ROWS 3 PRECEDING) AS volatility_3d,
    round(100 * volatility_3d, 4) AS volatility_pct
FROM (
    SELECT commodity_upper, price_date, price,
        lag(price) OVER (PARTITION BY commodity_upper ORDER BY price_date) AS prev_price,
        (price - prev_price) / prev_price AS daily_return
    FROM ({SILVER_PRICES})
)
"""

DAILY_RETURNS = f"SELECT * FROM ({PRICE_VOLATILITY}) WHERE daily_return IS NOT NULL"

UNIT_VAR = f"""
SELECT commodity_upper, avg(price) AS avg_price, avg(volatility_pct) AS avg_vol_pct,
    round(avg_price * 1.65 * avg_vol_pct / 100, 2) AS var_95_pct,
    round(avg_price * 2.33 * avg_vol_pct / 100, 2) AS cvar_99_pct
FROM ({PRICE_VOLATILITY})
GROUP BY commodity_upper
"""

CONTRACT_RISK = f"""
SELECT contract_id, commodity, customer, quantity_mt, notional_usd, margin_usd, var_95_pct AS pv95,
    round(quantity_mt * pv95, 2) AS worst_case_usd,
    CASE WHEN worst_case_usd > 1e6 THEN 'High' WHEN worst_case_usd > 1e5 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM ({SILVER_CONTRACTS}) JOIN ({UNIT_VAR}) ON upper(commodity) = commodity_upper
"""

CONTRACT_RISK_RANKING = f"""
SELECT contract_id, row_number() OVER (ORDER BY worst_case_usd DESC NULLS LAST, contract_id) AS row_rank,
    commodity, notional_usd, worst_case_usd, risk_level
FROM ({CONTRACT_RISK})
"""

COMMODITY_VAR_RANKING = f"""
SELECT commodity_upper, row_number() OVER (ORDER BY var_95_pct DESC NULLS LAST, commodity_upper) AS row_rank,
    avg_price, var_95_pct, cvar_99_pct
FROM ({UNIT_VAR})
"""

BOOK_BY_COMMODITY = f"""
SELECT commodity, row_number() OVER (ORDER BY round(fsum(notional_usd), 2) DESC, commodity) AS row_rank,
    count(*) AS contracts, round(fsum(notional_usd), 2) AS total, avg(margin_pct) AS avg_margin
FROM ({SILVER_CONTRACTS})
GROUP BY commodity
"""

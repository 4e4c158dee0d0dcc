"""DuckDB SQL queries over the input tables for validating price records and published results."""

from riskframes.plans.margins_sql import BOOK_MARGINS
from riskframes.plans.market_risk_sql import SERIES_RISK_METRICS

CHECKED_PRICE_RECORDS = """
SELECT * EXCLUDE errors, errors = '' AS accepted, errors
FROM (
    SELECT price_id, commodity, price_date, price_usd, coalesce(unit, 'USD/t') AS unit,
        coalesce(source, 'LME') AS source, ingested_at,
        concat_ws(',',
            if(price_id IS NULL, 'price_id', NULL),
            if(commodity IN ('Ni', 'Co', 'Li', 'MHP', 'Cu', 'Fe'), NULL, 'commodity'),
            if(price_date IS NULL, 'price_date', NULL),
            if(isfinite(price_usd) AND price_usd > 0, NULL, 'price_usd')
        ) AS errors
    FROM price_records
)
"""

RESULT_CHECKS = f"""
SELECT check_name, rows_checked, rows_checked - in_bounds AS rows_failed, rows_failed = 0 AS passed
FROM (
    SELECT 'volatility' AS check_name, count(*) AS rows_checked,
        count(*) FILTER (daily_volatility >= 0 AND NOT isnan(daily_volatility)) AS in_bounds
    FROM ({SERIES_RISK_METRICS})
    UNION ALL
    SELECT 'exposure', count(*), count(*) FILTER (exposure_contribution_pct BETWEEN 0 AND 100) FROM ({BOOK_MARGINS})
    UNION ALL
    SELECT 'confidence', count(*), count(*) FILTER (coalesce(confidence_level > 0.5 AND confidence_level <= 1, true))
    FROM portfolios
)
"""

"""DuckDB reference queries that parse `csv_lines` and compute book margins from the well-formed lines."""

from riskframes.plans.margins_sql import BOOK_MARGINS

_FIELDS = """
SELECT *, list_transform(
    regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
) AS f
FROM csv_lines
"""
_IS_INVALID_NUMBER = r"lambda field: NOT regexp_full_match(field, '-?\d+(\.\d+)?')"
_IS_INVALID_DATE = "lambda field: length(field) <> 10 OR try_cast(field AS DATE)::VARCHAR IS DISTINCT FROM field"

PARSED_LINES = f"""
SELECT *, CASE layout
    WHEN 'prices' THEN len(f) = 11
        AND list_filter([f[3]], {_IS_INVALID_DATE}) = [] AND list_filter([f[4]] || f[6:10], {_IS_INVALID_NUMBER}) = []
    WHEN 'fx' THEN len(f) = 7 AND list_filter([f[3]], {_IS_INVALID_DATE}) = [] AND list_filter(f[4:6], {_IS_INVALID_NUMBER}) = []
    WHEN 'contracts' THEN len(f) = 13
        AND list_filter(f[7:8], {_IS_INVALID_DATE}) = [] AND list_filter(f[4:6] || f[11:12], {_IS_INVALID_NUMBER}) = []
    END AS well_formed
FROM ({_FIELDS})
"""

CSV_PRICES = f"""
SELECT f[1] AS price_id, f[2] AS commodity, f[3]::DATE AS price_date, f[4]::DOUBLE AS price_usd, f[5] AS unit,
    f[6]::DOUBLE AS volume, f[7]::DOUBLE AS open_usd, f[8]::DOUBLE AS high_usd, f[9]::DOUBLE AS low_usd,
    f[10]::DOUBLE AS close_usd, f[11] AS source
FROM ({PARSED_LINES}) WHERE layout = 'prices' AND well_formed
"""

CSV_FX = f"""
SELECT f[1] AS fx_id, f[2] AS currency, f[3]::DATE AS price_date, f[4]::DOUBLE AS rate_to_usd,
    f[5]::DOUBLE AS bid, f[6]::DOUBLE AS ask, f[7] AS source
FROM ({PARSED_LINES}) WHERE layout = 'fx' AND well_formed
"""

CSV_CONTRACTS = f"""
SELECT f[1] AS contract_id, f[2] AS contract_type, f[3] AS commodity, f[4]::DOUBLE AS notional_volume_tonnes,
    f[5]::DOUBLE AS strike_price_usd, f[6]::DOUBLE AS current_price_usd, f[7]::DATE AS contract_date,
    f[8]::DATE AS maturity_date, f[9] AS counterparty, f[10] AS currency, f[11]::DOUBLE AS fx_rate,
    f[12]::DOUBLE AS margin_pct, f[13] AS status
FROM ({PARSED_LINES}) WHERE layout = 'contracts' AND well_formed
"""

CSV_BOOK_MARGINS = f"""
WITH price_records AS MATERIALIZED (SELECT *, 0 AS ingested_at FROM ({CSV_PRICES})),
    fx_records AS MATERIALIZED ({CSV_FX}),
    trade_contracts AS MATERIALIZED ({CSV_CONTRACTS})
FROM ({BOOK_MARGINS})
"""

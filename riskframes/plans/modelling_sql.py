"""DuckDB SQL queries over the input tables for the linear margin models with a fixed training set."""

from riskframes.plans.layers_sql import FIRST_CONTRACT_VERSIONS

# SELECT list that derives each group's least-squares coefficients from pairwise simple regressions.
_COEFFICIENTS = """
    regr_slope(contract_price, quantity_mt) AS price_on_quantity,
    regr_slope(quantity_mt, contract_price) AS quantity_on_price,
    if(var_pop(quantity_mt) > 0 AND var_pop(contract_price) > 0, price_on_quantity * quantity_on_price, 1) AS overlap,
    (regr_slope(margin_pct, quantity_mt) - regr_slope(margin_pct, contract_price) * price_on_quantity) / (1 - overlap)
        AS quantity_coef,
    (regr_slope(margin_pct, contract_price) - regr_slope(margin_pct, quantity_mt) * quantity_on_price) / (1 - overlap)
        AS price_coef,
    avg(margin_pct) - quantity_coef * avg(quantity_mt) - price_coef * avg(contract_price) AS intercept
"""
_PREDICTION = "(intercept + quantity_coef * quantity_mt + price_coef * contract_price)"

NEW_CONTRACT_PREDICTIONS = f"""
WITH contracts AS (
    SELECT *, ingestion_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AS is_new FROM ({FIRST_CONTRACT_VERSIONS})
)
SELECT contract_id, margin_pct, if(overlap < 1 - 1e-12, {_PREDICTION}, NULL) AS predicted_margin_pct,
    notional_usd * predicted_margin_pct / 100 AS predicted_margin_usd
FROM contracts, (SELECT {_COEFFICIENTS} FROM contracts WHERE NOT is_new)
WHERE is_new
"""

MODELS_BY_COMMODITY = f"""
WITH contracts AS (SELECT *, upper(commodity) AS commodity_upper FROM ({FIRST_CONTRACT_VERSIONS})),
models AS (SELECT commodity_upper, {_COEFFICIENTS} FROM contracts GROUP BY 1 HAVING overlap <= 0.9999 ^ 2)
SELECT commodity_upper, count(*) AS contracts, intercept, quantity_coef, price_coef,
    sqrt(avg((margin_pct - {_PREDICTION}) ^ 2)) AS rmse, 1 - rmse ^ 2 / nullif(var_pop(margin_pct), 0) AS r2
FROM contracts LEFT JOIN models USING (commodity_upper)
GROUP BY commodity_upper, intercept, quantity_coef, price_coef
HAVING count(*) >= 30
"""

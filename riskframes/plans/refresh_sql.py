"""DuckDB SQL query over the input tables for the control totals of a full refresh."""

from riskframes.plans import layers_sql

CONTROL_TOTALS = "UNION ALL".join(
    f"""
    SELECT '{layer}' AS layer, '{table_name}' AS table_name, count(*) AS row_count,
        coalesce(fsum({column}) FILTER (isfinite({column})), 0) AS control_total
    FROM ({query})
    """
    for layer, table_name, column, query in (
        (
            "bronze",
            "commodity_prices",
            "price_usd",
            "FROM commodity_prices WHERE COLUMNS(*) IS NOT NULL",
        ),
        (
            "bronze",
            "fx_rates",
            "rate_to_usd",
            "FROM fx_rates WHERE COLUMNS(*) IS NOT NULL",
        ),
        (
            "bronze",
            "contracts",
            "quantity_mt",
            "FROM physical_contracts WHERE COLUMNS(*) IS NOT NULL",
        ),
        ("silver", "commodity_prices", "price", layers_sql.SILVER_PRICES),
        ("silver", "fx_rates", "rate_to_usd", layers_sql.SILVER_FX_RATES),
        ("silver", "contracts", "notional_usd", layers_sql.SILVER_CONTRACTS),
        ("gold", "price_volatility", "volatility_pct", layers_sql.PRICE_VOLATILITY),
        ("gold", "value_at_risk", "var_95_pct", layers_sql.UNIT_VAR),
        ("gold", "contract_risk", "worst_case_usd", layers_sql.CONTRACT_RISK),
    )
)

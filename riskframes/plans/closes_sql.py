"""DuckDB reference queries that fully recompute each end-of-day close from the input tables."""

from riskframes.plans.margins_sql import MONTH_END_VALUATIONS
from riskframes.plans.portfolio_risk_sql import (
    COMPONENT_VAR,
    HOLDING_RETURNS,
    PORTFOLIO_RETURNS,
)
from riskframes.plans.portfolio_var_sql import HISTORICAL_VAR, PARAMETRIC_VAR

_CLOSE_DATES = ("2025-04-30", "2025-05-31", "2025-06-30")


def _build_point_in_time_sql(sql: str, as_of: str, window_days: int) -> str:
    """Restrict a query to prices ingested by the end of `as_of` and to each portfolio's latest complete dates."""
    lookback_filter = f"dense_rank() OVER (PARTITION BY portfolio_id ORDER BY price_date DESC) <= {window_days}"
    return f"""
    WITH commodity_prices AS (
        FROM commodity_prices WHERE timezone('UTC', ingestion_ts)::DATE <= '{as_of}' AND date <= '{as_of}'
    ), recent AS MATERIALIZED (FROM ({HOLDING_RETURNS}) QUALIFY {lookback_filter})
    SELECT DATE '{as_of}' AS calculation_date, {window_days} AS window_days, *
    FROM ({sql.replace(HOLDING_RETURNS, "FROM recent")})
    """


_LAST_RETURN_DATES = f"SELECT portfolio_id, max(price_date) AS last_return_date FROM ({PORTFOLIO_RETURNS}) GROUP BY ALL"

VAR_CLOSES = "UNION ALL".join(
    f"""
    SELECT portfolio_id, calculation_date, method, window_days, observations, last_return_date,
        var_usd, var_pct, cvar_usd
    FROM ({_build_point_in_time_sql(f"FROM ({var_sql}) LEFT JOIN ({_LAST_RETURN_DATES}) USING (portfolio_id)", as_of, window_days)})
    """
    for var_sql, default_window in ((PARAMETRIC_VAR, 252), (HISTORICAL_VAR, 500))
    for as_of, window_days in (
        *((as_of, default_window) for as_of in _CLOSE_DATES),
        (_CLOSE_DATES[-1], 126),
    )
)

_COMPONENTS = " UNION ALL ".join(
    f"SELECT {close_no} AS close_no, * FROM ({_build_point_in_time_sql(COMPONENT_VAR, as_of, 252)})"
    for close_no, as_of in enumerate(_CLOSE_DATES)
)

COMPONENT_HISTORY = f"""
WITH history AS MATERIALIZED ({_COMPONENTS})
SELECT portfolio_id, calculation_date, commodity_upper, weight, component_var_usd, euler_var_usd,
    round(euler_var_usd - earlier, 2) AS euler_change_usd
FROM history LEFT JOIN (
    SELECT portfolio_id, commodity_upper, close_no + 1 AS close_no, euler_var_usd AS earlier FROM history
) USING (portfolio_id, commodity_upper, close_no)
"""

MARGIN_CLOSE_TOTALS = f"""
WITH price_records AS (FROM price_records WHERE price_id IS NOT NULL),
runs(run_no, calculation_date, call_threshold) AS (
    VALUES (1, DATE '2025-05-31', 0.05::DOUBLE), (2, DATE '2025-06-30', 0.05), (3, DATE '2025-06-30', 0.25)
), outputs AS (
    SELECT *, unnest([
        'book_margins', 'exposure_summary', 'top_contracts_by_risk', 'margin_call_alerts', 'pnl_by_commodity'
    ]) AS output_name
    FROM runs
), valued AS (
    SELECT run_no AS of_run, commodity, notional_usd, unrealized_pnl_usd, pnl < -call_threshold * margin AS is_called,
        row_number() OVER (PARTITION BY run_no ORDER BY notional_usd DESC, contract_id) AS size_rank
    FROM ({MONTH_END_VALUATIONS}) JOIN runs USING (calculation_date)
)
SELECT run_no, output_name, calculation_date, call_threshold,
    CASE output_name WHEN 'exposure_summary' THEN 1 WHEN 'pnl_by_commodity' THEN count(DISTINCT commodity)
        ELSE count(of_run) END AS row_count,
    if(output_name = 'pnl_by_commodity', NULL, count(*) FILTER (is_called)) AS margin_calls,
    coalesce(round(fsum(notional_usd), 2), 0) AS total_notional_usd,
    coalesce(round(fsum(unrealized_pnl_usd), 2), 0) AS total_pnl_usd
FROM outputs LEFT JOIN valued ON of_run = run_no
    AND (output_name <> 'top_contracts_by_risk' OR size_rank <= 10)
    AND (output_name <> 'margin_call_alerts' OR is_called)
GROUP BY run_no, output_name, calculation_date, call_threshold
"""

"""DuckDB SQL queries over the input tables for portfolio value-at-risk, using a full sort of each window."""

from riskframes.plans.portfolio_risk_sql import (
    HISTORICAL_SETTINGS,
    HORIZON_RETURNS,
    NORMAL_QUANTILE,
    PARAMETRIC_SETTINGS,
    PORTFOLIO_RETURNS,
)

_SETTINGS = "c AS confidence_level, h AS time_horizon_days, v AS portfolio_value_usd"
_TAIL_MEAN = "sigma * sqrt(h) * exp(-z * z / 2) / sqrt(2 * pi()) / (1 - c)"
_PARAMETRIC_LOSSES = f"""
    round(abs((z * sigma * sqrt(h) - mu * h) * v), 2) AS var_usd,
    round(100 * abs(z * sigma * sqrt(h) - mu * h), 4) AS var_pct,
    round(abs(({_TAIL_MEAN} + mu * h) * v), 2) AS cvar_usd
"""
_TAIL = "sorted[1:floor((1 - c) * len(sorted))::INT + 1]"
_HISTORICAL_LOSSES = f"""
    round(abs({_TAIL}[-1] * v), 2) AS var_usd,
    round(100 * abs({_TAIL}[-1]), 4) AS var_pct,
    round(abs(list_avg({_TAIL}) * v), 2) AS cvar_usd,
    list_position(sorted, {_TAIL}[-1])::BIGINT - 1 AS breaches_last_year,
    round((1 - c) * len(sorted), 1) AS expected_breaches
"""

PARAMETRIC_VAR = f"""
SELECT portfolio_id, 'parametric' AS method, {_SETTINGS}, coalesce(n, 0) AS observations, {_PARAMETRIC_LOSSES},
    round(abs(({_TAIL_MEAN} - mu * h) * v), 2) AS expected_shortfall_usd,
    round((1 - c) * 252 / h, 1) AS expected_breaches
FROM ({PARAMETRIC_SETTINGS}) LEFT JOIN (
    SELECT portfolio_id, count(*) AS n, avg(portfolio_return) AS mu, stddev_samp(portfolio_return) AS sigma
    FROM ({PORTFOLIO_RETURNS}) GROUP BY ALL
) USING (portfolio_id)
"""

HISTORICAL_VAR = f"""
SELECT portfolio_id, 'historical_simulation' AS method, {_SETTINGS}, coalesce(len(sorted), 0) AS observations,
    {_HISTORICAL_LOSSES}
FROM ({HISTORICAL_SETTINGS}) LEFT JOIN (
    SELECT portfolio_id, list_sort(list(horizon_return)) AS sorted FROM ({HORIZON_RETURNS}) GROUP BY ALL
) USING (portfolio_id)
"""

ROLLING_PARAMETRIC_VAR = f"""
SELECT portfolio_id, price_date AS calculation_date, 'parametric' AS method, {_SETTINGS}, {_PARAMETRIC_LOSSES},
    round((1 - c) * 252 / h, 1) AS expected_breaches
FROM ({PARAMETRIC_SETTINGS}) JOIN (
    SELECT *, avg(portfolio_return) OVER recent AS mu, stddev_samp(portfolio_return) OVER recent AS sigma
    FROM ({PORTFOLIO_RETURNS})
    WINDOW recent AS (PARTITION BY portfolio_id ORDER BY price_date ROWS 251 PRECEDING)
    QUALIFY count(*) OVER recent = 252
) USING (portfolio_id)
"""

ROLLING_HISTORICAL_VAR = f"""
SELECT portfolio_id, price_date AS calculation_date, 'historical_simulation' AS method, {_SETTINGS}, {_HISTORICAL_LOSSES}
FROM (
    SELECT *, list_sort(list(horizon_return) OVER (
        PARTITION BY portfolio_id ORDER BY price_date ROWS 500 - h PRECEDING
    )) AS sorted
    FROM ({HISTORICAL_SETTINGS}) JOIN ({HORIZON_RETURNS}) USING (portfolio_id)
    WHERE h <= 500
)
WHERE len(sorted) = 501 - h
"""

_VAR_HISTORY = (
    f"({ROLLING_PARAMETRIC_VAR}) UNION ALL BY NAME ({ROLLING_HISTORICAL_VAR})"
)

VAR_SUMMARY = f"""
SELECT portfolio_id, method, confidence_level, time_horizon_days, portfolio_value_usd, calculation_date,
    var_usd, cvar_usd, var_pct
FROM ({_VAR_HISTORY})
QUALIFY calculation_date = max(calculation_date) OVER ()
"""

VAR_BREACH_HISTORY = f"""
SELECT portfolio_id, method, calculation_date, confidence_level, var_usd, cvar_usd, breaches_last_year,
    expected_breaches, round(breaches_last_year / nullif(expected_breaches, 0), 2) AS breach_ratio
FROM ({_VAR_HISTORY})
"""

VAR_GRID = f"""
WITH moves AS ({PORTFOLIO_RETURNS}),
horizons AS (SELECT unnest([1, 5, 10]) AS h),
levels AS (SELECT c, {NORMAL_QUANTILE} AS z, 1e6 AS v FROM (SELECT unnest([0.95, 0.975, 0.99])::DOUBLE AS c)),
moments AS (
    SELECT portfolio_id, avg(portfolio_return) AS mu, stddev_samp(portfolio_return) AS sigma
    FROM moves GROUP BY ALL HAVING count(*) >= 2
),
sums AS (
    SELECT portfolio_id, h, sum(portfolio_return) OVER run AS total
    FROM moves, horizons
    WINDOW run AS (PARTITION BY portfolio_id, h ORDER BY price_date ROWS h - 1 PRECEDING)
    QUALIFY count(*) OVER run = h
),
normal AS (SELECT portfolio_id, c, h, {_PARAMETRIC_LOSSES} FROM moments, levels, horizons),
observed AS (
    SELECT portfolio_id, c, h, {_HISTORICAL_LOSSES}
    FROM (SELECT portfolio_id, h, list_sort(list(total)) AS sorted FROM sums GROUP BY ALL), levels
)
SELECT portfolio_id, c AS confidence_level, h AS time_horizon_days,
    normal.var_usd AS parametric_var_usd, normal.cvar_usd AS parametric_cvar_usd,
    observed.var_usd AS historical_var_usd, observed.cvar_usd AS historical_cvar_usd
FROM normal LEFT JOIN observed USING (portfolio_id, c, h)
"""

VAR_BACKTEST = f"""
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY price_date DESC) AS age,
        list(portfolio_return) OVER (
            PARTITION BY portfolio_id ORDER BY price_date ROWS BETWEEN 500 PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM ({PORTFOLIO_RETURNS}) JOIN ({PARAMETRIC_SETTINGS}) USING (portfolio_id)
),
tests AS (
    SELECT * EXCLUDE earlier, 'parametric' AS method,
        portfolio_return < list_avg(earlier[-252:]) - z * list_stddev_samp(earlier[-252:]) AS breached
    FROM days WHERE len(earlier) >= 252
    UNION ALL
    SELECT * EXCLUDE earlier, 'historical_simulation',
        portfolio_return < list_sort(earlier)[floor((1 - c) * 500)::INT + 1]
    FROM days WHERE len(earlier) = 500
)
SELECT portfolio_id, method, count(*) AS tested_days, count(*) FILTER (breached) AS breaches,
    count(*) FILTER (breached AND age <= 252) AS recent_breaches, (1 - c) * tested_days AS expected_breaches,
    breaches / expected_breaches AS breach_ratio, max(price_date) FILTER (breached) AS last_breach_date
FROM tests
GROUP BY portfolio_id, method, c
"""

VAR_CALIBRATION = f"""
SELECT portfolio_id, method, tested_days, breaches, expected_breaches,
    2 * ln((seen / promised) ^ breaches * ((1 - seen) / (1 - promised)) ^ (tested_days - breaches)) AS likelihood_ratio,
    if(likelihood_ratio <= 3.841458820694124, 'calibrated', if(seen > promised, 'understates', 'overstates')) AS verdict
FROM (SELECT *, breaches / tested_days AS seen, expected_breaches / tested_days AS promised FROM ({VAR_BACKTEST}))
"""

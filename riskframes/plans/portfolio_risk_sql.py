"""DuckDB SQL queries over the input tables for portfolio returns and risk attribution by holding."""

from riskframes.plans.layers_sql import DAILY_RETURNS
from riskframes.plans.market_risk_sql import RETURN_PROFILE

FILLED_PORTFOLIOS = """
SELECT portfolio_id, coalesce(confidence_level, 0.99) AS c, coalesce(time_horizon_days, 1) AS h,
    coalesce(portfolio_value_usd, 1e6) AS v
FROM portfolios
"""

# Standard normal quantile at confidence level `c`, solved by Newton's method on the power series of the CDF.
NORMAL_QUANTILE = """
list_reduce(range(40)::DOUBLE[], lambda z, step:
    z + (c - 0.5) * sqrt(2 * pi()) * exp(z * z / 2)
    - z * list_reduce(range(301, 1, -2)::DOUBLE[], lambda series, odd: 1 + series * z * z / odd, 1::DOUBLE))
"""

HISTORICAL_SETTINGS = (
    f"FROM ({FILLED_PORTFOLIOS}) WHERE c > 0.5 AND c <= 1 AND h >= 1 AND isfinite(v)"
)
PARAMETRIC_SETTINGS = (
    f"SELECT *, {NORMAL_QUANTILE} AS z FROM ({HISTORICAL_SETTINGS}) WHERE c < 1"
)

HOLDING_RETURNS = f"""
WITH holdings AS (
    SELECT portfolio_id, commodity_upper, count(*) OVER portfolio AS size,
        if(count(total) OVER portfolio = 0, 1 / size, coalesce(total, 0)) AS weight
    FROM (
        SELECT portfolio_id, upper(commodity) AS commodity_upper, sum(weight) FILTER (isfinite(weight)) AS total
        FROM portfolio_weights GROUP BY ALL
    )
    WINDOW portfolio AS (PARTITION BY portfolio_id)
)
SELECT portfolio_id, commodity_upper, weight, price_date, daily_return,
    sum(weight * daily_return) OVER (PARTITION BY portfolio_id, price_date) AS portfolio_return
FROM holdings JOIN ({DAILY_RETURNS}) USING (commodity_upper)
QUALIFY count(*) OVER (PARTITION BY portfolio_id, price_date) = size
"""

PORTFOLIO_RETURNS = f"""
SELECT portfolio_id, price_date, any_value(portfolio_return) AS portfolio_return FROM ({HOLDING_RETURNS}) GROUP BY ALL
"""

HORIZON_RETURNS = f"""
SELECT portfolio_id, price_date, min(price_date) OVER run AS first_date, h AS time_horizon_days,
    list_sum(list(portfolio_return) OVER run) AS horizon_return
FROM ({PORTFOLIO_RETURNS}) JOIN ({FILLED_PORTFOLIOS}) USING (portfolio_id)
WHERE h >= 1
WINDOW run AS (PARTITION BY portfolio_id ORDER BY price_date ROWS h - 1 PRECEDING)
QUALIFY count(*) OVER run = h
"""

ANNUALIZED_VOLATILITY = f"""
SELECT kind, series_key, count(*) AS observations, stddev_samp(r) AS daily_volatility,
    daily_volatility * sqrt(252) AS annual_volatility
FROM (
    SELECT 'commodity' AS kind, commodity_upper AS series_key, daily_return AS r FROM ({DAILY_RETURNS})
    UNION ALL
    SELECT 'portfolio', portfolio_id, portfolio_return FROM ({PORTFOLIO_RETURNS})
)
GROUP BY kind, series_key
"""

PORTFOLIO_RISK_METRICS = f"""
WITH recent AS (
    SELECT portfolio_id, price_date, portfolio_return AS r
    FROM ({PORTFOLIO_RETURNS})
    WHERE price_date <= '2025-06-30'
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY price_date DESC) <= 252
),
compounded AS (SELECT *, product(1 + r) OVER (PARTITION BY portfolio_id ORDER BY price_date) AS worth FROM recent)
SELECT portfolio_id, {RETURN_PROFILE}
FROM (
    SELECT *, r - avg(r) OVER (PARTITION BY portfolio_id) AS d,
        1 - worth / greatest(1, max(worth) OVER (PARTITION BY portfolio_id ORDER BY price_date)) AS drawdown
    FROM compounded
)
GROUP BY portfolio_id
"""

RETURN_COVARIANCE = f"""
WITH held AS ({HOLDING_RETURNS})
SELECT portfolio_id, a.commodity_upper AS commodity_a, b.commodity_upper AS commodity_b, count(*) AS observations,
    avg(a.daily_return) AS mean_a, avg(b.daily_return) AS mean_b,
    covar_samp(a.daily_return, b.daily_return) AS covariance,
    covariance / nullif(stddev_samp(a.daily_return) * stddev_samp(b.daily_return), 0) AS correlation
FROM held AS a JOIN held AS b USING (portfolio_id, price_date)
WHERE a.commodity_upper <= b.commodity_upper
GROUP BY 1, 2, 3
HAVING count(*) >= 2
"""

COMPONENT_VAR = f"""
SELECT portfolio_id, commodity_upper, weight, round(z * covariance * sqrt(h) * weight * v, 2) AS component_var_usd,
    round(z * covariance * sqrt(h) * weight * v / nullif(sigma, 0), 2) AS euler_var_usd
FROM (
    SELECT portfolio_id, commodity_upper, weight,
        covar_samp(daily_return, portfolio_return) AS covariance, stddev_samp(portfolio_return) AS sigma
    FROM ({HOLDING_RETURNS}) GROUP BY ALL HAVING count(*) >= 2
) JOIN ({PARAMETRIC_SETTINGS}) USING (portfolio_id)
"""

INCREMENTAL_VAR = f"""
WITH parts AS (
    SELECT *, weight * daily_return AS alone, coalesce(sum(alone) OVER (
        PARTITION BY portfolio_id, price_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ), 0) AS rest
    FROM ({HOLDING_RETURNS})
),
risks AS (
    SELECT portfolio_id, commodity_upper,
        abs((z * stddev_samp(portfolio_return) * sqrt(h) - avg(portfolio_return) * h) * v) AS whole_var,
        abs((z * stddev_samp(alone) * sqrt(h) - avg(alone) * h) * v) AS alone_var,
        abs((z * stddev_samp(rest) * sqrt(h) - avg(rest) * h) * v) AS rest_var
    FROM parts JOIN ({PARAMETRIC_SETTINGS}) USING (portfolio_id)
    GROUP BY portfolio_id, commodity_upper, z, h, v
    HAVING count(*) >= 2
)
SELECT portfolio_id, commodity_upper, round(alone_var, 2) AS standalone_var_usd, round(rest_var, 2) AS var_without_usd,
    round(whole_var - rest_var, 2) AS incremental_var_usd
FROM risks
"""

TAIL_CONTRIBUTIONS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (holding ORDER BY portfolio_return, price_date) AS place, count(*) OVER holding AS n
    FROM ({HOLDING_RETURNS}) JOIN ({HISTORICAL_SETTINGS}) USING (portfolio_id)
    WINDOW holding AS (PARTITION BY portfolio_id, commodity_upper)
)
SELECT portfolio_id, commodity_upper, arg_max(price_date, place) AS var_date, count(*) AS tail_days,
    -v * weight * arg_max(daily_return, place) AS var_contribution_usd,
    -v * weight * avg(daily_return) AS cvar_contribution_usd
FROM ranked
WHERE place <= floor((1 - c) * n) + 1
GROUP BY portfolio_id, commodity_upper, v, weight
"""

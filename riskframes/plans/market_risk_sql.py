"""DuckDB SQL queries over the input tables for price series statistics and data quality checks."""

from riskframes.plans.layers_sql import (
    DAILY_RETURNS,
    PRICE_VOLATILITY,
    SILVER_PRICES,
    VALID_FX_QUOTES,
    VALID_QUOTES,
)

# SELECT list of return statistics. Expects columns `r` (return), `d` (deviation from the mean) and `drawdown`.
RETURN_PROFILE = """
    count(r) AS observations, avg(r) AS mean_return, 100 * sqrt(252) * stddev_samp(r) AS daily_volatility,
    if(count(r) >= 3 AND min(r) < max(r), avg(d ^ 3) / avg(d ^ 2) ^ 1.5, NULL) AS skewness,
    if(count(r) >= 3 AND min(r) < max(r), avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3, NULL) AS kurtosis,
    100 * max(drawdown) AS max_drawdown_pct
"""

SERIES_RISK_METRICS = f"""
WITH recent AS (
    SELECT *, row_number() OVER (PARTITION BY commodity_upper ORDER BY price_date DESC) AS age,
        if(age <= 252, daily_return, NULL) AS r
    FROM ({PRICE_VOLATILITY})
    WHERE price_date <= '2025-06-30'
    QUALIFY age <= 253
)
SELECT commodity_upper, DATE '2025-06-30' AS calculation_date, 252 AS window_days, {RETURN_PROFILE}
FROM (
    SELECT *, r - avg(r) OVER (PARTITION BY commodity_upper) AS d,
        1 - price / max(price) OVER (PARTITION BY commodity_upper ORDER BY price_date) AS drawdown
    FROM recent
)
GROUP BY commodity_upper
"""

PRICE_VOLATILITY_SUMMARY = f"""
SELECT commodity_upper, count(*) AS data_points, round(avg(daily_return), 6) AS avg_daily_return,
    round(stddev_samp(daily_return), 6) AS daily_vol, round(stddev_samp(daily_return) * sqrt(252), 4) AS annualized_vol,
    round(min(daily_return), 6) AS min_return, round(max(daily_return), 6) AS max_return,
    round(arg_max(price, price_date) - arg_min(price, price_date), 2) AS price_change
FROM ({PRICE_VOLATILITY})
GROUP BY commodity_upper
"""

FX_RATE_SUMMARY = f"""
SELECT currency, round(avg(rate_to_usd), 4) AS avg_fx_rate, round(min(rate_to_usd), 4) AS min_fx_rate,
    round(max(rate_to_usd), 4) AS max_fx_rate, count(DISTINCT price_date) AS data_points
FROM ({VALID_FX_QUOTES})
WHERE price_date >= '2025-05-31'
GROUP BY currency
"""

MAX_DRAWDOWN = f"""
WITH days AS (
    SELECT *, max(price) OVER (PARTITION BY commodity_upper ORDER BY price_date) AS peak, (peak - price) / peak AS fall
    FROM ({SILVER_PRICES})
),
troughs AS (
    SELECT commodity_upper, fall AS max_drawdown, peak AS lost_peak, if(fall > 0, price_date, NULL) AS trough_date
    FROM days
    QUALIFY row_number() OVER (PARTITION BY commodity_upper ORDER BY fall DESC, price_date) = 1
)
SELECT commodity_upper, max_drawdown,
    max(price_date) FILTER (price_date < trough_date AND price = lost_peak) AS peak_date, trough_date,
    min(price_date) FILTER (price_date > trough_date AND price >= lost_peak) AS recovery_date
FROM troughs JOIN days USING (commodity_upper)
GROUP BY ALL
"""

EWMA_VOLATILITY = f"""
SELECT commodity_upper, price_date,
    sqrt(list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square)) AS ewma_volatility,
    price * 1.65 * ewma_volatility AS var_95_per_tonne
FROM (
    SELECT *, list(daily_return ^ 2) OVER (PARTITION BY commodity_upper ORDER BY price_date) AS squares
    FROM ({DAILY_RETURNS})
)
"""

METAL_PROXY_BETAS = f"""
WITH moves AS ({DAILY_RETURNS})
SELECT *, row_number() OVER (PARTITION BY commodity_upper ORDER BY correlation DESC, metal) = 1 AS is_best
FROM (
    SELECT own.commodity_upper, metals.commodity_upper AS metal, count(*) AS observations,
        corr(own.daily_return, metals.daily_return) AS correlation,
        regr_slope(own.daily_return, metals.daily_return) AS beta
    FROM moves AS own JOIN moves AS metals USING (price_date)
    WHERE metals.commodity_upper IN (SELECT upper(commodity_name) FROM margin_schedule)
        AND metals.commodity_upper <> own.commodity_upper
    GROUP BY ALL
    HAVING count(*) >= 60 AND count(DISTINCT own.daily_return) > 1 AND count(DISTINCT metals.daily_return) > 1
)
"""

QUOTE_CONFLICTS = f"""
SELECT commodity_upper, price_date, count(*) AS quote_count, count(DISTINCT price) AS distinct_prices,
    count(DISTINCT source) AS distinct_sources, min(price) AS min_price, max(price) AS max_price,
    first(price ORDER BY ingestion_ts, price) AS kept_price,
    first(price ORDER BY ingestion_ts DESC, price) AS latest_price,
    100 * (latest_price - kept_price) / kept_price AS revision_pct
FROM ({VALID_QUOTES})
GROUP BY commodity_upper, price_date
HAVING distinct_prices > 1
"""

SERIES_GAPS = f"""
WITH days AS (SELECT *, dense_rank() OVER (ORDER BY price_date) AS market_day FROM ({SILVER_PRICES})),
runs AS (
    SELECT *, market_day - lag(market_day) OVER series - 1 AS gap,
        row_number() OVER series - row_number() OVER (PARTITION BY commodity_upper, price ORDER BY price_date) AS run
    FROM days
    WINDOW series AS (PARTITION BY commodity_upper ORDER BY price_date)
)
SELECT commodity_upper, min(price_date) AS first_date, max(price_date) AS last_date, count(*) AS quoted_days,
    max(market_day) - min(market_day) + 1 - count(*) AS missing_days, coalesce(max(gap), 0) AS longest_gap,
    (SELECT max(market_day) FROM days) - max(market_day) AS days_behind, max(run_length) AS longest_flat_run
FROM (SELECT *, count(*) OVER (PARTITION BY commodity_upper, price, run) AS run_length FROM runs)
GROUP BY commodity_upper
"""

PRICE_SPIKES = f"""
SELECT commodity_upper, price_date, price, lag(price) OVER series AS prev_price, lead(price) OVER series AS next_price,
    price / list_median([prev_price, price, next_price]) AS ratio
FROM ({SILVER_PRICES})
WINDOW series AS (PARTITION BY commodity_upper ORDER BY price_date)
QUALIFY prev_price + next_price IS NOT NULL AND (ratio >= 3 OR ratio <= 1 / 3)
"""

SOURCE_SCORECARD = f"""
WITH valid AS ({VALID_QUOTES}), contributed AS (
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY source, commodity_upper, price_date ORDER BY ingestion_ts, price) = 1
), judged AS (
    SELECT source, count(*) OVER day AS rivals, ingestion_ts = min(ingestion_ts) OVER day AS is_first,
        if(rivals >= 3, 100 * abs(price / median(price) OVER day - 1), NULL) AS deviation
    FROM contributed WINDOW day AS (PARTITION BY commodity_upper, price_date)
)
SELECT source, quotes, quotes - coalesce(valid_quotes, 0) AS invalid_quotes, count(rivals) AS contributions,
    count(*) FILTER (rivals = 1) AS sole_contributions, count(*) FILTER (is_first) AS first_contributions,
    count(deviation) AS compared, median(deviation) AS median_deviation_pct, avg(deviation) AS mean_deviation_pct,
    max(deviation) AS max_deviation_pct
FROM (SELECT source, count(*) AS quotes FROM commodity_prices WHERE source IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT source, count(*) AS valid_quotes FROM valid GROUP BY ALL) USING (source)
LEFT JOIN judged USING (source)
GROUP BY source, quotes, valid_quotes
"""

PRICE_BARS = """
WITH accepted AS (
    SELECT DISTINCT * REPLACE (coalesce(unit, 'USD/t') AS unit, coalesce(source, 'LME') AS source)
    FROM price_records
    WHERE price_id IS NOT NULL AND price_date IS NOT NULL AND isfinite(price_usd) AND price_usd > 0
        AND commodity IN ('Ni', 'Co', 'Li', 'MHP', 'Cu', 'Fe')
), usable AS (
    SELECT commodity, price_date, price_usd, ingested_at, unnest(['day', 'week', 'month']) AS period,
        if(isfinite(volume) AND volume > 0, volume, NULL) AS v,
        if(isfinite(open_usd) AND open_usd > 0, open_usd, NULL) AS o,
        if(isfinite(high_usd) AND high_usd > 0, high_usd, NULL) AS h,
        if(isfinite(low_usd) AND low_usd > 0, low_usd, NULL) AS l,
        if(isfinite(close_usd) AND close_usd > 0, close_usd, NULL) AS c
    FROM accepted
)
SELECT commodity, period, date_trunc(period, price_date)::DATE AS period_start, count(*) AS records,
    coalesce(sum(v), 0) AS volume, sum(v * price_usd) / sum(v) AS vwap_usd,
    any_value(o ORDER BY price_date, ingested_at, o) AS open_usd, max(h) AS high_usd, min(l) AS low_usd,
    any_value(c ORDER BY price_date DESC, ingested_at, c) AS close_usd
FROM usable GROUP BY ALL
"""

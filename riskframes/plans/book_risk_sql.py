"""Brute-force DuckDB reference queries for the trading book's risk reports, run against the input tables."""

from riskframes.plans.layers_sql import DAILY_RETURNS, SILVER_FX_RATES, SILVER_PRICES
from riskframes.plans.margins_sql import (
    MONTH_END_VALUATIONS,
    RATED_BOOK,
    SUMMARY,
    VALUATION,
    VALUED_BOOK,
)

COUNTERPARTY_EXPOSURE = f"""
SELECT counterparty, {SUMMARY},
    100 * total_notional_usd / nullif(fsum(total_notional_usd) OVER (), 0) AS book_share_pct,
    first(contract_id ORDER BY notional_usd DESC, contract_id) AS largest_contract_id
FROM ({VALUED_BOOK})
GROUP BY counterparty
"""

COUNTERPARTY_VAR = f"""
WITH book AS ({VALUED_BOOK}),
moves AS (
    SELECT commodity, price_date, daily_return
    FROM margin_schedule JOIN ({DAILY_RETURNS}) ON upper(commodity_name) = commodity_upper
    WHERE price_date <= '2025-06-30'
),
days AS (
    SELECT price_date FROM moves GROUP BY price_date HAVING count(*) = (SELECT count(*) FROM margin_schedule)
    ORDER BY price_date DESC LIMIT 500
),
outcomes AS (
    SELECT counterparty, fsum(notional_usd * coalesce(daily_return, 0)) AS outcome
    FROM (FROM book, days) LEFT JOIN moves USING (commodity, price_date)
    GROUP BY counterparty, price_date
),
tails AS (SELECT counterparty, list(outcome ORDER BY outcome)[1:count(*) // 100 + 1] AS tail FROM outcomes GROUP BY 1)
SELECT counterparty, total_notional_usd, total_margin_required_usd, (SELECT count(*) FROM days) AS scenarios,
    abs(tail[-1]) AS var_usd, abs(list_avg(tail)) AS cvar_usd,
    total_margin_required_usd / nullif(var_usd, 0) AS margin_cover
FROM (SELECT counterparty, {SUMMARY} FROM book GROUP BY counterparty) LEFT JOIN tails USING (counterparty)
"""

CURRENCY_EXPOSURE_RISK = f"""
WITH moves AS (
    SELECT currency, rate_to_usd / lag(rate_to_usd) OVER (PARTITION BY currency ORDER BY price_date) - 1 AS move
    FROM ({SILVER_FX_RATES})
    WHERE price_date <= '2025-06-30'
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY price_date DESC) <= 252
)
SELECT currency, contract_count, total_notional_usd, total_unrealized_pnl_usd,
    100 * total_notional_usd / nullif(fsum(total_notional_usd) OVER (), 0) AS share_pct,
    if(currency = 'USD', 0, deviation) AS fx_volatility,
    total_notional_usd * fx_volatility * 2.3263478740408408 AS fx_var_usd
FROM (SELECT currency, {SUMMARY} FROM ({VALUED_BOOK}) GROUP BY currency)
LEFT JOIN (SELECT currency, stddev_samp(move) AS deviation FROM moves GROUP BY currency) USING (currency)
"""

EXPOSURE_BREAKDOWN = f"""
SELECT coalesce(commodity, 'ALL') AS commodity, coalesce(contract_type, 'ALL') AS contract_type,
    coalesce(currency, 'ALL') AS currency, contract_count, margin_calls, counterparties,
    total_notional_usd, total_unrealized_pnl_usd, total_margin_required_usd
FROM (
    SELECT commodity, contract_type, currency, count(DISTINCT counterparty) AS counterparties, {SUMMARY}
    FROM ({VALUED_BOOK})
    GROUP BY CUBE (commodity, contract_type, currency)
)
"""

MATURITY_LADDER = f"""
SELECT commodity, date_trunc('month', maturity_date)::DATE AS maturity_month, count(*) AS contract_count,
    fsum(notional_volume_tonnes) AS tonnes, fsum(notional_usd) AS notional_usd,
    fsum(margin_required_usd) AS margin_released_usd,
    coalesce(fsum(margin_released_usd) OVER (
        PARTITION BY commodity ORDER BY maturity_month ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ), 0) AS margin_remaining_usd
FROM ({VALUED_BOOK})
WHERE maturity_date > '2025-06-30'
GROUP BY commodity, maturity_month
"""

STRESS_TEST = f"""
WITH shocked AS (
    SELECT price_shock_pct, fx_shock_pct, commodity, notional_volume_tonnes, strike_price_usd, base, buffer,
        margin_call_triggered AS called_today, price * (1 + price_shock_pct / 100) AS price,
        if(currency = 'USD', fx, fx * (1 + fx_shock_pct / 100)) AS fx
    FROM ({VALUED_BOOK}),
        (SELECT unnest([-30, -20, -10, 0, 10, 20, 30]) AS price_shock_pct),
        (SELECT unnest([-10, 0, 10]) AS fx_shock_pct)
)
SELECT price_shock_pct, fx_shock_pct, commodity, count(*) AS contract_count,
    count(*) FILTER (margin_call_triggered) AS margin_calls,
    count(*) FILTER (margin_call_triggered AND NOT called_today) AS new_calls,
    fsum(unrealized_pnl_usd) AS total_unrealized_pnl_usd, fsum(margin_required_usd) AS total_margin_required_usd
FROM (SELECT *, {VALUATION} FROM shocked)
GROUP BY ALL
"""

CALL_HEADROOM = f"""
SELECT contract_id, commodity, counterparty, price,
    strike_price_usd * fx / (fx + 0.05 * (base + buffer)) AS trigger_price,
    100 * (price - trigger_price) / price AS headroom_pct
FROM ({VALUED_BOOK})
WHERE strike_price_usd > 0 AND price > 0 AND base + buffer > 0
"""

SNAPSHOT_CHANGES = f"""
WITH valuations AS ({MONTH_END_VALUATIONS})
SELECT contract_id, june.commodity, round(june.pnl - may.pnl, 2) AS pnl_change_usd,
    round((june.mtm - may.mtm) * may.fx, 2) AS price_effect_usd,
    round(june.mtm * (june.fx - may.fx), 2) AS fx_effect_usd,
    round(june.margin - may.margin, 2) AS margin_change_usd,
    if(june.margin_call_triggered, if(may.margin_call_triggered, 'continuing', 'new'),
        if(may.margin_call_triggered, 'cleared', 'none')) AS call_state
FROM valuations AS may JOIN valuations AS june USING (contract_id)
WHERE may.calculation_date = '2025-05-31' AND june.calculation_date = '2025-06-30'
"""

CALL_LIFETIMES = f"""
WITH book AS ({RATED_BOOK}),
closes AS (
    SELECT commodity, price_date, first(price_usd ORDER BY ingested_at, price_usd) AS price
    FROM price_records WHERE isfinite(price_usd) AND price_usd > 0 AND price_date <= '2025-06-30' GROUP BY ALL
),
rates AS (
    SELECT currency, price_date, min(rate_to_usd) AS rate
    FROM fx_records WHERE isfinite(rate_to_usd) AND rate_to_usd > 0 AND currency <> 'USD' GROUP BY ALL
),
lives AS (FROM book JOIN closes USING (commodity) WHERE price_date BETWEEN contract_date AND maturity_date),
valued AS (
    SELECT contract_id, price_date, coalesce(rate, 1) AS fx, {VALUATION}
    FROM lives ASOF LEFT JOIN rates USING (currency, price_date)
),
runs AS (
    SELECT contract_id, count(*) AS days, count(*) FILTER (margin_call_triggered) AS calls,
        min(price_date) FILTER (margin_call_triggered) AS first_call,
        min(unrealized_pnl_usd) AS worst, max(margin_required_usd) AS peak
    FROM (
        SELECT *, count(*) FILTER (NOT margin_call_triggered) OVER (PARTITION BY contract_id ORDER BY price_date) AS run
        FROM valued
    )
    GROUP BY contract_id, run
)
SELECT contract_id, coalesce(sum(days), 0)::BIGINT AS valued_days, coalesce(sum(calls), 0)::BIGINT AS call_days,
    count(first_call) AS call_episodes, coalesce(max(calls), 0) AS longest_episode, min(first_call) AS first_call_date,
    min(worst) AS worst_pnl_usd, max(peak) AS peak_margin_usd
FROM book LEFT JOIN runs USING (contract_id)
GROUP BY contract_id
"""

MARK_VERIFICATION = f"""
SELECT commodity, price AS market_price, count(*) AS contract_count, count(*) - count(gap) AS unmarked,
    count(*) FILTER (abs(gap) > 0.02 * price) AS off_market,
    fsum(gap * notional_volume_tonnes) AS net_misstatement_usd,
    fsum(abs(gap) * notional_volume_tonnes) AS gross_misstatement_usd
FROM (SELECT *, if(current_price_usd > 0, current_price_usd - price, NULL) AS gap FROM ({VALUED_BOOK}))
WHERE NOT price_missing
GROUP BY ALL
"""

MARGIN_RATE_COVERAGE = f"""
SELECT commodity, base_rate, base_rate + buffer_rate AS total_rate, count(fall) AS periods,
    count(*) FILTER (fall > base_rate) AS beyond_base_rate,
    count(*) FILTER (fall > base_rate + buffer_rate) AS beyond_total_rate, max(fall) AS worst_fall
FROM margin_schedule JOIN (
    SELECT commodity_upper, if(count(*) OVER ahead = 5, 1 - min(price) OVER ahead / price, NULL) AS fall
    FROM ({SILVER_PRICES})
    WINDOW ahead AS (PARTITION BY commodity_upper ORDER BY price_date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
) ON upper(commodity_name) = commodity_upper
GROUP BY ALL
"""

VARIATION_MARGIN_LEDGER = f"""
WITH closes AS (
    SELECT commodity, price_date AS day, first(price_usd ORDER BY ingested_at, price_usd) AS price
    FROM price_records
    WHERE commodity IS NOT NULL AND isfinite(price_usd) AND price_usd > 0 AND price_date <= '2025-06-30'
    GROUP BY ALL
), rates AS (
    SELECT currency, price_date AS day, min(rate_to_usd) AS rate FROM fx_records
    WHERE currency <> 'USD' AND isfinite(rate_to_usd) AND rate_to_usd > 0 AND price_date IS NOT NULL
    GROUP BY ALL
), valued AS (
    SELECT contract_id, counterparty, day, coalesce(rate, 1) AS fx, {VALUATION}
    FROM (FROM ({RATED_BOOK}) JOIN (SELECT DISTINCT day FROM closes) ON day BETWEEN contract_date AND maturity_date)
    ASOF JOIN closes USING (commodity, day) ASOF LEFT JOIN rates USING (currency, day)
)
SELECT counterparty, day AS ledger_date, count(*) AS live_contracts,
    count(*) FILTER (margin_call_triggered) AS margin_calls, round(fsum(margin), 2) AS margin_required_usd,
    round(fsum(pnl - settled), 2) AS variation_margin_usd,
    round(fsum(if(margin_call_triggered, -pnl, 0)), 2) AS called_loss_usd
FROM (SELECT *, lag(pnl, 1, 0) OVER (PARTITION BY contract_id ORDER BY day) AS settled FROM valued)
GROUP BY ALL
"""

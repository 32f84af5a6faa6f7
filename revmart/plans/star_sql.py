"""Expected-result SQL (DuckDB dialect) for the star tables, used to test the builders.

Each constant reads the raw tables registered as views under their own names
and states what one star table holds, written independently of the Spark
code.  The load time is left out of the staged tables, since it is a run
parameter; tests check it separately.
"""

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _money(txt: str) -> str:
    """Plain decimal text to cents, rounding half away from zero on the third decimal digit."""
    frac = f"rpad(regexp_extract({txt}, '\\.([0-9]+)$', 1), 3, '0')"
    cents = (
        f"(TRY_CAST(regexp_extract({txt}, '^-?([0-9]+)', 1) AS HUGEINT) * 100"
        f" + CAST(substr({frac}, 1, 2) AS INTEGER)"
        f" + CASE WHEN substr({frac}, 3, 1) >= '5' THEN 1 ELSE 0 END)"
    )
    return (
        f"CASE WHEN regexp_full_match({txt}, '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST((CASE WHEN {txt} LIKE '-%' THEN -1 ELSE 1 END) * {cents} * 0.01::DECIMAL(3,2) "
        f"AS DECIMAL(18,2)) END"
    )


def _date(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d')::DATE END"
    )


def _timestamp(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')::TIMESTAMP END"
    )


def _div_cents(x: str, n: str) -> str:
    """x / n rounded half away from zero to cents, in exact integer arithmetic."""
    cents = f"abs(CAST(round(({x}) * 100) AS HUGEINT))"
    return (
        f"(sign({x}) * ((2 * {cents} + ({n})) // (2 * ({n}))) * 0.01::DECIMAL(3,2))::DECIMAL(18,2)"
    )


STG_BILLING_SUBSCRIPTIONS_VALUES_SQL = f"""
WITH t AS (
    SELECT *,
           trim(monthly_price_usd, {_WS}) AS m_txt,
           trim(annual_price_usd, {_WS}) AS a_txt
    FROM raw_billing_subscriptions
), p AS (
    SELECT *, CASE WHEN monthly_price_usd <> '' THEN {_money('m_txt')} END AS m_val FROM t
)
SELECT
    nullif(id, '') AS subscription_id,
    nullif(customer_id, '') AS customer_id,
    nullif(plan_id, '') AS plan_id,
    nullif(status, '') AS status,
    nullif(billing_cycle, '') AS billing_cycle,
    m_val AS monthly_price_usd,
    CASE WHEN a_txt = '' THEN (m_val * 12)::DECIMAL(18,2) ELSE {_money('a_txt')} END AS annual_price_usd,
    {_date('start_date')} AS start_date,
    {_date('cancelled_date')} AS cancelled_date,
    {_date('trial_start_date')} AS trial_start_date,
    {_date('trial_end_date')} AS trial_end_date
FROM p
"""

STG_CUSTOMERS_VALUES_SQL = f"""
SELECT nullif(customer_id, '') AS customer_id,
       nullif(customer_name, '') AS customer_name,
       nullif(country_code, '') AS country_code,
       nullif(customer_segment, '') AS customer_segment,
       nullif(industry, '') AS industry,
       {_timestamp('created_at')} AS created_at
FROM raw_customers
"""

STG_PLANS_VALUES_SQL = f"""
SELECT nullif(plan_id, '') AS plan_id,
       nullif(plan_name, '') AS plan_name,
       nullif(plan_tier, '') AS plan_tier,
       nullif(plan_category, '') AS plan_category,
       {_money(f"trim(base_monthly_price_usd, {_WS})")} AS base_monthly_price_usd,
       {_money(f"trim(base_annual_price_usd, {_WS})")} AS base_annual_price_usd,
       CASE WHEN regexp_full_match(trim(max_seats, {_WS}), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(max_seats, {_WS}) AS INTEGER) END AS max_seats,
       {_timestamp('created_at')} AS created_at
FROM raw_plans
"""

DIM_SUBSCRIPTIONS_SQL = f"""
WITH stg AS ({STG_BILLING_SUBSCRIPTIONS_VALUES_SQL})
SELECT subscription_id, customer_id, plan_id, status, billing_cycle,
       CASE WHEN billing_cycle = 'annual' THEN annual_price_usd END AS annual_price_usd,
       CASE WHEN billing_cycle = 'annual'
            THEN {_div_cents('annual_price_usd', '12')}
            ELSE monthly_price_usd END AS mrr_amount,
       start_date, cancelled_date,
       CAST(NULL AS VARCHAR) AS country_code
FROM stg
"""

DIM_CUSTOMERS_SQL = STG_CUSTOMERS_VALUES_SQL

DIM_PLANS_SQL = f"""
SELECT plan_id, plan_name, plan_tier, plan_category, base_monthly_price_usd, base_annual_price_usd
FROM ({STG_PLANS_VALUES_SQL})
"""

FCT_SUBSCRIPTION_EVENTS_SQL = f"""
WITH stg AS ({STG_BILLING_SUBSCRIPTIONS_VALUES_SQL}),
dsub AS ({DIM_SUBSCRIPTIONS_SQL}),
dcust AS ({DIM_CUSTOMERS_SQL}),
dplan AS ({DIM_PLANS_SQL}),
j AS (
    SELECT stg.*,
           CASE WHEN stg.billing_cycle = 'annual'
                THEN {_div_cents('stg.annual_price_usd', '12')}
                ELSE stg.monthly_price_usd END AS mrr,
           CASE WHEN stg.billing_cycle = 'annual' THEN stg.annual_price_usd END AS arr,
           coalesce(dc.country_code, ds.country_code) AS country,
           dc.customer_segment, dp.plan_tier, dp.plan_category
    FROM stg
    LEFT JOIN dsub ds ON stg.subscription_id = ds.subscription_id
    LEFT JOIN dcust dc ON stg.customer_id = dc.customer_id
    LEFT JOIN dplan dp ON stg.plan_id = dp.plan_id
)
SELECT subscription_id || '_new' AS event_id, subscription_id, customer_id, plan_id,
       start_date AS event_date,
       CASE WHEN trial_end_date IS NOT NULL THEN 'trial_conversion' ELSE 'new_subscription' END AS event_type,
       billing_cycle, mrr AS mrr_amount, arr AS arr_amount, mrr AS mrr_delta,
       country AS country_code, customer_segment, plan_tier, plan_category
FROM j
UNION ALL
SELECT subscription_id || '_cancel', subscription_id, customer_id, plan_id,
       cancelled_date, 'cancellation', billing_cycle, mrr, arr, (-mrr)::DECIMAL(18,2),
       country, customer_segment, plan_tier, plan_category
FROM j WHERE cancelled_date IS NOT NULL
"""

# The fact as first published: '' is a value, dates stay raw text, a blank
# monthly price reads as 0.00.
FCT_SUBSCRIPTION_EVENTS_BLANK_AS_TEXT_SQL = f"""
WITH stg AS (
    SELECT id AS subscription_id, customer_id, plan_id, billing_cycle,
           CASE WHEN monthly_price_usd = '' THEN 0::DECIMAL(18,2)
                ELSE {_money(f"trim(monthly_price_usd, {_WS})")} END AS m_val,
           annual_price_usd AS a_raw, start_date, cancelled_date, trial_end_date
    FROM raw_billing_subscriptions
), s AS (
    SELECT *,
           CASE WHEN trim(a_raw, {_WS}) = '' THEN (m_val * 12)::DECIMAL(18,2)
                ELSE {_money(f"trim(a_raw, {_WS})")} END AS annual_price_usd
    FROM stg
), j AS (
    SELECT s.*,
           CASE WHEN s.billing_cycle = 'annual'
                THEN {_div_cents('s.annual_price_usd', '12')}
                ELSE s.m_val END AS mrr,
           CASE WHEN s.billing_cycle = 'annual' THEN s.annual_price_usd END AS arr,
           dc.country_code AS country, dc.customer_segment, dp.plan_tier, dp.plan_category
    FROM s
    LEFT JOIN (SELECT id FROM raw_billing_subscriptions) ds ON s.subscription_id = ds.id
    LEFT JOIN raw_customers dc ON s.customer_id = dc.customer_id
    LEFT JOIN raw_plans dp ON s.plan_id = dp.plan_id
)
SELECT subscription_id || '_new' AS event_id, subscription_id, customer_id, plan_id,
       start_date AS event_date,
       CASE WHEN trial_end_date IS NOT NULL THEN 'trial_conversion' ELSE 'new_subscription' END AS event_type,
       billing_cycle, mrr AS mrr_amount, arr AS arr_amount, mrr AS mrr_delta,
       country AS country_code, customer_segment, plan_tier, plan_category
FROM j
UNION ALL
SELECT subscription_id || '_cancel', subscription_id, customer_id, plan_id,
       cancelled_date, 'cancellation', billing_cycle, mrr, arr, (-mrr)::DECIMAL(18,2),
       country, customer_segment, plan_tier, plan_category
FROM j WHERE cancelled_date IS NOT NULL
"""

MART_ARR_SQL = f"""
WITH f AS ({FCT_SUBSCRIPTION_EVENTS_SQL})
SELECT strftime(event_date, '%Y') AS year_key, plan_id, country_code,
       CAST(count(DISTINCT subscription_id) AS BIGINT) AS active_subscription_count,
       sum(arr_amount)::DECIMAL(18,2) AS total_arr_usd,
       CASE WHEN count(DISTINCT subscription_id) > 0
            THEN {_div_cents('sum(arr_amount)', 'count(DISTINCT subscription_id)')}
       END AS avg_arr_per_subscription_usd,
       make_date(CAST(strftime(event_date, '%Y') AS INTEGER), 12, 31) AS snapshot_date
FROM f
WHERE billing_cycle = 'annual'
  AND event_type IN ('new_subscription', 'trial_conversion')
  AND arr_amount IS NOT NULL
GROUP BY 1, 2, 3
"""

MART_REVENUE_SUMMARY_SQL = f"""
WITH f AS ({FCT_SUBSCRIPTION_EVENTS_SQL})
SELECT strftime(event_date, '%Y') AS year_key, strftime(event_date, '%Y-%m') AS month_key,
       plan_tier, plan_category, country_code, customer_segment,
       CAST(count(DISTINCT subscription_id) AS BIGINT) AS active_subscriptions,
       sum(mrr_amount)::DECIMAL(18,2) AS total_mrr_usd,
       sum(coalesce(arr_amount, 0))::DECIMAL(18,2) AS total_arr_usd
FROM f
WHERE event_type IN ('new_subscription', 'trial_conversion')
GROUP BY 1, 2, 3, 4, 5, 6
"""

"""Expected-result SQL (DuckDB dialect) for the star reports and snapshots.

Written the plain, brute-force way (period-end snapshots join every row to a
calendar), independently of the Spark code, to test it on small tables.
"""

from revmart.plans.star_sql import (
    DIM_CUSTOMERS_SQL,
    DIM_PLANS_SQL,
    DIM_SUBSCRIPTIONS_SQL,
    FCT_SUBSCRIPTION_EVENTS_SQL,
    MART_ARR_SQL,
    MART_REVENUE_SUMMARY_SQL,
    STG_BILLING_SUBSCRIPTIONS_VALUES_SQL,
    _div_cents,
)

_STARTS = "event_type IN ('new_subscription', 'trial_conversion')"


def _month_ends(first: str = "2021-01", last: str = "2025-12") -> str:
    return (
        f"SELECT strftime(m, '%Y-%m') AS month_key, last_day(m) AS e, m AS month_start "
        f"FROM range(DATE '{first}-01', DATE '{last}-01' + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)"
    )


MART_MRR_SQL = f"""
WITH f AS ({FCT_SUBSCRIPTION_EVENTS_SQL})
SELECT strftime(event_date, '%Y-%m') AS month_key, plan_id, country_code,
       CAST(count(DISTINCT subscription_id) AS BIGINT) AS subscriptions,
       coalesce(sum(mrr_amount), 0)::DECIMAL(28,2) AS total_mrr_usd,
       (coalesce(sum(mrr_amount), 0) * 12)::DECIMAL(28,2) AS arr_from_mrr_usd,
       sum(coalesce(arr_amount, 0))::DECIMAL(28,2) AS booked_arr_usd
FROM f WHERE {_STARTS}
GROUP BY 1, 2, 3
"""

MRR_MONTH_END_SQL = f"""
WITH d AS ({DIM_SUBSCRIPTIONS_SQL}), cal AS ({_month_ends()})
SELECT cal.month_key,
       CAST(count(DISTINCT d.subscription_id) AS BIGINT) AS active_subscriptions,
       coalesce(sum(d.mrr_amount), 0)::DECIMAL(28,2) AS mrr_usd,
       coalesce(sum(d.annual_price_usd), 0)::DECIMAL(28,2) AS arr_usd
FROM cal LEFT JOIN d
  ON d.start_date IS NOT NULL AND d.start_date <= cal.e
 AND (d.cancelled_date IS NULL OR d.cancelled_date > cal.e)
GROUP BY cal.month_key
"""

ARR_YEAR_END_SQL = f"""
WITH d AS ({DIM_SUBSCRIPTIONS_SQL}),
yrs AS (SELECT y::INTEGER AS year_key, make_date(y::INTEGER, 12, 31) AS e FROM range(2021, 2026) t(y))
SELECT yrs.year_key, d.plan_id,
       CAST(count(DISTINCT d.subscription_id) AS BIGINT) AS active_subscriptions,
       sum(d.annual_price_usd)::DECIMAL(28,2) AS total_arr_usd
FROM yrs JOIN d
  ON d.billing_cycle = 'annual' AND d.annual_price_usd IS NOT NULL
 AND d.start_date IS NOT NULL AND d.start_date <= yrs.e
 AND (d.cancelled_date IS NULL OR d.cancelled_date > yrs.e)
GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
WITH d AS (SELECT * FROM ({DIM_SUBSCRIPTIONS_SQL}) WHERE subscription_id IS NOT NULL AND start_date IS NOT NULL),
cohorts AS (SELECT DISTINCT strftime(start_date, '%Y-%m') AS cohort_month, subscription_id FROM d),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
cal AS ({_month_ends('1900-01')}),
grid AS (SELECT s.cohort_month, s.cohort_size, cal.month_key, cal.e
         FROM sizes s JOIN cal ON cal.month_key >= s.cohort_month),
act AS (
    SELECT g.cohort_month, g.month_key, count(DISTINCT c.subscription_id) AS active
    FROM grid g JOIN cohorts c ON c.cohort_month = g.cohort_month
    WHERE EXISTS (SELECT 1 FROM d WHERE d.subscription_id = c.subscription_id AND d.start_date <= g.e
                  AND (d.cancelled_date IS NULL OR d.cancelled_date > g.e))
    GROUP BY 1, 2
)
SELECT g.cohort_month, g.month_key, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.active, 0) AS BIGINT) AS active_subscriptions,
       coalesce(a.active, 0)::DOUBLE / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON a.cohort_month = g.cohort_month AND a.month_key = g.month_key
"""

CHURN_RATE_MONTHLY_SQL = f"""
WITH d AS (SELECT * FROM ({DIM_SUBSCRIPTIONS_SQL}) WHERE subscription_id IS NOT NULL),
cal AS ({_month_ends()}),
state AS (
    SELECT cal.month_key, ids.subscription_id,
           bool_or(d.start_date IS NOT NULL AND d.start_date <= cal.month_start - INTERVAL 1 DAY
                   AND (d.cancelled_date IS NULL OR d.cancelled_date > cal.month_start - INTERVAL 1 DAY)) AS at_start,
           bool_or(d.start_date IS NOT NULL AND d.start_date <= cal.e
                   AND (d.cancelled_date IS NULL OR d.cancelled_date > cal.e)) AS at_end
    FROM cal CROSS JOIN (SELECT DISTINCT subscription_id FROM d) ids
    JOIN d ON d.subscription_id = ids.subscription_id
    GROUP BY 1, 2
)
SELECT month_key,
       CAST(count_if(at_start) AS BIGINT) AS active_at_start,
       CAST(count_if(at_start AND NOT at_end) AS BIGINT) AS churned,
       CASE WHEN count_if(at_start) > 0 THEN count_if(at_start AND NOT at_end)::DOUBLE / count_if(at_start) END
           AS churn_rate
FROM state GROUP BY month_key
"""

CUSTOMER_ARR_ROLLUP_SQL = f"""
WITH d AS ({DIM_SUBSCRIPTIONS_SQL})
SELECT customer_id,
       CAST(count(DISTINCT subscription_id) AS BIGINT) AS active_subscriptions,
       coalesce(sum(mrr_amount), 0)::DECIMAL(28,2) AS mrr_usd,
       coalesce(sum(annual_price_usd), 0)::DECIMAL(28,2) AS arr_usd
FROM d
WHERE start_date IS NOT NULL AND start_date <= DATE '2025-12-31'
  AND (cancelled_date IS NULL OR cancelled_date > DATE '2025-12-31')
GROUP BY customer_id
"""

TRIAL_CONVERSION_MONTHLY_SQL = f"""
WITH f AS (SELECT * FROM ({FCT_SUBSCRIPTION_EVENTS_SQL}) WHERE {_STARTS} AND event_date IS NOT NULL)
SELECT strftime(event_date, '%Y-%m') AS month_key,
       CAST(count(DISTINCT subscription_id) AS BIGINT) AS starts,
       CAST(count(DISTINCT CASE WHEN event_type = 'trial_conversion' THEN subscription_id END) AS BIGINT)
           AS trial_conversions,
       CASE WHEN count(DISTINCT subscription_id) > 0
            THEN count(DISTINCT CASE WHEN event_type = 'trial_conversion' THEN subscription_id END)::DOUBLE
                 / count(DISTINCT subscription_id) END AS trial_share
FROM f GROUP BY 1
"""

MRR_BRIDGE_MONTHLY_SQL = f"""
WITH f AS (SELECT * FROM ({FCT_SUBSCRIPTION_EVENTS_SQL}) WHERE event_date IS NOT NULL)
SELECT strftime(event_date, '%Y-%m') AS month_key,
       CAST(count_if({_STARTS}) AS BIGINT) AS new_events,
       CAST(count_if(event_type = 'cancellation') AS BIGINT) AS cancellations,
       coalesce(sum(CASE WHEN {_STARTS} THEN mrr_delta END), 0)::DECIMAL(28,2) AS new_mrr_usd,
       coalesce(-sum(CASE WHEN event_type = 'cancellation' THEN mrr_delta END), 0)::DECIMAL(28,2) AS churned_mrr_usd,
       (coalesce(sum(CASE WHEN {_STARTS} THEN mrr_delta END), 0)
        + coalesce(sum(CASE WHEN event_type = 'cancellation' THEN mrr_delta END), 0))::DECIMAL(28,2) AS net_mrr_usd
FROM f GROUP BY 1
"""

CANCELLED_WITHOUT_DATE_SQL = f"""
SELECT subscription_id, customer_id, plan_id, status, start_date
FROM ({STG_BILLING_SUBSCRIPTIONS_VALUES_SQL})
WHERE status = 'cancelled' AND cancelled_date IS NULL
"""

CHECK_ARR_AMOUNT_SQL = f"""
WITH f AS ({FCT_SUBSCRIPTION_EVENTS_SQL}), s AS ({STG_BILLING_SUBSCRIPTIONS_VALUES_SQL})
SELECT f.event_id, f.subscription_id, f.event_type, f.arr_amount, s.annual_price_usd
FROM f JOIN s ON f.subscription_id = s.subscription_id
WHERE f.billing_cycle = 'annual' AND f.arr_amount IS DISTINCT FROM s.annual_price_usd
"""

RECONCILE_ARR_SQL = f"""
WITH m AS ({MART_ARR_SQL}), a AS ({ARR_YEAR_END_SQL}),
yrs AS (SELECT y::INTEGER AS year_key FROM range(2021, 2026) t(y))
SELECT yrs.year_key,
       coalesce((SELECT sum(total_arr_usd) FROM m WHERE CAST(m.year_key AS INTEGER) = yrs.year_key), 0)::DECIMAL(28,2)
           AS booked_arr_usd,
       coalesce((SELECT sum(total_arr_usd) FROM a WHERE a.year_key = yrs.year_key), 0)::DECIMAL(28,2)
           AS active_arr_usd,
       (coalesce((SELECT sum(total_arr_usd) FROM m WHERE CAST(m.year_key AS INTEGER) = yrs.year_key), 0)
        - coalesce((SELECT sum(total_arr_usd) FROM a WHERE a.year_key = yrs.year_key), 0))::DECIMAL(28,2)
           AS difference_usd
FROM yrs
"""

FACT_ORPHAN_REFERENCES_SQL = f"""
WITH f AS ({FCT_SUBSCRIPTION_EVENTS_SQL}), c AS ({DIM_CUSTOMERS_SQL}), p AS ({DIM_PLANS_SQL})
SELECT event_id, subscription_id, customer_id, plan_id, 'customer' AS missing_ref FROM f
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = f.customer_id)
UNION ALL
SELECT event_id, subscription_id, customer_id, plan_id, 'plan' FROM f
WHERE plan_id IS NULL OR NOT EXISTS (SELECT 1 FROM p WHERE p.plan_id = f.plan_id)
"""

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

INVALID_PRICE_ROWS_SQL = f"""
SELECT nullif(id, '') AS subscription_id, 'monthly_price_usd' AS field_name, monthly_price_usd AS raw_value
FROM raw_billing_subscriptions
WHERE trim(monthly_price_usd, {_WS}) <> ''
  AND NOT regexp_full_match(trim(monthly_price_usd, {_WS}), '-?[0-9]+(\\.[0-9]+)?')
UNION ALL
SELECT nullif(id, ''), 'annual_price_usd', annual_price_usd
FROM raw_billing_subscriptions
WHERE trim(annual_price_usd, {_WS}) <> ''
  AND NOT regexp_full_match(trim(annual_price_usd, {_WS}), '-?[0-9]+(\\.[0-9]+)?')
"""

_RAW_COLUMNS = [
    "id", "customer_id", "plan_id", "status", "billing_cycle", "monthly_price_usd",
    "annual_price_usd", "start_date", "cancelled_date", "trial_start_date", "trial_end_date",
    "created_at", "updated_at",
]

RAW_SUBSCRIPTIONS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count_if({c} IS NOT NULL AND trim({c}, {_WS}) = '') AS BIGINT) AS blank_rows, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM raw_billing_subscriptions"
    for c in _RAW_COLUMNS
)

MART_ARR_YEARLY_ROLLUP_SQL = f"""
WITH m AS ({MART_ARR_SQL})
SELECT year_key, CAST(sum(active_subscription_count) AS BIGINT) AS subscription_count,
       sum(total_arr_usd)::DECIMAL(28,2) AS total_arr_usd,
       CASE WHEN sum(active_subscription_count) > 0
            THEN {_div_cents('sum(total_arr_usd)', 'sum(active_subscription_count)')}::DECIMAL(28,2) END
           AS avg_arr_per_subscription_usd
FROM m GROUP BY year_key
"""


def _dup_keys(table: str, sql: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS key_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM ({sql}) x WHERE x.{key} IS NOT DISTINCT FROM t.{key}))
            AS BIGINT) AS distinct_versions
FROM ({sql}) t GROUP BY {key} HAVING count(*) > 1
"""


DIMENSION_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join([
    _dup_keys("dim_subscriptions", DIM_SUBSCRIPTIONS_SQL, "subscription_id"),
    _dup_keys("dim_customers", DIM_CUSTOMERS_SQL, "customer_id"),
    _dup_keys("dim_plans", DIM_PLANS_SQL, "plan_id"),
])

SUMMARY_GRAIN_CONFLICTS_SQL = f"""
SELECT year_key, month_key, plan_tier, country_code, customer_segment,
       CAST(count(*) AS BIGINT) AS summary_rows
FROM ({MART_REVENUE_SUMMARY_SQL})
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1
"""

DIM_SUBSCRIPTIONS_WITH_COUNTRY_SQL = f"""
WITH d AS ({DIM_SUBSCRIPTIONS_SQL}), c AS ({DIM_CUSTOMERS_SQL})
SELECT d.subscription_id, d.customer_id, d.plan_id, d.status, d.billing_cycle, d.annual_price_usd,
       d.mrr_amount, d.start_date, d.cancelled_date, c.country_code
FROM d LEFT JOIN c ON d.customer_id = c.customer_id
"""

SCD1_CUSTOMER_MERGE_SQL = f"""
WITH dim AS ({DIM_CUSTOMERS_SQL}),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, change_source DESC NULLS LAST, country_code DESC NULLS LAST,
                 customer_segment DESC NULLS LAST, industry DESC NULLS LAST, customer_name DESC NULLS LAST) AS rn
    FROM customer_updates WHERE updated_at IS NOT NULL
), chg AS (SELECT * FROM ranked WHERE rn = 1)
SELECT customer_id, customer_name, country_code, customer_segment, industry, CAST(NULL AS TIMESTAMP) AS updated_at
FROM dim WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM chg)
UNION ALL
SELECT customer_id, customer_name, country_code, customer_segment, industry, updated_at FROM chg
"""

_QUALITY_PARTS = {
    "stg_id_unique": "SELECT count(*) FROM (SELECT subscription_id FROM stg GROUP BY 1 HAVING count(*) > 1)",
    "stg_id_not_null": "SELECT count(*) FROM stg WHERE subscription_id IS NULL",
    "stg_cycle_accepted":
        "SELECT count(*) FROM stg WHERE billing_cycle IS NOT NULL AND billing_cycle NOT IN ('monthly', 'annual')",
    "stg_annual_has_price": "SELECT count(*) FROM stg WHERE billing_cycle = 'annual' AND annual_price_usd IS NULL",
    "dim_sub_id_unique": "SELECT count(*) FROM (SELECT subscription_id FROM dsub GROUP BY 1 HAVING count(*) > 1)",
    "dim_sub_id_not_null": "SELECT count(*) FROM dsub WHERE subscription_id IS NULL",
    "fct_monthly_arr_null": "SELECT count(*) FROM f WHERE billing_cycle = 'monthly' AND arr_amount IS NOT NULL",
    "dim_cust_id_unique": "SELECT count(*) FROM (SELECT customer_id FROM dc GROUP BY 1 HAVING count(*) > 1)",
    "dim_cust_id_not_null": "SELECT count(*) FROM dc WHERE customer_id IS NULL",
    "dim_cust_country_not_null": "SELECT count(*) FROM dc WHERE country_code IS NULL",
    "dim_plan_id_unique": "SELECT count(*) FROM (SELECT plan_id FROM dp GROUP BY 1 HAVING count(*) > 1)",
    "dim_plan_tier_not_null": "SELECT count(*) FROM dp WHERE plan_tier IS NULL",
    "fct_customer_exists": "SELECT count(*) FROM f LEFT JOIN (SELECT DISTINCT customer_id FROM dc) x "
                           "ON f.customer_id = x.customer_id WHERE x.customer_id IS NULL",
    "fct_plan_exists": "SELECT count(*) FROM f LEFT JOIN (SELECT DISTINCT plan_id FROM dp) x "
                       "ON f.plan_id = x.plan_id WHERE x.plan_id IS NULL",
    "fct_country_not_null": "SELECT count(*) FROM f WHERE country_code IS NULL",
    "summary_grain_unique": "SELECT count(*) FROM (SELECT 1 FROM ms GROUP BY year_key, month_key, plan_tier, "
                            "country_code, customer_segment HAVING count(*) > 1)",
}

_STAR_TABLES = f"""
WITH stg AS ({STG_BILLING_SUBSCRIPTIONS_VALUES_SQL}), dsub AS ({DIM_SUBSCRIPTIONS_SQL}),
dc AS ({DIM_CUSTOMERS_SQL}), dp AS ({DIM_PLANS_SQL}), f AS ({FCT_SUBSCRIPTION_EVENTS_SQL}),
ms AS ({MART_REVENUE_SUMMARY_SQL})
"""

QUALITY_REPORT_SQL = _STAR_TABLES + "SELECT check_name, violations, violations = 0 AS passed FROM (\n" + \
    "\nUNION ALL\n".join(f"SELECT '{k}' AS check_name, CAST(({v}) AS BIGINT) AS violations"
                         for k, v in _QUALITY_PARTS.items()) + "\n)"

_CONTRACT_PARTS = {}
for _t, _alias, _k in (("stg_billing_subscriptions", "stg", "subscription_id"),
                       ("dim_subscriptions", "dsub", "subscription_id"),
                       ("dim_customers", "dc", "customer_id"), ("dim_plans", "dp", "plan_id"),
                       ("fct_subscription_events", "f", "event_id")):
    _CONTRACT_PARTS[f"{_t}.pk_unique"] = f"SELECT count(*) FROM (SELECT {_k} FROM {_alias} GROUP BY 1 HAVING count(*) > 1)"
    _CONTRACT_PARTS[f"{_t}.pk_not_null"] = f"SELECT count(*) FROM {_alias} WHERE {_k} IS NULL"
_CONTRACT_PARTS["stg_billing_subscriptions.status_values"] = \
    "SELECT count(*) FROM stg WHERE status IS NOT NULL AND status NOT IN ('active', 'cancelled')"
_CONTRACT_PARTS["stg_billing_subscriptions.cycle_values"] = \
    "SELECT count(*) FROM stg WHERE billing_cycle IS NOT NULL AND billing_cycle NOT IN ('monthly', 'annual')"
for _n, _alias, _k in (("fk_customer", "dc", "customer_id"), ("fk_plan", "dp", "plan_id"),
                       ("fk_subscription", "dsub", "subscription_id")):
    _CONTRACT_PARTS[f"fct_subscription_events.{_n}"] = \
        f"SELECT count(*) FROM f WHERE {_k} IS NULL OR {_k} NOT IN (SELECT {_k} FROM {_alias} WHERE {_k} IS NOT NULL)"

CHECK_CONTRACT_SQL = _STAR_TABLES + "SELECT check_name, violations, violations = 0 AS passed FROM (\n" + \
    "\nUNION ALL\n".join(f"SELECT '{k}' AS check_name, CAST(({v}) AS BIGINT) AS violations"
                         for k, v in _CONTRACT_PARTS.items()) + "\n)"

# Customer text survives a CSV export and read-back unchanged.
CSV_ROUND_TRIP_SQL = """
SELECT customer_id, customer_name, country_code, customer_segment, industry, created_at FROM raw_customers
"""

# Annual prices of annual dimension rows per plan, sorted, to rank the percentile estimates.
ANNUAL_PRICES_BY_PLAN_SQL = f"""
SELECT plan_id, list(annual_price_usd ORDER BY annual_price_usd) AS prices
FROM ({DIM_SUBSCRIPTIONS_SQL})
WHERE billing_cycle = 'annual' AND annual_price_usd IS NOT NULL
GROUP BY plan_id
"""

MRR_CHURN_BY_SEGMENT_SQL = f"""
SELECT strftime(event_date, '%Y-%m') AS month_key, customer_segment, plan_tier,
       CAST(count(*) AS BIGINT) AS cancellations,
       CAST(count(DISTINCT subscription_id) AS BIGINT) AS subscriptions,
       coalesce(-sum(mrr_delta), 0)::DECIMAL(28,2) AS churned_mrr_usd,
       coalesce(sum(arr_amount), 0)::DECIMAL(28,2) AS churned_arr_usd
FROM ({FCT_SUBSCRIPTION_EVENTS_SQL})
WHERE event_type = 'cancellation' AND event_date IS NOT NULL
GROUP BY 1, 2, 3
"""

ARR_WATERFALL_YEARLY_SQL = f"""
WITH d AS (SELECT * FROM ({DIM_SUBSCRIPTIONS_SQL})
           WHERE billing_cycle = 'annual' AND annual_price_usd IS NOT NULL AND start_date IS NOT NULL),
yrs AS (SELECT y::INTEGER AS year_key, make_date(y::INTEGER, 12, 31) AS e, make_date(y::INTEGER - 1, 12, 31) AS p
        FROM range(2021, 2026) t(y)),
flags AS (SELECT yrs.year_key, d.annual_price_usd AS a,
                 d.start_date <= yrs.p AND (d.cancelled_date IS NULL OR d.cancelled_date > yrs.p) AS was,
                 d.start_date <= yrs.e AND (d.cancelled_date IS NULL OR d.cancelled_date > yrs.e) AS is_now,
                 year(d.start_date) AS y0,
                 CASE WHEN d.cancelled_date IS NOT NULL THEN year(d.cancelled_date) END AS y1
          FROM yrs CROSS JOIN d)
SELECT year_key,
       coalesce(sum(CASE WHEN was THEN a END), 0)::DECIMAL(28,2) AS opening_arr_usd,
       coalesce(sum(CASE WHEN y0 = year_key AND (y1 IS NULL OR y1 > y0) THEN a END), 0)::DECIMAL(28,2) AS new_arr_usd,
       coalesce(sum(CASE WHEN y1 = year_key AND y1 > y0 THEN a END), 0)::DECIMAL(28,2) AS churned_arr_usd,
       coalesce(sum(CASE WHEN is_now THEN a END), 0)::DECIMAL(28,2) AS closing_arr_usd
FROM flags GROUP BY year_key
"""

CUSTOMER_SCD2_HISTORY_SQL = f"""
WITH dim AS (SELECT * FROM ({DIM_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL),
initial AS (
    SELECT customer_id, customer_name, country_code, customer_segment, industry, created_at AS valid_from,
           0 AS kind, 'dimension' AS source
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
              ORDER BY created_at DESC NULLS LAST, customer_name DESC NULLS LAST, country_code DESC NULLS LAST,
                       customer_segment DESC NULLS LAST, industry DESC NULLS LAST) AS rn FROM dim)
    WHERE rn = 1),
changes AS (
    SELECT customer_id, customer_name, country_code, customer_segment, industry, updated_at AS valid_from,
           1 AS kind, change_source AS source
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at
              ORDER BY change_source DESC NULLS LAST, country_code DESC NULLS LAST,
                       customer_segment DESC NULLS LAST, industry DESC NULLS LAST,
                       customer_name DESC NULLS LAST) AS rn
          FROM customer_updates WHERE updated_at IS NOT NULL)
    WHERE rn = 1),
v AS (SELECT * FROM initial UNION ALL SELECT * FROM changes)
SELECT customer_id, customer_name, country_code, customer_segment, industry,
       CASE WHEN kind = 1 OR lead(kind) OVER w IS NULL OR valid_from <= lead(valid_from) OVER w
            THEN valid_from END AS valid_from,
       lead(valid_from) OVER w AS valid_to,
       lead(kind) OVER w IS NULL AS is_current, source
FROM v
WINDOW w AS (PARTITION BY customer_id ORDER BY kind ASC, valid_from ASC NULLS FIRST)
"""

"""Expected-result SQL (DuckDB dialect) for the vault tables and reports.

Written with window functions and correlated subqueries, independently of
the Spark code, to test it on small tables.  Money from the landing table's
doubles is read through its shortest decimal text, then rounded half up.
"""


def _money(c: str) -> str:
    return f"round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,10)), 2)::DECIMAL(18,2)"


VAULT_STAGING_SQL = f"""
SELECT subscription_id, user_id, plan_code, status, billing_cycle,
       {_money('annual_price_usd')} AS annual_price_usd, {_money('mrr_amount')} AS mrr_amount,
       start_date, cancelled_date, country_code, record_source, load_dts
FROM raw_subscription_loads WHERE subscription_id IS NOT NULL
"""

HUB_SUBSCRIPTION_SQL = f"""
WITH s AS ({VAULT_STAGING_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY subscription_id
                                   ORDER BY load_dts ASC NULLS LAST, record_source ASC) AS rn FROM s)
SELECT sha256(subscription_id) AS subscription_hk, subscription_id AS subscription_bk, load_dts, record_source
FROM r WHERE rn = 1
"""

_HASH_DIFF = (
    "sha256(concat_ws('|', status, CAST(mrr_amount AS VARCHAR), billing_cycle, CAST(annual_price_usd AS VARCHAR)))"
)

SAT_SUBSCRIPTION_STATUS_SQL = f"""
SELECT sha256(subscription_id) AS subscription_hk, load_dts, {_HASH_DIFF} AS hash_diff,
       status, start_date, cancelled_date, mrr_amount, billing_cycle, annual_price_usd
FROM ({VAULT_STAGING_SQL})
"""

_EVENT = """CASE WHEN status = 'active' THEN 'activated' WHEN status = 'trialing' THEN 'trial_start'
            WHEN status = 'cancelled' THEN 'cancelled' ELSE status END"""

_CANDIDATES = f"""
SELECT subscription_id, plan_code, country_code, start_date AS event_date, {_EVENT} AS event_type,
       mrr_amount, mrr_amount AS mrr_delta,
       CASE WHEN billing_cycle = 'annual' THEN annual_price_usd END AS arr_amount,
       status = 'cancelled' AS is_churn, status = 'active' AS is_new_business,
       load_dts, annual_price_usd, billing_cycle, status
FROM ({VAULT_STAGING_SQL}) WHERE start_date IS NOT NULL
"""

_FACT_ORDER = ("load_dts DESC NULLS LAST, mrr_amount DESC NULLS LAST, annual_price_usd DESC NULLS LAST, "
               "billing_cycle DESC NULLS LAST, plan_code DESC NULLS LAST, country_code DESC NULLS LAST")
_FACT_COLS = ("subscription_id, plan_code, country_code, event_date, event_type, mrr_amount, mrr_delta, "
              "arr_amount, is_churn, is_new_business")

VAULT_FCT_SUBSCRIPTION_EVENTS_SQL = f"""
SELECT {_FACT_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id, event_date, event_type ORDER BY {_FACT_ORDER}) AS rn
    FROM ({_CANDIDATES})
) WHERE rn = 1
"""

VAULT_MART_ARR_SQL = f"""
SELECT CAST(year(event_date) AS INTEGER) AS year_key, plan_code AS plan_key, country_code,
       sum(arr_amount)::DECIMAL(28,2) AS arr,
       CAST(count(DISTINCT subscription_id) AS BIGINT) AS active_annual_subscriptions
FROM ({VAULT_FCT_SUBSCRIPTION_EVENTS_SQL})
WHERE arr_amount IS NOT NULL AND is_churn = false
GROUP BY 1, 2, 3
"""

_BATCHED = f"""
SELECT *, CAST(ingested_at AS DATE) AS batch_date,
       {_money('annual_price_usd')} AS annual_m, {_money('mrr_amount')} AS mrr_m
FROM raw_subscription_loads WHERE subscription_id IS NOT NULL
"""

VAULT_REPLAY_HUB_SQL = f"""
WITH b AS ({_BATCHED}),
first_batch AS (SELECT subscription_id, min(batch_date) AS fb FROM b GROUP BY 1),
r AS (SELECT b.*, row_number() OVER (PARTITION BY b.subscription_id
                                     ORDER BY load_dts ASC NULLS LAST, record_source ASC) AS rn
      FROM b JOIN first_batch f ON b.subscription_id = f.subscription_id AND b.batch_date = f.fb)
SELECT sha256(subscription_id) AS subscription_hk, subscription_id AS subscription_bk, load_dts, record_source
FROM r WHERE rn = 1
"""

VAULT_REPLAY_SATELLITE_SQL = f"""
WITH b AS ({_BATCHED}),
s AS (SELECT sha256(subscription_id) AS subscription_hk, load_dts,
             sha256(concat_ws('|', status, CAST(mrr_m AS VARCHAR), billing_cycle, CAST(annual_m AS VARCHAR)))
                 AS hash_diff,
             status, start_date, cancelled_date, mrr_m AS mrr_amount, billing_cycle,
             annual_m AS annual_price_usd, batch_date FROM b)
SELECT subscription_hk, load_dts, hash_diff, status, start_date, cancelled_date, mrr_amount, billing_cycle,
       annual_price_usd
FROM s
WHERE load_dts IS NULL
   OR batch_date = (SELECT min(batch_date) FROM s s2
                    WHERE s2.subscription_hk = s.subscription_hk AND s2.load_dts = s.load_dts)
"""

VAULT_REPLAY_FACT_SQL = f"""
WITH b AS ({_BATCHED}),
c AS (SELECT subscription_id, plan_code, country_code, start_date AS event_date, {_EVENT} AS event_type,
             mrr_m AS mrr_amount, mrr_m AS mrr_delta,
             CASE WHEN billing_cycle = 'annual' THEN annual_m END AS arr_amount,
             status = 'cancelled' AS is_churn, status = 'active' AS is_new_business,
             load_dts, annual_m AS annual_price_usd, billing_cycle, batch_date
      FROM b WHERE start_date IS NOT NULL),
per_batch AS (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY subscription_id, event_date, event_type, batch_date ORDER BY {_FACT_ORDER}) AS rn FROM c)
    WHERE rn = 1)
SELECT {_FACT_COLS} FROM per_batch p
WHERE event_type IS NULL
   OR batch_date = (SELECT max(batch_date) FROM per_batch q WHERE q.subscription_id = p.subscription_id
                    AND q.event_date = p.event_date AND q.event_type = p.event_type)
"""


def _status_as_of(as_of_filter: str) -> str:
    return f"""
WITH s AS (SELECT * FROM ({SAT_SUBSCRIPTION_STATUS_SQL}) WHERE load_dts IS NOT NULL {as_of_filter}),
h AS ({HUB_SUBSCRIPTION_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY subscription_hk
                                   ORDER BY load_dts DESC, hash_diff DESC NULLS LAST,
                                            cancelled_date DESC NULLS LAST, start_date DESC NULLS LAST) AS rn
      FROM s)
SELECT r.subscription_hk, h.subscription_bk, r.load_dts, r.status, r.mrr_amount, r.billing_cycle,
       r.annual_price_usd, r.start_date, r.cancelled_date
FROM r LEFT JOIN h ON r.subscription_hk = h.subscription_hk WHERE rn = 1
"""


VAULT_CURRENT_STATUS_SQL = _status_as_of("")
VAULT_STATUS_AS_OF_SQL = _status_as_of("AND load_dts <= TIMESTAMP '2024-12-31 23:59:59'")

SATELLITE_CHANGES_ONLY_SQL = f"""
WITH t AS (SELECT DISTINCT subscription_hk, load_dts, hash_diff
           FROM ({SAT_SUBSCRIPTION_STATUS_SQL}) WHERE load_dts IS NOT NULL),
o AS (SELECT *, lag(hash_diff) OVER (PARTITION BY subscription_hk ORDER BY load_dts, hash_diff) AS prev,
             row_number() OVER (PARTITION BY subscription_hk ORDER BY load_dts, hash_diff) AS rn FROM t)
SELECT subscription_hk, load_dts, hash_diff FROM o WHERE rn = 1 OR prev IS DISTINCT FROM hash_diff
"""

VAULT_OUT_OF_ORDER_ROWS_SQL = """
WITH r AS (SELECT * FROM raw_subscription_loads WHERE subscription_id IS NOT NULL AND load_dts IS NOT NULL),
p AS (SELECT r.*, (SELECT max(r2.load_dts) FROM r r2
                   WHERE r2.subscription_id = r.subscription_id AND r2.ingested_at < r.ingested_at)
                  AS prior_max_load_dts FROM r)
SELECT subscription_id, load_dts, ingested_at, record_source, prior_max_load_dts
FROM p WHERE load_dts < prior_max_load_dts
"""

VAULT_DUPLICATE_MERGE_KEYS_SQL = f"""
SELECT subscription_id, event_date, event_type, CAST(count(*) AS BIGINT) AS candidate_rows,
       CAST(count(DISTINCT load_dts) AS BIGINT) AS distinct_load_dts
FROM ({_CANDIDATES}) GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

VAULT_INVALID_ROWS_SQL = """
SELECT subscription_id, load_dts, ingested_at, record_source, reason FROM (
    SELECT *, 'missing_id' AS reason FROM raw_subscription_loads WHERE subscription_id IS NULL
    UNION ALL SELECT *, 'missing_load_dts' FROM raw_subscription_loads WHERE load_dts IS NULL
    UNION ALL SELECT *, 'missing_start_date' FROM raw_subscription_loads WHERE start_date IS NULL
    UNION ALL SELECT *, 'bad_status' FROM raw_subscription_loads
        WHERE status IS NULL OR status NOT IN ('active', 'trialing', 'cancelled')
    UNION ALL SELECT *, 'bad_cycle' FROM raw_subscription_loads
        WHERE billing_cycle IS NULL OR billing_cycle NOT IN ('monthly', 'annual')
    UNION ALL SELECT *, 'annual_without_price' FROM raw_subscription_loads
        WHERE billing_cycle = 'annual' AND annual_price_usd IS NULL
)
"""

VAULT_INGESTION_PROFILE_SQL = """
WITH r AS (SELECT *, CAST(ingested_at AS DATE) AS d FROM raw_subscription_loads),
firsts AS (SELECT subscription_id, CAST(min(ingested_at) AS DATE) AS d
           FROM raw_subscription_loads WHERE subscription_id IS NOT NULL GROUP BY 1)
SELECT d AS ingest_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(subscription_id IS NULL) AS BIGINT) AS rows_without_id,
       CAST(count(DISTINCT subscription_id) AS BIGINT) AS distinct_subscriptions,
       CAST((SELECT count(*) FROM firsts f WHERE f.d = r.d) AS BIGINT) AS new_subscriptions,
       CAST(count_if(coalesce(load_dts < ingested_at - INTERVAL 24 HOURS, false)) AS BIGINT) AS late_rows
FROM r GROUP BY d
"""


def _state_at(boundaries: str, key: str) -> str:
    """State per hash key as of just before each boundary instant."""
    return f"""
WITH s AS (SELECT * FROM ({SAT_SUBSCRIPTION_STATUS_SQL}) WHERE load_dts IS NOT NULL),
b AS ({boundaries}),
r AS (SELECT b.{key}, s.*, row_number() OVER (
          PARTITION BY b.{key}, s.subscription_hk
          ORDER BY s.load_dts DESC, s.hash_diff DESC NULLS LAST, s.cancelled_date DESC NULLS LAST,
                   s.start_date DESC NULLS LAST) AS rn
      FROM b JOIN s ON s.load_dts < b.upper),
st AS (SELECT * FROM r WHERE rn = 1)
"""


VAULT_MRR_MONTH_END_SQL = _state_at(
    "SELECT strftime(m, '%Y-%m') AS month_key, m + INTERVAL 1 MONTH AS upper "
    "FROM range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)",
    "month_key",
) + """
SELECT b.month_key,
       CAST(count(st.subscription_hk) AS BIGINT) AS active_subscriptions,
       coalesce(sum(st.mrr_amount), 0)::DECIMAL(28,2) AS mrr_usd,
       coalesce(sum(CASE WHEN st.billing_cycle = 'annual' THEN st.annual_price_usd END), 0)::DECIMAL(28,2) AS arr_usd
FROM b LEFT JOIN st ON st.month_key = b.month_key AND st.status = 'active'
GROUP BY b.month_key
"""

VAULT_ARR_YEAR_END_SQL = _state_at(
    "SELECT y::INTEGER AS year_key, make_timestamp(y::BIGINT + 1, 1, 1, 0, 0, 0) AS upper FROM range(2021, 2026) t(y)",
    "year_key",
) + """
SELECT b.year_key,
       CAST(count(st.subscription_hk) AS BIGINT) AS active_annual_subscriptions,
       coalesce(sum(st.annual_price_usd), 0)::DECIMAL(28,2) AS arr_usd
FROM b LEFT JOIN st ON st.year_key = b.year_key AND st.status = 'active' AND st.billing_cycle = 'annual'
GROUP BY b.year_key
"""

VAULT_USER_ROLLUP_SQL = f"""
WITH r AS (SELECT *, {_money('mrr_amount')} AS mrr_m, {_money('annual_price_usd')} AS annual_m
           FROM raw_subscription_loads WHERE subscription_id IS NOT NULL AND load_dts IS NOT NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscription_id
          ORDER BY load_dts DESC, ingested_at DESC, mrr_amount DESC NULLS LAST, annual_price_usd DESC NULLS LAST,
                   status DESC NULLS LAST, billing_cycle DESC NULLS LAST, user_id DESC NULLS LAST,
                   plan_code DESC NULLS LAST, country_code DESC NULLS LAST) AS rn FROM r) WHERE rn = 1)
SELECT user_id, CAST(count(*) AS BIGINT) AS subscriptions,
       CAST(count_if(coalesce(status = 'active', false)) AS BIGINT) AS active_subscriptions,
       coalesce(sum(CASE WHEN status = 'active' THEN mrr_m END), 0)::DECIMAL(28,2) AS mrr_usd,
       coalesce(sum(CASE WHEN status = 'active' AND billing_cycle = 'annual' THEN annual_m END), 0)::DECIMAL(28,2)
           AS arr_usd
FROM l GROUP BY user_id
"""

VAULT_CHURNED_ARR_STILL_COUNTED_SQL = f"""
WITH f AS ({VAULT_FCT_SUBSCRIPTION_EVENTS_SQL})
SELECT subscription_id, CAST(count(*) AS BIGINT) AS counted_rows, sum(arr_amount)::DECIMAL(28,2) AS counted_arr_usd
FROM f WHERE is_churn = false AND arr_amount IS NOT NULL
  AND subscription_id IN (SELECT subscription_id FROM f WHERE event_type = 'cancelled')
GROUP BY subscription_id
"""

# Exact distinct subscriptions per load month and country, to bound the estimate.
SUBSCRIPTIONS_BY_COUNTRY_MONTH_EXACT_SQL = """
SELECT strftime(load_dts, '%Y-%m') AS month_key, country_code,
       CAST(count(DISTINCT subscription_id) AS BIGINT) AS subscriptions
FROM raw_subscription_loads WHERE subscription_id IS NOT NULL AND load_dts IS NOT NULL
GROUP BY 1, 2
"""

VAULT_MRR_MOVEMENTS_SQL = f"""
WITH s AS (SELECT * FROM ({SAT_SUBSCRIPTION_STATUS_SQL}) WHERE load_dts IS NOT NULL),
st AS (SELECT subscription_hk, load_dts, coalesce(status = 'active', false) AS active,
              coalesce(mrr_amount, 0) AS mrr
       FROM (SELECT *, row_number() OVER (PARTITION BY subscription_hk, load_dts
                 ORDER BY hash_diff DESC NULLS LAST, cancelled_date DESC NULLS LAST, start_date DESC NULLS LAST,
                          status DESC NULLS LAST, mrr_amount DESC NULLS LAST, billing_cycle DESC NULLS LAST,
                          annual_price_usd DESC NULLS LAST) AS rn FROM s) WHERE rn = 1),
q AS (SELECT *, lag(active) OVER (PARTITION BY subscription_hk ORDER BY load_dts) AS prev_active,
             lag(mrr) OVER (PARTITION BY subscription_hk ORDER BY load_dts) AS prev_mrr FROM st),
m AS (SELECT strftime(load_dts, '%Y-%m') AS month_key,
             CASE WHEN active AND NOT coalesce(prev_active, false) THEN mrr END AS new_mrr,
             CASE WHEN active AND coalesce(prev_active, false) AND mrr > prev_mrr THEN mrr - prev_mrr END AS exp_mrr,
             CASE WHEN active AND coalesce(prev_active, false) AND mrr < prev_mrr THEN prev_mrr - mrr END AS con_mrr,
             CASE WHEN NOT active AND coalesce(prev_active, false) THEN prev_mrr END AS churn_mrr
      FROM q)
SELECT month_key,
       coalesce(sum(new_mrr), 0)::DECIMAL(28,2) AS new_mrr_usd,
       coalesce(sum(exp_mrr), 0)::DECIMAL(28,2) AS expansion_mrr_usd,
       coalesce(sum(con_mrr), 0)::DECIMAL(28,2) AS contraction_mrr_usd,
       coalesce(sum(churn_mrr), 0)::DECIMAL(28,2) AS churned_mrr_usd,
       (coalesce(sum(new_mrr), 0) + coalesce(sum(exp_mrr), 0) - coalesce(sum(con_mrr), 0)
        - coalesce(sum(churn_mrr), 0))::DECIMAL(28,2) AS net_mrr_usd
FROM m GROUP BY month_key
"""

"""DuckDB statements of what the queries in :mod:`revspan.queries` return.

They run over the raw tables registered as views under their own names and
state each result independently of the Spark plans: money is integer cents
(``HUGEINT``) rounded half away from zero by integer division, the previous
and next month come from self joins and ``NOT EXISTS`` instead of windows,
and months are joined against a calendar table instead of exploded.
The test suite compares each query with its statement.
"""

from __future__ import annotations

from itertools import combinations

# Calendar 2023-01 .. 2026-06 as month indexes (year * 12 + month - 1).
FIRST_MONTH = 2023 * 12
LAST_MONTH = 2026 * 12 + 5

# Shared relations of the revenue model, as CTE definitions.
MODEL_CTES = f"""
cal AS (SELECT range::INTEGER AS month_idx FROM range({FIRST_MONTH}, {LAST_MONTH} + 1)),
date_texts AS (
  SELECT txt,
    regexp_full_match(txt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?') AS ok,
    length(txt) > 10 AS has_time,
    length(txt) > 10 AND substr(txt, 17, 1) = ':' AS has_sec
  FROM (SELECT start_date AS txt FROM subscriptions UNION SELECT end_date FROM subscriptions
        UNION SELECT order_date FROM billing_orders) WHERE txt IS NOT NULL
),
date_parts AS (
  SELECT txt, ok,
    CASE WHEN has_time THEN substr(txt, 12, 2) ELSE '00' END AS hh,
    CASE WHEN has_time THEN substr(txt, 15, 2) ELSE '00' END AS mi,
    CASE WHEN has_sec THEN substr(txt, 18, 2) ELSE '00' END AS ss,
    CASE WHEN has_sec THEN substr(txt, 20) WHEN has_time THEN substr(txt, 17) ELSE '' END AS off
  FROM date_texts
),
dates AS (
  SELECT txt,
    CASE WHEN ok AND (length(off) < 6 OR (CAST(substr(off, 2, 2) AS INT) < 24 AND CAST(substr(off, 5, 2) AS INT) < 60))
      THEN CAST(try_strptime(substr(txt, 1, 10) || ' ' || hh || ':' || mi || ':' || ss, '%Y-%m-%d %H:%M:%S')
        - to_minutes(CASE WHEN length(off) = 6 THEN (CASE WHEN substr(off, 1, 1) = '-' THEN -1 ELSE 1 END)
               * (CAST(substr(off, 2, 2) AS INT) * 60 + CAST(substr(off, 5, 2) AS INT)) ELSE 0 END) AS DATE)
    END AS d
  FROM date_parts
),
meta AS (
  SELECT o.*,
    CASE WHEN regexp_matches(checkout_metadata, '^[ \\t\\r\\n]*\\{{') AND json_valid(checkout_metadata)
      THEN checkout_metadata END AS js
  FROM billing_orders o
),
fields AS (
  SELECT *,
    js IS NOT NULL AS metadata_valid,
    CASE WHEN json_type(js, '$.currency') = 'VARCHAR' THEN json_extract_string(js, '$.currency') END AS currency,
    CASE WHEN regexp_full_match(json_extract_string(js, '$.exchange_rate'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
      THEN TRY_CAST(json_extract_string(js, '$.exchange_rate') AS DECIMAL(12,6)) END AS exchange_rate,
    CASE WHEN regexp_full_match(json_extract_string(js, '$.tax_percentage'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
      THEN TRY_CAST(json_extract_string(js, '$.tax_percentage') AS DECIMAL(6,4)) END AS tax_given
  FROM meta
),
ints AS (
  SELECT *, COALESCE(tax_given, 0)::DECIMAL(6,4) AS tax_rate,
    CAST(gross_amount * 100 AS HUGEINT) AS g,
    CAST(COALESCE(tax_given, 0) * 10000 AS HUGEINT) + 10000 AS t,
    CAST(exchange_rate * 1000000 AS HUGEINT) AS r
  FROM fields
),
orders_all AS (
  SELECT i.order_id, i.subscription_id, dt.d AS order_date, i.gross_amount, i.currency, i.exchange_rate,
    i.tax_rate, i.tax_given, i.metadata_valid, i.loaded_at,
    CASE WHEN t <> 0 THEN sign(g) * sign(t) * ((2 * abs(g * 10000) + abs(t)) // (2 * abs(t))) END AS net_local_c,
    CASE WHEN t <> 0 AND r > 0 THEN sign(g) * sign(t) * ((2 * abs(g * 10000000000) + abs(t * r)) // (2 * abs(t * r))) END AS net_eur_c
  FROM ints i LEFT JOIN dates dt ON dt.txt = i.order_date
),
terms_clean AS (
  SELECT s.subscription_id, s.customer_id,
    upper(substr(trim(s.plan_name, ' '), 1, 1)) || lower(substr(trim(s.plan_name, ' '), 2)) AS plan_name,
    CASE WHEN s.number_of_licenses < 1 THEN 1 ELSE s.number_of_licenses END AS number_of_licenses,
    sd.d AS start_date, ed.d AS end_date,
    year(sd.d) * 12 + month(sd.d) - 1 AS first_idx,
    year(ed.d) * 12 + month(ed.d) - 2 AS last_idx
  FROM subscriptions s LEFT JOIN dates sd ON sd.txt = s.start_date LEFT JOIN dates ed ON ed.txt = s.end_date
),
terms AS (
  SELECT tc.*, oa.order_id, oa.net_eur_c,
    sign(oa.net_eur_c) * ((2 * abs(oa.net_eur_c) + 12) // 24) AS mrr_c
  FROM terms_clean tc JOIN orders_all oa ON oa.subscription_id = tc.subscription_id
),
term_months AS (
  SELECT t.*, c.month_idx FROM terms t JOIN cal c ON c.month_idx BETWEEN t.first_idx AND t.last_idx
),
cm AS (
  SELECT customer_id, month_idx, SUM(mrr_c) AS mrr_c,
    string_agg(DISTINCT plan_name, ',' ORDER BY plan_name) AS plans
  FROM term_months WHERE customer_id IS NOT NULL GROUP BY customer_id, month_idx
),
classified AS (
  SELECT c.customer_id, c.month_idx, COALESCE(p.mrr_c, 0) AS s, c.mrr_c AS e
  FROM cm c LEFT JOIN cm p ON p.customer_id = c.customer_id AND p.month_idx = c.month_idx - 1
),
moves_active AS (
  SELECT customer_id, month_idx, s AS mrr_start, e AS mrr_end,
    CASE WHEN s = 0 AND e > 0 THEN e ELSE 0 END AS new_c,
    CASE WHEN s > 0 AND e > s THEN e - s ELSE 0 END AS exp_c,
    CASE WHEN s > 0 AND e > 0 AND e < s THEN e - s ELSE 0 END AS con_c,
    CASE WHEN s > 0 AND e = 0 THEN -s ELSE 0 END AS lost_c
  FROM classified
),
moves_churn AS (
  SELECT p.customer_id, p.month_idx + 1 AS month_idx, p.mrr_c AS mrr_start, 0 AS mrr_end,
    0 AS new_c, 0 AS exp_c, 0 AS con_c, -p.mrr_c AS lost_c
  FROM cm p
  WHERE p.month_idx + 1 <= {LAST_MONTH}
    AND NOT EXISTS (SELECT 1 FROM cm c WHERE c.customer_id = p.customer_id AND c.month_idx = p.month_idx + 1)
),
moves AS (SELECT * FROM moves_active UNION ALL SELECT * FROM moves_churn),
kept AS (SELECT * FROM moves WHERE mrr_end > 0 OR mrr_start > 0),
wf AS (
  SELECT month_idx, SUM(mrr_start) AS s_c, SUM(new_c) AS n_c, SUM(exp_c) AS x_c, SUM(con_c) AS k_c,
    SUM(lost_c) AS l_c, SUM(mrr_end) AS e_c, COUNT(DISTINCT customer_id) AS active_customers
  FROM kept GROUP BY month_idx
),
cohorts AS (SELECT customer_id, MIN(month_idx) AS cohort_idx FROM cm WHERE mrr_c > 0 GROUP BY customer_id),
cohort_rows AS (
  SELECT cm.customer_id, co.cohort_idx, cm.month_idx, cm.month_idx - co.cohort_idx AS month_number,
    COALESCE(cm.mrr_c, 0) AS mrr_c
  FROM cm JOIN cohorts co ON co.customer_id = cm.customer_id AND cm.month_idx >= co.cohort_idx
),
cells AS (
  SELECT cohort_idx, month_number, COUNT(DISTINCT customer_id) AS retained_customers, SUM(mrr_c) AS ret_c
  FROM cohort_rows GROUP BY cohort_idx, month_number
),
base AS (
  SELECT cohort_idx, ret_c AS base_c, retained_customers AS cohort_size FROM cells WHERE month_number = 0
),
retention AS (
  SELECT c.cohort_idx, c.month_number, c.retained_customers, c.ret_c, b.base_c, b.cohort_size,
    CASE WHEN b.base_c <> 0 THEN sign(c.ret_c) * sign(b.base_c)
      * ((2 * abs(1000 * c.ret_c) + abs(b.base_c)) // (2 * abs(b.base_c))) END AS pct10
  FROM cells c JOIN base b ON b.cohort_idx = c.cohort_idx
)
"""


def _m(idx: str) -> str:
    """yyyy-MM text of a month index expression."""
    return f"printf('%04d-%02d', ({idx}) // 12, ({idx}) % 12 + 1)"


def _money(cents: str, dtype: str = "DECIMAL(28,2)") -> str:
    """Decimal amount of an integer cents expression."""
    return f"CAST(CAST({cents} AS DECIMAL(38,0)) * 0.01 AS {dtype})"


def _pct(tenths: str) -> str:
    return f"CAST(CAST({tenths} AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1))"


WATERFALL_SELECT = f"""
SELECT {_m('month_idx')} AS calendar_month, {_money('s_c')} AS start_of_period_mrr,
  {_money('n_c')} AS new_mrr, {_money('x_c')} AS expansion_mrr, {_money('k_c')} AS contraction_mrr,
  {_money('l_c')} AS lost_mrr, {_money('e_c')} AS end_of_period_mrr,
  {_money('n_c + x_c + k_c + l_c')} AS net_new_mrr, CAST(active_customers AS BIGINT) AS active_customers
FROM wf
"""

MOVEMENT_SELECT = f"""
SELECT customer_id, {_m('month_idx')} AS calendar_month, {_money('mrr_start')} AS mrr_start,
  {_money('mrr_end')} AS mrr_end, {_money('new_c')} AS new_mrr, {_money('exp_c')} AS expansion_mrr,
  {_money('con_c')} AS contraction_mrr, {_money('lost_c')} AS lost_mrr
"""

RETENTION_SELECT = f"""
SELECT {_m('cohort_idx')} AS cohort_month, CAST(month_number AS INTEGER) AS month_number,
  CAST(retained_customers AS BIGINT) AS retained_customers, {_money('ret_c')} AS retained_mrr,
  {_money('base_c')} AS cohort_mrr_month0, CAST(cohort_size AS BIGINT) AS cohort_size,
  {_pct('pct10')} AS mrr_retention_pct
"""

SELECTS = {
    "checkout_fields": "SELECT order_id, currency, exchange_rate, tax_rate FROM orders_all",
    "net_of_tax": f"""SELECT order_id, CAST(gross_amount AS DECIMAL(18,2)) AS gross_amount, tax_rate,
        {_money('net_local_c', 'DECIMAL(18,2)')} AS net_local FROM orders_all""",
    "convert_currency": f"""SELECT order_id, exchange_rate, {_money('net_eur_c', 'DECIMAL(18,2)')} AS net_eur
        FROM orders_all""",
    "normalise_dates": """SELECT s.subscription_id, sd.d AS start_date, ed.d AS end_date FROM subscriptions s
        LEFT JOIN dates sd ON sd.txt = s.start_date LEFT JOIN dates ed ON ed.txt = s.end_date""",
    "normalise_plan": """SELECT plan_name, upper(substr(trim(plan_name, ' '), 1, 1)) || lower(substr(trim(plan_name, ' '), 2)) AS plan,
        COUNT(*) AS n_rows FROM subscriptions WHERE plan_name IS NOT NULL GROUP BY plan_name""",
    "floor_licences": "SELECT subscription_id, number_of_licenses FROM terms_clean",
    "active_window": f"""SELECT subscription_id, {_m('first_idx')} AS first_mrr_month, {_m('last_idx')} AS last_mrr_month
        FROM terms_clean""",
    "drop_orphan_orders": """SELECT * FROM billing_orders
        WHERE subscription_id IN (SELECT subscription_id FROM subscriptions)""",
    "stage_orders": f"""SELECT order_id, subscription_id, order_date, gross_amount, currency, exchange_rate, tax_rate,
        {_money('net_local_c', 'DECIMAL(18,2)')} AS net_local, {_money('net_eur_c', 'DECIMAL(18,2)')} AS net_eur
        FROM orders_all WHERE subscription_id IN (SELECT subscription_id FROM subscriptions)""",
    "monthly_amount": f"""SELECT order_id, subscription_id, {_money('net_eur_c', 'DECIMAL(18,2)')} AS net_eur,
        {_money('sign(net_eur_c) * ((2 * abs(net_eur_c) + 12) // 24)', 'DECIMAL(18,2)')} AS mrr
        FROM orders_all WHERE subscription_id IN (SELECT subscription_id FROM subscriptions)""",
    "attach_revenue": f"""SELECT subscription_id, order_id, customer_id, {_money('net_eur_c', 'DECIMAL(18,2)')} AS net_eur
        FROM terms""",
    "stage_subscriptions": f"""SELECT subscription_id, customer_id, plan_name, number_of_licenses, start_date, end_date,
        {_m('first_idx')} AS first_mrr_month, {_m('last_idx')} AS last_mrr_month,
        {_money('mrr_c', 'DECIMAL(18,2)')} AS mrr FROM terms""",
    "dynamic_spine": f"""SELECT {_m('range')} AS calendar_month FROM (SELECT MIN(first_idx) AS lo, MAX(last_idx) AS hi
        FROM terms WHERE first_idx <= last_idx) b, range(b.lo, b.hi + 1)""",
    "expand_to_months": f"""SELECT subscription_id, customer_id, plan_name, {_money('mrr_c', 'DECIMAL(18,2)')} AS mrr,
        {_m('month_idx')} AS calendar_month FROM term_months""",
    "customer_month_mrr": f"SELECT customer_id, {_m('month_idx')} AS calendar_month, {_money('mrr_c')} AS mrr FROM cm",
    "customer_month_plans": f"SELECT customer_id, {_m('month_idx')} AS calendar_month, plans FROM cm",
    "customer_lifetime_value": f"""SELECT customer_id, {_money('SUM(mrr_c)')} AS total_revenue,
        {_m('MIN(month_idx) FILTER (mrr_c > 0)')} AS first_paying_month,
        {_m('MAX(month_idx) FILTER (mrr_c > 0)')} AS last_paying_month FROM cm GROUP BY customer_id""",
    "customer_mrr": f"SELECT customer_id, {_m('month_idx')} AS calendar_month, {_money('mrr_c')} AS mrr, plans FROM cm",
    "customer_mrr_export": f"SELECT customer_id, {_m('month_idx')} AS calendar_month, {_money('mrr_c')} AS mrr, plans FROM cm",
    "previous_month": f"""SELECT customer_id, {_m('month_idx')} AS calendar_month, {_money('s')} AS mrr_start,
        {_money('e')} AS mrr_end FROM classified""",
    "churn_rows": f"""SELECT customer_id, {_m('month_idx')} AS calendar_month, {_money('mrr_start')} AS mrr_start,
        {_money('lost_c')} AS lost_mrr FROM moves_churn""",
    "classify_movements": MOVEMENT_SELECT + " FROM moves_active",
    "customer_movements": MOVEMENT_SELECT + " FROM moves",
    "dedupe_movements": MOVEMENT_SELECT + " FROM moves",
    "drop_idle_rows": MOVEMENT_SELECT + " FROM kept",
    "monthly_totals": f"""SELECT {_m('month_idx')} AS calendar_month, {_money('s_c')} AS start_of_period_mrr,
        {_money('n_c')} AS new_mrr, {_money('x_c')} AS expansion_mrr, {_money('k_c')} AS contraction_mrr,
        {_money('l_c')} AS lost_mrr, {_money('e_c')} AS end_of_period_mrr,
        {_money('n_c + x_c + k_c + l_c')} AS net_new_mrr FROM wf""",
    "active_customers": f"""SELECT {_m('month_idx')} AS calendar_month, CAST(active_customers AS BIGINT) AS active_customers
        FROM wf""",
    "mrr_waterfall": WATERFALL_SELECT,
    "mrr_model_run": WATERFALL_SELECT,
    "mrr_waterfall_export": WATERFALL_SELECT + " ORDER BY calendar_month",
    "order_reports": WATERFALL_SELECT + " ORDER BY calendar_month",
    "streaming_mrr_waterfall": None,
    "balance_check": f"""SELECT {_m('month_idx')} AS calendar_month, {_money('s_c')} AS start_of_period_mrr,
        {_money('e_c')} AS end_of_period_mrr, {_money('n_c + x_c + k_c + l_c')} AS net_new_mrr,
        {_money('abs(e_c - s_c - (n_c + x_c + k_c + l_c))')} AS diff
        FROM wf WHERE abs(e_c - s_c - (n_c + x_c + k_c + l_c)) > 1""",
    "zero_filled_waterfall": f"""SELECT {_m('c.month_idx')} AS calendar_month,
        {_money('COALESCE(s_c, 0)')} AS start_of_period_mrr, {_money('COALESCE(n_c, 0)')} AS new_mrr,
        {_money('COALESCE(x_c, 0)')} AS expansion_mrr, {_money('COALESCE(k_c, 0)')} AS contraction_mrr,
        {_money('COALESCE(l_c, 0)')} AS lost_mrr, {_money('COALESCE(e_c, 0)')} AS end_of_period_mrr,
        {_money('COALESCE(n_c + x_c + k_c + l_c, 0)')} AS net_new_mrr,
        CAST(COALESCE(active_customers, 0) AS BIGINT) AS active_customers
        FROM cal c LEFT JOIN wf ON wf.month_idx = c.month_idx""",
    "paying_customers": f"""SELECT {_m('month_idx')} AS calendar_month, COUNT(DISTINCT customer_id) AS paying_customers
        FROM cm WHERE mrr_c > 0 GROUP BY month_idx""",
    "reactivation_split": f"""SELECT {_m('w.month_idx')} AS calendar_month,
        {_money('COALESCE(SUM(CASE WHEN k.new_c > 0 AND co.cohort_idx = k.month_idx THEN k.new_c END), 0)')} AS first_time_mrr,
        {_money('COALESCE(SUM(CASE WHEN k.new_c > 0 AND co.cohort_idx < k.month_idx THEN k.new_c END), 0)')} AS reactivation_mrr
        FROM wf w JOIN kept k ON k.month_idx = w.month_idx LEFT JOIN cohorts co ON co.customer_id = k.customer_id
        GROUP BY w.month_idx""",
    "assign_cohorts": f"SELECT customer_id, {_m('cohort_idx')} AS cohort_month FROM cohorts",
    "cohort_calendar": f"""SELECT co.customer_id, {_m('co.cohort_idx')} AS cohort_month, {_m('c.month_idx')} AS calendar_month
        FROM cohorts co JOIN cal c ON c.month_idx >= co.cohort_idx""",
    "cohort_activity": f"""SELECT customer_id, {_m('cohort_idx')} AS cohort_month, {_m('month_idx')} AS calendar_month,
        {_money('mrr_c')} AS mrr FROM cohort_rows""",
    "cohort_age": f"""SELECT customer_id, {_m('cohort_idx')} AS cohort_month, {_m('month_idx')} AS calendar_month,
        CAST(month_number AS INTEGER) AS month_number, {_money('mrr_c')} AS mrr FROM cohort_rows""",
    "cohort_baseline": f"""SELECT {_m('cohort_idx')} AS cohort_month, {_money('base_c')} AS cohort_mrr_month0,
        CAST(cohort_size AS BIGINT) AS cohort_size FROM base""",
    "cohort_cells": f"""SELECT {_m('cohort_idx')} AS cohort_month, CAST(month_number AS INTEGER) AS month_number,
        CAST(retained_customers AS BIGINT) AS retained_customers, {_money('ret_c')} AS retained_mrr FROM cells""",
    "attach_baseline": f"""SELECT {_m('cohort_idx')} AS cohort_month, CAST(month_number AS INTEGER) AS month_number,
        {_money('base_c')} AS cohort_mrr_month0, CAST(cohort_size AS BIGINT) AS cohort_size FROM retention""",
    "retention_pct": f"""SELECT {_m('cohort_idx')} AS cohort_month, CAST(month_number AS INTEGER) AS month_number,
        {_pct('pct10')} AS mrr_retention_pct FROM retention""",
    "cohort_retention": RETENTION_SELECT + " FROM retention",
    "cohort_retention_export": RETENTION_SELECT + " FROM retention ORDER BY cohort_month, month_number",
    "dense_cohort_retention": f"""SELECT {_m('b.cohort_idx')} AS cohort_month, CAST(a.range AS INTEGER) AS month_number,
        CAST(COALESCE(c.retained_customers, 0) AS BIGINT) AS retained_customers,
        {_money('COALESCE(c.ret_c, 0)')} AS retained_mrr, {_money('b.base_c')} AS cohort_mrr_month0,
        CAST(b.cohort_size AS BIGINT) AS cohort_size,
        {_pct('CASE WHEN b.base_c <> 0 THEN sign(COALESCE(c.ret_c, 0)) * sign(b.base_c) * ((2 * abs(1000 * COALESCE(c.ret_c, 0)) + abs(b.base_c)) // (2 * abs(b.base_c))) END')} AS mrr_retention_pct
        FROM base b, range(0, {LAST_MONTH} - b.cohort_idx + 1) a
        LEFT JOIN cells c ON c.cohort_idx = b.cohort_idx AND c.month_number = a.range""",
    "renewal_rate": f"""SELECT {_m('b.cohort_idx')} AS cohort_month, CAST(b.cohort_size AS BIGINT) AS cohort_size,
        CAST(COUNT(r.customer_id) AS BIGINT) AS renewed,
        {_pct('(2 * 1000 * COUNT(r.customer_id) + b.cohort_size) // (2 * b.cohort_size)')} AS renewal_pct
        FROM base b LEFT JOIN cohort_rows r ON r.cohort_idx = b.cohort_idx AND r.month_number = 12 AND r.mrr_c > 0
        WHERE b.cohort_idx + 12 <= {LAST_MONTH} GROUP BY b.cohort_idx, b.cohort_size""",
    "missing_cohorts": f"""SELECT {_m('c.month_idx')} AS calendar_month FROM cal c,
        (SELECT MIN(cohort_idx) AS lo, MAX(cohort_idx) AS hi FROM cohorts) b
        WHERE c.month_idx > b.lo AND c.month_idx < b.hi
          AND c.month_idx NOT IN (SELECT cohort_idx FROM cohorts)""",
    "cohort_waterfall_reconciliation": f"""SELECT {_m('w.month_idx')} AS calendar_month, {_money('w.e_c')} AS end_of_period_mrr,
        {_money('COALESCE(SUM(r.ret_c), 0)')} AS cohort_mrr, {_money('w.e_c - COALESCE(SUM(r.ret_c), 0)')} AS diff
        FROM wf w LEFT JOIN retention r ON r.cohort_idx + r.month_number = w.month_idx
        GROUP BY w.month_idx, w.e_c""",
    "customer_spells": f"""SELECT customer_id, {_m('MIN(month_idx)')} AS spell_start, {_m('MAX(month_idx)')} AS spell_end,
        CAST(COUNT(*) AS INTEGER) AS months, {_money('SUM(mrr_c)')} AS total_mrr,
        CAST(DENSE_RANK() OVER (PARTITION BY customer_id ORDER BY MIN(month_idx)) AS INTEGER) AS spell_number
        FROM (SELECT c.*, (SELECT COUNT(*) FROM cm s WHERE s.customer_id = c.customer_id AND s.month_idx <= c.month_idx
                           AND NOT EXISTS (SELECT 1 FROM cm q WHERE q.customer_id = s.customer_id AND q.month_idx = s.month_idx - 1)) AS spell
              FROM cm c) GROUP BY customer_id, spell""",
    "movement_series": f"""SELECT calendar_month, series, value FROM (
        SELECT {_m('month_idx')} AS calendar_month, 'mrr' AS series, CAST(e_c AS DOUBLE) / 100 AS value FROM wf
        UNION ALL SELECT {_m('month_idx')}, 'active_customers', CAST(active_customers AS DOUBLE) FROM wf
        UNION ALL SELECT {_m('month_idx')}, 'new', CAST(n_c AS DOUBLE) / 100 FROM wf
        UNION ALL SELECT {_m('month_idx')}, 'expansion', CAST(x_c AS DOUBLE) / 100 FROM wf
        UNION ALL SELECT {_m('month_idx')}, 'contraction', CAST(k_c AS DOUBLE) / 100 FROM wf
        UNION ALL SELECT {_m('month_idx')}, 'lost', CAST(l_c AS DOUBLE) / 100 FROM wf)""",
    "normalise_country": """SELECT u.user_id, CASE WHEN u.country IS NULL THEN NULL
          ELSE COALESCE((SELECT MIN(a.country) FROM country_aliases a WHERE lower(a.alias) = lower(trim(u.country, ' '))),
                        (SELECT MIN(a.country) FROM country_aliases a WHERE lower(a.country) = lower(trim(u.country, ' '))),
                        trim(u.country, ' ')) END AS country FROM users u""",
    "country_mrr": f"""SELECT nc.country, {_m('cm.month_idx')} AS calendar_month, {_money('SUM(cm.mrr_c)')} AS mrr,
        COUNT(DISTINCT cm.customer_id) AS customers
        FROM cm LEFT JOIN (SELECT u.user_id, CASE WHEN u.country IS NULL THEN NULL
          ELSE COALESCE((SELECT MIN(a.country) FROM country_aliases a WHERE lower(a.alias) = lower(trim(u.country, ' '))),
                        (SELECT MIN(a.country) FROM country_aliases a WHERE lower(a.country) = lower(trim(u.country, ' '))),
                        trim(u.country, ' ')) END AS country FROM users u) nc ON nc.user_id = cm.customer_id
        GROUP BY nc.country, cm.month_idx""",
    "plan_mrr": f"""SELECT plan_name AS plan, {_m('month_idx')} AS calendar_month, {_money('SUM(mrr_c)')} AS mrr,
        COUNT(DISTINCT customer_id) AS customers FROM term_months WHERE customer_id IS NOT NULL
        GROUP BY plan_name, month_idx""",
    "net_revenue_retention": f"""SELECT {_m('b.month_idx')} AS calendar_month, COUNT(*) AS base_customers,
        {_money('SUM(b.mrr_c)')} AS base_mrr, {_money('SUM(COALESCE(n.mrr_c, 0))')} AS retained_mrr,
        {_pct('sign(SUM(COALESCE(n.mrr_c, 0))) * ((2 * abs(1000 * SUM(COALESCE(n.mrr_c, 0))) + SUM(b.mrr_c)) // (2 * SUM(b.mrr_c)))')} AS nrr_pct
        FROM (SELECT customer_id, month_idx + 12 AS month_idx, mrr_c FROM cm WHERE mrr_c > 0) b
        JOIN cal m ON m.month_idx = b.month_idx
        LEFT JOIN cm n ON n.customer_id = b.customer_id AND n.month_idx = b.month_idx
        GROUP BY b.month_idx""",
    "data_quality_profile": """SELECT * FROM (
        SELECT 'orphan_orders' AS "check", (SELECT COUNT(*) FROM billing_orders WHERE subscription_id IS NULL
            OR subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)) AS n_rows
        UNION ALL SELECT 'malformed_metadata', (SELECT COUNT(*) FROM orders_all WHERE NOT metadata_valid)
        UNION ALL SELECT 'missing_tax', (SELECT COUNT(*) FROM orders_all WHERE tax_given IS NULL)
        UNION ALL SELECT 'unusable_rate', (SELECT COUNT(*) FROM orders_all WHERE exchange_rate IS NULL OR exchange_rate <= 0)
        UNION ALL SELECT 'zero_licences', (SELECT COUNT(*) FROM subscriptions WHERE number_of_licenses < 1)
        UNION ALL SELECT 'null_licences', (SELECT COUNT(*) FROM subscriptions WHERE number_of_licenses IS NULL)
        UNION ALL SELECT 'null_customers', (SELECT COUNT(*) FROM subscriptions WHERE customer_id IS NULL)
        UNION ALL SELECT 'bad_dates', (SELECT COUNT(*) FROM terms_clean WHERE start_date IS NULL OR end_date IS NULL)
        UNION ALL SELECT 'plan_case_variants', (SELECT COUNT(DISTINCT plan_name) FROM subscriptions)
            - (SELECT COUNT(DISTINCT plan_name) FROM terms_clean)
        UNION ALL SELECT 'unbilled_subscriptions', (SELECT COUNT(DISTINCT subscription_id) FROM subscriptions
            WHERE subscription_id NOT IN (SELECT subscription_id FROM billing_orders WHERE subscription_id IS NOT NULL))
        UNION ALL SELECT 'multi_order_subscriptions', (SELECT COUNT(*) FROM (SELECT subscription_id FROM billing_orders
            WHERE subscription_id IN (SELECT subscription_id FROM subscriptions)
            GROUP BY subscription_id HAVING COUNT(DISTINCT order_id) >= 2)))""",
    "constraint_checks": """SELECT * FROM (
        SELECT 'subscriptions.subscription_id unique' AS rule, (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n
            FROM subscriptions WHERE subscription_id IS NOT NULL GROUP BY subscription_id HAVING COUNT(*) > 1)) AS n_violations
        UNION ALL SELECT 'billing_orders.order_id unique', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n
            FROM billing_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1))
        UNION ALL SELECT 'users.user_id unique', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n
            FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1))
        UNION ALL SELECT 'users.email unique', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n
            FROM users WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1))
        UNION ALL SELECT 'subscriptions.customer_id not null', (SELECT COUNT(*) FROM subscriptions WHERE customer_id IS NULL)
        UNION ALL SELECT 'billing_orders.subscription_id not null', (SELECT COUNT(*) FROM billing_orders WHERE subscription_id IS NULL)
        UNION ALL SELECT 'users.email not null', (SELECT COUNT(*) FROM users WHERE email IS NULL)
        UNION ALL SELECT 'billing_orders.subscription_id references subscriptions', (SELECT COUNT(*) FROM billing_orders o
            WHERE o.subscription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = o.subscription_id))
        UNION ALL SELECT 'subscriptions.customer_id references users', (SELECT COUNT(*) FROM subscriptions s
            WHERE s.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.customer_id)))""",
    "quarantine_bad_orders": """SELECT order_id, subscription_id, loaded_at, CASE
          WHEN subscription_id IS NULL OR subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL) THEN 'orphan'
          WHEN NOT metadata_valid THEN 'malformed_metadata'
          WHEN gross_amount IS NULL THEN 'missing_amount'
          WHEN exchange_rate IS NULL OR exchange_rate <= 0 THEN 'unusable_rate' END AS reason
        FROM orders_all WHERE subscription_id IS NULL
          OR subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)
          OR NOT metadata_valid OR gross_amount IS NULL OR exchange_rate IS NULL OR exchange_rate <= 0""",
    "row_counts": """SELECT * FROM (
        SELECT 'subscriptions' AS table_name, (SELECT COUNT(*) FROM subscriptions) AS n_rows
        UNION ALL SELECT 'billing_orders', (SELECT COUNT(*) FROM billing_orders)
        UNION ALL SELECT 'users', (SELECT COUNT(*) FROM users)
        UNION ALL SELECT 'mrr_waterfall', (SELECT COUNT(*) FROM wf)
        UNION ALL SELECT 'cohort_retention', (SELECT COUNT(*) FROM retention)
        UNION ALL SELECT 'customer_mrr', (SELECT COUNT(*) FROM cm))""",
    "ingest_raw_inputs": """SELECT * FROM (
        SELECT 'subscriptions' AS table_name, (SELECT COUNT(*) FROM subscriptions) AS n_rows
        UNION ALL SELECT 'billing_orders', (SELECT COUNT(*) FROM billing_orders)
        UNION ALL SELECT 'users', (SELECT COUNT(*) FROM users))""",
    "subscription_version_merge": """SELECT DISTINCT ON (subscription_id) * FROM subscriptions
        ORDER BY subscription_id, updated_at DESC, customer_id DESC, plan_name DESC,
          number_of_licenses DESC, start_date DESC, end_date DESC""",
    "incremental_order_merge": f"""SELECT DISTINCT ON (order_id) order_id, subscription_id, order_date, gross_amount,
        currency, exchange_rate, tax_rate, {_money('net_local_c', 'DECIMAL(18,2)')} AS net_local,
        {_money('net_eur_c', 'DECIMAL(18,2)')} AS net_eur, loaded_at
        FROM orders_all WHERE subscription_id IN (SELECT subscription_id FROM subscriptions)
        ORDER BY order_id, loaded_at DESC""",
    "streaming_order_staging": f"""SELECT DISTINCT ON (order_id) order_id, subscription_id, order_date, gross_amount,
        currency, exchange_rate, tax_rate, {_money('net_local_c', 'DECIMAL(18,2)')} AS net_local,
        {_money('net_eur_c', 'DECIMAL(18,2)')} AS net_eur, loaded_at
        FROM orders_all WHERE subscription_id IN (SELECT subscription_id FROM subscriptions)
        ORDER BY order_id, loaded_at ASC""",
}

# The streamed waterfall is the batch waterfall over the first-landed copy of
# each order, matched or not (least loaded_at, then least row, as the stream keeps).
FIRST_LANDED_CTE = """
first_orders AS (
  SELECT DISTINCT ON (order_id) * FROM billing_orders
  ORDER BY order_id, loaded_at NULLS FIRST, subscription_id NULLS FIRST, order_date NULLS FIRST,
    gross_amount NULLS FIRST, checkout_metadata NULLS FIRST
),"""
SELECTS["streaming_mrr_waterfall"] = WATERFALL_SELECT
ON_FIRST_LANDED = {"streaming_mrr_waterfall"}

AGES = range(12, 42)
SELECTS["retention_pct_matrix"] = f"""SELECT {_m('cohort_idx')} AS cohort_month,
    {', '.join(f"{_pct(f'MAX(pct10) FILTER (month_number = {a})')} AS m{a}" for a in AGES)}
    FROM retention GROUP BY cohort_idx"""
SELECTS["plan_transitions"] = f"""SELECT {_m('c.month_idx')} AS calendar_month, p.plans AS plans_before,
    c.plans AS plans_after, COUNT(*) AS customers, {_money('SUM(COALESCE(c.mrr_c, 0) - COALESCE(p.mrr_c, 0))')} AS mrr_change
    FROM cm c JOIN cm p ON p.customer_id = c.customer_id AND p.month_idx = c.month_idx - 1
    WHERE c.plans IS DISTINCT FROM p.plans GROUP BY c.month_idx, p.plans, c.plans"""
SELECTS["cohort_revenue_by_country"] = f"""WITH {MODEL_CTES}, people AS ({SELECTS['normalise_country']}),
    split AS (SELECT country, cohort_idx, month_number, COUNT(*) AS n, SUM(mrr_c) AS c
      FROM cohort_rows r LEFT JOIN people p ON p.user_id = r.customer_id GROUP BY ALL)
    SELECT s.country, {_m('s.cohort_idx')} AS cohort_month, CAST(s.month_number AS INTEGER) AS month_number,
      s.n AS retained_customers, {_money('s.c')} AS retained_mrr, {_money('b.c')} AS cohort_mrr_month0, b.n AS cohort_size,
      {_pct('sign(s.c) * ((2 * abs(1000 * s.c) + b.c) // (2 * b.c))')} AS mrr_retention_pct
    FROM split s JOIN split b ON b.month_number = 0 AND b.cohort_idx = s.cohort_idx AND b.country IS NOT DISTINCT FROM s.country"""


def _newest_ctes(terms: bool = True, before: str = "9999-01-01") -> str:
    """The model over the newest row of each order (and term) that landed before a day."""
    ctes = MODEL_CTES.replace("FROM billing_orders", "FROM new_orders")
    return f"""new_orders AS (SELECT DISTINCT ON (order_id) * FROM billing_orders WHERE loaded_at < '{before}'
        ORDER BY order_id, loaded_at DESC, subscription_id NULLS FIRST, order_date NULLS FIRST,
          gross_amount NULLS FIRST, checkout_metadata NULLS FIRST),
      new_terms AS (SELECT DISTINCT ON (subscription_id) * FROM subscriptions WHERE updated_at < '{before}'
        ORDER BY subscription_id, updated_at DESC, customer_id NULLS FIRST, plan_name NULLS FIRST,
          number_of_licenses NULLS FIRST, start_date NULLS FIRST, end_date NULLS FIRST),
      {ctes.replace("FROM subscriptions", "FROM new_terms") if terms else ctes}"""


def revenue(ctes: str) -> str:
    """Revenue in cents per calendar month, 0 where there is none."""
    return f"""(WITH {ctes} SELECT cal.month_idx, COALESCE(SUM(mrr_c), 0) AS c
        FROM cal LEFT JOIN cm ON cm.month_idx = cal.month_idx GROUP BY cal.month_idx)"""


def known_revenue(before: str) -> str:
    """Revenue per month from the newest rows that landed before a day."""
    return f"SELECT {_m('month_idx')} AS calendar_month, {_money('c')} AS mrr FROM {revenue(_newest_ctes(before=before))}"


SELECTS["mrr_overstatement"] = f"""SELECT {_m('r.month_idx')} AS calendar_month, {_money('r.c')} AS reported_mrr,
    {_money('r.c - o.c')} AS order_repeats_mrr, {_money('o.c - k.c')} AS term_repeats_mrr, {_money('k.c')} AS clean_mrr
    FROM {revenue(MODEL_CTES)} r JOIN {revenue(_newest_ctes(terms=False))} o ON o.month_idx = r.month_idx
    JOIN {revenue(_newest_ctes())} k ON k.month_idx = r.month_idx"""
SELECTS["renewal_outcomes"] = f"""WITH {_newest_ctes()},
    kept_terms AS (SELECT * FROM terms WHERE customer_id IS NOT NULL AND first_idx <= last_idx),
    due AS (SELECT customer_id, last_idx + 1 AS d, SUM(mrr_c) AS c FROM kept_terms GROUP BY ALL HAVING SUM(mrr_c) > 0),
    begun AS (SELECT customer_id, first_idx AS d, SUM(mrr_c) AS c FROM kept_terms GROUP BY ALL HAVING SUM(mrr_c) > 0)
    SELECT {_m('due.d')} AS due_month, COUNT(*) AS customers_due, COUNT(begun.c) AS customers_renewed,
      {_money('SUM(due.c)')} AS due_mrr, {_money('COALESCE(SUM(begun.c), 0)')} AS renewed_mrr,
      {_pct('(2000 * COUNT(begun.c) + COUNT(*)) // (2 * COUNT(*))')} AS renewal_pct
    FROM due LEFT JOIN begun ON begun.customer_id = due.customer_id AND begun.d = due.d GROUP BY due.d"""
def _cents(num: str, den: str) -> str:
    """Integer quotient of ``num`` and a positive ``den``, rounded half away from zero."""
    return f"sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den})))"


SELECTS["rate_repair"] = f"""WITH {MODEL_CTES},
    staged AS (SELECT *, upper(currency) AS cur, CAST(gross_amount * 100 AS HUGEINT) AS g,
        CAST(tax_rate * 10000 AS HUGEINT) + 10000 AS t
      FROM orders_all WHERE subscription_id IN (SELECT subscription_id FROM subscriptions)),
    known AS (SELECT DISTINCT ON (o.cur, o.order_date) o.cur, o.order_date, s.order_date AS rate_date, s.exchange_rate AS rate
      FROM staged o JOIN staged s ON s.cur = o.cur AND s.order_date <= o.order_date AND s.exchange_rate > 0
      ORDER BY o.cur, o.order_date, s.order_date DESC, s.order_id DESC, s.exchange_rate DESC),
    priced AS (SELECT o.*, COALESCE(o.exchange_rate > 0, FALSE) AS own, k.rate_date,
        CASE WHEN o.exchange_rate > 0 THEN o.exchange_rate ELSE k.rate END AS rate
      FROM staged o LEFT JOIN known k ON k.cur = o.cur AND k.order_date = o.order_date)
    SELECT order_id, subscription_id, order_date, cur AS currency, rate AS exchange_rate,
      CASE WHEN NOT own THEN rate_date END AS rate_date,
      {_money(_cents("g * sign(t) * 10000000000", "abs(t) * CAST(rate * 1000000 AS HUGEINT)"), 'DECIMAL(18,2)')} AS net_eur
    FROM priced"""

SELECTS["deferred_revenue"] = f"""WITH {_newest_ctes()},
    spread AS (SELECT t.net_eur_c AS c, t.first_idx AS f, t.last_idx - t.first_idx + 1 AS n,
        COALESCE(year(o.order_date) * 12 + month(o.order_date) - 1, t.first_idx) AS b
      FROM terms t JOIN orders_all o ON o.order_id = t.order_id WHERE t.net_eur_c IS NOT NULL),
    so_far AS (SELECT m.range AS m, COALESCE(SUM(c), 0) AS billed,
        COALESCE(SUM(CASE WHEN n > 0 THEN {_cents('c * LEAST(GREATEST(m.range - f + 1, 0), n)', 'n')} ELSE c END), 0) AS earned
      FROM range({FIRST_MONTH} - 1, {LAST_MONTH} + 1) m LEFT JOIN spread ON b <= m.range GROUP BY m.range)
    SELECT {_m('s.m')} AS calendar_month, {_money('s.billed - p.billed')} AS billed_eur,
      {_money('s.earned - p.earned')} AS earned_eur, {_money('s.billed - s.earned')} AS deferred_eur
    FROM so_far s JOIN so_far p ON p.m = s.m - 1"""

SELECTS["tax_return"] = f"""WITH {_newest_ctes()}, people AS ({SELECTS['normalise_country']}),
    taxed AS (SELECT year(o.order_date) || '-Q' || quarter(o.order_date) AS quarter, p.country, o.tax_rate, o.net_eur_c AS n,
        CASE WHEN o.net_eur_c IS NOT NULL
          THEN {_cents('CAST(o.gross_amount * 100 AS HUGEINT) * 1000000', 'CAST(o.exchange_rate * 1000000 AS HUGEINT)')} END AS g
      FROM orders_all o JOIN terms_clean t ON t.subscription_id = o.subscription_id LEFT JOIN people p ON p.user_id = t.customer_id)
    SELECT quarter, country, tax_rate, COUNT(*) AS orders, COUNT(*) - COUNT(n) AS unpriced_orders,
      {_money('COALESCE(SUM(n), 0)')} AS net_eur, {_money('COALESCE(SUM(g) - SUM(n), 0)')} AS tax_eur
    FROM taxed GROUP BY quarter, country, tax_rate"""

# The effect of a factor in one order of changes: those changed before it have their new values.
_FACTORS = {"s": "seats", "p": "price", "t": "tax", "c": "currency"}
_EFFECTS = {
    name: f"(n.{f} - o.{f}) * " + " * ".join(f"(CASE WHEN r.{k} < r.{f} THEN n.{k} ELSE o.{k} END)" for k in _FACTORS if k != f)
    for f, name in _FACTORS.items()
}
SELECTS["revenue_drivers"] = f"""WITH {_newest_ctes()},
    ranks AS (SELECT s.range AS s, p.range AS p, t.range AS t, c.range AS c
      FROM range(4) s, range(4) p, range(4) t, range(4) c WHERE len(list_distinct([s.range, p.range, t.range, c.range])) = 4),
    held AS (SELECT customer_id, month_idx, bool_or(number_of_licenses IS NULL) AS no_seats, SUM(number_of_licenses) AS seats
      FROM (SELECT DISTINCT customer_id, month_idx, subscription_id, number_of_licenses FROM term_months WHERE mrr_c IS NOT NULL)
      GROUP BY ALL),
    paid AS (SELECT t.customer_id, t.month_idx, SUM(o.gross_amount) AS gross, SUM(o.net_local_c) AS net, SUM(t.mrr_c) AS mrr
      FROM term_months t JOIN orders_all o ON o.order_id = t.order_id WHERE t.mrr_c IS NOT NULL GROUP BY ALL HAVING SUM(t.mrr_c) > 0),
    states AS (SELECT p.customer_id, p.month_idx, p.mrr, NOT no_seats AND gross > 0 AND net > 0 AS known,
        CAST(seats AS DOUBLE) AS s, gross::DOUBLE / seats AS p, CASE WHEN gross > 0 THEN net / 100.0 / gross::DOUBLE END AS t,
        CASE WHEN net > 0 THEN mrr::DOUBLE / net::DOUBLE END AS c
      FROM paid p JOIN held h ON h.customer_id = p.customer_id AND h.month_idx = p.month_idx),
    effects AS (SELECT n.month_idx, {', '.join(f'SUM({e}) / 24 AS {name}' for name, e in _EFFECTS.items())}
      FROM states n JOIN states o ON o.customer_id = n.customer_id AND o.month_idx = n.month_idx - 1 CROSS JOIN ranks r
      WHERE n.known AND o.known GROUP BY n.month_idx),
    changes AS (SELECT n.month_idx, SUM(n.mrr - o.mrr) AS change,
        COALESCE(SUM(n.mrr - o.mrr) FILTER (NOT COALESCE(n.known AND o.known, FALSE)), 0) AS other
      FROM states n JOIN states o ON o.customer_id = n.customer_id AND o.month_idx = n.month_idx - 1 GROUP BY n.month_idx)
    SELECT {_m('c.month_idx')} AS calendar_month,
      {', '.join(f'CAST(round(COALESCE({name}, 0), 2) AS DECIMAL(28,2)) AS {name}_mrr' for name in _EFFECTS)},
      {_money('c.other')} AS other_mrr, {_money('c.change')} AS change_mrr
    FROM changes c LEFT JOIN effects e ON e.month_idx = c.month_idx"""

SELECTS["customer_survival"] = f"""WITH {MODEL_CTES},
    ages AS (SELECT co.customer_id, k.range AS k, cm.customer_id IS NULL AS gone
      FROM cohorts co JOIN range(1, {LAST_MONTH - FIRST_MONTH} + 1) k ON co.cohort_idx + k.range <= {LAST_MONTH}
      LEFT JOIN cm ON cm.customer_id = co.customer_id AND cm.month_idx = co.cohort_idx + k.range AND cm.mrr_c > 0),
    ends AS (SELECT customer_id, MIN(k) FILTER (gone) AS k FROM ages GROUP BY customer_id),
    risk AS (SELECT a.k, COUNT(*) AS n, COUNT(*) FILTER (e.k = a.k) AS d
      FROM ages a JOIN ends e ON e.customer_id = a.customer_id AND (e.k IS NULL OR e.k >= a.k) GROUP BY a.k),
    curve AS (SELECT k, n, d, product(1 - d / n) OVER (ORDER BY k) AS s,
        sqrt(SUM(CASE WHEN n > d THEN d / (n * (n - d)) END) OVER (ORDER BY k)) AS e FROM risk)
    SELECT CAST(k AS INTEGER) AS month_number, n AS at_risk, d AS left_customers, s AS survival,
      CASE WHEN s = 0 THEN 0 ELSE GREATEST(s - 1.96 * s * e, 0) END AS survival_low,
      CASE WHEN s = 0 THEN 0 ELSE LEAST(s + 1.96 * s * e, 1) END AS survival_high FROM curve"""

# Seats are at their peak on a day on which some term starts.
SELECTS["peak_seats"] = f"""WITH {_newest_ctes()},
    held AS (SELECT customer_id, start_date AS f, end_date AS u, number_of_licenses AS n FROM terms_clean
      WHERE customer_id IS NOT NULL AND number_of_licenses IS NOT NULL AND start_date < end_date),
    days AS (SELECT s.customer_id, s.f, SUM(h.n) AS seats FROM (SELECT DISTINCT customer_id, f FROM held) s
      JOIN held h ON h.customer_id = s.customer_id AND h.f <= s.f AND h.u > s.f GROUP BY ALL)
    SELECT DISTINCT ON (customer_id) customer_id, CAST(seats AS BIGINT) AS peak_seats, f AS peak_date
    FROM days ORDER BY customer_id, seats DESC, f"""

SELECTS["signup_conversion"] = f"""WITH {MODEL_CTES},
    paid AS (SELECT customer_id, MIN(start_date) AS d FROM terms WHERE mrr_c > 0 GROUP BY customer_id),
    days AS (SELECT u.signup_date, GREATEST(p.d - u.signup_date, CASE WHEN p.d IS NOT NULL THEN 0 END) AS n
      FROM users u LEFT JOIN paid p ON p.customer_id = u.user_id)
    SELECT strftime(signup_date, '%Y-%m') AS signup_month, COUNT(*) AS signups, COUNT(n) AS paying_users,
      COUNT(*) FILTER (n <= 30) AS paying_30_days, CAST(quantile_disc(n, 0.5) AS INTEGER) AS median_days
    FROM days GROUP BY ALL"""

_PRICES = f"""prices AS (SELECT t.*, upper(o.currency) AS currency, o.tax_rate, o.order_date,
      {_cents('t.net_eur_c', 't.number_of_licenses')} AS p FROM terms t JOIN orders_all o ON o.order_id = t.order_id)"""
SELECTS["price_outliers"] = f"""WITH {_newest_ctes()}, {_PRICES},
    ranked AS (SELECT *, strftime(order_date, '%Y-%m') AS mo,
        COUNT(*) OVER (PARTITION BY plan_name, currency, strftime(order_date, '%Y-%m') ORDER BY p) AS below,
        COUNT(*) OVER (PARTITION BY plan_name, currency, strftime(order_date, '%Y-%m')) AS n
      FROM prices WHERE net_eur_c > 0 AND number_of_licenses IS NOT NULL),
    limits AS (SELECT plan_name, currency, mo, MIN(p) FILTER (4 * below >= n) AS q1, MIN(p) FILTER (4 * below >= 3 * n) AS q3
      FROM ranked GROUP BY ALL)
    SELECT r.order_id, r.subscription_id, r.plan_name, r.currency, r.mo AS order_month, {_money('r.p', 'DECIMAL(18,2)')} AS price,
      {_money('4 * q1 - 3 * q3')} AS low_limit, {_money('4 * q3 - 3 * q1')} AS high_limit
    FROM ranked r JOIN limits l ON l.plan_name IS NOT DISTINCT FROM r.plan_name
      AND l.currency IS NOT DISTINCT FROM r.currency AND l.mo IS NOT DISTINCT FROM r.mo
    WHERE r.p < 4 * q1 - 3 * q3 OR r.p > 4 * q3 - 3 * q1"""

_BILLING = {"customer_id", "plan_name", "number_of_licenses", "currency", "tax_rate", "price"}
_RULES = [
    (own, other) for other in sorted(_BILLING) for n in range(1, 6) for own in combinations(sorted(_BILLING - {other}), n)
]
_TRIED = " UNION ALL ".join(
    f"""SELECT {list(own)} AS own, '{other}' AS other, CAST(SUM(n) - SUM(most) AS BIGINT) AS broken
      FROM (SELECT SUM(n) AS n, MAX(n) AS most FROM (SELECT {', '.join(own)}, {other}, COUNT(*) AS n FROM billed GROUP BY ALL)
        GROUP BY {', '.join(own)})"""
    for own, other in _RULES
)
SELECTS["column_dependencies"] = f"""WITH {_newest_ctes()}, {_PRICES},
    billed AS MATERIALIZED (SELECT customer_id, plan_name, number_of_licenses, currency, tax_rate, p AS price FROM prices),
    rules AS MATERIALIZED (SELECT * FROM ({_TRIED}) WHERE 100 * broken <= (SELECT COUNT(*) FROM billed))
    SELECT array_to_string(own, ',') AS determinant, other AS dependent, broken AS exceptions FROM rules r
    WHERE NOT EXISTS (SELECT 1 FROM rules s WHERE s.other = r.other AND len(s.own) < len(r.own) AND list_has_all(r.own, s.own))"""

#: Statements that bring their own model.
WHOLE = {name for name, sql in SELECTS.items() if sql and sql.startswith("WITH ")} | {"mrr_overstatement"}


def statement(name: str) -> str | None:
    """The full DuckDB statement for query ``name`` (None when there is none)."""
    sel = SELECTS.get(name)
    if sel is None:
        return None
    if name in WHOLE:
        return sel
    if name in ON_FIRST_LANDED:
        ctes = MODEL_CTES.replace("FROM billing_orders", "FROM first_orders")
        return f"WITH {FIRST_LANDED_CTE}{ctes}\n{sel}"
    return f"WITH {MODEL_CTES}\n{sel}"


def statements() -> dict[str, str]:
    """All statements, by query name."""
    return {n: statement(n) for n, s in SELECTS.items() if s is not None}

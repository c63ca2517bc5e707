"""Reference SQL (DuckDB dialect) for the deterministic queries, used as a test oracle.

Each constant states one query's result over the raw tables, registered as views under their
table names. The SQL is written independently of the Spark plans: plain window functions
and exact aggregates over the whole tables. Stages are shared as CTE text.
"""

from __future__ import annotations

def _clip(x: str, lo: str, hi: str) -> str:
    return f"least(greatest({x}, {lo}), {hi})"


FINANCIAL_CTES = """
clean AS (
  SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Quantity AS quantity, InvoiceDate AS invoice_date,
         UnitPrice AS unit_price, CAST(CAST(trunc(CustomerID) AS BIGINT) AS VARCHAR) AS customer_id, Country AS country
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL AND Quantity IS NOT NULL
    AND UnitPrice > 0
),
rev0 AS (
  SELECT invoice_no, customer_id, invoice_date, quantity, unit_price,
         CAST(quantity AS DECIMAL(20,0)) * CAST(unit_price AS DECIMAL(18,2)) AS amt,
         (quantity < 0 OR starts_with(invoice_no, 'C')) AS is_cancellation,
         CAST(date_trunc('week', invoice_date) AS DATE) AS week_start
  FROM clean
),
rev AS (
  SELECT *, CASE WHEN amt > 0 THEN amt ELSE 0 END AS gross_amt,
            CASE WHEN is_cancellation THEN abs(amt) ELSE 0 END AS cancel_amt
  FROM rev0
),
cust AS (SELECT customer_id, sum(gross_amt) AS g FROM rev GROUP BY customer_id),
ranked AS (
  SELECT customer_id, CAST(g AS DOUBLE) AS gross_revenue,
         row_number() OVER (ORDER BY g DESC, customer_id ASC) AS revenue_rank
  FROM cust
),
assign AS (
  SELECT customer_id, gross_revenue, revenue_rank,
         'co_' || lpad(CAST(CASE WHEN ((revenue_rank - 1) // 80) % 2 = 0 THEN (revenue_rank - 1) % 80
                                 ELSE 79 - (revenue_rank - 1) % 80 END AS VARCHAR), 3, '0') AS company_id
  FROM ranked
),
lines AS (SELECT r.*, a.company_id FROM rev r JOIN assign a USING (customer_id)),
custweek AS (SELECT company_id, week_start, customer_id, sum(gross_amt) AS g FROM lines GROUP BY ALL),
weekly AS (
  SELECT company_id, week_start,
         CAST(sum(gross_amt) AS DOUBLE) AS gross_revenue, CAST(sum(amt) AS DOUBLE) AS net_revenue,
         CAST(sum(cancel_amt) AS DOUBLE) AS cancellation_amount, count(DISTINCT invoice_no) AS invoice_count,
         count(*) FILTER (WHERE is_cancellation) AS cancellation_count,
         count(DISTINCT customer_id) AS active_customers, CAST(sum(quantity) AS BIGINT) AS units_sold,
         sum(gross_amt) AS gross_exact, sum(cancel_amt) AS cancel_exact
  FROM lines GROUP BY company_id, week_start
),
top AS (SELECT company_id, week_start, CAST(max(g) AS DOUBLE) AS top_customer_revenue FROM custweek GROUP BY ALL),
weekly_full AS (SELECT * FROM weekly JOIN top USING (company_id, week_start)),
weeks AS (
  SELECT CAST(unnest(generate_series(CAST(min(week_start) AS TIMESTAMP), CAST(max(week_start) AS TIMESTAMP),
                                     INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM rev
),
companies AS (SELECT DISTINCT company_id FROM assign),
dense AS (
  SELECT c.company_id, w.week_start,
         coalesce(gross_revenue, 0) AS gross_revenue, coalesce(net_revenue, 0) AS net_revenue,
         coalesce(cancellation_amount, 0) AS cancellation_amount, coalesce(invoice_count, 0) AS invoice_count,
         coalesce(cancellation_count, 0) AS cancellation_count, coalesce(active_customers, 0) AS active_customers,
         coalesce(units_sold, 0) AS units_sold, coalesce(top_customer_revenue, 0) AS top_customer_revenue,
         coalesce(gross_exact, 0) AS gross_exact, coalesce(cancel_exact, 0) AS cancel_exact
  FROM companies c CROSS JOIN weeks w LEFT JOIN weekly_full USING (company_id, week_start)
),
fin1 AS (
  SELECT *,
    CASE WHEN gross_revenue = 0 THEN 0.0 ELSE top_customer_revenue / gross_revenue END AS top_customer_concentration,
    CASE WHEN invoice_count + cancellation_count = 0 THEN 0.0
         ELSE cancellation_count / (invoice_count + cancellation_count) END AS cancellation_rate,
    CAST(sum(gross_exact) OVER w4 AS DOUBLE) / count(*) OVER w4 AS rolling_4w_revenue
  FROM dense
  WINDOW w4 AS (PARTITION BY company_id ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
),
fin2 AS (
  SELECT *, rolling_4w_revenue * CAST(4.345 AS DOUBLE) AS mrr,
         lag(active_customers, 4) OVER (PARTITION BY company_id ORDER BY week_start) AS ac4
  FROM fin1
),
fin3 AS (
  SELECT *, mrr * CAST(12 AS DOUBLE) AS arr,
         lag(mrr, 4) OVER (PARTITION BY company_id ORDER BY week_start) AS mrr4
  FROM fin2
),
fin AS (
  SELECT *,
    """ + _clip("CASE WHEN mrr4 IS NULL OR mrr4 = 0 THEN 0.0 ELSE mrr / mrr4 - 1 END", "-1.0", "3.0") + """ AS mrr_change_pct,
    """ + _clip(
    "CASE WHEN ac4 IS NULL OR ac4 = 0 THEN 0.0 ELSE CAST(active_customers AS DOUBLE) / ac4 - 1 END", "-1.0", "3.0"
) + """ AS active_customer_change_pct
  FROM fin3
)
"""

SIGNAL_CTES = """
resolved AS (
  SELECT company_id,
    coalesce(nullif(mixpanel.session_start_event, ''), nullif(amplitude.session_event, ''), 'session_start')
      AS session_start_event,
    nullif(mixpanel.session_end_event, '') AS session_end_event,
    coalesce(mixpanel.accepted_output_events, CAST([] AS VARCHAR[])) AS accepted_events,
    coalesce(mixpanel.rejected_output_events, CAST([] AS VARCHAR[])) AS rejected_events,
    coalesce(nullif(mixpanel.duration_property, ''), 'duration_seconds') AS duration_property,
    coalesce(TRY_CAST(nullif(regexp_extract(amplitude.champion_user_rule, '([0-9]+)', 1), '') AS INTEGER), 3)
      AS champion_min_sessions,
    coalesce(analytics_sources, CAST([] AS VARCHAR[])) AS analytics_sources,
    coalesce(output_contract, ['company_id', 'week_start', 'acceptance_rate', 'session_count',
      'session_duration_change_pct', 'active_users', 'events_per_session', 'champion_user_rate']) AS output_contract
  FROM event_mappings
),
classified AS (
  SELECT e.insert_id, e.company_id, e.user_id, e.event_name, e.timestamp, e.duration_seconds,
    CAST(date_trunc('week', e.timestamp) AS DATE) AS week_start,
    e.event_name = coalesce(r.session_start_event, 'session_start') AS is_session_start,
    coalesce(e.event_name = r.session_end_event, false) AS is_session_end,
    coalesce(list_contains(r.accepted_events, e.event_name), false) AS is_accepted,
    coalesce(list_contains(r.rejected_events, e.event_name), false) AS is_rejected,
    coalesce(r.duration_property, 'duration_seconds') AS duration_property,
    coalesce(r.champion_min_sessions, 3) AS m,
    r.session_end_event IS NOT NULL AS end_configured
  FROM product_events e LEFT JOIN resolved r USING (company_id)
  WHERE e.timestamp IS NOT NULL AND e.company_id IS NOT NULL
),
wec AS (
  SELECT company_id, week_start, count(*) AS total_events,
    count(*) FILTER (WHERE is_session_start) AS session_count,
    count(*) FILTER (WHERE is_accepted) AS accepted_count,
    count(*) FILTER (WHERE is_rejected) AS rejected_count,
    count(DISTINCT user_id) AS active_users
  FROM classified GROUP BY company_id, week_start
),
uw AS (
  SELECT company_id, week_start, user_id, max(m) AS m, count(*) FILTER (WHERE is_session_start) AS starts
  FROM classified WHERE user_id IS NOT NULL GROUP BY company_id, week_start, user_id
),
champ0 AS (
  SELECT company_id, week_start, count(*) FILTER (WHERE starts >= 1) AS users_with_sessions,
         count(*) FILTER (WHERE starts >= 1 AND starts >= m) AS champion_users
  FROM uw GROUP BY company_id, week_start
),
champ AS (
  SELECT w.company_id, w.week_start, coalesce(users_with_sessions, 0) AS users_with_sessions,
    coalesce(champion_users, 0) AS champion_users,
    CASE WHEN coalesce(users_with_sessions, 0) = 0 THEN 0.0 ELSE champion_users / users_with_sessions END
      AS champion_user_rate
  FROM wec w LEFT JOIN champ0 USING (company_id, week_start)
),
has_end AS (
  SELECT company_id, bool_or(end_configured) AND coalesce(bool_or(is_session_end), false) AS has_end
  FROM classified GROUP BY company_id
),
dur AS (
  SELECT c.company_id, c.week_start,
    CASE WHEN max(c.duration_property) <> 'duration_seconds' THEN NULL
         WHEN bool_or(h.has_end) THEN avg(c.duration_seconds) FILTER (WHERE c.is_session_end AND NOT isnan(c.duration_seconds))
         ELSE avg(c.duration_seconds) FILTER (WHERE NOT isnan(c.duration_seconds)) END AS avg_session_duration
  FROM classified c JOIN has_end h USING (company_id) GROUP BY c.company_id, c.week_start
),
dur_filled AS (
  SELECT *, last_value(avg_session_duration IGNORE NULLS) OVER (PARTITION BY company_id ORDER BY week_start
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM dur
),
dur_lag AS (SELECT *, lag(filled, 4) OVER (PARTITION BY company_id ORDER BY week_start) AS prev FROM dur_filled),
sdc AS (
  SELECT company_id, week_start,
    """ + _clip("CASE WHEN filled IS NULL OR prev IS NULL OR prev = 0 THEN 0.0 ELSE filled / prev - 1 END", "-1.0", "3.0") + """
      AS session_duration_change_pct
  FROM dur_lag
),
signals AS (
  SELECT w.company_id, w.week_start,
    CASE WHEN accepted_count + rejected_count = 0 THEN 0.0 ELSE accepted_count / (accepted_count + rejected_count) END
      AS acceptance_rate,
    w.session_count, s.session_duration_change_pct, w.active_users,
    CASE WHEN w.session_count = 0 THEN 0.0 ELSE total_events / w.session_count END AS events_per_session,
    c.champion_user_rate
  FROM wec w JOIN champ c USING (company_id, week_start) JOIN sdc s USING (company_id, week_start)
)
"""

PANEL_CTES = """
fb AS (
  SELECT company_id, week_start, frustration_score, support_ticket_count FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, week_start
                                 ORDER BY reported_at DESC, frustration_score DESC NULLS LAST,
                                          support_ticket_count DESC NULLS LAST) AS rn
    FROM feedback_weekly) WHERE rn = 1
),
panel AS (
  SELECT f.company_id, f.week_start, f.gross_revenue, f.net_revenue, f.cancellation_amount, f.invoice_count,
    f.active_customers, f.top_customer_concentration, f.cancellation_rate, f.mrr, f.arr, f.mrr_change_pct,
    f.active_customer_change_pct, s.acceptance_rate, 1 - s.acceptance_rate AS regeneration_rate, s.session_count,
    s.session_duration_change_pct, s.active_users, s.events_per_session, s.champion_user_rate,
    fb.frustration_score, fb.support_ticket_count, p.company_segment,
    f.cancellation_count, f.units_sold, f.top_customer_revenue, f.rolling_4w_revenue, f.gross_exact, f.cancel_exact
  FROM fin f LEFT JOIN signals s USING (company_id, week_start) LEFT JOIN fb USING (company_id, week_start)
  LEFT JOIN company_profiles p USING (company_id)
),
scored0 AS (
  SELECT *,
    CAST(CASE WHEN acceptance_rate >= 0.70 THEN 92 WHEN acceptance_rate >= 0.60 THEN 75
              WHEN acceptance_rate >= 0.45 THEN 45 ELSE 18 END AS DOUBLE) AS output_acceptance_score,
    CAST(CASE WHEN session_duration_change_pct >= 0 THEN 92 WHEN session_duration_change_pct >= -0.05 THEN 75
              WHEN session_duration_change_pct >= -0.20 THEN 45 ELSE 18 END AS DOUBLE) AS engagement_score,
    CAST(CASE WHEN frustration_score <= 5 THEN 92 WHEN frustration_score <= 10 THEN 75
              WHEN frustration_score <= 20 THEN 45 ELSE 18 END AS DOUBLE) AS sentiment_score,
    CAST(CASE WHEN champion_user_rate >= 0.40 THEN 92 WHEN champion_user_rate >= 0.25 THEN 75
              WHEN champion_user_rate >= 0.10 THEN 45 ELSE 18 END AS DOUBLE) AS champion_user_score,
    CAST(CASE WHEN mrr_change_pct >= 0 THEN 92 WHEN mrr_change_pct >= -0.05 THEN 75
              WHEN mrr_change_pct >= -0.20 THEN 45 ELSE 18 END AS DOUBLE) AS mrr_trend_score,
    CAST(CASE WHEN top_customer_concentration <= 0.20 THEN 92 WHEN top_customer_concentration <= 0.35 THEN 75
              WHEN top_customer_concentration <= 0.50 THEN 45 ELSE 18 END AS DOUBLE) AS concentration_score
  FROM panel
),
scored1 AS (
  SELECT *, CAST(0.65 AS DOUBLE) * champion_user_score + CAST(0.35 AS DOUBLE) * mrr_trend_score AS retention_score
  FROM scored0
),
scored2 AS (
  SELECT *, round_even((CAST(0.25 AS DOUBLE) * output_acceptance_score + CAST(0.20 AS DOUBLE) * engagement_score
     + CAST(0.20 AS DOUBLE) * retention_score + CAST(0.20 AS DOUBLE) * sentiment_score
     + CAST(0.15 AS DOUBLE) * concentration_score) * 100, 0) / 100 AS capital_ready_rule_score
  FROM scored1
),
scored3 AS (
  SELECT *, CASE WHEN capital_ready_rule_score >= 85 THEN 1 WHEN capital_ready_rule_score >= 70 THEN 2
                 WHEN capital_ready_rule_score >= 55 THEN 3 ELSE 4 END AS rule_tier
  FROM scored2
),
scored AS (
  SELECT *, ['Advance eligible', 'Monitor', 'Review', 'Declined'][rule_tier] AS credit_action,
         [0.875, 0.75, 0.575, 0.0][rule_tier] AS advance_rate_applied,
         'Tier ' || rule_tier || ' - ' || ['Advance eligible', 'Monitor', 'Review', 'Declined'][rule_tier] AS tier_label
  FROM scored3
),
latest AS (SELECT * FROM scored WHERE week_start = (SELECT max(week_start) FROM fin))
"""


def _label_cols() -> str:
    parts = []
    for h in (4, 8, 12):
        parts.append(
            f"""
    lead(mrr, {h}) OVER wc / nullif(mrr, 0) - 1 AS mrr_change_next_{h}w_raw,
    CASE WHEN mrr = 0 OR lead(mrr, {h}) OVER wc = 0 THEN NULL ELSE lead(mrr, {h}) OVER wc / mrr - 1 END
      AS mrr_change_next_{h}w,
    CASE WHEN active_customers = 0 OR lead(active_customers, {h}) OVER wc = 0 THEN NULL
         ELSE CAST(lead(active_customers, {h}) OVER wc AS DOUBLE) / active_customers - 1 END
      AS active_customer_change_next_{h}w,
    CASE WHEN coalesce(CAST(sum(gross_exact) OVER (PARTITION BY company_id ORDER BY week_start
                 ROWS BETWEEN 1 FOLLOWING AND {h} FOLLOWING) AS DOUBLE), 0) = 0 THEN NULL
         ELSE CAST(sum(cancel_exact) OVER (PARTITION BY company_id ORDER BY week_start
                 ROWS BETWEEN 1 FOLLOWING AND {h} FOLLOWING) AS DOUBLE)
            / CAST(sum(gross_exact) OVER (PARTITION BY company_id ORDER BY week_start
                 ROWS BETWEEN 1 FOLLOWING AND {h} FOLLOWING) AS DOUBLE) END AS future_cancel_ratio_{h}w,
    lead(week_start, {h}) OVER wc IS NOT NULL AS label_available_{h}w"""
        )
    return ",".join(parts)


def _bad_cols() -> str:
    parts = []
    for h in (4, 8, 12):
        parts.append(
            f"""
    CASE WHEN label_available_{h}w AND mrr >= 50 AND (coalesce(mrr_change_next_{h}w <= -0.15, false)
      OR coalesce(active_customer_change_next_{h}w <= -0.20, false) OR coalesce(future_cancel_ratio_{h}w >= 0.12, false))
      THEN 1 ELSE 0 END AS bad_outcome_{h}w"""
        )
    return ",".join(parts)


LABEL_CTES = (
    """
lab0 AS (
  SELECT *, """
    + _label_cols()
    + """
  FROM scored WINDOW wc AS (PARTITION BY company_id ORDER BY week_start)
),
labelled AS (
  SELECT *, """
    + _bad_cols()
    + """, label_available_8w AND mrr >= 50 AS is_trainable_8w
  FROM lab0
),
trainable AS (SELECT * FROM labelled WHERE is_trainable_8w AND bad_outcome_8w IS NOT NULL),
tweeks AS (SELECT week_start, row_number() OVER (ORDER BY week_start) - 1 AS i, count(*) OVER () AS n
           FROM (SELECT DISTINCT week_start FROM trainable)),
bounds AS (
  SELECT (SELECT week_start FROM tweeks WHERE i = CAST(floor(n * CAST(0.70 AS DOUBLE)) AS BIGINT)) AS train_end,
         (SELECT week_start FROM tweeks WHERE i = CAST(floor(n * CAST(0.85 AS DOUBLE)) AS BIGINT)) AS val_end
  FROM (SELECT max(n) AS n FROM tweeks)
),
split_rows AS (
  SELECT t.*, CASE WHEN t.week_start <= b.train_end THEN 'train' WHEN t.week_start <= b.val_end THEN 'validation'
                   ELSE 'test' END AS split,
         (100 - t.capital_ready_rule_score) / 100 AS s, t.bad_outcome_8w AS y
  FROM trainable t CROSS JOIN bounds b
)
"""
)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


_F = _with(FINANCIAL_CTES)
_S = _with(SIGNAL_CTES)
_P = _with(FINANCIAL_CTES, SIGNAL_CTES, PANEL_CTES)
_L = _with(FINANCIAL_CTES, SIGNAL_CTES, PANEL_CTES, LABEL_CTES)

SCAN_TRANSACTIONS_SQL = "SELECT InvoiceNo, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM invoice_lines"
CLEAN_TRANSACTIONS_SQL = _F + "SELECT * FROM clean"
INVOICE_LINE_REJECTS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN CustomerID IS NULL THEN 'missing_customer' WHEN InvoiceDate IS NULL THEN 'missing_date'
                 WHEN UnitPrice IS NULL THEN 'missing_price' WHEN Quantity IS NULL THEN 'missing_quantity'
                 WHEN NOT UnitPrice > 0 THEN 'non_positive_price' END AS reject_reason
  FROM invoice_lines) WHERE reject_reason IS NOT NULL
"""
LINE_REVENUE_SQL = _F + """
SELECT invoice_no, customer_id, invoice_date, quantity, unit_price, CAST(amt AS DOUBLE) AS line_revenue, is_cancellation,
       CAST(gross_amt AS DOUBLE) AS gross_line_revenue, CAST(cancel_amt AS DOUBLE) AS cancellation_line_amount, week_start
FROM rev"""
WEEK_BUCKET_SQL = _F + """
SELECT DISTINCT invoice_no, invoice_date, CAST(date_trunc('week', invoice_date) AS DATE) AS week_start,
       isodow(invoice_date) AS day_of_week
FROM clean"""
CUSTOMER_REVENUE_SQL = _F + "SELECT customer_id, gross_revenue, revenue_rank FROM ranked"
ASSIGN_COMPANIES_SQL = _F + "SELECT * FROM assign"
COMPANY_BALANCE_SQL = _F + """
SELECT company_id, count(*) AS customers, sum(gross_revenue) AS gross_revenue,
       sum(gross_revenue) / (SELECT sum(gross_revenue) FROM assign) AS revenue_share
FROM assign GROUP BY company_id"""
WEEKLY_FINANCIALS_SQL = _F + """
SELECT company_id, week_start, gross_revenue, net_revenue, cancellation_amount, invoice_count, cancellation_count,
       active_customers, units_sold, top_customer_revenue FROM weekly_full"""
TOP_CUSTOMER_REVENUE_SQL = _F + "SELECT * FROM top"
DENSE_PANEL_SQL = _F + """
SELECT company_id, week_start, gross_revenue, net_revenue, cancellation_amount, invoice_count, cancellation_count,
       active_customers, units_sold, top_customer_revenue FROM dense"""
FINANCIAL_RATIOS_SQL = _F + "SELECT company_id, week_start, top_customer_concentration, cancellation_rate FROM fin"
MRR_ARR_SQL = _F + "SELECT company_id, week_start, rolling_4w_revenue, mrr, arr FROM fin"
MRR_CHANGE_SQL = _F + "SELECT company_id, week_start, mrr, mrr_change_pct FROM fin"
ACTIVE_CUSTOMER_CHANGE_SQL = _F + "SELECT company_id, week_start, active_customers, active_customer_change_pct FROM fin"
STRESS_INDEX_SQL = _F + """
SELECT company_id, week_start,
  """ + _clip(
    "CAST(0.45 AS DOUBLE) * " + _clip("cancellation_rate", "0.0", "1.0")
    + " + CAST(0.35 AS DOUBLE) * " + _clip("top_customer_concentration", "0.0", "1.0")
    + " - CAST(0.20 AS DOUBLE) * " + _clip("mrr_change_pct", "-1.0", "0.0"),
    "0.0",
    "1.0",
) + """ AS current_pressure
FROM fin"""
LATEST_MRR_LEADERS_SQL = _F + """
SELECT CAST(row_number() OVER (ORDER BY mrr DESC, company_id) AS INTEGER) AS position, company_id, week_start, mrr, arr,
       mrr_change_pct, active_customer_change_pct
FROM fin WHERE week_start = (SELECT max(week_start) FROM fin)"""

EVENT_MAPPING_SQL = _S + "SELECT * FROM resolved"
EVENT_REJECTS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN company_id IS NULL THEN 'missing_company' WHEN timestamp IS NULL THEN 'missing_timestamp' END
    AS reject_reason FROM product_events) WHERE reject_reason IS NOT NULL
"""
EVENTS_IN_RANGE_SQL = """
SELECT company_id, user_id, event_name, timestamp, duration_seconds FROM product_events
WHERE company_id = 'co_017' AND timestamp >= TIMESTAMP '2023-06-05 00:00:00' AND timestamp < TIMESTAMP '2023-07-03 00:00:00'
"""
CLASSIFY_EVENTS_SQL = _S + """
SELECT insert_id, company_id, user_id, event_name, timestamp, week_start, is_session_start, is_session_end,
       is_accepted, is_rejected FROM classified"""
WEEKLY_EVENT_COUNTS_SQL = _S + "SELECT * FROM wec"
CHAMPION_USER_RATE_SQL = _S + "SELECT * FROM champ"
AVG_SESSION_DURATION_SQL = _S + "SELECT * FROM dur"
SESSION_DURATION_CHANGE_SQL = _S + "SELECT * FROM sdc"
SIGNALS_PER_COMPANY_CONFIG_SQL = _S + "SELECT * FROM signals"
MEAN_ACCEPTANCE_SQL = _S + """
SELECT count(*) FILTER (WHERE isfinite(acceptance_rate)) AS rows_used,
       coalesce(avg(acceptance_rate) FILTER (WHERE isfinite(acceptance_rate)), 0.0) AS mean_acceptance_rate
FROM signals"""

SCORING_PANEL_SQL = _P + """
SELECT company_id, week_start, gross_revenue, net_revenue, cancellation_amount, invoice_count, active_customers,
  top_customer_concentration, cancellation_rate, mrr, arr, mrr_change_pct, active_customer_change_pct,
  acceptance_rate, regeneration_rate, session_count, session_duration_change_pct, active_users, events_per_session,
  champion_user_rate, frustration_score, support_ticket_count, company_segment
FROM panel"""
SIGNAL_SCORES_SQL = _P + """
SELECT company_id, week_start, output_acceptance_score, engagement_score, sentiment_score, champion_user_score,
       mrr_trend_score, concentration_score, retention_score FROM scored"""
RULE_SCORE_SQL = _P + "SELECT company_id, week_start, capital_ready_rule_score FROM scored"
CREDIT_DECISIONS_SQL = _P + """
SELECT company_id, week_start, capital_ready_rule_score, rule_tier, credit_action, advance_rate_applied, tier_label
FROM scored"""
LATEST_SCORES_SQL = _P + """
SELECT company_id, week_start, mrr, arr, capital_ready_rule_score, rule_tier, credit_action, advance_rate_applied,
       acceptance_rate, session_duration_change_pct, champion_user_rate, frustration_score, top_customer_concentration,
       mrr_change_pct
FROM latest"""
PORTFOLIO_SUMMARY_SQL = _P + """
SELECT count(*) AS company_count, coalesce(avg(capital_ready_rule_score), 0.0) AS average_score,
  coalesce(sum(arr), 0.0) AS total_arr, coalesce(sum(mrr), 0.0) AS total_mrr,
  count(*) FILTER (WHERE credit_action = 'Advance eligible') AS advance_eligible_count,
  count(*) FILTER (WHERE credit_action = 'Monitor') AS monitor_count,
  count(*) FILTER (WHERE credit_action = 'Review') AS review_count,
  count(*) FILTER (WHERE credit_action = 'Declined') AS declined_count,
  count(*) FILTER (WHERE rule_tier = 1) AS tier1_count, count(*) FILTER (WHERE rule_tier = 2) AS tier2_count,
  count(*) FILTER (WHERE rule_tier = 3) AS tier3_count, count(*) FILTER (WHERE rule_tier = 4) AS tier4_count
FROM latest"""
SEGMENT_SUMMARY_SQL = _P + """
SELECT coalesce(company_segment, 'unknown') AS company_segment, count(*) AS companies,
       avg(capital_ready_rule_score) AS average_score, sum(arr) AS total_arr,
       count(*) FILTER (WHERE rule_tier = 4) / count(*) AS declined_share
FROM latest GROUP BY 1"""
PORTFOLIO_SUMMARY_BY_WEEK_SQL = _P + """
SELECT week_start, count(*) AS company_count, coalesce(avg(capital_ready_rule_score), 0.0) AS average_score,
  coalesce(sum(arr), 0.0) AS total_arr, coalesce(sum(mrr), 0.0) AS total_mrr,
  count(*) FILTER (WHERE credit_action = 'Advance eligible') AS advance_eligible_count,
  count(*) FILTER (WHERE credit_action = 'Monitor') AS monitor_count,
  count(*) FILTER (WHERE credit_action = 'Review') AS review_count,
  count(*) FILTER (WHERE credit_action = 'Declined') AS declined_count,
  count(*) FILTER (WHERE rule_tier = 1) AS tier1_count, count(*) FILTER (WHERE rule_tier = 2) AS tier2_count,
  count(*) FILTER (WHERE rule_tier = 3) AS tier3_count, count(*) FILTER (WHERE rule_tier = 4) AS tier4_count
FROM scored GROUP BY week_start"""
_ADV = ("CASE WHEN isfinite(arr) AND isfinite(advance_rate_applied) AND arr > 0 AND advance_rate_applied > 0 "
        "THEN floor(arr / 2 * advance_rate_applied * 100 + 0.5) / 100 ELSE 0.0 END")
ADVANCE_AMOUNT_SQL = _P + f"SELECT company_id, arr, advance_rate_applied, {_ADV} AS advance_amount FROM latest"
BEHAVIORAL_LIFT_SQL = _P + """
SELECT company_id, arr, wo AS without_behavioral, wi AS with_behavioral, floor((wi - wo) * 100 + 0.5) / 100 AS lift
FROM (SELECT company_id, arr,
        floor(a / 2 * CAST(0.575 AS DOUBLE) * 100 + 0.5) / 100 AS wo, floor(a / 2 * CAST(0.875 AS DOUBLE) * 100 + 0.5) / 100 AS wi
      FROM (SELECT *, CASE WHEN isfinite(arr) AND arr > 0 THEN arr ELSE 0.0 END AS a FROM latest))"""
ADVANCE_CAPACITY_BY_TIER_SQL = _P + f"""
SELECT t.rule_tier, coalesce(companies, 0) AS companies, coalesce(total_arr, 0.0) AS total_arr,
       coalesce(total_advance, 0.0) AS total_advance
FROM (SELECT unnest([1, 2, 3, 4]) AS rule_tier) t LEFT JOIN (
  SELECT rule_tier, count(*) AS companies, sum(arr) AS total_arr, sum({_ADV}) AS total_advance FROM latest GROUP BY rule_tier
) USING (rule_tier)"""
SCORE_BAND_SQL = _P + """
SELECT company_id, capital_ready_rule_score,
  CASE WHEN capital_ready_rule_score >= 85 THEN 'green' WHEN capital_ready_rule_score >= 55 THEN 'amber' ELSE 'red' END
    AS score_tone,
  CASE credit_action WHEN 'Advance eligible' THEN 'green' WHEN 'Monitor' THEN 'blue' WHEN 'Review' THEN 'amber'
    ELSE 'red' END AS action_tone
FROM latest"""
TIER_MIGRATION_SQL = _P + """
SELECT week_start, from_tier, to_tier, count(*) AS companies FROM (
  SELECT week_start, lag(rule_tier) OVER (PARTITION BY company_id ORDER BY week_start) AS from_tier, rule_tier AS to_tier
  FROM scored) WHERE from_tier IS NOT NULL GROUP BY ALL"""
COMPANY_TREND_SQL = _P + """
SELECT company_id, week_start, strftime(week_start, '%m-%d') AS week_label, capital_ready_rule_score, rule_tier,
       CAST(floor(100 - capital_ready_rule_score + 0.5) AS INTEGER) AS risk_pct, mrr
FROM scored WHERE company_id = 'co_017'"""
TOP_COMPANY_TRENDS_SQL = _P + """
SELECT company_id, week_start, capital_ready_rule_score, rule_tier, credit_action, mrr, arr, gross_revenue, net_revenue,
       mrr_change_pct, acceptance_rate, session_count, active_users, champion_user_rate
FROM scored
WHERE company_id IN (SELECT company_id FROM latest ORDER BY capital_ready_rule_score DESC, company_id LIMIT 10)
  AND week_start IN (SELECT DISTINCT week_start FROM fin ORDER BY week_start DESC LIMIT 8)"""

NAMES_CTES = """
usable AS (
  SELECT company_id, trim(company_name) AS name, trim(company_category) AS category, updated_at
  FROM company_names WHERE company_id IS NOT NULL AND trim(company_name) IS NOT NULL AND trim(company_name) <> ''
),
picked AS (
  SELECT company_id, name, CASE WHEN category IS NULL OR category = '' THEN 'Demo company' ELSE category END AS category
  FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY updated_at DESC, name DESC, category DESC NULLS LAST) AS rn FROM usable)
  WHERE rn = 1
)
"""
ENRICH_NAMES_SQL = _with(FINANCIAL_CTES, NAMES_CTES) + """
SELECT c.company_id, coalesce(p.name, c.company_id) AS company_name, coalesce(p.category, 'Demo company') AS company_category,
       CASE WHEN p.name IS NULL THEN 'id' ELSE 'map' END AS name_source
FROM (SELECT DISTINCT company_id FROM fin) c LEFT JOIN picked p USING (company_id)"""
_RECORDS = _with(FINANCIAL_CTES, SIGNAL_CTES, PANEL_CTES, NAMES_CTES) + """,
records AS (
  SELECT l.company_id, coalesce(p.name, l.company_id) AS company_name, coalesce(p.category, 'Demo company') AS company_category,
    l.week_start AS scoring_date, l.capital_ready_rule_score AS capital_ready_score,
    round_even((100 - l.capital_ready_rule_score) * 100, 0) / 100 AS composite_risk_score_legacy,
    l.rule_tier AS final_tier, l.credit_action AS final_credit_action, l.advance_rate_applied AS final_advance_rate,
    l.output_acceptance_score, l.engagement_score, l.retention_score, l.concentration_score, l.sentiment_score,
    l.arr, l.mrr, l.advance_rate_applied,
    coalesce(list_filter(list_transform(r.analytics_sources, lambda x: trim(x)), lambda x: x IS NOT NULL AND x <> ''),
             CAST([] AS VARCHAR[])) AS data_sources
  FROM latest l LEFT JOIN picked p USING (company_id) LEFT JOIN resolved r USING (company_id)
),
breakdown AS (
  SELECT company_id, 1 AS position, 'outputAcceptance' AS signal_key, 'Output acceptance' AS label,
         output_acceptance_score AS value FROM records
  UNION ALL SELECT company_id, 2, 'engagement', 'Engagement', engagement_score FROM records
  UNION ALL SELECT company_id, 3, 'retention', 'Retention', retention_score FROM records
  UNION ALL SELECT company_id, 4, 'concentration', 'Concentration', concentration_score FROM records
  UNION ALL SELECT company_id, 5, 'sentiment', 'Sentiment', sentiment_score FROM records
),
weakest AS (
  SELECT * FROM (
    SELECT company_id, CAST(row_number() OVER (PARTITION BY company_id ORDER BY value, position) AS INTEGER) AS rank,
           signal_key, label, value
    FROM breakdown WHERE value IS NOT NULL) WHERE rank <= 2
)
"""
SCORE_RECORDS_SQL = _RECORDS + "SELECT * FROM records"
SIGNAL_BREAKDOWN_SQL = _RECORDS + "SELECT * FROM breakdown"
WEAKEST_SIGNALS_SQL = _RECORDS + "SELECT * FROM weakest"
RECOMMENDED_FOCUS_SQL = _RECORDS + """
SELECT r.company_id,
  CASE WHEN w.joined IS NULL THEN 'No signal guidance is available for this record.'
       ELSE 'Improve ' || w.joined || ' to move closer to Tier 1 terms.' END AS recommendation
FROM records r LEFT JOIN (
  SELECT company_id, string_agg(lower(label), ' and ' ORDER BY rank) AS joined FROM weakest GROUP BY company_id
) w USING (company_id)"""
RANKED_SCORES_SQL = _RECORDS + """
SELECT CAST(row_number() OVER (ORDER BY capital_ready_score DESC, company_id) AS INTEGER) AS position, company_id,
       company_name, capital_ready_score, final_tier, final_credit_action, arr, mrr, composite_risk_score_legacy
FROM records"""
SEARCH_SCORES_SQL = _RECORDS + """
SELECT company_id, company_name, company_category, final_credit_action, capital_ready_score FROM records
WHERE contains(lower(company_name), 'lab') OR contains(lower(company_category), 'lab')
   OR contains(lower(company_id), 'lab') OR contains(lower(final_credit_action), 'lab')"""
COMPANY_SCORE_SQL = _RECORDS + """
SELECT company_id, company_name, capital_ready_score, final_tier, final_credit_action, arr, mrr,
       company_id = 'co_017' AS found
FROM records ORDER BY found DESC, capital_ready_score DESC, company_id LIMIT 1"""

APPS_CTE = """
apps AS (
  SELECT a.application_id, coalesce(a.company_id, 'unknown') AS company_id,
    coalesce(p.name, nullif(trim(a.company_name), ''), coalesce(a.company_id, 'unknown')) AS company_name,
    trim(a.company_identity_note) AS company_identity_note,
    CASE WHEN regexp_full_match(trim(a.arr), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(a.arr) AS DOUBLE)) THEN TRY_CAST(trim(a.arr) AS DOUBLE) ELSE 0.0 END AS arr,
    coalesce(lower(trim(a.behavioral_consent)) = 'true', false) AS behavioral_consent,
    a.submission_date
  FROM applications a LEFT JOIN picked p ON p.company_id = coalesce(a.company_id, 'unknown')
)
"""
_APPS = _with(NAMES_CTES, APPS_CTE)
APPLICATION_RECORDS_SQL = _APPS + "SELECT * FROM apps"
APPLICATION_KPIS_SQL = _APPS + """
SELECT count(*) AS application_count,
       CAST(count(*) FILTER (WHERE behavioral_consent) AS DOUBLE) / greatest(1, count(*)) AS consent_rate,
       coalesce(avg(arr), 0.0) AS mean_arr
FROM apps"""

DATASET_PROFILE_SQL = _L + """
SELECT count(*) AS panel_rows, count(DISTINCT company_id) AS companies, min(week_start) AS first_week,
       max(week_start) AS last_week, count(*) FILTER (WHERE is_trainable_8w) AS trainable_rows,
       avg(bad_outcome_8w) FILTER (WHERE is_trainable_8w) AS positive_rate
FROM labelled"""
FORWARD_CHANGES_SQL = _L + """
SELECT company_id, week_start, mrr_change_next_4w, mrr_change_next_8w, mrr_change_next_12w,
       active_customer_change_next_4w, active_customer_change_next_8w, active_customer_change_next_12w FROM labelled"""
FORWARD_CANCEL_RATIO_SQL = _L + """
SELECT company_id, week_start, future_cancel_ratio_4w, future_cancel_ratio_8w, future_cancel_ratio_12w FROM labelled"""
LABEL_AVAILABLE_SQL = _L + """
SELECT company_id, week_start, label_available_4w, label_available_8w, label_available_12w, is_trainable_8w
FROM labelled"""
BAD_OUTCOME_LABELS_SQL = _L + "SELECT company_id, week_start, bad_outcome_4w, bad_outcome_8w, bad_outcome_12w FROM labelled"
FORWARD_STRESS_SQL = _L + """
SELECT company_id, week_start,
  """ + _clip("(-coalesce(mrr_change_next_8w, 0.0) - CAST(0.08 AS DOUBLE)) / CAST(0.35 AS DOUBLE)", "0.0", "1.0") + """
    AS future_pressure
FROM labelled"""
TRAINABLE_ROWS_SQL = _L + "SELECT company_id, week_start, mrr, capital_ready_rule_score, bad_outcome_8w FROM trainable"
TIME_SPLIT_SQL = _L + """
SELECT s.split, coalesce(rows, 0) AS rows, first_week, last_week, positive_rate
FROM (SELECT unnest(['train', 'validation', 'test']) AS split) s LEFT JOIN (
  SELECT split, count(*) AS rows, min(week_start) AS first_week, max(week_start) AS last_week,
         avg(bad_outcome_8w) AS positive_rate
  FROM split_rows GROUP BY split) USING (split)"""
_RANKS = """,
all_rows AS (SELECT split, s, y, company_id, week_start FROM split_rows
             UNION ALL SELECT 'all', s, y, company_id, week_start FROM split_rows),
auc AS (
  SELECT split, CASE WHEN sum(y) = 0 OR sum(1 - y) = 0 THEN NULL
           ELSE (sum(r) FILTER (WHERE y = 1) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y)) END AS roc_auc
  FROM (SELECT split, y, rank() OVER (PARTITION BY split ORDER BY s) + (count(*) OVER (PARTITION BY split, s) - 1) / 2.0 AS r
        FROM all_rows)
  GROUP BY split
),
ap AS (
  SELECT split, avg(prec) FILTER (WHERE y = 1) AS average_precision
  FROM (SELECT split, y,
          sum(y) OVER w / row_number() OVER w AS prec
        FROM all_rows
        WINDOW w AS (PARTITION BY split ORDER BY s DESC, company_id, week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
  GROUP BY split
)
"""
RULE_SCORE_AUC_SQL = _L + _RANKS + "SELECT * FROM auc"
RULE_SCORE_AVERAGE_PRECISION_SQL = _L + _RANKS + "SELECT * FROM ap"
RULE_SPLIT_METRICS_SQL = _L + _RANKS + """
SELECT n.split, coalesce(b.rows, 0) AS rows, b.positive_rate,
  CASE WHEN b.classes = 2 THEN auc.roc_auc END AS roc_auc,
  CASE WHEN b.classes = 2 THEN ap.average_precision END AS average_precision,
  CASE WHEN b.classes = 2 THEN b.brier END AS brier
FROM (SELECT unnest(['train', 'validation', 'test']) AS split) n
LEFT JOIN (SELECT split, count(*) AS rows, avg(y) AS positive_rate, avg((s - y) * (s - y)) AS brier,
                  count(DISTINCT y) AS classes FROM split_rows GROUP BY split) b USING (split)
LEFT JOIN auc USING (split) LEFT JOIN ap USING (split)"""

SINGLE_MAPPING_SIGNAL_CTES = SIGNAL_CTES.replace(
    "FROM product_events e LEFT JOIN resolved r USING (company_id)",
    "FROM product_events e LEFT JOIN (SELECT * EXCLUDE (company_id) FROM resolved WHERE company_id = 'co_017') r ON TRUE",
)
# With one mapping for all events, a session-end event anywhere in the input decides for every company.
WEEKLY_SIGNALS_SQL = _with(
    SINGLE_MAPPING_SIGNAL_CTES.replace(
        "coalesce(bool_or(is_session_end), false) AS has_end",
        "(SELECT coalesce(bool_or(is_session_end), false) FROM classified) AS has_end",
    )
) + "SELECT * FROM signals"
APPLICATION_QUEUE_SQL = _with(FINANCIAL_CTES, SIGNAL_CTES, PANEL_CTES, NAMES_CTES, APPS_CTE) + """
SELECT a.application_id, a.company_id, a.company_name, a.arr, l.capital_ready_rule_score, l.rule_tier, l.advance_rate_applied
FROM apps a LEFT JOIN latest l USING (company_id)
ORDER BY l.capital_ready_rule_score DESC NULLS LAST, a.application_id LIMIT 5"""

ORACLE_SQL: dict[str, str] = {
    "scan_transactions": SCAN_TRANSACTIONS_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "invoice_line_rejects": INVOICE_LINE_REJECTS_SQL,
    "line_revenue": LINE_REVENUE_SQL,
    "week_bucket": WEEK_BUCKET_SQL,
    "customer_revenue": CUSTOMER_REVENUE_SQL,
    "assign_companies": ASSIGN_COMPANIES_SQL,
    "company_balance": COMPANY_BALANCE_SQL,
    "weekly_financials": WEEKLY_FINANCIALS_SQL,
    "top_customer_revenue": TOP_CUSTOMER_REVENUE_SQL,
    "dense_panel": DENSE_PANEL_SQL,
    "financial_ratios": FINANCIAL_RATIOS_SQL,
    "mrr_arr": MRR_ARR_SQL,
    "mrr_change": MRR_CHANGE_SQL,
    "active_customer_change": ACTIVE_CUSTOMER_CHANGE_SQL,
    "stress_index": STRESS_INDEX_SQL,
    "latest_mrr_leaders": LATEST_MRR_LEADERS_SQL,
    "event_mapping": EVENT_MAPPING_SQL,
    "event_rejects": EVENT_REJECTS_SQL,
    "events_in_range": EVENTS_IN_RANGE_SQL,
    "classify_events": CLASSIFY_EVENTS_SQL,
    "weekly_event_counts": WEEKLY_EVENT_COUNTS_SQL,
    "champion_user_rate": CHAMPION_USER_RATE_SQL,
    "avg_session_duration": AVG_SESSION_DURATION_SQL,
    "session_duration_change": SESSION_DURATION_CHANGE_SQL,
    "signals_per_company_config": SIGNALS_PER_COMPANY_CONFIG_SQL,
    "mean_acceptance": MEAN_ACCEPTANCE_SQL,
    "scoring_panel": SCORING_PANEL_SQL,
    "signal_scores": SIGNAL_SCORES_SQL,
    "rule_score": RULE_SCORE_SQL,
    "credit_decisions": CREDIT_DECISIONS_SQL,
    "latest_scores": LATEST_SCORES_SQL,
    "portfolio_summary": PORTFOLIO_SUMMARY_SQL,
    "portfolio_summary_by_week": PORTFOLIO_SUMMARY_BY_WEEK_SQL,
    "segment_summary": SEGMENT_SUMMARY_SQL,
    "advance_amount": ADVANCE_AMOUNT_SQL,
    "behavioral_lift": BEHAVIORAL_LIFT_SQL,
    "advance_capacity_by_tier": ADVANCE_CAPACITY_BY_TIER_SQL,
    "score_band": SCORE_BAND_SQL,
    "tier_migration": TIER_MIGRATION_SQL,
    "company_trend": COMPANY_TREND_SQL,
    "top_company_trends": TOP_COMPANY_TRENDS_SQL,
    "enrich_names": ENRICH_NAMES_SQL,
    "score_records": SCORE_RECORDS_SQL,
    "signal_breakdown": SIGNAL_BREAKDOWN_SQL,
    "weakest_signals": WEAKEST_SIGNALS_SQL,
    "recommended_focus": RECOMMENDED_FOCUS_SQL,
    "ranked_scores": RANKED_SCORES_SQL,
    "search_scores": SEARCH_SCORES_SQL,
    "company_score": COMPANY_SCORE_SQL,
    "application_records": APPLICATION_RECORDS_SQL,
    "application_kpis": APPLICATION_KPIS_SQL,
    "application_queue": APPLICATION_QUEUE_SQL,
    "weekly_signals": WEEKLY_SIGNALS_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
    "forward_changes": FORWARD_CHANGES_SQL,
    "forward_cancel_ratio": FORWARD_CANCEL_RATIO_SQL,
    "label_available": LABEL_AVAILABLE_SQL,
    "bad_outcome_labels": BAD_OUTCOME_LABELS_SQL,
    "forward_stress": FORWARD_STRESS_SQL,
    "trainable_rows": TRAINABLE_ROWS_SQL,
    "time_split": TIME_SPLIT_SQL,
    "rule_score_auc": RULE_SCORE_AUC_SQL,
    "rule_score_average_precision": RULE_SCORE_AVERAGE_PRECISION_SQL,
    "rule_split_metrics": RULE_SPLIT_METRICS_SQL,
}

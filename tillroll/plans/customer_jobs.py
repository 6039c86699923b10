"""Jobs on what customers do over time, and the audit of uploaded lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audit, customers, mapping
from tillroll.plans.ingest_jobs import _PHONE_KEY, CANONICAL_ORDER_LINES_SQL, INGEST_ORDER_UPLOAD_SQL, master_of
from tillroll.sources.tables import Tables


def faults_of(spark: SparkSession, base: str) -> DataFrame:
    """Every uploaded line in the canonical layout with the names of its faults."""
    t = Tables(spark, base)
    lines = mapping.canonical_lines(t.order_uploads, t.column_maps, t.upload_files, carry=audit.TOTAL_COLUMNS)
    return audit.line_faults(lines, t.upload_files)


def audit_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Faults per uploaded file, to decide whether it can be used."""
    return audit.audit_uploads(faults_of(spark, base), Tables(spark, base).upload_files)


def campaign_sales(spark: SparkSession, base: str, days: int = 10) -> DataFrame:
    """Orders of all channels credited to the campaign that last reached the customer."""
    t = Tables(spark, base)
    return customers.campaign_sales(master_of(spark, base), t.message_lists, t.message_rows, days)


def ledger_contact_pressure(spark: SparkSession, base: str) -> DataFrame:
    """Customers messaged, held back and due per tenant and week."""
    t = Tables(spark, base)
    return customers.contact_pressure(t.contact_ledger, t.message_lists, t.message_rows)


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many of each month's new customers buy again in later months."""
    return customers.cohort_retention(master_of(spark, base))


def repeat_interval_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Days between consecutive purchase days, to choose recency thresholds."""
    return customers.repeat_intervals(master_of(spark, base))


# --- SQL statements of the same results ------------------------------------------------

_NUMBER = "regexp_matches({c}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')"
_TRIMMED = {c: f"regexp_replace(o.{c}, '^\\s+|\\s+$', '', 'g')" for c in audit.TOTAL_COLUMNS}

AUDIT_ORDER_LINES_SQL = f"""
WITH copies AS (SELECT upload_id, line_no, count(*) AS n FROM order_uploads GROUP BY ALL),
raw AS (SELECT DISTINCT upload_id, line_no, {', '.join(f'{v} AS {c}' for c, v in _TRIMMED.items())} FROM order_uploads o),
lines AS (SELECT DISTINCT * FROM ({CANONICAL_ORDER_LINES_SQL})),
marked AS (
  SELECT l.upload_id, c.n,
    phone_text IS NULL OR NOT regexp_matches(phone_text, '^[0-9]+$') AS bad_phone,
    order_date IS NULL AS bad_date, amount IS NULL AS bad_amount,
    coalesce(order_date < period_start, false) OR coalesce(order_date > period_end, false) AS out_of_period,
    coalesce({' AND '.join(_NUMBER.format(c=c) for c in audit.TOTAL_COLUMNS)}
      AND TRY_CAST(line_total AS DECIMAL(38, 8)) != TRY_CAST(unit_price AS DECIMAL(18, 4)) * TRY_CAST(quantity AS DECIMAL(18, 4)), false) AS bad_total
  FROM lines l JOIN copies c USING (upload_id, line_no) JOIN raw r USING (upload_id, line_no) JOIN upload_files f ON f.upload_id = l.upload_id)
SELECT f.upload_id, f.tenant, count(m.n) AS lines, coalesce(sum(n - 1), 0)::BIGINT AS copies,
  {', '.join(f'count(*) FILTER ({c}) AS {c}' for c in audit.FAULTS)}, count(*) FILTER ({' OR '.join(audit.FAULTS)}) AS faulty
FROM upload_files f LEFT JOIN marked m ON f.upload_id = m.upload_id GROUP BY f.upload_id, f.tenant
"""

_REACHED = f"""reached AS (
  SELECT DISTINCT campaign_id, l.tenant, sent_at, {_PHONE_KEY.format(c='r.phone')} AS phone
  FROM message_rows r JOIN message_lists l USING (campaign_id)
  WHERE send_status = 'sent' AND sent_at IS NOT NULL AND {_PHONE_KEY.format(c='r.phone')} IS NOT NULL)"""

CAMPAIGN_SALES_SQL = f"""
WITH {_REACHED},
orders AS (SELECT tenant, phone, order_date, coalesce(sum(amount), 0) AS value FROM ({INGEST_ORDER_UPLOAD_SQL})
           WHERE phone IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
won AS (SELECT o.phone, o.order_date, o.value, arg_max(r.campaign_id, (r.sent_at, r.campaign_id)) AS campaign_id
        FROM orders o JOIN reached r ON o.tenant = r.tenant AND o.phone = r.phone AND sent_at <= order_date
          AND order_date < sent_at + INTERVAL 10 DAY GROUP BY o.tenant, o.phone, o.order_date, o.value)
SELECT l.campaign_id, l.tenant, (SELECT count(*) FROM reached r WHERE r.campaign_id = l.campaign_id) AS recipients,
  count(DISTINCT w.phone) AS buyers, count(w.phone) AS orders, coalesce(sum(w.value), 0)::DOUBLE AS revenue
FROM message_lists l LEFT JOIN won w ON w.campaign_id = l.campaign_id
WHERE send_status = 'sent' AND sent_at IS NOT NULL GROUP BY l.campaign_id, l.tenant
"""

LEDGER_CONTACT_PRESSURE_SQL = f"""
WITH {_REACHED},
entries AS (
  SELECT tenant, phone, written_at, CASE WHEN regexp_matches(substr(next_contact, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
    THEN TRY_CAST(substr(next_contact, 1, 10) AS DATE) END AS next_contact
  FROM (SELECT tenant, {_PHONE_KEY.format(c='phone')} AS phone, written_at, user_label, next_contact FROM contact_ledger)
  WHERE phone IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tenant, phone, written_at ORDER BY user_label DESC NULLS LAST, next_contact DESC NULLS LAST) = 1),
states AS (SELECT *, lead(written_at) OVER (PARTITION BY tenant, phone ORDER BY written_at) AS next_at FROM entries),
span AS (SELECT tenant, date_trunc('week', min(moment)) AS first, date_trunc('week', max(moment)) AS last FROM (
  SELECT tenant, written_at AS moment FROM entries UNION ALL
  SELECT tenant, sent_at FROM message_lists WHERE send_status = 'sent' AND sent_at IS NOT NULL) GROUP BY tenant),
weeks AS (SELECT tenant, CAST(unnest(generate_series(first::TIMESTAMP, last::TIMESTAMP, INTERVAL 7 DAY)) AS DATE) AS week_start FROM span),
known AS (SELECT w.tenant, w.week_start, count(*) FILTER (next_contact >= week_start) AS held, count(*) AS n
  FROM weeks w JOIN states s ON w.tenant = s.tenant AND written_at < week_start AND (next_at IS NULL OR next_at >= week_start) GROUP BY ALL),
sendings AS (SELECT r.tenant, r.phone, CAST(date_trunc('week', sent_at) AS DATE) AS week_start,
    bool_or(coalesce(next_contact >= CAST(sent_at AS DATE), false)) AS early
  FROM reached r LEFT JOIN states s ON r.tenant = s.tenant AND r.phone = s.phone AND written_at < sent_at
    AND (next_at IS NULL OR next_at >= sent_at) GROUP BY ALL),
messaged AS (SELECT tenant, week_start, count(*) AS messaged, count(*) FILTER (early) AS too_early FROM sendings GROUP BY ALL)
SELECT w.tenant, w.week_start, coalesce(messaged, 0) AS messaged, coalesce(too_early, 0) AS too_early,
  coalesce(held, 0) AS held, coalesce(n, 0) - coalesce(held, 0) AS due
FROM weeks w LEFT JOIN known k USING (tenant, week_start) LEFT JOIN messaged m USING (tenant, week_start)
"""

_PURCHASES = f"SELECT * FROM ({INGEST_ORDER_UPLOAD_SQL}) WHERE phone IS NOT NULL AND order_date IS NOT NULL"

COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT tenant, phone, CAST(date_trunc('month', order_date) AS DATE) AS month, coalesce(sum(amount), 0) AS revenue
           FROM ({_PURCHASES}) GROUP BY ALL),
c AS (SELECT *, min(month) OVER (PARTITION BY tenant, phone) AS cohort, max(month) OVER (PARTITION BY tenant) AS last FROM m),
sizes AS (SELECT tenant, cohort, last, count(DISTINCT phone) AS customers FROM c GROUP BY ALL),
grid AS (SELECT *, unnest(range(0, datediff('month', cohort, last) + 1)) AS months_after FROM sizes)
SELECT g.tenant, g.cohort, CAST(g.months_after AS INT) AS months_after, customers, count(c.phone) AS active,
  coalesce(sum(c.revenue), 0)::DOUBLE AS revenue, count(c.phone) / customers AS retention
FROM grid g LEFT JOIN c ON g.tenant = c.tenant AND g.cohort = c.cohort AND datediff('month', c.cohort, c.month) = g.months_after
GROUP BY g.tenant, g.cohort, g.months_after, customers
"""

REPEAT_INTERVAL_HISTOGRAM_SQL = f"""
WITH d AS (SELECT DISTINCT tenant, phone, CAST(order_date AS DATE) AS day FROM ({_PURCHASES})),
g AS (SELECT tenant, phone, CAST(day - lag(day) OVER (PARTITION BY tenant, phone ORDER BY day) AS INT) AS days FROM d),
c AS (SELECT tenant, days, count(*) AS intervals, count(DISTINCT phone) AS customers FROM g WHERE days IS NOT NULL GROUP BY ALL)
SELECT *, sum(intervals) OVER (PARTITION BY tenant ORDER BY days) / sum(intervals) OVER (PARTITION BY tenant) AS share_up_to FROM c
"""

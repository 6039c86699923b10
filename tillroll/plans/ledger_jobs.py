"""Contact-ledger jobs: current state, seeding after a send, merging measured labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import ledger, outcomes
from tillroll.plans.outcome_jobs import LABEL_RECIPIENTS_SQL
from tillroll.sources.tables import Tables

# Default "today" of the ledger jobs.
TODAY = "2019-07-01"


def current_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Latest ledger entry per tenant and customer key."""
    return ledger.current_ledger(Tables(spark, base).contact_ledger)


def seed_ledger(spark, base, today: str = TODAY, campaign_ids=None):
    """Ledger after sending: recipients of the sent campaigns (or the given ones)
    become 'not_clicked' with next contact ten days ahead."""
    t = Tables(spark, base)
    lists = t.message_lists
    lists = lists.filter(F.col("campaign_id").isin(list(campaign_ids))) if campaign_ids is not None \
        else outcomes.sent(lists)
    recipients = t.message_rows.join(lists.select("campaign_id", "tenant"), "campaign_id").select("tenant", "phone")
    return ledger.seed_ledger(ledger.current_ledger(t.contact_ledger), recipients, today)


def merge_contact_ledger(spark, base, today: str = TODAY):
    """Ledger after a measuring run: fresh labels of sent campaigns, last entry wins."""
    t = Tables(spark, base)
    labels = outcomes.label_recipients(t.message_rows, t.message_lists, t.traffic_rows)
    labels = labels.join(t.message_lists.select("campaign_id", "tenant", "sent_at"), "campaign_id")
    return ledger.merge_labels(ledger.current_ledger(t.contact_ledger), labels, today)


def engagement_level(spark, base):
    """Engagement level and pacing factor of every ledger customer."""
    return ledger.engagement_level(ledger.current_ledger(Tables(spark, base).contact_ledger))


# --- SQL statements of the same results ------------------------------------------------

_PHONE_KEY = ("CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
              "'\\.0$', ''), '^0+', ''), '^[0-9]+$') THEN regexp_replace(regexp_replace(regexp_replace({c}, "
              "'^\\s+|\\s+$', '', 'g'), '\\.0$', ''), '^0+', '') END")

CURRENT_LEDGER_SQL = f"""
WITH k AS (SELECT *, {_PHONE_KEY.format(c='phone')} AS key FROM contact_ledger),
r AS (SELECT *, row_number() OVER (PARTITION BY tenant, key ORDER BY written_at DESC, user_label DESC NULLS LAST,
                                   next_contact DESC NULLS LAST) AS rn FROM k WHERE key IS NOT NULL)
SELECT tenant, key AS phone, user_label,
  CASE WHEN regexp_matches(substr(next_contact, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
       THEN CAST(try_strptime(substr(next_contact, 1, 10), '%Y-%m-%d') AS DATE) END AS next_contact, written_at
FROM r WHERE rn = 1
"""

SEED_LEDGER_SQL = f"""
WITH cur AS ({CURRENT_LEDGER_SQL}),
fresh AS (SELECT DISTINCT l.tenant, {_PHONE_KEY.format(c='r.phone')} AS phone FROM message_rows r
          JOIN message_lists l ON r.campaign_id = l.campaign_id WHERE l.send_status = 'sent')
SELECT tenant, phone, user_label AS label, next_contact FROM cur
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.tenant = cur.tenant AND f.phone = cur.phone)
UNION ALL
SELECT tenant, phone, 'not_clicked', CAST(DATE '{TODAY}' + INTERVAL 10 DAY AS DATE) FROM fresh WHERE phone IS NOT NULL
"""

ENGAGEMENT_LEVEL_SQL = f"""
WITH cur AS ({CURRENT_LEDGER_SQL})
SELECT tenant, phone,
  CASE WHEN user_label IS NULL THEN NULL WHEN user_label = 'clicked' THEN 'B' WHEN user_label = 'not_clicked' THEN 'C' ELSE 'A' END AS level,
  CAST(CASE WHEN user_label IS NULL THEN 0.0 WHEN user_label = 'clicked' THEN 0.8 WHEN user_label = 'not_clicked' THEN 0.6 ELSE 1.0 END AS DOUBLE) AS factor
FROM cur
"""

MERGE_CONTACT_LEDGER_SQL = f"""
WITH cur AS ({CURRENT_LEDGER_SQL}),
lab AS ({LABEL_RECIPIENTS_SQL}),
k AS (SELECT m.tenant, {_PHONE_KEY.format(c='lab.phone')} AS phone, m.sent_at, lab.campaign_id, lab.line_no, lab.label
      FROM lab JOIN message_lists m ON lab.campaign_id = m.campaign_id),
last AS (SELECT tenant, phone, arg_max(label, {{'s': sent_at, 'c': campaign_id, 'l': line_no}}) AS label
         FROM k WHERE phone IS NOT NULL GROUP BY tenant, phone),
merged AS (
  SELECT tenant, phone, user_label AS label, next_contact FROM cur
  WHERE NOT EXISTS (SELECT 1 FROM last WHERE last.tenant = cur.tenant AND last.phone = cur.phone)
  UNION ALL SELECT tenant, phone, label, NULL FROM last)
SELECT tenant, phone, label, coalesce(next_contact, CAST(DATE '{TODAY}' + INTERVAL 10 DAY AS DATE)) AS next_contact FROM merged
"""

"""Jobs that help to choose whom to message and what to offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import targeting
from tillroll.plans.ingest_jobs import _PHONE_KEY, INGEST_ORDER_UPLOAD_SQL, master_of
from tillroll.plans.outcome_jobs import LATEST_DELIVERY_STATUS_SQL
from tillroll.plans.segment_jobs import customer_profile
from tillroll.sources.tables import Tables


def rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores from 1 to 5 on recency, frequency and spend, against the shop's other customers."""
    return targeting.rfm_scores(customer_profile(spark, base))


def product_followups(spark: SparkSession, base: str) -> DataFrame:
    """What buyers of one product go on to buy."""
    return targeting.product_followups(master_of(spark, base))


def undeliverable_phones(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose messages no longer arrive."""
    t = Tables(spark, base)
    return targeting.undeliverable_phones(t.message_lists, t.message_rows, t.gateway_polls)


# --- SQL statements of the same results ------------------------------------------------

RFM_SCORES_SQL = f"""
WITH c AS (SELECT tenant, phone, max(order_date) AS last_order, count(DISTINCT order_date) AS orders, round(coalesce(sum(amount), 0), 2) AS spend
           FROM ({INGEST_ORDER_UPLOAD_SQL}) WHERE phone IS NOT NULL GROUP BY tenant, phone HAVING max(order_date) IS NOT NULL)
SELECT tenant, phone,
  CAST(1 + 5 * (rank() OVER (PARTITION BY tenant ORDER BY last_order) - 1) // count(*) OVER (PARTITION BY tenant) AS INT) AS recency,
  CAST(1 + 5 * (rank() OVER (PARTITION BY tenant ORDER BY orders) - 1) // count(*) OVER (PARTITION BY tenant) AS INT) AS frequency,
  CAST(1 + 5 * (rank() OVER (PARTITION BY tenant ORDER BY spend) - 1) // count(*) OVER (PARTITION BY tenant) AS INT) AS monetary
FROM c
"""

PRODUCT_FOLLOWUPS_SQL = f"""
WITH s AS (SELECT tenant, phone, product_name AS product, min(order_date) AS start FROM ({INGEST_ORDER_UPLOAD_SQL})
           WHERE phone IS NOT NULL AND order_date IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL),
b AS (SELECT tenant, product, count(*) AS buyers FROM s GROUP BY ALL),
n AS (SELECT tenant, count(DISTINCT phone) AS customers FROM s GROUP BY tenant),
p AS (SELECT x.tenant, x.product, y.product AS next_product, count(*) AS followers
      FROM s x JOIN s y ON x.tenant = y.tenant AND x.phone = y.phone AND y.start > x.start GROUP BY ALL)
SELECT p.tenant, p.product, next_product, b.buyers, followers, followers / b.buyers AS share,
  followers / b.buyers / (c.buyers / customers) AS lift
FROM p JOIN b ON b.tenant = p.tenant AND b.product = p.product JOIN b c ON c.tenant = p.tenant AND c.product = next_product
  JOIN n ON n.tenant = p.tenant
"""

UNDELIVERABLE_PHONES_SQL = f"""
WITH m AS (
  SELECT tenant, {_PHONE_KEY.format(c='r.phone')} AS phone, sent_at, code
  FROM message_rows r JOIN message_lists l USING (campaign_id) LEFT JOIN ({LATEST_DELIVERY_STATUS_SQL}) s ON s.msgid = r.msgid AND r.msgid != '-'
  WHERE send_status = 'sent' AND sent_at IS NOT NULL),
f AS (SELECT *, max(sent_at) FILTER (code IN ('1', '2', '4')) OVER (PARTITION BY tenant, phone) AS last_finished FROM m WHERE phone IS NOT NULL)
SELECT tenant, phone, count(*) AS failures, min(sent_at) AS first_failure, any_value(last_finished) AS last_finished
FROM f WHERE code NOT IN ('0', '1', '2', '4') AND (last_finished IS NULL OR sent_at > last_finished) GROUP BY tenant, phone
"""

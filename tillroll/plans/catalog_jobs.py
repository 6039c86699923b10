"""Catalog jobs: list pages, campaign history, mapping state and list deletion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import catalog, ingest
from tillroll.plans.ingest_jobs import (INGEST_ORDER_UPLOAD_SQL, CANONICAL_ORDER_LINES_SQL, lines_of, master_of)
from tillroll.operators import sketches
from tillroll.sources.tables import Tables

# Default of the upload page.
CHANNEL = "webshop"


def _busiest_tenant(df: DataFrame) -> str | None:
    """The tenant with the most rows of a catalog table (ties: smallest id); None if empty."""
    top = df.groupBy("tenant").count().orderBy(F.desc("count"), "tenant").first()
    return top["tenant"] if top else None


def uploads_by_channel(spark: SparkSession, base: str, channel: str = CHANNEL, tenant: str | None = None,
                       start: str | None = None, end: str | None = None) -> DataFrame:
    """Uploads of one channel whose period lies inside the range (default: all tenants, open range)."""
    return catalog.uploads_by_channel(Tables(spark, base).upload_files, channel, tenant, start, end)


def uploads_other_channel(spark, base, tenant: str | None = None, start: str | None = None, end: str | None = None):
    """Uploads from channels other than the five known ones (default: all tenants, open range)."""
    return catalog.uploads_other_channel(Tables(spark, base).upload_files, tenant, start, end)


def uploads_of_tenant(spark, base, tenant: str | None = None):
    """All uploads of a tenant whatever the channel (default: every tenant's)."""
    u = Tables(spark, base).upload_files
    return (u if tenant is None else u.filter(F.col("tenant") == tenant)).select(
        "upload_id", "tenant", "file_name", "channel", "period_start", "period_end", "uploaded_at")


def lists_in_period(spark, base, tenant: str | None = None, start: str | None = None, end: str | None = None):
    """Segments whose period lies inside the range and campaigns created in it (default: all tenants, open range)."""
    t = Tables(spark, base)
    return catalog.lists_in_period(t.segment_files, t.message_lists, tenant, start, end)


def latest_lists(spark, base, tenant: str | None = None):
    """A tenant's segments and campaigns newest first (default: the tenant with most campaigns)."""
    t = Tables(spark, base)
    return catalog.latest_lists(t.segment_files, t.message_lists, tenant or _busiest_tenant(t.message_lists))


def sent_campaigns(spark, base, tenant: str | None = None):
    """A tenant's sent campaigns newest first (default: the tenant with most campaigns)."""
    t = Tables(spark, base)
    return catalog.sent_campaigns(t.message_lists, tenant or _busiest_tenant(t.message_lists))


def all_sendings(spark, base, tenant: str | None = None):
    """Sent campaigns and their send batches (default: every tenant's)."""
    t = Tables(spark, base)
    return catalog.all_sendings(t.message_lists, t.send_replies, tenant)


def tenant_list(spark, base):
    """All tenant ids (no credentials are read)."""
    return Tables(spark, base).shop_accounts.select("tenant")


def upload_span(spark, base):
    """Per tenant the earliest period start, latest period end and number of uploads."""
    return catalog.upload_span(Tables(spark, base).upload_files)


def delete_list_cascade(spark, base, upload_ids: DataFrame | None = None, segment_ids: DataFrame | None = None):
    """Remaining uploads after deleting a batch of lists with everything hanging on them.

    Default batch: the uploads rejected by validation and the segments cut from them
    (purging bad files). The other remaining tables are available from ``delete_cascade``."""
    t = Tables(spark, base)
    if upload_ids is None:
        upload_ids = ingest.rejected_uploads(lines_of(spark, base))
    if segment_ids is None:
        segment_ids = t.segment_files.join(upload_ids.withColumnRenamed("upload_id", "from_upload_id"),
                                           "from_upload_id", "left_semi").select("segment_id")
    tables = {n: getattr(t, n) for n in ("upload_files", "column_maps", "order_uploads", "segment_files",
                                         "segment_rows")}
    rest = catalog.delete_cascade(tables, upload_ids, segment_ids)
    return rest["upload_files"].select("upload_id", "tenant", "file_name", "channel", "period_start",
                                       "period_end", "uploaded_at")


def approx_distinct_customers(spark, base):
    """Estimated distinct customers per tenant and channel from the order master."""
    return sketches.approx_distinct_customers(master_of(spark, base), Tables(spark, base).upload_files)


def approx_spend_quantiles(spark, base):
    """Approximate median, 90th and 99th percentile of customer spend per tenant."""
    return sketches.approx_spend_quantiles(master_of(spark, base))


def tenant_overview(spark, base):
    """Per tenant dashboard of uploads, rejections, master rows, customers, orders, revenue."""
    lines = lines_of(spark, base)
    return sketches.tenant_overview(Tables(spark, base).upload_files, lines, master_of(spark, base),
                                    ingest.rejected_uploads(lines))


# --- SQL statements of the same results ------------------------------------------------

UPLOADS_BY_CHANNEL_SQL = """
SELECT upload_id, tenant, file_name, channel, period_start, period_end FROM upload_files
WHERE channel = 'webshop' AND period_start >= TIMESTAMP '0001-01-01 00:00:00' AND period_end <= TIMESTAMP '9999-12-31 23:59:59'
"""

UPLOADS_OTHER_CHANNEL_SQL = """
SELECT upload_id, tenant, file_name, channel, period_start, period_end FROM upload_files
WHERE channel IS NOT NULL AND channel NOT IN ('webshop', 'mallnova', 'bazaarly', 'quickcart', 'own_app')
  AND period_start >= TIMESTAMP '0001-01-01 00:00:00' AND period_end <= TIMESTAMP '9999-12-31 23:59:59'
"""

UPLOADS_OF_TENANT_SQL = "SELECT upload_id, tenant, file_name, channel, period_start, period_end, uploaded_at FROM upload_files"

LISTS_IN_PERIOD_SQL = """
SELECT 'segment' AS kind, CAST(segment_id AS VARCHAR) AS list_id, tenant, created_at FROM segment_files
WHERE period_start >= TIMESTAMP '0001-01-01 00:00:00' AND period_end <= TIMESTAMP '9999-12-31 23:59:59'
UNION ALL
SELECT 'message', campaign_id, tenant, created_at FROM message_lists
WHERE created_at BETWEEN TIMESTAMP '0001-01-01 00:00:00' AND TIMESTAMP '9999-12-31 23:59:59'
"""

_BUSIEST = "(SELECT tenant FROM message_lists GROUP BY tenant ORDER BY count(*) DESC, tenant LIMIT 1)"

LATEST_LISTS_SQL = f"""
SELECT 'segment' AS kind, row_number() OVER (ORDER BY segment_id DESC) - 1 AS position, CAST(segment_id AS VARCHAR) AS list_id, created_at
FROM segment_files WHERE tenant = {_BUSIEST}
UNION ALL
SELECT 'message', row_number() OVER (ORDER BY created_at DESC, campaign_id DESC) - 1, campaign_id, created_at
FROM message_lists WHERE tenant = {_BUSIEST}
"""

SENT_CAMPAIGNS_SQL = f"""
SELECT row_number() OVER (ORDER BY created_at DESC, campaign_id DESC) - 1 AS position, campaign_id, send_status, sent_at
FROM message_lists WHERE tenant = {_BUSIEST} AND send_status <> 'not_sent'
"""

ALL_SENDINGS_SQL = """
SELECT 'campaign' AS kind, campaign_id, CAST(NULL AS INTEGER) AS batch_no, sent_at, CAST(NULL AS INTEGER) AS delay_hours, medium
FROM message_lists WHERE send_status = 'sent'
UNION ALL
SELECT 'batch', campaign_id, batch_no, sent_at, delay_hours, CAST(NULL AS VARCHAR)
FROM send_replies WHERE campaign_id IN (SELECT campaign_id FROM message_lists)
"""

TENANT_LIST_SQL = "SELECT tenant FROM shop_accounts"

UPLOAD_SPAN_SQL = """
SELECT tenant, min(period_start) AS first_start, max(period_end) AS last_end, count(*) AS uploads FROM upload_files GROUP BY tenant
"""

_REJECTED = f"""(SELECT DISTINCT upload_id FROM ({CANONICAL_ORDER_LINES_SQL}) l
  WHERE phone_text IS NULL OR NOT regexp_matches(phone_text, '^[0-9]+$'))"""

DELETE_LIST_CASCADE_SQL = f"""
SELECT upload_id, tenant, file_name, channel, period_start, period_end, uploaded_at FROM upload_files
WHERE upload_id NOT IN {_REJECTED}
"""

TENANT_OVERVIEW_SQL = f"""
WITH m AS ({INGEST_ORDER_UPLOAD_SQL}), rej AS {_REJECTED},
u AS (SELECT tenant, count(*) AS uploads, count(*) FILTER (WHERE upload_id IN (SELECT upload_id FROM rej)) AS rejected
      FROM upload_files GROUP BY tenant),
r AS (SELECT tenant, count(*) AS rows, coalesce(sum(amount), 0) AS revenue FROM m GROUP BY tenant),
c AS (SELECT tenant, phone, count(DISTINCT order_date) AS d FROM m WHERE phone IS NOT NULL GROUP BY tenant, phone),
cs AS (SELECT tenant, count(*) AS customers, sum(d) AS orders, count(*) FILTER (WHERE d >= 2) AS repeat_customers FROM c GROUP BY tenant)
SELECT u.tenant, u.uploads, u.rejected, coalesce(r.rows, 0) AS rows, coalesce(cs.customers, 0) AS customers,
  CAST(coalesce(cs.orders, 0) AS BIGINT) AS orders, coalesce(r.revenue, 0.0) AS revenue, coalesce(cs.repeat_customers, 0) AS repeat_customers
FROM u LEFT JOIN r ON u.tenant = r.tenant LEFT JOIN cs ON u.tenant = cs.tenant
"""


def channel_monthly_revenue(spark, base):
    """Per tenant, sales channel and month of order: master rows, distinct customers and
    revenue, for the upload overview chart (channel text exactly as uploaded)."""
    master = master_of(spark, base).filter(F.col("order_date").isNotNull())
    rows = master.join(Tables(spark, base).upload_files.select("upload_id", "channel"), "upload_id", "left")
    month = F.to_date(F.date_trunc("month", F.col("order_date")))
    return rows.groupBy("tenant", "channel", month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("phone").alias("customers"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))


CHANNEL_MONTHLY_REVENUE_SQL = f"""
WITH m AS ({INGEST_ORDER_UPLOAD_SQL})
SELECT m.tenant, f.channel, CAST(date_trunc('month', m.order_date) AS DATE) AS month, count(*) AS rows,
  count(DISTINCT m.phone) AS customers, coalesce(sum(m.amount), 0.0) AS revenue
FROM m LEFT JOIN upload_files f ON m.upload_id = f.upload_id
WHERE m.order_date IS NOT NULL GROUP BY ALL
"""

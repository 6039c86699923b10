"""Campaign jobs: build message lists from segments, plan and record sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.phones import phone_key
from tillroll.operators import campaign, ledger
from tillroll.operators.indexing import ordered_index
from tillroll.plans import ledger_jobs
from tillroll.sources.tables import Tables

# Address of the short-link service the codes are appended to.
SHORT_BASE = "https://sl.example.net/"


def build_campaign(spark: SparkSession, base: str, campaign_ids=None, short_base: str = SHORT_BASE) -> DataFrame:
    """Message list of each campaign built from its saved segment (default: every
    campaign that names a segment), dated by the campaign's creation day."""
    t = Tables(spark, base)
    lists = t.message_lists
    if campaign_ids is not None:
        lists = lists.filter(F.col("campaign_id").isin(list(campaign_ids)))
    return campaign.build_messages(t.segment_rows, lists, short_base)


def campaign_from_link(spark: SparkSession, base: str, short_base: str = SHORT_BASE) -> DataFrame:
    """Recover the campaign of each built list from the expanded target of its short
    links (short code -> link dictionary, then utm_source), and check it per list."""
    msgs = build_campaign(spark, base, short_base=short_base)
    dictionary = campaign.short_code_dictionary(msgs)
    codes = msgs.select(F.col("campaign_id").alias("list_id"),
                        F.regexp_extract(F.col("message"), r"([0-9a-f]+)$", 1).alias("short_code"))
    expanded = codes.join(dictionary, "short_code", "left")
    rec = F.regexp_extract(F.col("link"), r"[?&]utm_source=" + campaign.SOURCE_PREFIX + r"([^&]+)", 1)
    per_list = expanded.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.when(rec != "", rec)).alias("campaign_id"),
        F.count_distinct(F.when(rec != "", rec)).alias("ids"))
    return per_list.select("list_id", "campaign_id", "rows",
                           ((F.col("ids") == 1) & (F.col("campaign_id") == F.col("list_id"))).alias("consistent"))


def dispatch_plan(spark, base, after_h: int = 1, gap_h: int = 2, batch: int | None = 200):
    """Send batches and delays of every message list, in list order."""
    plan = campaign.dispatch_plan(Tables(spark, base).message_rows, after_h, gap_h, batch)
    return plan.select("campaign_id", "position", "line_no", "phone", "batch", "delay_seconds")


def gateway_payload(spark, base, after_h: int = 1, gap_h: int = 2, batch: int | None = 200):
    """Gateway send record of every recipient of every message list."""
    plan = campaign.dispatch_plan(Tables(spark, base).message_rows, after_h, gap_h, batch)
    return campaign.gateway_records(plan)


def parse_send_replies(spark, base):
    """Message id given to each bracketed phone of every bulk-send reply."""
    return campaign.parse_replies(Tables(spark, base).send_replies)


def send_campaign(spark, base):
    """Message ids attached to the rows of every message list from its send replies."""
    t = Tables(spark, base)
    parsed = campaign.parse_replies(t.send_replies)
    out = campaign.attach_msgids(t.message_rows, parsed)
    return out.select("campaign_id", "line_no", "phone", F.col("new_msgid").alias("msgid"))


def _largest_campaign(spark, base) -> str | None:
    """The list with the most rows (ties: smallest id); None when there are no lists."""
    rows = Tables(spark, base).message_rows
    top = rows.groupBy("campaign_id").count().orderBy(F.desc("count"), "campaign_id").first()
    return top["campaign_id"] if top else None


def export_contacts(spark, base, campaign_id: str | None = None):
    """Name, phone, link and message of a list, one row per phone (default: the largest list)."""
    cid = campaign_id or _largest_campaign(spark, base)
    rows = Tables(spark, base).message_rows.filter(F.col("campaign_id") == cid)
    first = campaign.first_per_phone(rows.select("campaign_id", "line_no", "buyer_name", "phone", "link", "message"),
                                     "campaign_id")
    return first.select("buyer_name", "phone", "link", "message")


def dispatch_subset(spark, base, campaign_id: str | None = None, start: int = 100, end: int = 399):
    """Rows start..end (0-based, inclusive, swapped if reversed) of a list in list order,
    as a new list; a range past the end of the list returns no rows."""
    cid = campaign_id or _largest_campaign(spark, base)
    lo, hi = min(start, end), max(start, end)
    rows = Tables(spark, base).message_rows.filter(F.col("campaign_id") == cid)
    ix = ordered_index(rows, ["line_no", "phone"], group=["campaign_id"], with_group_size="_n")
    out = ix.filter((F.col("position") >= lo) & (F.col("position") <= hi) & (F.lit(hi) < F.col("_n")))
    return out.select("campaign_id", "position", "line_no", "buyer_name", "phone", "link", "message", "msgid",
                      "user_label")


def contactable_recipients(spark, base, today: str = "2019-07-01"):
    """Recipients of every saved segment that the ledger allows to be messaged today."""
    t = Tables(spark, base)
    rec = campaign.first_per_phone(t.segment_rows.select("segment_id", "line_no", "buyer_name", "phone"), "segment_id")
    rec = rec.join(t.segment_files.select("segment_id", "tenant"), "segment_id")
    held = (ledger.current_ledger(t.contact_ledger)
            .filter(F.col("next_contact") >= ledger.day_literal(today))
            .select("tenant", F.col("phone").alias("_key")))
    keyed = rec.withColumn("_key", phone_key(F.col("phone")))
    return keyed.join(held, ["tenant", "_key"], "left_anti").select("segment_id", "line_no", "buyer_name", "phone")


# --- SQL statements of the same results ------------------------------------------------

_ENC = "replace(url_encode(regexp_replace({c}, '\\s+', '', 'g')), '+', '%20')"

BUILD_CAMPAIGN_SQL = f"""
WITH r AS (SELECT segment_id, line_no, buyer_name, phone FROM (
             SELECT *, row_number() OVER (PARTITION BY segment_id, phone ORDER BY line_no, buyer_name NULLS FIRST) AS rn
             FROM segment_rows WHERE phone IS NOT NULL) WHERE rn = 1),
j AS (SELECT m.campaign_id, r.line_no, r.buyer_name, r.phone,
        m.base_url || CASE WHEN contains(m.base_url, '?') THEN '&' ELSE '?' END || 'utm_source=cx-' || m.campaign_id
        || CASE WHEN coalesce(length({_ENC.format(c='m.campaign_name')}), 0) > 0 THEN '&utm_campaign=' || {_ENC.format(c='m.campaign_name')} ELSE '' END
        || '&utm_medium=' || CASE WHEN coalesce(length({_ENC.format(c='m.medium')}), 0) > 0 THEN {_ENC.format(c='m.medium')} || '-' ELSE '' END
        || strftime(m.created_at, '%y%m%d') || '-' || r.phone AS link, m.body_text
      FROM r JOIN message_lists m ON r.segment_id = m.segment_id)
SELECT campaign_id, line_no, buyer_name, phone, link, substr(sha256(link), 1, 16) AS short_code,
  body_text || '{SHORT_BASE}' || substr(sha256(link), 1, 16) AS message FROM j
"""

DISPATCH_PLAN_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY line_no, phone NULLS LAST) - 1 AS position
           FROM message_rows)
SELECT campaign_id, position, line_no, phone, CAST(floor(position / 200) AS BIGINT) AS batch,
  CAST((1 + floor(position / 200) * 2) * 3600 AS BIGINT) AS delay_seconds FROM p
"""

GATEWAY_PAYLOAD_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY line_no, phone NULLS LAST) - 1 AS position
           FROM message_rows),
d AS (SELECT campaign_id, position, CAST(floor(position / 200) AS BIGINT) AS batch,
        CASE WHEN starts_with(phone, '0') THEN phone ELSE '0' || phone END AS dstaddr, message,
        CAST((1 + floor(position / 200) * 2) * 3600 AS BIGINT) AS delay_seconds FROM p)
SELECT campaign_id, position, batch, dstaddr,
  '[' || dstaddr || ']' || chr(10) || 'dstaddr=' || dstaddr || chr(10) || 'smbody=' || message || chr(10)
  || 'dlvtime=' || CAST(delay_seconds AS VARCHAR) || chr(10) AS record FROM d
"""

PARSE_SEND_REPLIES_SQL = """
WITH e AS (SELECT campaign_id, batch_no, reply, unnest(list_distinct(regexp_extract_all(reply, '\\[([^\\[\\]]*)\\]', 1))) AS phone
           FROM send_replies),
m AS (SELECT *, '[' || phone || ']' AS tag, '[' || phone || ']' || chr(13) || chr(10) || 'msgid=' AS marker FROM e),
c AS (SELECT *, strpos(reply, marker) AS at_marker,
        split_part(substr(reply, strpos(reply, marker) + length(marker)), chr(13) || chr(10), 1) AS cand,
        split_part(substr(reply, strpos(reply, tag) + length(tag)), '[', 1) AS body FROM m)
SELECT campaign_id, batch_no, phone, CASE WHEN at_marker > 0 AND length(cand) = 10 THEN cand ELSE body END AS msgid FROM c
"""

SEND_CAMPAIGN_SQL = f"""
WITH parsed AS ({PARSE_SEND_REPLIES_SQL}),
best AS (SELECT r.campaign_id, r.line_no, max({{'b': p.batch_no, 'm': p.msgid}}) AS pick
         FROM message_rows r JOIN parsed p ON r.campaign_id = p.campaign_id
           AND (p.phone = r.phone OR (NOT starts_with(r.phone, '0') AND p.phone = '0' || r.phone))
         GROUP BY r.campaign_id, r.line_no)
SELECT r.campaign_id, r.line_no, r.phone, coalesce(b.pick.m, '-') AS msgid
FROM message_rows r LEFT JOIN best b ON r.campaign_id = b.campaign_id AND r.line_no = b.line_no
"""

_LARGEST = "(SELECT campaign_id FROM message_rows GROUP BY campaign_id ORDER BY count(*) DESC, campaign_id LIMIT 1)"

EXPORT_CONTACTS_SQL = f"""
SELECT buyer_name, phone, link, message FROM (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY line_no) AS rn
  FROM message_rows WHERE campaign_id = {_LARGEST} AND phone IS NOT NULL) WHERE rn = 1
"""

DISPATCH_SUBSET_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (ORDER BY line_no, phone NULLS LAST) - 1 AS position, count(*) OVER () AS n
           FROM message_rows WHERE campaign_id = {_LARGEST})
SELECT campaign_id, position, line_no, buyer_name, phone, link, message, msgid, user_label FROM p
WHERE position BETWEEN 100 AND 399 AND 399 < n
"""

CONTACTABLE_RECIPIENTS_SQL = f"""
WITH cur AS ({ledger_jobs.CURRENT_LEDGER_SQL}),
r AS (SELECT segment_id, line_no, buyer_name, phone FROM (
        SELECT *, row_number() OVER (PARTITION BY segment_id, phone ORDER BY line_no, buyer_name NULLS FIRST) AS rn
        FROM segment_rows WHERE phone IS NOT NULL) WHERE rn = 1),
k AS (SELECT r.*, f.tenant, {ledger_jobs._PHONE_KEY.format(c='r.phone')} AS key
      FROM r JOIN segment_files f ON r.segment_id = f.segment_id)
SELECT segment_id, line_no, buyer_name, phone FROM k
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.tenant = k.tenant AND c.phone = k.key AND c.next_contact >= DATE '2019-07-01')
"""

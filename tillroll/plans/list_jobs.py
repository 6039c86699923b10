"""List jobs: merging uploads, product picker, list titles, previews, search and sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import lists
from tillroll.plans.ingest_jobs import CANONICAL_ORDER_LINES_SQL, lines_of, _PHONE_KEY
from tillroll.sources.tables import Tables

MESSAGE_COLUMNS = ["campaign_id", "line_no", "buyer_name", "phone", "message", "user_label"]


def merge_lists(spark: SparkSession, base: str, upload_ids=None) -> DataFrame:
    """Merge the chosen uploads (default: every upload) into one list without repeats."""
    return lists.merge_lists(lines_of(spark, base), upload_ids)


def distinct_products(spark, base):
    """Sorted distinct product names of each upload for the product-rule picker."""
    return lists.distinct_products(lines_of(spark, base))


def list_period(spark, base):
    """First and last order time of each upload."""
    return lists.list_period(lines_of(spark, base))


def list_summary(spark, base):
    """Row count, distinct customers and order span of every upload, segment and message list."""
    t = Tables(spark, base)
    return lists.list_summary(lines_of(spark, base), t.upload_files, t.segment_rows, t.message_rows)


def reserve_columns(spark, base, columns=("segment_id", "phone", "amount", "coupon_code")):
    """Saved segment rows projected to exactly the requested columns."""
    return lists.reserve_columns(Tables(spark, base).segment_rows, list(columns))


def distinct_customers(spark, base):
    """Distinct customers per saved segment (raw phone texts, null counted once)."""
    return lists.distinct_customers(Tables(spark, base).segment_rows)


def list_preview(spark, base):
    """First and last 50 rows of every message list longer than 100 rows, else all."""
    rows = Tables(spark, base).message_rows
    out = lists.preview(rows, ["line_no", "phone", "msgid"])
    return out.select("campaign_id", "position", "line_no", "buyer_name", "phone", "message")


def search_list(spark, base, column: str = "message", text: str = "coupon"):
    """Message rows whose column contains the text, ignoring case."""
    return lists.search(Tables(spark, base).message_rows, column, text).select(*MESSAGE_COLUMNS)


def sort_list(spark, base, column: str = "user_label", numeric: bool = True, descending: bool = True):
    """Every message list ordered by one column (number or text, either direction)."""
    out = lists.sort_rows(Tables(spark, base).message_rows, column, numeric, descending)
    return out.select("campaign_id", "position", "line_no", "phone", "user_label")


def message_length_check(spark, base):
    """Campaign texts too long to leave room for the link in one SMS."""
    return lists.text_length_check(Tables(spark, base).message_lists)


# --- SQL statements of the same results ------------------------------------------------

MERGE_LISTS_SQL = f"""
WITH lines AS ({CANONICAL_ORDER_LINES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY phone, buyer_name, product_name, date_text, amount_text
                                   ORDER BY upload_id, line_no) AS rn FROM lines)
SELECT tenant, upload_id, line_no, phone, buyer_name, product_name, date_text, order_date, amount_text, amount
FROM r WHERE rn = 1
"""

DISTINCT_PRODUCTS_SQL = f"""
WITH lines AS ({CANONICAL_ORDER_LINES_SQL}),
d AS (SELECT DISTINCT upload_id, product_name FROM lines WHERE product_name IS NOT NULL)
SELECT upload_id, product_name, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY product_name COLLATE C) AS INTEGER) AS rank
FROM d
"""

LIST_PERIOD_SQL = f"""
WITH lines AS ({CANONICAL_ORDER_LINES_SQL})
SELECT upload_id, min(order_date) AS first_order, max(order_date) AS last_order FROM lines GROUP BY upload_id
"""

_SEG_TIME = ("CASE WHEN regexp_matches(order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
             "THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END")

LIST_SUMMARY_SQL = f"""
WITH lines AS ({CANONICAL_ORDER_LINES_SQL})
SELECT 'upload' AS kind, CAST(f.upload_id AS VARCHAR) AS list_id, count(l.line_no) AS rows,
  count(DISTINCT l.phone) AS customers, min(l.order_date) AS first_order, max(l.order_date) AS last_order
FROM upload_files f LEFT JOIN lines l ON f.upload_id = l.upload_id GROUP BY f.upload_id
UNION ALL
SELECT 'segment', CAST(segment_id AS VARCHAR), count(*), count(DISTINCT {_PHONE_KEY.format(c='phone')}),
  min({_SEG_TIME}), max({_SEG_TIME}) FROM segment_rows GROUP BY segment_id
UNION ALL
SELECT 'message', campaign_id, count(*), count(DISTINCT {_PHONE_KEY.format(c='phone')}), NULL, NULL
FROM message_rows GROUP BY campaign_id
"""

RESERVE_COLUMNS_SQL = "SELECT segment_id, phone, amount, CAST(NULL AS VARCHAR) AS coupon_code FROM segment_rows"

DISTINCT_CUSTOMERS_SQL = """
SELECT segment_id, count(DISTINCT phone) + max(CASE WHEN phone IS NULL THEN 1 ELSE 0 END) AS customers
FROM segment_rows GROUP BY segment_id
"""

LIST_PREVIEW_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY line_no, phone NULLS LAST, msgid NULLS LAST) - 1 AS position,
                  count(*) OVER (PARTITION BY campaign_id) AS n FROM message_rows)
SELECT campaign_id, position, line_no, buyer_name, phone, message FROM r
WHERE n <= 100 OR position < 50 OR position >= n - 50
"""

SEARCH_LIST_SQL = """
SELECT campaign_id, line_no, buyer_name, phone, message, user_label FROM message_rows
WHERE contains(upper(message), upper('coupon'))
"""

SORT_LIST_SQL = """
SELECT campaign_id,
  row_number() OVER (PARTITION BY campaign_id ORDER BY
    CASE WHEN regexp_matches(trim(user_label), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN TRY_CAST(trim(user_label) AS DOUBLE) END
    DESC NULLS LAST, line_no) - 1 AS position,
  line_no, phone, user_label FROM message_rows
"""

MESSAGE_LENGTH_CHECK_SQL = """
SELECT campaign_id, CAST(length(body_text) AS INTEGER) AS chars, length(body_text) <= 43 AS allowed FROM message_lists
"""

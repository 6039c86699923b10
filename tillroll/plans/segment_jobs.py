"""Segment jobs: cut customers out of the order master by purchase behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import segments as seg
from tillroll.operators.indexing import ordered_index
from tillroll.plans.ingest_jobs import INGEST_ORDER_UPLOAD_SQL, STORE_SETTING, master_of
from tillroll.sources.scratch import Scratch

# Default "now" of the segment form; every job takes it as a parameter.
AS_OF = "2019-07-01 00:00:00"

ROW_COLUMNS = ["tenant", "upload_id", "line_no", "phone", "order_date", "amount"]


def build_segment(spark: SparkSession, base: str, as_of: str = AS_OF, days: int = 180, n: int = 3,
                  lo: float = 1000.0, hi: float = 50000.0) -> DataFrame:
    """Lapsed frequent buyers within a spend band: latest order at least ``days`` before
    ``as_of``, more than ``n`` distinct order dates, total spend strictly in (lo, hi).
    Rows are numbered by order date, phone, upload and line.

    The rules and the returned rows both read the master, and numbering reads the kept rows twice. So a master that
    comes from raw lines is stored for the job, and the kept rows are too."""
    master = master_of(spark, base).filter(F.col("phone").isNotNull() & F.col("order_date").isNotNull())
    rules = [seg.Recency("bigger", days, as_of), seg.OrderCount("bigger", n), seg.TotalSpend(lo, hi)]
    scratch = Scratch(spark)
    if not spark.conf.get(STORE_SETTING, None):
        master = scratch.store("master", master.select(*ROW_COLUMNS, "buyer_name"))
    kept = scratch.store("kept", seg.segment(master, rules).select(*ROW_COLUMNS, "buyer_name"))
    scratch.drop("master")
    out = ordered_index(kept, ["order_date", "phone", "upload_id", "line_no"])
    return out.select("position", "tenant", "order_date", "buyer_name", "phone", "amount")


def recency_segment(spark, base, op: str = "bigger", days: int = 365, as_of: str = AS_OF):
    """Customers by days since their orders (see ``segments.Recency`` for the comparators)."""
    return seg.segment(master_of(spark, base), [seg.Recency(op, days, as_of)]).select(*ROW_COLUMNS)


def order_count_segment(spark, base, op: str = "biggerAnd", n: int = 3):
    """Customers by their number of distinct order dates."""
    return seg.segment(master_of(spark, base), [seg.OrderCount(op, n)]).select(*ROW_COLUMNS)


def single_order_spend_segment(spark, base, lo: float = 500.0, hi: float | None = 2000.0):
    """Customers with some order whose total lies strictly inside the band."""
    return seg.segment(master_of(spark, base), [seg.SingleOrderSpend(lo, hi)]).select(*ROW_COLUMNS)


def total_spend_segment(spark, base, lo: float = 1000.0, hi: float | None = 10000.0):
    """Customers whose total spend lies strictly inside the band."""
    return seg.segment(master_of(spark, base), [seg.TotalSpend(lo, hi)]).select(*ROW_COLUMNS)


PRODUCT_TERMS = (("Daily Mochi 500g", "biggerAnd", 2), ("Classic Tote Bag", "bigger", None),
                 ("Organic Soap Bar (limited)", "smaller", 3))
PRODUCT_CONNECTORS = ("or", "and")


def product_count_segment(spark, base, terms=PRODUCT_TERMS, connectors=PRODUCT_CONNECTORS):
    """Customers by how often they bought given products, terms folded left to right."""
    rule = seg.ProductCount(list(terms), list(connectors))
    return seg.segment(master_of(spark, base), [rule]).select(
        "tenant", "upload_id", "line_no", "phone", "product_name", "amount")


MATCH_COLUMNS = ["tenant", "upload_id", "line_no", "phone", "buyer_name", "product_name", "order_date", "amount"]


def include_match_segment(spark, base, column: str = "product_name", op: str = "similar", value: str = "Soap"):
    """Customers having any row where the column compares to / matches the value."""
    return seg.segment(master_of(spark, base), [seg.IncludeAny(column, op, value)]).select(*MATCH_COLUMNS)


def exclude_match_segment(spark, base, column: str = "product_name", op: str = "similar", value: str = "Soap"):
    """Customers having no row where the column compares to / matches the value."""
    return seg.segment(master_of(spark, base), [seg.ExcludeAny(column, op, value)]).select(*MATCH_COLUMNS)


def sort_segment(spark, base, column: str | None = None):
    """Rows numbered in output order: the chosen column (else order date), then phone,
    nulls last, then upload and line."""
    order = [column or "order_date", "phone", "upload_id", "line_no"]
    out = ordered_index(master_of(spark, base), order)
    return out.select("position", *ROW_COLUMNS)


def customer_profile(spark, base, as_of: str = AS_OF):
    """One row per customer with the figures the segment rules test."""
    return seg.customer_profile(master_of(spark, base), as_of)


# --- SQL statements of the same results ------------------------------------------------

_M = f"master AS ({INGEST_ORDER_UPLOAD_SQL})"
_ROWS = "m.tenant, m.upload_id, m.line_no, m.phone, m.order_date, m.amount"

BUILD_SEGMENT_SQL = f"""
WITH {_M},
base AS (SELECT * FROM master WHERE phone IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT tenant, phone FROM base GROUP BY tenant, phone
      HAVING max(order_date) <= TIMESTAMP '{AS_OF}' - INTERVAL 180 DAY
         AND count(DISTINCT order_date) > 3
         AND coalesce(sum(amount), 0) > 1000 AND coalesce(sum(amount), 0) < 50000)
SELECT row_number() OVER (ORDER BY order_date, phone, upload_id, line_no) - 1 AS position,
  b.tenant, b.order_date, b.buyer_name, b.phone, b.amount
FROM base b SEMI JOIN c ON b.tenant = c.tenant AND b.phone = c.phone
"""

RECENCY_SEGMENT_SQL = f"""
WITH {_M},
base AS (SELECT * FROM master WHERE phone IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT tenant, phone FROM base GROUP BY tenant, phone
      HAVING max(order_date) <= TIMESTAMP '{AS_OF}' - INTERVAL 365 DAY)
SELECT {_ROWS} FROM base m SEMI JOIN c ON m.tenant = c.tenant AND m.phone = c.phone
"""

ORDER_COUNT_SEGMENT_SQL = f"""
WITH {_M},
base AS (SELECT * FROM master WHERE phone IS NOT NULL),
c AS (SELECT tenant, phone FROM base GROUP BY tenant, phone
      HAVING count(DISTINCT order_date) >= 1 AND count(DISTINCT order_date) >= 3)
SELECT {_ROWS} FROM base m SEMI JOIN c ON m.tenant = c.tenant AND m.phone = c.phone
"""

SINGLE_ORDER_SPEND_SEGMENT_SQL = f"""
WITH {_M},
base AS (SELECT * FROM master WHERE phone IS NOT NULL),
o AS (SELECT tenant, phone, order_date, coalesce(sum(amount), 0) AS total FROM base
      WHERE order_date IS NOT NULL GROUP BY ALL),
c AS (SELECT DISTINCT tenant, phone FROM o WHERE total > 500 AND total < 2000)
SELECT {_ROWS} FROM base m SEMI JOIN c ON m.tenant = c.tenant AND m.phone = c.phone
"""

TOTAL_SPEND_SEGMENT_SQL = f"""
WITH {_M},
base AS (SELECT * FROM master WHERE phone IS NOT NULL),
c AS (SELECT tenant, phone FROM base GROUP BY tenant, phone
      HAVING coalesce(sum(amount), 0) > 1000 AND coalesce(sum(amount), 0) < 10000)
SELECT {_ROWS} FROM base m SEMI JOIN c ON m.tenant = c.tenant AND m.phone = c.phone
"""

PRODUCT_COUNT_SEGMENT_SQL = f"""
WITH {_M},
base AS (SELECT * FROM master WHERE phone IS NOT NULL),
c AS (SELECT tenant, phone,
        count(*) FILTER (WHERE product_name = 'Daily Mochi 500g') AS a,
        count(*) FILTER (WHERE product_name = 'Classic Tote Bag') AS b,
        count(*) FILTER (WHERE product_name = 'Organic Soap Bar (limited)') AS s
      FROM base GROUP BY tenant, phone),
k AS (SELECT tenant, phone FROM c WHERE ((a >= 1 AND a >= 2) OR (b >= 1 AND b > 0)) AND (s >= 1 AND s < 3))
SELECT m.tenant, m.upload_id, m.line_no, m.phone, m.product_name, m.amount
FROM base m SEMI JOIN k ON m.tenant = k.tenant AND m.phone = k.phone
"""

_MATCH_ROWS = "m.tenant, m.upload_id, m.line_no, m.phone, m.buyer_name, m.product_name, m.order_date, m.amount"

INCLUDE_MATCH_SEGMENT_SQL = f"""
WITH {_M},
base AS (SELECT * FROM master WHERE phone IS NOT NULL),
c AS (SELECT tenant, phone FROM base GROUP BY tenant, phone
      HAVING bool_or(coalesce(regexp_matches(product_name, 'Soap'), false)))
SELECT {_MATCH_ROWS} FROM base m SEMI JOIN c ON m.tenant = c.tenant AND m.phone = c.phone
"""

EXCLUDE_MATCH_SEGMENT_SQL = f"""
WITH {_M},
base AS (SELECT * FROM master WHERE phone IS NOT NULL),
c AS (SELECT tenant, phone FROM base GROUP BY tenant, phone
      HAVING NOT bool_or(coalesce(regexp_matches(product_name, 'Soap'), false)))
SELECT {_MATCH_ROWS} FROM base m SEMI JOIN c ON m.tenant = c.tenant AND m.phone = c.phone
"""

SORT_SEGMENT_SQL = f"""
WITH {_M}
SELECT row_number() OVER (ORDER BY order_date ASC NULLS LAST, phone ASC NULLS LAST, upload_id, line_no) - 1 AS position,
  {_ROWS} FROM master m
"""

CUSTOMER_PROFILE_SQL = f"""
WITH {_M},
base AS (SELECT * FROM master WHERE phone IS NOT NULL),
o AS (SELECT tenant, phone, order_date, sum(amount) AS total FROM base GROUP BY ALL)
SELECT o.tenant, o.phone, count(order_date) AS orders, min(order_date) AS first_order, max(order_date) AS last_order,
  coalesce(sum(total), 0) AS spend, max(CASE WHEN order_date IS NOT NULL THEN coalesce(total, 0) END) AS best_order,
  (SELECT count(DISTINCT product_name) FROM base b WHERE b.tenant = o.tenant AND b.phone = o.phone) AS products,
  CAST(floor(date_diff('second', max(order_date), TIMESTAMP '{AS_OF}') / 86400.0) AS INTEGER) AS days_since_last
FROM o GROUP BY o.tenant, o.phone
"""

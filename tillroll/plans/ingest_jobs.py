"""Ingest jobs: canonical lines, phone normalisation, validation and the order master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.phones import phone_key, send_phone
from tillroll.operators import ingest, mapping
from tillroll.sources.outputs import VersionedTable
from tillroll.sources.tables import Tables


def lines_of(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return mapping.canonical_lines(t.order_uploads, t.column_maps, t.upload_files)


# Session setting that names the folder where ``run_ingest`` keeps its tables.
STORE_SETTING = "spark.tillroll.store"


def master_of(spark: SparkSession, base: str) -> DataFrame:
    """The order master: as ``run_ingest`` stored it, if the session names its folder, else from the raw lines."""
    store = spark.conf.get(STORE_SETTING, None)
    stored = VersionedTable(spark, f"{store.rstrip('/')}/master").read() if store else None
    return ingest.build_master(lines_of(spark, base)) if stored is None else stored.select(*ingest.MASTER_COLUMNS)


def canonical_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every raw order line mapped to the canonical typed layout."""
    return lines_of(spark, base)


def normalise_phones(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw phone text with its join key, sending form and line count."""
    raw = Tables(spark, base).order_uploads.filter(F.col("recipient_phone").isNotNull())
    counted = raw.groupBy(F.col("recipient_phone").alias("phone_text")).agg(F.count(F.lit(1)).alias("lines"))
    key = phone_key(F.col("phone_text"))
    return counted.select("phone_text", key.alias("phone_key"), send_phone(key).alias("send_phone"), "lines")


def invalid_phone_values(spark: SparkSession, base: str) -> DataFrame:
    """Per upload, the phone values that make it be rejected, with their line counts."""
    return ingest.invalid_phone_values(lines_of(spark, base)).select("upload_id", "tenant", "phone_text", "lines")


def ingest_order_upload(spark: SparkSession, base: str) -> DataFrame:
    """The deduplicated per-tenant order master of all accepted uploads."""
    return master_of(spark, base)


def current_column_map(spark: SparkSession, base: str) -> DataFrame:
    """Current role -> column dictionary of every upload, flagging each tenant's first upload."""
    return mapping.mapping_dictionary(Tables(spark, base).column_maps)


# --- SQL statements of the same results (DuckDB dialect, tables as views) -------------

_PHONE_KEY = ("CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
              "'\\.0$', ''), '^0+', ''), '^[0-9]+$') THEN regexp_replace(regexp_replace(regexp_replace({c}, "
              "'^\\s+|\\s+$', '', 'g'), '\\.0$', ''), '^0+', '') END")

_ORDER_TIME = """coalesce(
  CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S') END,
  CASE WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}$')
       THEN try_strptime('20' || regexp_extract({t}, '/([0-9]{{2}}) ', 1) || '/' || regexp_extract({t}, '^([0-9]+)/', 1) || '/'
            || regexp_extract({t}, '^[0-9]+/([0-9]+)/', 1) || ' ' || regexp_extract({t}, ' (.*)$', 1), '%Y/%m/%d %H:%M') END,
  CASE WHEN regexp_matches({t}, '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}$') THEN try_strptime({t}, '%Y/%m/%d') END)"""

_DECIMAL = ("CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN TRY_CAST({t} AS DOUBLE) END")

_RAW_COLUMNS = ("upload_id", "line_no", "order_code", "order_time", "paid_time", "recipient", "recipient_phone",
                "member_code", "product_name", "unit_price", "quantity", "line_total", "order_total", "remark",
                "loaded_at")


def _pick_sql(selector: str) -> str:
    whens = " ".join(f"WHEN '{c}' THEN CAST(o.{c} AS VARCHAR)" for c in _RAW_COLUMNS)
    return f"CASE {selector} {whens} END"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


CANONICAL_ORDER_LINES_SQL = f"""
WITH cur AS (
  SELECT upload_id, role, arg_max(source_column, map_no) AS source_column FROM column_maps GROUP BY upload_id, role
), m AS (
  SELECT upload_id,
    max(CASE WHEN role = 'phone' THEN source_column END) AS phone_col,
    max(CASE WHEN role = 'buyer_name' THEN source_column END) AS buyer_col,
    max(CASE WHEN role = 'product_name' THEN source_column END) AS product_col,
    max(CASE WHEN role = 'order_date' THEN source_column END) AS date_col,
    max(CASE WHEN role = 'amount' THEN source_column END) AS amount_col
  FROM cur GROUP BY upload_id
), picked AS (
  SELECT f.tenant, o.upload_id, o.line_no,
    {_pick_sql('m.phone_col')} AS phone_text,
    {_pick_sql('m.buyer_col')} AS buyer_name,
    {_pick_sql('m.product_col')} AS product_name,
    {_pick_sql('m.date_col')} AS date_text,
    {_pick_sql('m.amount_col')} AS amount_text
  FROM order_uploads o JOIN upload_files f ON o.upload_id = f.upload_id LEFT JOIN m ON o.upload_id = m.upload_id
)
SELECT tenant, upload_id, line_no, {_PHONE_KEY.format(c='phone_text')} AS phone, phone_text, buyer_name, product_name,
  date_text, {_ORDER_TIME.format(t=_trim('date_text'))} AS order_date,
  amount_text, {_DECIMAL.format(t=_trim('amount_text'))} AS amount
FROM picked
"""

NORMALISE_PHONES_SQL = f"""
SELECT recipient_phone AS phone_text, {_PHONE_KEY.format(c='recipient_phone')} AS phone_key,
  '0' || {_PHONE_KEY.format(c='recipient_phone')} AS send_phone, count(*) AS lines
FROM order_uploads WHERE recipient_phone IS NOT NULL GROUP BY recipient_phone
"""

INVALID_PHONE_VALUES_SQL = f"""
WITH lines AS ({CANONICAL_ORDER_LINES_SQL})
SELECT upload_id, tenant, phone_text, count(*) AS lines FROM lines
WHERE phone_text IS NULL OR NOT regexp_matches(phone_text, '^[0-9]+$')
GROUP BY upload_id, tenant, phone_text
"""

INGEST_ORDER_UPLOAD_SQL = f"""
WITH lines AS ({CANONICAL_ORDER_LINES_SQL}),
rejected AS (SELECT DISTINCT upload_id FROM lines WHERE phone_text IS NULL OR NOT regexp_matches(phone_text, '^[0-9]+$')),
ok AS (SELECT * FROM lines WHERE upload_id NOT IN (SELECT upload_id FROM rejected)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tenant, phone, buyer_name, product_name, date_text, amount_text
                               ORDER BY upload_id, line_no) AS rn FROM ok)
SELECT tenant, upload_id, line_no, phone, buyer_name, product_name, date_text, order_date, amount_text, amount
FROM ranked WHERE rn = 1
"""

CURRENT_COLUMN_MAP_SQL = """
WITH cur AS (
  SELECT tenant, upload_id, role, arg_max(source_column, map_no) AS source_column FROM column_maps GROUP BY ALL
), firsts AS (SELECT tenant, min(upload_id) AS first_id FROM column_maps GROUP BY tenant)
SELECT c.tenant, c.upload_id, map_from_entries(list(struct_pack(k := role, v := source_column))) AS mapping,
  c.upload_id = f.first_id AS first_of_tenant
FROM cur c JOIN firsts f ON c.tenant = f.tenant GROUP BY c.tenant, c.upload_id, f.first_id
"""

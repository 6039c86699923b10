"""List operators: merge, pick columns, preview, search, sort and per-list figures.

A "list" is any stored set of rows the tool shows: an upload, a segment, a message
list. Order inside a list is explicit (line numbers), never the physical row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_decimal, parse_iso_time
from tillroll.functions.phones import phone_key
from tillroll.operators.indexing import ordered_index
from tillroll.operators.ingest import MASTER_COLUMNS, dedupe_first

MERGE_KEY = ("phone", "buyer_name", "product_name", "date_text", "amount_text")


def merge_lists(lines: DataFrame, upload_ids: Sequence[int] | DataFrame | None = None) -> DataFrame:
    """One canonical list from several uploads without repeated rows.

    Rows equal in (phone, buyer_name, product_name, date_text, amount_text), nulls
    equal, collapse to the first by (upload_id, line_no). The result does not depend
    on the order of the uploads, is idempotent, and merging merged pairs gives the same.
    ``upload_ids`` is a list or a one-column DataFrame; None merges every upload.
    """
    chosen = lines
    if isinstance(upload_ids, DataFrame):
        chosen = lines.join(upload_ids.select("upload_id").distinct(), "upload_id", "left_semi")
    elif upload_ids is not None:
        chosen = lines.filter(F.col("upload_id").isin(list(upload_ids)))
    return dedupe_first(chosen.select(*MASTER_COLUMNS), key=MERGE_KEY)


def reserve_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exactly ``columns`` in that order; a name the list lacks becomes a null string column."""
    have = set(df.columns)
    return df.select(*[F.col(c) if c in have else F.lit(None).cast("string").alias(c) for c in columns])


def distinct_products(lines: DataFrame) -> DataFrame:
    """Distinct product names of each upload, ranked from 1 in code-point order."""
    names = lines.filter(F.col("product_name").isNotNull()).select("upload_id", "product_name").distinct()
    ranked = ordered_index(names, ["product_name"], group=["upload_id"], name="_pos")
    return ranked.select("upload_id", "product_name", (F.col("_pos") + 1).cast("int").alias("rank"))


def list_period(lines: DataFrame) -> DataFrame:
    """First and last parseable order time of each upload (null when none parses)."""
    return lines.groupBy("upload_id").agg(F.min("order_date").alias("first_order"),
                                          F.max("order_date").alias("last_order"))


def distinct_customers(rows: DataFrame, by: str = "segment_id", phone: str = "phone") -> DataFrame:
    """Distinct raw phone texts per list, a null phone counting as one value."""
    return rows.groupBy(by).agg(
        (F.count_distinct(phone) + F.max(F.when(F.col(phone).isNull(), 1).otherwise(0))).cast("bigint")
        .alias("customers"))


def list_summary(lines: DataFrame, upload_files: DataFrame, segment_rows: DataFrame,
                 message_rows: DataFrame) -> DataFrame:
    """Per list of every kind: rows, distinct customer keys, first and last order time."""
    # Figures first, catalog second: a large upload is summed where its lines are read.
    figures = lines.groupBy("upload_id").agg(F.count("line_no").alias("rows"), F.count_distinct("phone").alias("customers"),
                                             F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    uploads = (upload_files.select("upload_id").distinct().join(figures, "upload_id", "left").na.fill(0, ["rows", "customers"])
               .select(F.lit("upload").alias("kind"), F.col("upload_id").cast("string").alias("list_id"),
                       "rows", "customers", "first_order", "last_order"))
    segs = (segment_rows.groupBy("segment_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(phone_key(F.col("phone"))).alias("customers"),
                 F.min(parse_iso_time(F.col("order_date"))).alias("first_order"),
                 F.max(parse_iso_time(F.col("order_date"))).alias("last_order"))
            .select(F.lit("segment").alias("kind"), F.col("segment_id").cast("string").alias("list_id"),
                    "rows", "customers", "first_order", "last_order"))
    msgs = (message_rows.groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(phone_key(F.col("phone"))).alias("customers"))
            .select(F.lit("message").alias("kind"), F.col("campaign_id").alias("list_id"), "rows", "customers",
                    F.lit(None).cast("timestamp_ntz").alias("first_order"),
                    F.lit(None).cast("timestamp_ntz").alias("last_order")))
    out = uploads.unionByName(segs).unionByName(msgs)
    return out.select("kind", "list_id", F.col("rows").cast("bigint").alias("rows"),
                      F.col("customers").cast("bigint").alias("customers"), "first_order", "last_order")


def preview(rows: DataFrame, order: Sequence, group: str = "campaign_id", whole: int = 100,
            head: int = 50, tail: int = 50) -> DataFrame:
    """Per list: all rows when at most ``whole``, else the first ``head`` and last ``tail``."""
    ix = ordered_index(rows, order, group=[group], with_group_size="_size")
    keep = (F.col("_size") <= whole) | (F.col("position") < head) | (F.col("position") >= F.col("_size") - tail)
    return ix.filter(keep).drop("_size")


def search(rows: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose column contains ``text`` ignoring case (full Unicode upper-casing)."""
    return rows.filter(F.upper(F.col(column)).contains(F.upper(F.lit(text))))


def sort_rows(rows: DataFrame, column: str, numeric: bool, descending: bool,
              group: str = "campaign_id") -> DataFrame:
    """Position of each row when a list is sorted by one column, as number or text,
    either direction, nulls last, ties by line number."""
    key = parse_decimal(F.col(column)) if numeric else F.col(column)
    key = key.desc_nulls_last() if descending else key.asc_nulls_last()
    return ordered_index(rows, [key, F.col("line_no").asc()], group=[group])


def text_length_check(lists: DataFrame, limit: int = 43) -> DataFrame:
    """Body text length in code points and whether it leaves room for the link."""
    chars = F.length("body_text")
    return lists.select("campaign_id", chars.cast("int").alias("chars"), (chars <= limit).alias("allowed"))


def preview_rows(placed: DataFrame, ends: int = 50) -> DataFrame:
    """Rows of lists with ``position`` and list size ``rows``: all of short lists, else the first and last ``ends``."""
    at, size = F.col("position"), F.col("rows")
    return placed.filter((size <= 2 * ends) | (at < ends) | (at >= size - ends))

"""Catalog queries and batch maintenance of the list catalog tables.

The catalog (uploads, mappings, segments, campaigns) is small next to the order data,
but every operation here is still set-based: a batch of keys or updates arrives as a
DataFrame and is applied with anti/left joins, so thousands of tenants cost one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The sales channels the tool knows by name; anything else is "other".
KNOWN_CHANNELS = ("webshop", "mallnova", "bazaarly", "quickcart", "own_app")
OPEN_START = "0001-01-01 00:00:00"
OPEN_END = "9999-12-31 23:59:59"

UPLOAD_COLUMNS = ["upload_id", "tenant", "file_name", "channel", "period_start", "period_end"]


def _ts(value: str | None, default: str) -> Column:
    return F.lit(value or default).cast("timestamp_ntz")


def _tenant(df: DataFrame, tenant: str | None) -> DataFrame:
    return df if tenant is None else df.filter(F.col("tenant") == tenant)


def within_period(start: str | None, end: str | None) -> Column:
    """Period contained in [start, end]; open ends default to the calendar limits and
    a missing period end never matches."""
    return (F.col("period_start") >= _ts(start, OPEN_START)) & (F.col("period_end") <= _ts(end, OPEN_END))


def uploads_by_channel(uploads: DataFrame, channel: str, tenant: str | None = None,
                       start: str | None = None, end: str | None = None) -> DataFrame:
    """Uploads of one channel (exact text) whose period lies inside the range."""
    return _tenant(uploads, tenant).filter((F.col("channel") == channel) & within_period(start, end)) \
        .select(*UPLOAD_COLUMNS)


def uploads_other_channel(uploads: DataFrame, tenant: str | None = None, start: str | None = None,
                          end: str | None = None, known: Sequence[str] = KNOWN_CHANNELS) -> DataFrame:
    """Uploads from channels other than the known ones (spelling variants count as other)."""
    c = F.col("channel")
    return _tenant(uploads, tenant).filter(c.isNotNull() & ~c.isin(*known) & within_period(start, end)) \
        .select(*UPLOAD_COLUMNS)


def lists_in_period(segments: DataFrame, lists: DataFrame, tenant: str | None = None,
                    start: str | None = None, end: str | None = None) -> DataFrame:
    """Segments whose period lies inside the range and campaigns created inside it."""
    segs = _tenant(segments, tenant).filter(within_period(start, end)).select(
        F.lit("segment").alias("kind"), F.col("segment_id").cast("string").alias("list_id"), "tenant", "created_at")
    camps = _tenant(lists, tenant).filter(F.col("created_at").between(_ts(start, OPEN_START), _ts(end, OPEN_END))) \
        .select(F.lit("message").alias("kind"), F.col("campaign_id").alias("list_id"), "tenant", "created_at")
    return segs.unionByName(camps)


def latest_lists(segments: DataFrame, lists: DataFrame, tenant: str) -> DataFrame:
    """A tenant's segments (newest id first) and campaigns (newest first), each numbered
    from 0. The window is per tenant catalog, a bounded set."""
    segs = segments.filter(F.col("tenant") == tenant).select(
        F.lit("segment").alias("kind"), F.col("segment_id").cast("string").alias("list_id"), "created_at",
        F.col("segment_id").alias("_k1"), F.lit(None).cast("string").alias("_k2"))
    camps = lists.filter(F.col("tenant") == tenant).select(
        F.lit("message").alias("kind"), F.col("campaign_id").alias("list_id"), "created_at",
        F.lit(None).cast("bigint").alias("_k1"), F.col("campaign_id").alias("_k2"))
    both = segs.unionByName(camps)
    w = Window.partitionBy("kind").orderBy(F.desc("_k1"), F.desc("created_at"), F.desc("_k2"))
    return both.select("kind", (F.row_number().over(w) - 1).cast("bigint").alias("position"), "list_id",
                       "created_at")


def sent_campaigns(lists: DataFrame, tenant: str) -> DataFrame:
    """A tenant's campaigns whose send status is not 'not_sent', newest first."""
    w = Window.orderBy(F.desc("created_at"), F.desc("campaign_id"))
    rows = lists.filter((F.col("tenant") == tenant) & ~(F.col("send_status") == "not_sent"))
    return rows.select((F.row_number().over(w) - 1).cast("bigint").alias("position"), "campaign_id",
                       "send_status", "sent_at")


def all_sendings(lists: DataFrame, replies: DataFrame, tenant: str | None = None) -> DataFrame:
    """Sent campaigns and their send batches in one listing (missing columns are null)."""
    mine = _tenant(lists, tenant)
    camps = mine.filter(F.col("send_status") == "sent").select(
        F.lit("campaign").alias("kind"), "campaign_id", F.lit(None).cast("int").alias("batch_no"), "sent_at",
        F.lit(None).cast("int").alias("delay_hours"), "medium")
    batches = replies.join(mine.select("campaign_id"), "campaign_id", "left_semi").select(
        F.lit("batch").alias("kind"), "campaign_id", "batch_no", "sent_at", "delay_hours",
        F.lit(None).cast("string").alias("medium"))
    return camps.unionByName(batches)


def upload_span(uploads: DataFrame) -> DataFrame:
    """Per tenant: earliest period start, latest period end (nulls ignored), uploads."""
    return uploads.groupBy("tenant").agg(F.min("period_start").alias("first_start"),
                                         F.max("period_end").alias("last_end"),
                                         F.count(F.lit(1)).alias("uploads"))


def insert_once(existing: DataFrame, batch: DataFrame, key: str | Sequence[str] = "campaign_id",
                order: Sequence[str] = ("created_at", "tenant")) -> DataFrame:
    """Existing rows plus batch rows whose key is new; a key repeated in the batch adds
    its first row by ``order``. Existing rows never change; re-inserting is a no-op."""
    cols = existing.columns
    keys = [key] if isinstance(key, str) else list(key)
    order = [c for c in order if c not in keys]
    first = (batch.groupBy(*keys).agg(F.min(F.struct(*order, *[c for c in cols if c not in (*keys, *order)]))
                                      .alias("_f"))
             .select(*keys, *[F.col(f"_f.{c}").alias(c) for c in cols if c not in keys]))
    new = first.join(existing.select(*keys), keys, "left_anti")
    return existing.unionByName(new.select(*cols))


def apply_updates(existing: DataFrame, updates: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Set the given fields for a batch of keys; a null field keeps the old value and
    keys unknown to ``existing`` are ignored."""
    u = updates.select(key, *[F.col(f).alias(f"_new_{f}") for f in fields])
    j = existing.join(u, key, "left")
    return j.select(*[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in fields else F.col(c)
                      for c in existing.columns])


def delete_cascade(tables: dict[str, DataFrame], upload_ids: DataFrame, segment_ids: DataFrame) -> dict[str, DataFrame]:
    """Remaining rows of every catalog/content table after deleting a batch of uploads
    and segments. Segments cut from a deleted upload stay unless deleted themselves."""
    up = upload_ids.select("upload_id").distinct()
    seg = segment_ids.select("segment_id").distinct()
    out = {}
    for name in ("upload_files", "column_maps", "order_uploads"):
        out[name] = tables[name].join(up, "upload_id", "left_anti")
    for name in ("segment_files", "segment_rows"):
        out[name] = tables[name].join(seg, "segment_id", "left_anti")
    return out

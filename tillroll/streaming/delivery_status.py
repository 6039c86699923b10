"""Continuous delivery status: the current gateway code of every message id.

Polls arrive out of order and late. The state per msgid is an aggregate kept by
Structured Streaming (count of polls and the usable poll with the greatest
(polled_at, reply)); it has no watermark on purpose, because a poll may arrive weeks
late and must still be counted — the state is one row per message id, the size of the
status table itself. Each micro-batch upserts the changed msgids into a versioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.outputs import VersionedTable
from tillroll.sources.tables import stream_reader, stream_source


def status_updates(polls: DataFrame) -> DataFrame:
    usable = F.col("reply").isNotNull() & F.col("reply").contains("\t")
    return polls.groupBy("msgid").agg(F.count(F.lit(1)).alias("polls"),
                                      F.max(F.when(usable, F.struct("polled_at", "reply"))).alias("_l"))


def start(spark: SparkSession, source: str, out_root: str, checkpoint: str, files_per_trigger: int | None = None,
          available_now: bool = True):
    reader = stream_reader(spark, source, files_per_trigger)
    state = status_updates(reader.parquet(stream_source(spark, source)))
    table = VersionedTable(spark, f"{out_root}/status")

    def upsert(changed: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if (table.latest_version() or 0) >= version:
            return
        rows = changed.filter(F.col("_l").isNotNull()).select(
            "msgid", F.col("_l.polled_at").alias("polled_at"),
            F.split(F.col("_l.reply"), "\t").getItem(1).alias("code"), F.col("polls").cast("bigint").alias("polls"))
        # Unusable-only msgids are kept too (their poll count grows); they get a code later.
        pending = changed.filter(F.col("_l").isNull()).select(
            "msgid", F.lit(None).cast("timestamp_ntz").alias("polled_at"), F.lit(None).cast("string").alias("code"),
            F.col("polls").cast("bigint").alias("polls"))
        fresh = rows.unionByName(pending)
        old = table.read()
        merged = fresh if old is None else old.join(fresh.select("msgid"), "msgid", "left_anti").unionByName(fresh)
        table.commit(merged, version)

    writer = (state.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_status(spark: SparkSession, out_root: str) -> DataFrame | None:
    """Current status of every msgid with a usable poll."""
    df = VersionedTable(spark, f"{out_root}/status").read()
    return None if df is None else df.filter(F.col("code").isNotNull()).select("msgid", "polled_at", "code", "polls")

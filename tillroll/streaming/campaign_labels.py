"""Continuous recipient labels from arriving web-analytics rows.

The latest fetch per source/medium is a streaming aggregate (max of (fetched_at,
revenue, visits, row)), so late rows are ordered by their fetch time, not by arrival.
Each micro-batch recomputes the labels of the recipients whose (campaign, phone key)
received traffic in that batch and upserts them into a versioned label table that
starts from every recipient's previous label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_decimal
from tillroll.functions.phones import phone_key
from tillroll.operators import outcomes
from tillroll.sources.outputs import VersionedTable
from tillroll.sources.tables import read_table, stream_reader, stream_source

TRAFFIC_COLUMNS = ["fetched_at", "users", "visits", "conv_rate", "transactions", "revenue"]


def latest_fetch_updates(traffic: DataFrame) -> DataFrame:
    rev, vis = parse_decimal(F.col("revenue")), parse_decimal(F.col("visits"))
    return traffic.groupBy("source_medium").agg(
        F.max(F.struct(F.col("fetched_at").alias("_t"), rev.alias("_r"), vis.alias("_v"),
                       *[F.col(c) for c in TRAFFIC_COLUMNS])).alias("_l"))


def start(spark: SparkSession, source: str, catalog_base: str, out_root: str, checkpoint: str,
          files_per_trigger: int | None = None, available_now: bool = True):
    reader = stream_reader(spark, source, files_per_trigger)
    latest = latest_fetch_updates(reader.parquet(stream_source(spark, source)))
    fetches = VersionedTable(spark, f"{out_root}/latest_fetch")
    labels = VersionedTable(spark, f"{out_root}/labels")
    rows = read_table(spark, catalog_base, "message_rows")
    lists = read_table(spark, catalog_base, "message_lists")
    empty = spark.createDataFrame([], "source_medium string, " + ", ".join(
        f"{c} {'timestamp_ntz' if c == 'fetched_at' else 'string'}" for c in TRAFFIC_COLUMNS))
    if labels.latest_version() is None:
        labels.commit(outcomes.label_recipients(rows, lists, empty), 0)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if (labels.latest_version() or 0) >= version:
            return
        fresh = changed.select("source_medium", *[F.col(f"_l.{c}").alias(c) for c in TRAFFIC_COLUMNS])
        old = fetches.read()
        merged = fresh if old is None else old.join(fresh.select("source_medium"), "source_medium",
                                                    "left_anti").unionByName(fresh)
        fetches.commit(merged, version)
        touched = outcomes.split_source_medium(fresh).filter(F.col("campaign_id").isNotNull()) \
            .select("campaign_id", F.col("phone_key").alias("_key")).distinct()
        affected = rows.withColumn("_key", phone_key(F.col("phone"))) \
            .join(touched, ["campaign_id", "_key"], "left_semi").drop("_key")
        all_fetches = fetches.read(version)
        relabelled = outcomes.label_recipients(affected, lists, all_fetches)
        current = labels.read()
        keys = ["campaign_id", "line_no"]
        labels.commit(current.join(relabelled.select(*keys), keys, "left_anti").unionByName(relabelled), version)

    writer = (latest.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_labels(spark: SparkSession, out_root: str) -> DataFrame | None:
    return VersionedTable(spark, f"{out_root}/labels").read()

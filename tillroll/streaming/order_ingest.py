"""Continuous order ingest: validate each arriving upload and merge it into the master.

An upload's lines arrive together (one file), after its mapping and catalog row, so the
accept/reject decision is made inside the micro-batch that carries them. The master is
merged with the same first-wins rule as the batch job, which makes the result
independent of arrival order (a late upload with a smaller id still wins its duplicates)
and makes a replayed batch a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import ingest, mapping
from tillroll.sources.outputs import VersionedTable
from tillroll.sources.tables import read_table, stream_reader, stream_source


def start(spark: SparkSession, source: str, catalog_base: str, out_root: str, checkpoint: str,
          files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest stream over the Parquet files under ``source``; returns the query.

    Output tables under ``out_root``: ``master`` (versioned, partitioned by tenant) and
    ``rejected`` (versioned: offending phone values of every rejected upload so far).
    """
    reader = stream_reader(spark, source, files_per_trigger)
    stream = reader.parquet(stream_source(spark, source))
    master = VersionedTable(spark, f"{out_root}/master")
    rejected = VersionedTable(spark, f"{out_root}/rejected")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if master.latest_version() is not None and master.latest_version() >= version:
            return
        column_maps = read_table(spark, catalog_base, "column_maps")
        uploads = read_table(spark, catalog_base, "upload_files")
        lines = mapping.canonical_lines(batch, column_maps, uploads).persist()
        bad = ingest.invalid_phone_values(lines)
        old_bad = rejected.read()
        rejected.commit(bad if old_bad is None else old_bad.unionByName(bad), version)
        # An upload stays rejected when some of its lines are delivered again.
        accepted = ingest.accepted_lines(lines)
        if old_bad is not None:
            accepted = accepted.join(old_bad.select("upload_id").distinct(), "upload_id", "left_anti")
        old = master.read()
        merged = ingest.dedupe_first(accepted.select(*ingest.MASTER_COLUMNS)) if old is None \
            else ingest.merge_into_master(old.select(*ingest.MASTER_COLUMNS), accepted)
        master.commit(merged, version, partition_by=["tenant"])
        lines.unpersist()

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


MASTER_SCHEMA = ("tenant string, upload_id bigint, line_no int, phone string, buyer_name string, "
                 "product_name string, date_text string, order_date timestamp_ntz, amount_text string, amount double")


def read_master(spark: SparkSession, out_root: str) -> DataFrame:
    """The current master kept by the stream (empty before any accepted line)."""
    df = VersionedTable(spark, f"{out_root}/master").read()
    return spark.createDataFrame([], MASTER_SCHEMA) if df is None else df.select(*ingest.MASTER_COLUMNS)

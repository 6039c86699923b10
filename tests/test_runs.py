"""Scheduled jobs with writes: idempotent re-runs, stored results, KPI update rule."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tillroll.operators import outcomes
from tillroll.plans import ingest_jobs, runs


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_ingest_twice_adds_nothing(spark, base, tmp_path):
    out = str(tmp_path / "out")
    first = rows_of_spark(runs.run_ingest(spark, base, out))
    second = rows_of_spark(runs.run_ingest(spark, base, out))
    assert first == second == rows_of_spark(ingest_jobs.ingest_order_upload(spark, base))
    assert runs.VersionedTable(spark, f"{out}/master").latest_version() == 2


def test_campaign_build_send_measure(spark, base, tmp_path):
    out = str(tmp_path / "out")
    msgs = runs.run_build_campaign(spark, base, out)
    assert msgs.count() > 0
    cat = runs.VersionedTable(spark, f"{out}/campaign_catalog").read()
    built = {r.campaign_id for r in msgs.select("campaign_id").distinct().collect()}
    assert {r.campaign_id for r in cat.filter(F.col("build_status") == "built").collect()} >= built
    cid = sorted(built)[0]
    sent = runs.run_send(spark, base, out, cid, "2019-07-01")
    assert sent.count() == spark.read.parquet(os.path.join(base, "message_rows.parquet")) \
        .filter(F.col("campaign_id") == cid).count()
    res1 = rows_of_spark(runs.run_measure(spark, base, out, "2019-07-01"))
    res2 = rows_of_spark(runs.run_measure(spark, base, out, "2019-07-01"))
    assert res1 == res2
    ledger = runs.VersionedTable(spark, f"{out}/ledger").read()
    assert ledger.groupBy("tenant", "phone").count().filter("count > 1").count() == 0


def test_update_results_keeps_old_kpis_when_new_are_zero(spark):
    cols = "campaign_id string, size bigint, finished bigint, clicks bigint, transactions bigint, revenue bigint"
    old = spark.createDataFrame([("a", 5, 1, 3, 1, 100), ("b", 5, 1, 2, 0, 0), ("c", 1, 1, 1, 1, 1)], cols)
    new = spark.createDataFrame([("a", 5, 4, 0, 0, 0), ("b", 5, 5, 4, 1, 50), ("d", 2, 0, 0, 0, 0)], cols)
    got = {r.campaign_id: tuple(r)[1:] for r in outcomes.update_results(old, new).collect()}
    assert got == {"a": (5, 4, 3, 1, 100), "b": (5, 5, 4, 1, 50), "c": (1, 1, 1, 1, 1), "d": (2, 0, 0, 0, 0)}


def test_exports_have_header(spark, base, tmp_path):
    path = str(tmp_path / "report")
    runs.export_campaign_report_csv(spark, base, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, files[0])) as fh:
        assert fh.readline().strip().startswith("campaign_id,sent_at,finished")


def test_predict_uses_and_rewrites_the_stored_ledger(spark, base, tmp_path):
    out = str(tmp_path / "out")
    lists = spark.read.parquet(os.path.join(base, "message_lists.parquet"))
    cid = sorted(r.campaign_id for r in lists.select("campaign_id").collect())[0]
    runs.run_send(spark, base, out, cid, "2019-07-01")
    before = runs.VersionedTable(spark, f"{out}/ledger").latest_version()
    preds = runs.run_predict(spark, base, out, "2019-07-01")
    assert runs.VersionedTable(spark, f"{out}/ledger").latest_version() == before + 1
    ledger = runs.VersionedTable(spark, f"{out}/ledger").read()
    assert ledger.groupBy("tenant", "phone").count().filter("count > 1").count() == 0
    assert preds.groupBy("tenant").count().filter("count > 100").count() == 0


def test_lists_stored_before_stay(spark, base, tmp_path):
    out = str(tmp_path / "out")
    first = runs.run_build_segment(spark, base, out, 1, "all", days=0, n=0, lo=-1e9, hi=1e9).count()
    again = runs.run_build_segment(spark, base, out, 1, "all", days=0, n=0, lo=-1e9, hi=1e9).count()
    empty = runs.run_build_segment(spark, base, out, 2, "none", days=0, n=10**6)
    third = runs.run_build_segment(spark, base, out, 3, "some", days=100, n=1).count()
    assert first == again > 0 and third > 0 and empty.count() == 0 and "phone" in empty.columns
    stored = runs.StoredLists(spark, f"{out}/segments").read()
    assert {r.segment_id: r["count"] for r in stored.groupBy("segment_id").count().collect()} == {1: first, 3: third}
    cat = runs.VersionedTable(spark, f"{out}/segment_catalog").read()
    expected = stored.select("tenant", "segment_id").distinct().count()
    assert cat.count() == cat.select("tenant", "segment_id").distinct().count() == expected


def test_deleted_lists_stay_deleted(spark, base, tmp_path):
    out = str(tmp_path / "out")
    ids = [r.upload_id for r in spark.read.parquet(os.path.join(base, "upload_files.parquet")).select("upload_id").collect()]
    none = spark.createDataFrame([], "segment_id bigint")
    for gone in ids[:2]:
        left = runs.run_delete(spark, base, out, spark.createDataFrame([(gone,)], "upload_id bigint"), none)
    assert {r.upload_id for r in left["upload_files"].collect()} == set(ids[2:])


def test_deleted_uploads_leave_the_master(spark, base, tmp_path):
    out = str(tmp_path / "out")
    gone = runs.run_ingest(spark, base, out).first().upload_id
    runs.run_delete(spark, base, out, spark.createDataFrame([(gone,)], "upload_id bigint"), spark.createDataFrame([], "segment_id bigint"))
    assert runs.run_ingest(spark, base, out).filter(F.col("upload_id") == gone).isEmpty()


def test_sent_lists_of_two_campaigns(spark, base, tmp_path):
    out = str(tmp_path / "out")
    ids = sorted(r.campaign_id for r in spark.read.parquet(os.path.join(base, "message_rows.parquet"))
                 .select("campaign_id").distinct().collect())[:2]
    counts = {c: runs.run_send(spark, base, out, c, "2019-07-01").count() for c in ids}
    stored = runs.StoredLists(spark, f"{out}/sent_lists").read()
    assert {r.campaign_id: r["count"] for r in stored.groupBy("campaign_id").count().collect()} == counts

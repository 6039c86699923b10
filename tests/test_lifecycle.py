"""Campaigns run again from what they stored."""

import os

from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tillroll.plans import runs
from tillroll.plans.lifecycle_jobs import Campaigns, campaign_lifecycle


def test_second_run_changes_nothing(spark, data_root, tmp_path):
    base, out = os.path.join(data_root, "odd"), str(tmp_path / "out")
    first = campaign_lifecycle(spark, base, out)
    rows = rows_of_spark(first)
    state = Campaigns(spark, base, out)
    lists, contacts = rows_of_spark(state.read("lists")), rows_of_spark(state.read("contacts"))
    assert any(r.clicks for r in first.collect()) and all(r.size == r.finished + r.reserved + r.timed_out + r.error for r in first.collect())
    assert rows_of_spark(campaign_lifecycle(spark, base, out)) == rows
    assert rows_of_spark(state.read("lists")) == lists and rows_of_spark(state.read("contacts")) == contacts


def test_newly_cut_segments_become_lists(spark, data_root, tmp_path):
    base, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "out")
    cut = runs.run_build_segment(spark, base, out, -5, "all", days=0, n=0, lo=-1e9, hi=1e9)
    state = Campaigns(spark, base, out)
    tenant = cut.first().tenant
    state.sent = state.sent.orderBy("campaign_id").limit(1).withColumn("segment_id", F.lit(-5)).withColumn("tenant", F.lit(tenant))
    expected = {r.phone for r in cut.filter(F.col("tenant") == tenant).collect()}
    assert {r.phone for r in state.build().collect()} == expected != set()

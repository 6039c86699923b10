"""Campaigns for prospects and exports of saved lists."""

import csv
import os

from tillroll.plans import runs, saved_list_jobs
from tillroll.plans.lifecycle_jobs import Campaigns


def test_tags_that_are_missing_leave_no_trace(spark):
    prospects = spark.createDataFrame([("t", "912")], "tenant string, phone string")
    offer = {"base_url": "https://x.example/", "body_text": "Hi ", "name": "a b~c*é/_-.", "term": None, "content": "", "medium": None}
    row = saved_list_jobs.build_prediction_campaign(spark, "", "2019-07-01", offer=offer, prospects=prospects).first()
    assert row.link == f"https://x.example/?utm_source=cx-{row.campaign_id}&utm_campaign=ab%7Ec%2A%C3%A9/_-.&utm_medium=190701-912"


def test_prediction_campaigns_are_sent_and_measured(spark, data_root, tmp_path):
    base, out = os.path.join(data_root, "sf0.01"), str(tmp_path / "out")
    built = runs.run_prediction_campaign(spark, base, out, "2019-07-01")
    sizes = {r.campaign_id: r["count"] for r in built.groupBy("campaign_id").count().collect()}
    assert runs.run_prediction_campaign(spark, base, out, "2019-07-01").count() == sum(sizes.values()) > 0
    state = Campaigns(spark, base, out)
    assert {r.campaign_id: r.size for r in state.read("catalog").collect()} == sizes
    one = min(sizes)
    state.mark_sent(one, "2019-07-01")
    state.send("2019-07-01")
    results = {r.campaign_id: r.size for r in state.measure("2019-07-02").collect()}
    assert results[one] == sizes[one] and not set(results) & (set(sizes) - {one})
    assert state.read("lists").count() == sum(sizes.values())


def test_exports_of_saved_lists(spark, data_root, tmp_path):
    base, path = os.path.join(data_root, "odd"), str(tmp_path / "lists")
    runs.run_export_saved_lists(spark, base, path)
    rows = []
    for folder, _, files in os.walk(os.path.join(path, "contacts")):
        names = [f for f in files if f.endswith(".csv")]
        assert len(names) <= 1  # one file per list
        for name in names:
            with open(os.path.join(folder, name), encoding="utf-8") as file:
                rows += csv.DictReader(file)
    assert len(rows) == saved_list_jobs.export_saved_lists(spark, base).count() and rows[0].keys() == {"position", "buyer_name", "phone"}
    shown = spark.read.option("header", True).csv(os.path.join(path, "preview")).groupBy("kind", "list_id").count()
    assert shown.filter("count > 100").isEmpty() and not shown.isEmpty()

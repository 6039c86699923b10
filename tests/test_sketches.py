"""Approximate figures against exact ones; the link round trip against the built lists."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans import campaign_jobs, catalog_jobs, ingest_jobs


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_customers_estimate_within_five_percent(spark, base):
    est = {(r.tenant, r.channel): r.customers_est for r in catalog_jobs.approx_distinct_customers(spark, base).collect()}
    master = ingest_jobs.ingest_order_upload(spark, base).filter(F.col("phone").isNotNull())
    uploads = spark.read.parquet(os.path.join(base, "upload_files.parquet")).select("upload_id", "channel")
    exact = {(r.tenant, r.channel): r.n for r in master.join(uploads, "upload_id", "left")
             .groupBy("tenant", "channel").agg(F.count_distinct("phone").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_spend_quantiles_are_spends_with_close_ranks(spark, base):
    master = ingest_jobs.ingest_order_upload(spark, base).filter(F.col("phone").isNotNull())
    spends = {}
    for r in master.groupBy("tenant", "phone").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("s")).collect():
        spends.setdefault(r.tenant, []).append(r.s)
    for r in catalog_jobs.approx_spend_quantiles(spark, base).collect():
        values = sorted(spends[r.tenant])
        n = len(values)
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, (r.tenant, r.q, r.value)
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r.tenant, r.q)


def test_campaign_recovered_from_every_link(spark, base):
    rows = campaign_jobs.campaign_from_link(spark, base).collect()
    assert rows and all(r.consistent for r in rows)

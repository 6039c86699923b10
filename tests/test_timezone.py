"""Results must not depend on the session time zone (wall-clock data, timestamp_ntz)."""

import os

import pytest

from tests.compare import assert_same, duck
from tillroll.plans import ingest_jobs, ledger_jobs, prediction_jobs, segment_jobs


@pytest.mark.parametrize("job,sql", [
    (ingest_jobs.canonical_order_lines, ingest_jobs.CANONICAL_ORDER_LINES_SQL),
    (segment_jobs.customer_profile, segment_jobs.CUSTOMER_PROFILE_SQL),
    (ledger_jobs.current_ledger, ledger_jobs.CURRENT_LEDGER_SQL),
    (prediction_jobs.rfm_summary, prediction_jobs.RFM_SUMMARY_SQL),
])
def test_same_results_in_another_time_zone(spark, data_root, job, sql):
    base = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert_same(job(spark, base), duck(base), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

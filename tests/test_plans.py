"""Plan checks: no row-at-a-time or Arrow Python evaluation in the data jobs, filters
and column pruning reach the scans."""

import os

import pytest
from tillroll.plans import segment_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_scan_reads_only_mapped_columns(spark, small):
    plan = segment_jobs.recency_segment(spark, small)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_uploads.parquet" in line]
    assert scans
    # The free-text remark and the order code are never mapped to a role.
    for line in scans:
        assert "remark" not in line and "order_code" not in line

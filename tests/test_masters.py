"""Stored masters updated tenant by tenant."""

import os

from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tillroll.plans import ingest_jobs, runs
from tillroll.sources.outputs import PartitionedTable
from tillroll.sources.tables import Tables


def test_only_changed_tenants_are_written(spark, data_root, tmp_path):
    base, out = os.path.join(data_root, "sf0.01"), str(tmp_path / "out")
    t = Tables(spark, base)

    def update(deleted=None):
        return rows_of_spark(runs.run_update_masters(spark, t.order_uploads, t.column_maps, t.upload_files, out, deleted))

    masters = PartitionedTable(spark, f"{out}/masters")
    update()
    whole, folders = rows_of_spark(masters.read()), masters.folders()
    assert whole == rows_of_spark(ingest_jobs.ingest_order_upload(spark, base)) and len(folders) > 1
    assert all(removed == added == 0 for _, _, removed, added, _ in update()) and masters.folders() == folders

    upload = masters.read().orderBy("upload_id").first()
    update(spark.createDataFrame([(upload.upload_id,)], "upload_id bigint"))
    now = masters.folders()
    assert {v for v in folders if now.get(v) != folders[v]} == {upload.tenant}
    assert masters.read().filter(F.col("upload_id") == upload.upload_id).isEmpty()
    update()  # a deleted upload stays away
    assert masters.folders() == now

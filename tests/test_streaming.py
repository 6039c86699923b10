"""Streams over landing folders that receive the tables in pieces, out of order and
across a restart, must end in the batch results."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import rows_of_spark
from tillroll.operators import ingest, mapping, outcomes
from tillroll.sources.tables import Tables
from tillroll.streaming import campaign_labels, delivery_status, order_ingest


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def land(table, folder, pieces):
    os.makedirs(folder, exist_ok=True)
    for i, piece in enumerate(pieces):
        pq.write_table(piece, os.path.join(folder, f"part-{i:03d}.parquet"))


def test_order_ingest_out_of_order_with_restart(spark, base, tmp_path):
    raw = pq.read_table(os.path.join(base, "order_uploads.parquet"))
    ids = sorted(set(raw.column("upload_id").to_pylist()), reverse=True)  # larger ids land first
    pieces = [raw.filter(pc.equal(raw.column("upload_id"), u)) for u in ids]
    pieces.append(pieces[0])  # one upload is loaded twice
    land_dir, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(raw, land_dir, pieces[:2])
    order_ingest.start(spark, land_dir, base, out, ck, files_per_trigger=1).awaitTermination()
    land(raw, land_dir, pieces)  # the rest arrives while the job is down; rewrites first two identically
    order_ingest.start(spark, land_dir, base, out, ck, files_per_trigger=1).awaitTermination()
    t = Tables(spark, base)
    expected = ingest.build_master(mapping.canonical_lines(t.order_uploads, t.column_maps, t.upload_files))
    assert rows_of_spark(order_ingest.read_master(spark, out)) == rows_of_spark(expected.select(*ingest.MASTER_COLUMNS))


def test_delivery_status_late_polls(spark, base, tmp_path):
    raw = pq.read_table(os.path.join(base, "gateway_polls.parquet"))
    raw = raw.sort_by([("polled_at", "descending")])  # newest polls arrive first
    n = raw.num_rows
    pieces = [raw.slice(0, n // 3), raw.slice(n // 3, n // 3), raw.slice(2 * (n // 3))]
    land_dir = str(tmp_path / "polls")
    land(raw, land_dir, pieces)
    out = str(tmp_path / "out")
    delivery_status.start(spark, land_dir, out, str(tmp_path / "ck"), files_per_trigger=1).awaitTermination()
    expected = outcomes.latest_delivery_status(Tables(spark, base).gateway_polls)
    assert rows_of_spark(delivery_status.read_status(spark, out)) == rows_of_spark(expected)


def test_campaign_labels_in_pieces(spark, base, tmp_path):
    raw = pq.read_table(os.path.join(base, "traffic_rows.parquet"))
    raw = raw.sort_by([("fetched_at", "descending")])
    n = raw.num_rows
    land_dir = str(tmp_path / "traffic")
    land(raw, land_dir, [raw.slice(0, n // 2), raw.slice(n // 2)])
    out = str(tmp_path / "out")
    campaign_labels.start(spark, land_dir, base, out, str(tmp_path / "ck"), files_per_trigger=1).awaitTermination()
    t = Tables(spark, base)
    expected = outcomes.label_recipients(t.message_rows, t.message_lists, t.traffic_rows)
    got = campaign_labels.read_labels(spark, out).select("campaign_id", "line_no", "phone", "label")
    assert rows_of_spark(got) == rows_of_spark(expected)

"""Streaming jobs run to completion over the tables as they are (``availableNow``): the
final state equals the batch result. Outputs and progress go to a fresh folder under
the cluster's checkpoint directory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.ingest_jobs import INGEST_ORDER_UPLOAD_SQL
from tillroll.plans.outcome_jobs import LABEL_RECIPIENTS_SQL, LATEST_DELIVERY_STATUS_SQL
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import table_path
from tillroll.streaming import campaign_labels, delivery_status, order_ingest


def _work_root(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stream_order_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Order master kept by the ingest stream after every upload has arrived."""
    root = _work_root(spark, "order-ingest")
    q = order_ingest.start(spark, table_path(base, "order_uploads"), base, f"{root}/out", f"{root}/progress")
    q.awaitTermination()
    return order_ingest.read_master(spark, f"{root}/out")


def stream_delivery_status(spark: SparkSession, base: str) -> DataFrame:
    """Delivery status table kept by the poll stream after every poll has arrived."""
    root = _work_root(spark, "delivery-status")
    q = delivery_status.start(spark, table_path(base, "gateway_polls"), f"{root}/out", f"{root}/progress")
    q.awaitTermination()
    return delivery_status.read_status(spark, f"{root}/out")


def stream_campaign_labels(spark: SparkSession, base: str) -> DataFrame:
    """Recipient labels kept by the traffic stream after every report row has arrived."""
    root = _work_root(spark, "campaign-labels")
    q = campaign_labels.start(spark, table_path(base, "traffic_rows"), base, f"{root}/out", f"{root}/progress")
    q.awaitTermination()
    return campaign_labels.read_labels(spark, f"{root}/out").select("campaign_id", "line_no", "phone", "label")


STREAM_ORDER_INGEST_SQL = INGEST_ORDER_UPLOAD_SQL
STREAM_DELIVERY_STATUS_SQL = LATEST_DELIVERY_STATUS_SQL
STREAM_CAMPAIGN_LABELS_SQL = LABEL_RECIPIENTS_SQL

"""What becomes of saved lists: campaigns for predicted buyers, exports with previews, and the way back from a short link."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import campaign, lists
from tillroll.operators.indexing import ordered_index
from tillroll.plans import prediction_jobs
from tillroll.plans.campaign_jobs import SHORT_BASE
from tillroll.plans.prediction_jobs import TOP_PROSPECTS_SQL
from tillroll.sources.tables import Tables

# The campaign that predicted buyers get unless another is given.
OFFER = {"base_url": "https://shop.example.com/offers?from=sms", "body_text": "We miss you! ", "name": "Next order", "term": "due buyers",
         "content": "50% / +1 free", "medium": "sms"}


def build_prediction_campaign(spark: SparkSession, base: str, day: str = prediction_jobs.TODAY, short_base: str = SHORT_BASE,
                              offer: dict[str, str | None] | None = None, prospects: DataFrame | None = None) -> DataFrame:
    """A message with a tagged tracking link for every prospect (default: the top prospects of each tenant)."""
    given = OFFER if offer is None else offer
    tags = {k: v for k, v in given.items() if k not in ("base_url", "body_text")}
    rows = (prediction_jobs.top_prospects(spark, base, today=day) if prospects is None else prospects).select("tenant", "phone")
    rows = rows.withColumn("campaign_id", F.md5(F.concat("tenant", F.lit(f"|{day}"))))
    link = campaign.tagged_link(given["base_url"], F.col("campaign_id"), day, F.col("phone"), **tags)
    return (rows.withColumn("link", link).withColumn("short_code", campaign.short_code(F.col("link")))
            .select("tenant", "campaign_id", "phone", "link", "short_code",
                    F.concat(F.lit(given["body_text"] + short_base), "short_code").alias("message")))


def placed_lists(spark: SparkSession, base: str) -> DataFrame:
    """All rows of saved segments and prediction lists with their position and the size of their list."""
    segments = Tables(spark, base).segment_rows.select(
        F.lit("segment").alias("kind"), F.col("segment_id").cast("string").alias("list_id"), F.col("line_no").cast("double").alias("_order"),
        "buyer_name", "phone")
    predicted = prediction_jobs.top_prospects(spark, base).select(
        F.lit("prediction"), "tenant", -F.col("p_buy"), F.lit(None).cast("string"), "phone")
    return ordered_index(segments.unionAll(predicted), ["_order", "phone", "buyer_name"], group=["kind", "list_id"],
                         with_group_size="rows").drop("_order")


def contacts_of(placed: DataFrame) -> DataFrame:
    """One row per list and phone text, the first in list order."""
    first = (placed.filter("phone is not null").groupBy("kind", "list_id", "phone")
             .agg(F.min(F.struct("position", "buyer_name")).alias("_f")))
    return first.select("kind", "list_id", "_f.position", "_f.buyer_name", "phone")


def export_saved_lists(spark: SparkSession, base: str) -> DataFrame:
    """The contacts of every saved segment and prediction list."""
    return contacts_of(placed_lists(spark, base))


def preview_saved_lists(spark: SparkSession, base: str) -> DataFrame:
    """The first and last rows of every saved segment and prediction list, or all of a short one."""
    return lists.preview_rows(placed_lists(spark, base))


# --- SQL statements of the same results ------------------------------------------------

BUILD_PREDICTION_CAMPAIGN_SQL = f"""
WITH l AS (SELECT tenant, phone, md5(tenant || '|2019-07-01') AS campaign_id FROM ({TOP_PROSPECTS_SQL})),
k AS (SELECT *, '{OFFER["base_url"]}&utm_source=cx-' || campaign_id || '&utm_campaign=Nextorder&utm_term=duebuyers'
        || '&utm_content=50%25/%2B1free&utm_medium=sms-190701-' || phone AS link FROM l)
SELECT tenant, campaign_id, phone, link, substr(sha256(link), 1, 16) AS short_code,
  '{OFFER["body_text"]}{SHORT_BASE}' || substr(sha256(link), 1, 16) AS message FROM k
"""

EXPORT_SAVED_LISTS_SQL = f"""
WITH rows AS (
  SELECT 'segment' AS kind, CAST(segment_id AS VARCHAR) AS list_id, buyer_name, phone,
    row_number() OVER (PARTITION BY segment_id ORDER BY line_no, phone NULLS LAST, buyer_name NULLS LAST) - 1 AS position FROM segment_rows
  UNION ALL
  SELECT 'prediction', tenant, NULL, phone, row_number() OVER (PARTITION BY tenant ORDER BY p_buy DESC, phone) - 1 FROM ({TOP_PROSPECTS_SQL}))
SELECT kind, list_id, position, buyer_name, phone FROM rows WHERE phone IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, list_id, phone ORDER BY position) = 1
"""

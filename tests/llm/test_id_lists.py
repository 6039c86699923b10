"""Keeping and dropping rows by long lists of ids."""

from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from tests.llm.tables import documents, prose
from tillroll.llm.id_lists import drop_listed, keep_listed


def test_rows_are_kept_or_dropped_by_their_ids(spark):
    rows = spark.createDataFrame([(i % 700 - 300 if i % 50 else None, f"row {i}") for i in range(2000)], "n int, text string")
    listed = [*range(-320, 0, 3), *range(1, 500, 7), 2**40, None]
    for wanted in (listed, [], [None]):
        ids = spark.createDataFrame([(i, "x") for i in wanted * 2], "n bigint, other string")
        kept, dropped = keep_listed(rows, ids, "n"), drop_listed(rows, ids, "n")
        assert kept.schema == dropped.schema == rows.schema
        known = {i for i in wanted if i is not None}
        assert sorted(r.text for r in kept.collect()) == sorted(r.text for r in rows.collect() if r.n in known)
        assert sorted(r.text for r in dropped.collect()) == sorted(r.text for r in rows.collect() if r.n not in known)


def test_documents_that_stay_are_not_dealt_out(spark):
    """Even when the ids to drop are too many to be broadcast, only rows that may have one of them move."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        texts = [prose(i % 380, 12) for i in range(400)]
        docs = documents(spark, texts).withColumn("origin", F.spark_partition_id())
        rows = drop_near_duplicates(spark, docs, "").withColumn("place", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(limit, before)
    assert sorted(r.doc_id for r in rows) == list(range(1, 381))
    assert sum(r.origin == r.place for r in rows) > 0.9 * len(rows)

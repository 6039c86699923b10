"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.scratch import Scratch


def components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component``, the least id that links lead to, for each linked id.

    ``links`` has two columns of ids, ``a`` and ``b``. Every round first ties the greater neighbours
    of each node to its least one, then the lesser ones; trees become stars after a number
    of rounds that grows with the logarithm of the graph. Each round is written to the shared
    folder in place of the one before, and the driver only sees a count and a check sum.
    """
    scratch = Scratch(links.sparkSession)
    edges = scratch.store("edges", links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                          .filter("high != low").distinct())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("to"))
        large = both.filter("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("to").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("to"))
        small = large.join(least, "high").select(F.explode(F.array(F.struct("high", F.col("to").alias("low")),
                                                                   F.struct(F.col("low").alias("high"), F.col("to").alias("low")))).alias("e"))
        edges = scratch.store("edges", small.select("e.*").filter("high != low").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("low").alias("id")).distinct()
    return edges.toDF("id", "component").unionAll(roots.select("id", F.col("id").alias("component")))

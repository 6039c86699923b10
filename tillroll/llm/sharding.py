"""Dealing records to weighted shards by rendezvous hashing.

Every record scores every shard by a hash of its key and the shard's number, and goes to
the best one. A further shard only wins records for itself, so growing from n to n + 1
shards moves about one record in n + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slots are numbered in this many independent slices of each shard.
SLICES = 1024


def _score(key: Column, shard: int, weight: float) -> Column:
    """Of the scores -weight / ln(u), u even in (0, 1), shard i has the best with chance weight / sum."""
    even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) * F.lit(2.0**-53)
    return F.lit(-float(weight)) / F.log(even)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that ``key`` belongs to; shard i gets a share of ``weights[i]``.

    A weight must be positive. The result depends on the key and the weights alone. A null
    key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    scored = [F.struct(_score(key, i, w).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return (F.greatest(*scored) if len(scored) > 1 else scored[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text",
                  new_weight: float = 1.0) -> DataFrame:
    """One row per row of ``docs``: its shard, its slot there, and its shard with one more shard.

    Columns: key, ``size`` (bytes of the text plus 1), ``text_crc32``, ``shard``, ``slot`` (from
    0 without gaps in each shard) and ``grown_shard``. A null text has 0 bytes. Rows that
    repeat a key share its shard and have slots of their own. Other columns are not read.
    """
    raw = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    records = (docs.select(F.col(key).cast("long").alias(key), (F.octet_length(raw) + 1).cast("long").alias("size"),
                           F.crc32(raw).alias("text_crc32"))
               .withColumn("shard", rendezvous_shard(F.col(key), weights))
               # Within a slice, rows that share a key are apart unless their texts are equal too.
               .withColumn("_slice", F.pmod(F.xxhash64(key, "text_crc32", "size"), F.lit(SLICES)).cast("int")))
    grown = rendezvous_shard(F.col(key), [*weights, new_weight])
    # One row per shard and slice, whatever the number of records.
    slices = records.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("shard", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy(key, "text_crc32", "size"))
    return (records.withColumn("_place", place).join(F.broadcast(slices), ["shard", "_slice"])
            .select(key, "size", "text_crc32", "shard", (F.col("_before") + F.col("_place") - 1).alias("slot"),
                    grown.alias("grown_shard")))

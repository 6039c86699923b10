"""Row positions in a total order, globally or per group, without a single-task window.

``row_number()`` over a window without ``partitionBy`` (or over one huge group) moves
every row into one task. Instead the rows are range-partitioned on the ordering, sorted
inside each partition, and numbered locally with ``monotonically_increasing_id``; a small
table of per-(partition, group) counts gives each slice its offset. That table has at
most (partitions + groups) rows; the planner decides from its size how it is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID, _MID = "_ix_pid", "_ix_mid"


def _as_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def ordered_index(df: DataFrame, order: Sequence[Column | str], group: Sequence[str] = (),
                  name: str = "position", partitions: int | None = None,
                  with_group_size: str | None = None) -> DataFrame:
    """Add ``name`` = 0-based position of each row in ``order`` (within ``group`` if given).

    ``order`` must be a total order (break ties explicitly) for positions to be stable.
    With ``with_group_size`` the number of rows of the row's group is added as well.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = [F.col(g).asc_nulls_last() for g in group]
    order_cols = group_cols + _as_cols(order)
    ranged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id())
              .persist(StorageLevel.MEMORY_AND_DISK))
    keys = [_PID, *group]
    slices = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ix_n"), F.min(_MID).alias("_ix_first"))
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_ix_off", F.coalesce(F.sum("_ix_n").over(before), F.lit(0)))
    if with_group_size:
        slices = slices.withColumn(with_group_size, F.sum("_ix_n").over(Window.partitionBy(*group)))
    keep = keys + ["_ix_off", "_ix_first"] + ([with_group_size] if with_group_size else [])
    out = _join_slices(ranged, slices.select(*keep), keys)
    out = out.withColumn(name, (F.col("_ix_off") + F.col(_MID) - F.col("_ix_first")).cast("bigint"))
    return out.drop(_PID, _MID, "_ix_off", "_ix_first")


def _join_slices(ranged: DataFrame, slices: DataFrame, keys: list[str]) -> DataFrame:
    # Group values may be null, so the join is null-safe; the slice table is small.
    s = slices.select(*[F.col(k).alias(f"_s_{k}") for k in keys],
                      *[c for c in slices.columns if c not in keys])
    cond = [ranged[k].eqNullSafe(s[f"_s_{k}"]) for k in keys]
    return ranged.join(s, on=cond, how="inner").drop(*[f"_s_{k}" for k in keys])

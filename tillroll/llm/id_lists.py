"""Keeping or dropping the rows of a wide table that have one of many ids.

A plain join deals out both tables by id, texts and all, once the ids are too many for every task
to hold. Here a bit table of bounded size first tells which rows may have a listed id. Only
those are dealt out and joined, so the result is exact and all other rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.scratch import Scratch

_BITS_PER_ID = 16  # one row in 16 or fewer is taken for a listed one
_BLOCK_BITS = 15  # what one bitmap of Spark holds
_MOST_BLOCKS = 2**12  # 16 MB; beyond 8 million ids more rows are joined in vain


def _parted(rows: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows that may have one of ``ids``, those that have none, and the distinct ids."""
    ids = Scratch(rows.sparkSession).store("ids", ids.select(key).distinct())
    blocks = min(_MOST_BLOCKS, 1 << (ids.count() * _BITS_PER_ID >> _BLOCK_BITS).bit_length())
    place = F.pmod(F.xxhash64(F.col(key).cast(ids.schema[key].dataType)), F.lit(blocks << _BLOCK_BITS))
    block, bit = F.shiftright(place, _BLOCK_BITS), place.bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))
    table = ids.select(block.alias("_block"), bit.alias("_bit")).groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))
    marked = rows.join(F.broadcast(table), block == F.col("_block"), "left")
    return marked.filter(listed).select(rows.columns), marked.filter(~listed).select(rows.columns), ids


def keep_listed(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among those of ``ids``."""
    maybe, _, ids = _parted(rows, ids, key)
    return maybe.join(ids, key, "left_semi").select(rows.columns)


def drop_listed(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not among those of ``ids``, or null."""
    maybe, others, ids = _parted(rows, ids, key)
    return others.unionAll(maybe.join(ids, key, "left_anti").select(rows.columns))

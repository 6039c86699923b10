"""Faults in uploaded order lines, found before the lines are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import DECIMAL
from tillroll.functions.phones import trim_blanks
from tillroll.operators.ingest import invalid_phone

FAULTS = ("bad_phone", "bad_date", "bad_amount", "out_of_period", "bad_total")
# Raw columns that the check of line totals needs beside the mapped ones.
TOTAL_COLUMNS = ("line_total", "unit_price", "quantity")


def _is_product(total: Column, a: Column, b: Column) -> Column:
    """Whether ``total`` is exactly ``a * b``; all are texts of decimal numbers.

    The decimal points are moved to the end on both sides, so whole numbers are compared.
    Numbers too long for 38 digits count as different.
    """
    def places(c: Column) -> Column:
        return F.when(c.contains("."), F.length(F.substring_index(c, ".", -1))).otherwise(0)

    def whole(c: Column, zeros: Column) -> Column:
        return F.concat(F.replace(c, F.lit("."), F.lit("")), F.repeat(F.lit("0"), zeros)).try_cast("decimal(38,0)")

    product = F.try_multiply(whole(a, places(total)), whole(b, F.lit(0)))
    return F.coalesce(whole(total, places(a) + places(b)) == product, F.lit(False))


def line_faults(lines: DataFrame, upload_files: DataFrame) -> DataFrame:
    """``lines`` with an array ``faults``, the names of all faults of each line.

    ``lines`` are canonical lines that carry the raw TOTAL_COLUMNS. A value that is missing
    can't contradict another one, so it makes no ``out_of_period`` or ``bad_total``.
    """
    periods = upload_files.select("upload_id", "period_start", "period_end")
    texts = [trim_blanks(F.col(c)) for c in TOTAL_COLUMNS]
    readable = F.lit(True)
    for text in texts:
        readable = readable & text.rlike(DECIMAL)
    date = F.col("order_date")
    found = {
        "bad_phone": invalid_phone(),
        "bad_date": date.isNull(),
        "bad_amount": F.col("amount").isNull(),
        "out_of_period": (date < F.col("period_start")) | (date > F.col("period_end")),
        "bad_total": readable & ~_is_product(*texts),
    }
    return (lines.join(periods, "upload_id")
            .withColumn("faults", F.array_compact(F.array(*[F.when(found[name], F.lit(name)) for name in FAULTS])))
            .drop("period_start", "period_end"))


def audit_uploads(faults: DataFrame, upload_files: DataFrame) -> DataFrame:
    """Per upload its lines, further copies of them, and the lines with each fault and with any.

    Rows with equal upload_id and line_no are copies of one line.
    """
    once = faults.groupBy("upload_id", "line_no").agg(F.count(F.lit(1)).alias("rows"), F.min("faults").alias("faults"))
    counts = once.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("rows") - 1).alias("copies"),
        *[F.count_if(F.array_contains("faults", name)).alias(name) for name in FAULTS],
        F.count_if(F.size("faults") > 0).alias("faulty"))
    return upload_files.select("upload_id", "tenant").join(counts, "upload_id", "left").fillna(0, counts.columns[1:])


def quarantine(faults: DataFrame) -> DataFrame:
    """Every faulty line once, with all its fault names."""
    return faults.filter(F.size("faults") > 0).dropDuplicates(["upload_id", "line_no"])

"""Upload validation and the per-tenant order master.

An upload is accepted only when every line carries a phone made of ASCII digits; one bad
value rejects the whole file (the shop fixes the export and uploads again). Accepted
lines are merged into the tenant's master, which holds each distinct line once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.phones import is_digits

# Columns of a master row, and the columns that make two lines "the same line".
MASTER_COLUMNS = ("tenant", "upload_id", "line_no", "phone", "buyer_name", "product_name",
                  "date_text", "order_date", "amount_text", "amount")
MASTER_KEY = ("tenant", "phone", "buyer_name", "product_name", "date_text", "amount_text")


def invalid_phone(phone_text_col: str = "phone_text"):
    """Predicate: phone text is null or holds anything but ASCII digits."""
    c = F.col(phone_text_col)
    return c.isNull() | ~is_digits(c)


def invalid_phone_values(lines: DataFrame) -> DataFrame:
    """Per upload, each invalid phone value (null is one value) with its number of lines."""
    return (lines.filter(invalid_phone())
            .groupBy("upload_id", "tenant", "phone_text")
            .agg(F.count(F.lit(1)).alias("lines")))


def rejected_uploads(lines: DataFrame) -> DataFrame:
    """upload_id of every upload that has at least one invalid phone."""
    return lines.filter(invalid_phone()).select("upload_id").distinct()


def accepted_lines(lines: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Lines of uploads without any invalid phone.

    The rejected set holds at most one row per upload; adaptive execution decides from its
    measured size whether the lines are shuffled for it. Give it as ``rejected`` if it is known.
    """
    return lines.join(rejected_uploads(lines) if rejected is None else rejected, "upload_id", "left_anti")


# (upload_id, line_no) as one number, so that "first by (upload_id, line_no)" is a plain min
# and runs as a hash aggregate. A decimal of 38 digits holds any two of them: ids are 64 bits
# wide and line numbers 31.
_LINES = 2**31


def _position() -> Column:
    return (F.col("upload_id").cast("decimal(20,0)") * F.lit(_LINES).cast("decimal(10,0)")
            + F.col("line_no").cast("decimal(10,0)")).cast("decimal(38,0)")


def dedupe_first(lines: DataFrame, key=MASTER_KEY, also: tuple[Column, ...] = ()) -> DataFrame:
    """One row per distinct key (nulls equal), the first by (upload_id, line_no) surviving.

    ``order_date`` and ``amount`` are functions of ``date_text`` and ``amount_text``, so
    they ride along as grouping columns; the surviving position is a ``min`` of one number.
    Partial aggregation collapses copies map-side, and a customer holding a large
    share of all rows spreads over many groups because the key includes the line's
    other fields. ``also`` names further aggregates over the copies of a line, kept as columns.
    """
    derived = [c for c in ("order_date", "amount") if c in lines.columns and c not in key]
    agg = lines.groupBy(*key, *derived).agg(F.min(_position()).alias("_pos"), *also)
    more = agg.columns[len(key) + len(derived) + 1:]
    out = agg.select(*key, *derived, *more, F.expr(f"_pos div {_LINES}BD").alias("upload_id"),
                     F.expr(f"cast(_pos % {_LINES}BD as int)").alias("line_no"))
    if "tenant" not in key:
        # The tenant of a line is the tenant of its upload.
        out = out.join(lines.select("upload_id", "tenant").distinct(), "upload_id", "left")
    return out.select(*MASTER_COLUMNS, *more)


def upload_figures(lines: DataFrame) -> DataFrame:
    """Per upload its lines, those with an invalid phone, distinct customers, and first and last order time."""
    return lines.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(invalid_phone()).alias("invalid_lines"),
        F.count_distinct("phone").alias("customers"), F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))


def build_master(lines: DataFrame) -> DataFrame:
    """Order master from canonical lines: accepted uploads only, each distinct line once."""
    return dedupe_first(accepted_lines(lines))


def compare_masters(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per tenant the rows before, removed, added and after; rows are the same if their MASTER_KEY is, nulls equal."""
    sides = before.select(*MASTER_KEY, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionAll(
        after.select(*MASTER_KEY, F.lit(0), F.lit(1)))
    old, new = F.col("_old") == 1, F.col("_new") == 1
    return (sides.groupBy(*MASTER_KEY).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new")).groupBy("tenant")
            .agg(F.count_if(old).alias("rows_before"), F.count_if(old & ~new).alias("removed"),
                 F.count_if(new & ~old).alias("added"), F.count_if(new).alias("rows_after")))


def merge_into_master(master: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Master after adding more canonical lines (already validated).

    The union is deduplicated with the same first-wins rule, so re-applying a batch, or
    a batch holding an older upload, gives exactly the master of all lines at once.
    """
    cols = list(MASTER_COLUMNS)
    return dedupe_first(master.select(*cols).unionByName(new_lines.select(*cols)))

"""Column mappings: which source column of an upload holds each canonical role.

The mapping table is an upsert history: a later row (greater ``map_no``) re-maps a role
of the same upload. The current state is therefore "greatest map_no per (upload, role)",
computed as an aggregate (``max_by``) rather than a window so hot uploads never pile up
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_decimal_trimmed, parse_order_time_trimmed
from tillroll.functions.phones import phone_key, trim_blanks

# The canonical roles a list column can be mapped to.
ROLES = ("buyer_name", "phone", "order_date", "product_name", "amount")


def current_mapping_rows(column_maps: DataFrame) -> DataFrame:
    """One row per (tenant, upload_id, role) with its current source column."""
    return (column_maps.groupBy("tenant", "upload_id", "role")
            .agg(F.max_by("source_column", "map_no").alias("source_column")))


def mapping_by_upload(column_maps: DataFrame) -> DataFrame:
    """One row per upload_id with one ``<role>_col`` column per canonical role (null if
    unmapped): for each role the source column of its greatest map_no, in one aggregate
    (rows of other roles have a null ordering and are skipped by ``max_by``)."""
    return column_maps.groupBy("upload_id").agg(
        *[F.max_by("source_column", F.when(F.col("role") == r, F.col("map_no"))).alias(f"{r}_col") for r in ROLES])


def input_state(column_maps: DataFrame, upload_files: DataFrame) -> DataFrame:
    """Per tenant a text that changes whenever an upload is added, removed or mapped anew."""
    mapped = upload_files.select("tenant", "upload_id").join(mapping_by_upload(column_maps), "upload_id", "left")
    # Null columns are skipped by the hash, so each gets a text.
    each = F.xxhash64("upload_id", *[F.coalesce(f"{r}_col", F.lit("\x00")) for r in ROLES])
    return mapped.groupBy("tenant").agg(
        F.concat_ws("/", F.count(F.lit(1)), F.sum(each.cast("decimal(38,0)"))).alias("state"))


def mapping_dictionary(column_maps: DataFrame) -> DataFrame:
    """Current mapping of each (tenant, upload) as a role -> column map, plus whether the
    upload is the tenant's first (smallest upload_id), used when no file is named."""
    cur = current_mapping_rows(column_maps)
    per_upload = (cur.groupBy("tenant", "upload_id")
                  .agg(F.map_from_entries(F.collect_list(F.struct("role", "source_column"))).alias("mapping")))
    first = column_maps.groupBy("tenant").agg(F.min("upload_id").alias("_first"))
    return (per_upload.join(first, "tenant")
            .withColumn("first_of_tenant", F.col("upload_id") == F.col("_first"))
            .select("tenant", "upload_id", "mapping", "first_of_tenant"))


def apply_mapping(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """One uploaded list (for example read with ``sources.files.read_list``) in the
    canonical role columns: each role takes its mapped source column; a role that is
    unmapped, or mapped to a column the file lacks, is a null text column."""
    have = set(df.columns)
    return df.select(*[F.col(f"`{mapping[r]}`").cast("string").alias(r) if mapping.get(r) in have
                       else F.lit(None).cast("string").alias(r) for r in ROLES])


def file_layouts(cells: DataFrame, column_maps: DataFrame, upload_files: DataFrame) -> DataFrame:
    """One row per file of ``sources.files.read_order_files``: its tenant and, in ``<role>_at``, the place of each role's
    column in the header; 0 where the role is unmapped or names a column that the file lacks."""
    header = (cells.filter("line_no = -1").join(upload_files.select("upload_id", "tenant"), "upload_id")
              .join(mapping_by_upload(column_maps), "upload_id", "left"))
    return header.select("upload_id", "tenant", *[
        F.coalesce(F.array_position("cells", F.col(f"{r}_col")), F.lit(0)).cast("int").alias(f"{r}_at") for r in ROLES])


def file_lines(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Canonical lines of files as ``sources.files.read_order_files`` gives them. Store the ``layouts``: Spark then
    knows that they are small and leaves the lines where they are."""
    lines = cells.filter("line_no >= 0").join(layouts, "upload_id")
    return typed_lines(lines.select("tenant", "upload_id", "line_no", *[
        F.when(F.col(f"{r}_at") > 0, F.get("cells", F.col(f"{r}_at") - 1)).alias(f"_{r}") for r in ROLES]))


def upsert_mapping(column_maps: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert or replace (tenant, upload_id, role) -> source_column; the batch wins.

    Applying the same batch twice yields the same state (the batch holds at most one
    row per key).
    """
    keys = ["tenant", "upload_id", "role"]
    old = current_mapping_rows(column_maps)
    new = batch.select(*keys, "source_column")
    return new.unionByName(old.join(new.select(*keys), keys, "left_anti"))


def _pick(source_columns: list[str], selector: Column) -> Column:
    """Value of the source column whose name is in ``selector``; null when none matches."""
    expr = None
    for name in source_columns:
        cond = selector == F.lit(name)
        expr = F.when(cond, F.col(name).cast("string")) if expr is None else expr.when(cond, F.col(name).cast("string"))
    return expr if expr is not None else F.lit(None).cast("string")


def canonical_lines(order_uploads: DataFrame, column_maps: DataFrame, upload_files: DataFrame,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Every raw order line in the canonical typed layout of its upload's current mapping,
    with the raw columns named in ``carry`` unchanged.

    Repeated raw lines stay. Lines of uploads missing from the catalog are dropped.
    The mapping and catalog tables hold one row per upload, so Catalyst/AQE broadcast
    them by their measured size and the large order table is never shuffled here.
    """
    # A role can only hold a column that some mapping names for that role: each role's
    # pick reads those columns only, so a pass that needs one role (the phone check)
    # reads one or two raw columns. At most one pair for each role and raw column is
    # collected; names of columns that do not exist stay behind.
    known = column_maps.filter(F.col("source_column").isin(order_uploads.columns) & F.col("role").isin(*ROLES))
    named: dict[str, set[str]] = {}
    for role, col in known.select("role", "source_column").distinct().collect():
        named.setdefault(role, set()).add(col)
    raw_cols = {r: [c for c in order_uploads.columns if c in named.get(r, set())] for r in ROLES}
    maps = mapping_by_upload(column_maps)
    catalog = upload_files.select("upload_id", "tenant")
    lines = order_uploads.join(catalog, "upload_id", "inner").join(maps, "upload_id", "left")
    # Stage 1: pick each role's raw text. Stage 2 types them; keeping the stages apart
    # keeps every generated method small enough for whole-stage code generation.
    picked = lines.select(
        "tenant", F.col("upload_id").cast("bigint").alias("upload_id"), F.col("line_no").cast("int").alias("line_no"),
        *[_pick(raw_cols[r], F.col(f"{r}_col")).alias(f"_{r}") for r in ROLES], *carry)
    return typed_lines(picked, carry)


def typed_lines(picked: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Canonical lines from tenant, upload_id, line_no and the raw text of each role in ``_<role>``."""
    trimmed = picked.select("*", trim_blanks(F.col("_order_date")).alias("_date_t"),
                            trim_blanks(F.col("_amount")).alias("_amount_t"))
    return trimmed.select(
        "tenant", "upload_id", "line_no",
        phone_key(F.col("_phone")).alias("phone"),
        F.col("_phone").alias("phone_text"),
        F.col("_buyer_name").alias("buyer_name"),
        F.col("_product_name").alias("product_name"),
        F.col("_order_date").alias("date_text"),
        parse_order_time_trimmed(F.col("_date_t")).alias("order_date"),
        F.col("_amount").alias("amount_text"),
        parse_decimal_trimmed(F.col("_amount_t")).alias("amount"),
        *carry,
    )

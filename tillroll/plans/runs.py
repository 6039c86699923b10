"""Scheduled jobs with their writes: each reads the input tables under ``base``,
computes with the jobs of this package and stores its results under ``out`` as
versioned tables (see ``sources.outputs``), so a job can be re-run after a stop and
nothing is written twice or overwritten while being read.

Tables kept under ``out``: ``master`` (partitioned by tenant), ``rejected_uploads``,
``segments`` (segment rows), ``segment_catalog``, ``messages``, ``short_links``,
``campaign_catalog``, ``payloads``, ``ledger``, ``send_results``, ``labels``,
``predictions``, ``prediction_catalog``, ``column_maps`` and the catalog tables
rewritten by deletes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import audit, campaign, catalog, ingest, ledger, lists, mapping, outcomes
from tillroll.operators.indexing import ordered_index
from tillroll.plans import campaign_jobs, customer_jobs, ingest_jobs, outcome_jobs, prediction_jobs, saved_list_jobs, segment_jobs
from tillroll.plans.lifecycle_jobs import Campaigns, ShortCodeCollision
from tillroll.sources.outputs import PartitionedTable, StoredLists, VersionedTable, export_csv
from tillroll.sources.scratch import Scratch
from tillroll.sources.tables import Tables


def _table(spark: SparkSession, out: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{out.rstrip('/')}/{name}")


def _lists(spark: SparkSession, out: str, name: str) -> StoredLists:
    return StoredLists(spark, f"{out.rstrip('/')}/{name}")


def _next(table: VersionedTable) -> int:
    return (table.latest_version() or 0) + 1


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ", timespec="seconds")


def run_ingest(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Validate all uploads, record the rejected ones with their offending phone values,
    and merge the accepted lines into the stored master (partitioned by tenant).

    Merging uses the first-wins rule over old master and new lines together, so a
    re-run, or a run after a stop, leaves the master exactly as one clean run would."""
    lines, deleted = ingest_jobs.lines_of(spark, base), _deleted(spark, out, "deleted_uploads")
    if deleted is not None:
        lines = lines.join(deleted, "upload_id", "left_anti")
    rejected = _table(spark, out, "rejected_uploads")
    rejected.commit(ingest.invalid_phone_values(lines), _next(rejected))
    master = _table(spark, out, "master")
    accepted = ingest.accepted_lines(lines)
    old = master.read()
    if old is not None and deleted is not None:  # lines that other uploads hold too come back from those
        old = old.join(deleted, "upload_id", "left_anti")
    merged = ingest.dedupe_first(accepted.select(*ingest.MASTER_COLUMNS)) if old is None \
        else ingest.merge_into_master(old.select(*ingest.MASTER_COLUMNS), accepted)
    master.commit(merged, _next(master), partition_by=["tenant"])
    stored = master.read()
    return merged.limit(0) if stored is None else stored.select(*ingest.MASTER_COLUMNS)


def run_import_files(spark: SparkSession, files: Iterable[DataFrame], column_maps: DataFrame, upload_files: DataFrame,
                     out: str) -> DataFrame:
    """Take uploaded files into the stored tenant masters and return the figures of every upload.

    ``files`` are the results of ``read_order_files``, one for each character set. A file with a malformed phone is
    rejected whole and its offending values are stored. Every master row counts as added by the first
    file that brought it, so importing a file again adds nothing and changes no figure.
    """
    scratch = Scratch(spark)
    cells = scratch.store("cells", reduce(DataFrame.unionAll, files))
    layouts = scratch.store("layouts", mapping.file_layouts(cells, column_maps, upload_files))
    lines = scratch.store("lines", mapping.file_lines(cells, layouts))
    scratch.drop("cells", "layouts")
    per_file = scratch.store("per_file", ingest.upload_figures(lines))
    rejected = _table(spark, out, "rejected_uploads")
    rejected.commit(ingest.invalid_phone_values(lines), _next(rejected))

    master = _table(spark, out, "master")
    number, old = _next(master), master.read()
    accepted = ingest.accepted_lines(lines, per_file.filter("invalid_lines > 0").select("upload_id"))
    new = accepted.select(*ingest.MASTER_COLUMNS, F.lit(number).alias("added_in"))
    if old is not None:
        known = F.col("added_in") if "added_in" in old.columns else F.lit(0).alias("added_in")
        new = new.unionByName(old.select(*ingest.MASTER_COLUMNS, known))
    master.commit(ingest.dedupe_first(new, also=(F.min("added_in").alias("added_in"),)), number, partition_by=["tenant"])
    stored = master.read()

    figures = upload_files.select("upload_id", "tenant").join(per_file, "upload_id", "left")
    if stored is not None:
        added = stored.filter(F.col("added_in") == number).groupBy("upload_id").agg(F.count(F.lit(1)).alias("added"))
        figures = figures.join(added, "upload_id", "left")
    else:
        figures = figures.withColumn("added", F.lit(0).cast("bigint"))
    figures = figures.fillna(0, ["lines", "invalid_lines", "added", "customers"]).withColumn("accepted", F.col("invalid_lines") == 0)
    table = _table(spark, out, "upload_figures")
    before = table.read()
    if before is not None:  # rows added by earlier imports count on
        figures = (figures.join(before.select("upload_id", F.col("added").alias("_before")), "upload_id", "left")
                   .withColumn("added", F.col("added") + F.coalesce("_before", F.lit(0))))
    table.commit(figures.select("upload_id", "tenant", "accepted", "lines", "invalid_lines", "added", "customers",
                                "first_order", "last_order"), _next(table))
    scratch.drop("lines", "per_file")
    return table.read()


def run_update_masters(spark: SparkSession, order_uploads: DataFrame, column_maps: DataFrame, upload_files: DataFrame,
                       out: str, deleted: DataFrame | None = None) -> DataFrame:
    """Bring the stored masters up to date and return, per tenant, the rows before, removed, added and after.

    Only tenants with uploads that were added, mapped anew or deleted since the last update are computed and
    written; the stored data of all others is not touched. Uploads in ``deleted`` (upload_id) stay out of all later updates.
    """
    ids = None if deleted is None else deleted.select(F.col("upload_id").cast("bigint").alias("upload_id"))
    known = _deleted(spark, out, "deleted_uploads", ids)
    files = upload_files if known is None else upload_files.join(known, "upload_id", "left_anti")

    states, masters = _table(spark, out, "master_inputs"), PartitionedTable(spark, f"{out.rstrip('/')}/masters")
    state, last = mapping.input_state(column_maps, files), states.read()
    if last is None:
        last = state.limit(0)
    differs = ~F.col("state").eqNullSafe(F.col("_last"))
    changed = [r.tenant for r in state.join(last.withColumnRenamed("state", "_last"), "tenant", "full").filter(differs).collect()]
    before = masters.read()
    if changed:
        lines = mapping.canonical_lines(order_uploads, column_maps, files.filter(F.col("tenant").isin(changed)))
        masters.replace(ingest.build_master(lines), "tenant", changed)
        states.commit(state, _next(states))
    none = ingest.build_master(mapping.canonical_lines(order_uploads, column_maps, files)).limit(0)
    after = masters.read()
    rows = ingest.compare_masters(none if before is None else before, none if after is None else after)
    counts = ["rows_before", "removed", "added", "rows_after"]
    return upload_files.select("tenant").distinct().join(rows, "tenant", "left").fillna(0, counts).select("tenant", *counts)


def run_prediction_campaign(spark: SparkSession, base: str, out: str, day: str, offer: dict | None = None) -> DataFrame:
    """Store a message list for the prospects of each tenant, so that it is sent and measured like any other.

    The campaigns enter the stored campaign catalog with their size, ready to be sent.
    """
    built = saved_list_jobs.build_prediction_campaign(spark, base, day, offer=offer)
    messages = Scratch(spark).store("messages", built)
    entries = messages.groupBy("campaign_id", "tenant").agg(F.count(F.lit(1)).alias("size")).select(
        "campaign_id", "tenant", F.lit(day).cast("timestamp_ntz").alias("created_at"), F.lit("built").alias("build_status"),
        F.lit("not_sent").alias("send_status"), F.lit(None).cast("timestamp_ntz").alias("sent_at"), "size")
    state = Campaigns(spark, base, out)
    rows = ordered_index(messages, ["phone"], group=["campaign_id"]).select(
        "campaign_id", F.col("position").cast("int").alias("line_no"), F.lit(None).cast("string").alias("buyer_name"),
        "phone", "link", "short_code", "message")
    return state.add(rows, entries)


def run_export_saved_lists(spark: SparkSession, base: str, path: str) -> None:
    """Write the contacts of each saved list as CSV with header to ``path``/contacts, and its preview to ``path``/preview."""
    placed = Scratch(spark).store("lists", saved_list_jobs.placed_lists(spark, base))
    for name, rows in (("contacts", saved_list_jobs.contacts_of(placed)), ("preview", lists.preview_rows(placed))):
        (rows.repartition("kind", "list_id").sortWithinPartitions("kind", "list_id", "position").write
         .option("header", True).partitionBy("kind", "list_id").csv(f"{path.rstrip('/')}/{name}"))


def run_audit(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write every faulty line with its fault names to the quarantine table, and return it."""
    table = _table(spark, out, "quarantine")
    table.commit(audit.quarantine(customer_jobs.faults_of(spark, base)), _next(table))
    return table.read()


def run_build_segment(spark: SparkSession, base: str, out: str, segment_id: int, rule_text: str,
                      **params) -> DataFrame:
    """Cut the flagship segment, store its rows as a new list and register one catalog
    row per tenant with the rule text, order period and number of distinct customers."""
    rows = segment_jobs.build_segment(spark, base, **params).withColumn("segment_id", F.lit(int(segment_id)))
    stored = _lists(spark, out, "segments").store(segment_id, rows)
    entry = stored.groupBy("tenant").agg(
        F.min("order_date").alias("period_start"), F.max("order_date").alias("period_end"),
        F.count_distinct("phone").alias("size")).select(
        F.lit(int(segment_id)).cast("bigint").alias("segment_id"), "tenant", "period_start", "period_end",
        F.lit(rule_text).alias("rule_text"), F.lit(_now()).cast("timestamp_ntz").alias("created_at"), "size")
    cat = _table(spark, out, "segment_catalog")
    old = cat.read()
    cat.commit(entry if old is None else catalog.insert_once(old, entry, key=("tenant", "segment_id"),
                                                               order=("created_at",)), _next(cat))
    return stored


def run_build_campaign(spark: SparkSession, base: str, out: str, campaign_ids=None) -> DataFrame:
    """Build message lists, check that no short code serves two links, store the lists
    and the code -> link dictionary, and mark the campaigns as built."""
    msgs = campaign_jobs.build_campaign(spark, base, campaign_ids)
    links = _table(spark, out, "short_links")
    known, new_links = links.read(), campaign.short_code_dictionary(msgs)
    dictionary = new_links if known is None else known.unionByName(new_links).distinct()
    if not campaign.short_code_collisions(dictionary).isEmpty():
        raise ShortCodeCollision("a short code maps to two links; lengthen the code")
    messages = _table(spark, out, "messages")
    old = messages.read()
    if old is not None:  # lists built before stay unless they are built again
        rest = old.select(*msgs.columns).join(msgs.select("campaign_id").distinct(), "campaign_id", "left_anti")
        messages.commit(rest.select(*msgs.columns).unionByName(msgs), _next(messages), partition_by=["campaign_id"])
    else:
        messages.commit(msgs, _next(messages), partition_by=["campaign_id"])
    links.commit(dictionary, _next(links))
    lists_ = Tables(spark, base).message_lists
    built = msgs.select("campaign_id").distinct().select(
        "campaign_id", F.lit("built").alias("build_status"), F.lit(None).cast("string").alias("send_status"),
        F.lit(None).cast("timestamp_ntz").alias("sent_at"))
    cat = _table(spark, out, "campaign_catalog")
    current = cat.read() or lists_
    cat.commit(catalog.apply_updates(current, built, "campaign_id", ["build_status", "send_status", "sent_at"]),
               _next(cat))
    return messages.read()


def run_send(spark: SparkSession, base: str, out: str, campaign_id: str, today: str,
             after_h: int = 1, gap_h: int = 2, batch: int | None = 500) -> DataFrame:
    """Send bookkeeping of one campaign: gateway payload lines, the list with message
    ids, the tenant ledger upsert, and one send result row per list (stored once)."""
    t = Tables(spark, base)
    rows = t.message_rows.filter(F.col("campaign_id") == campaign_id)
    _lists(spark, out, "payloads").store(
        campaign_id, campaign.gateway_records(campaign.dispatch_plan(rows, after_h, gap_h, batch)))
    parsed = campaign.parse_replies(t.send_replies.filter(F.col("campaign_id") == campaign_id))
    with_ids = campaign.attach_msgids(rows, parsed).withColumn("msgid", F.col("new_msgid")).drop("new_msgid")
    sent = _lists(spark, out, "sent_lists").store(campaign_id, with_ids)
    tenant_rows = rows.join(t.message_lists.select("campaign_id", "tenant"), "campaign_id").select("tenant", "phone")
    led = _table(spark, out, "ledger")
    current = led.read()
    current = ledger.current_ledger(t.contact_ledger) if current is None \
        else current.withColumnRenamed("label", "user_label")
    led.commit(ledger.seed_ledger(current, tenant_rows, today), _next(led))
    result = t.message_lists.filter(F.col("campaign_id") == campaign_id).select(
        F.col("campaign_id").alias("file"), "tenant", F.lit(_now()).cast("timestamp_ntz").alias("send_time"),
        F.lit(rows.count()).cast("bigint").alias("size"))
    res = _table(spark, out, "send_log")
    old = res.read()
    res.commit(result if old is None else catalog.insert_once(old, result, key="file", order=("send_time", "tenant")),
               _next(res))
    return sent


def run_measure(spark: SparkSession, base: str, out: str, today: str) -> DataFrame:
    """Scheduled roll-up: labels written back per list, labels merged into the ledger,
    and the send results updated (old KPIs kept when all new ones are zero)."""
    t = Tables(spark, base)
    lab, rows = _table(spark, out, "labels"), t.message_rows
    if (stored := lab.read()) is not None:  # the labels that the last run left
        rows = (rows.join(stored.select("campaign_id", "line_no", "label").dropDuplicates(["campaign_id", "line_no"]), ["campaign_id", "line_no"], "left")
                .withColumn("user_label", F.coalesce("label", "user_label")).drop("label"))
    labels = outcomes.label_recipients(rows, t.message_lists, t.traffic_rows)
    lab.commit(labels, _next(lab), partition_by=["campaign_id"])
    led = _table(spark, out, "ledger")
    current = led.read()
    current = ledger.current_ledger(t.contact_ledger) if current is None \
        else current.withColumnRenamed("label", "user_label")
    meta = labels.join(t.message_lists.select("campaign_id", "tenant", "sent_at"), "campaign_id")
    led.commit(ledger.merge_labels(current, meta, today), _next(led))
    results = _table(spark, out, "send_results")
    new = outcome_jobs.measure_campaigns(spark, base)
    results.commit(outcomes.update_results(results.read(), new), _next(results))
    return results.read()


def run_predict(spark: SparkSession, base: str, out: str, today: str, n: int = 100) -> DataFrame:
    """Fit the models per tenant, rewrite the ledger with new contact dates, store the
    prospect list and register it with its size. The stored ledger (written by sends
    and measuring runs) is the state used, else the input contact ledger."""
    led = _table(spark, out, "ledger")
    stored = led.read()
    current = None if stored is None else stored.withColumnRenamed("label", "user_label")
    prospects = prediction_jobs.predict_next_purchase(spark, base, today=today, n=n, current=current)
    preds = _lists(spark, out, "predictions").store(today, prospects.withColumn("list_id", F.lit(today)))
    entry = preds.groupBy("tenant", "list_id").agg(F.count(F.lit(1)).alias("size")).select(
        "tenant", "list_id", F.lit(_now()).cast("timestamp_ntz").alias("created_at"), "size")
    cat = _table(spark, out, "prediction_catalog")
    old = cat.read()
    cat.commit(entry if old is None else catalog.insert_once(old, entry, key=("tenant", "list_id"), order=("created_at",)),
               _next(cat))
    refreshed = prediction_jobs.refresh_ledger(spark, base, today=today, current=current)
    led.commit(refreshed.withColumnRenamed("user_label", "label"), _next(led))
    return preds


def run_merge_lists(spark: SparkSession, base: str, out: str, list_id: str, upload_ids=None) -> DataFrame:
    """Store the merged list as ``list_id``, with its figures (rows, distinct customers, date span)."""
    merged = lists.merge_lists(ingest_jobs.lines_of(spark, base), upload_ids)
    stored = _lists(spark, out, "merged_lists").store(list_id, merged.withColumn("list_id", F.lit(list_id)))
    figures = stored.agg(F.lit(list_id).alias("list_id"), F.count(F.lit(1)).alias("rows"), F.count_distinct("phone").alias("customers"),
                      F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    return _lists(spark, out, "merged_list_catalog").store(list_id, figures)


def run_dispatch_subset(spark: SparkSession, base: str, out: str, campaign_id: str, start: int, end: int,
                        new_list_id: str) -> DataFrame:
    """Store rows start..end of a list as a new list (original untouched)."""
    subset = campaign_jobs.dispatch_subset(spark, base, campaign_id, start, end) \
        .withColumn("source_list", F.col("campaign_id")).withColumn("campaign_id", F.lit(new_list_id))
    return _lists(spark, out, "subsets").store(new_list_id, subset)


def _deleted(spark: SparkSession, out: str, name: str, more: DataFrame | None = None) -> DataFrame | None:
    """The ids of table ``name`` that were deleted so far, with ``more`` added to them."""
    table = _table(spark, out, name)
    if more is not None:
        old = table.read()
        table.commit((more if old is None else more.union(old)).distinct(), _next(table))
    return table.read()


def run_delete(spark: SparkSession, base: str, out: str, upload_ids: DataFrame, segment_ids: DataFrame) -> dict:
    """Delete lists for good and store what remains of the catalog and content tables.

    The deleted ids are kept, so lists stay deleted in later runs and in the order master, while
    those that arrived since are there.
    """
    uploads = _deleted(spark, out, "deleted_uploads", upload_ids.select(F.col("upload_id").cast("bigint").alias("upload_id")))
    segments = _deleted(spark, out, "deleted_segments", segment_ids.select(F.col("segment_id").cast("bigint").alias("segment_id")))
    t = Tables(spark, base)
    tables = {n: getattr(t, n) for n in ("upload_files", "column_maps", "order_uploads", "segment_files", "segment_rows")}
    rest = catalog.delete_cascade(tables, uploads if uploads is not None else upload_ids, segments if segments is not None else segment_ids)
    for name, df in rest.items():
        table = _table(spark, out, name)
        table.commit(df, _next(table))
    return {name: _table(spark, out, name).read() for name in rest}


def run_upsert_column_map(spark: SparkSession, base: str, out: str, batch: DataFrame) -> DataFrame:
    """Store the mapping state after a batch of (tenant, upload, role) -> column upserts."""
    table = _table(spark, out, "column_map_state")
    current = table.read()
    state = mapping.upsert_mapping(Tables(spark, base).column_maps, batch) if current is None else \
        batch.select(*current.columns).unionByName(
            current.join(batch.select("tenant", "upload_id", "role"), ["tenant", "upload_id", "role"], "left_anti"))
    table.commit(state, _next(table))
    return table.read()


def export_contacts_csv(spark: SparkSession, base: str, path: str, campaign_id: str | None = None) -> None:
    """CSV export (with header) of a list's names, phones, links and messages."""
    export_csv(campaign_jobs.export_contacts(spark, base, campaign_id), path)


def export_campaign_report_csv(spark: SparkSession, base: str, path: str, tenant: str | None = None) -> None:
    """CSV export (with header) of the campaign performance report."""
    export_csv(outcome_jobs.export_campaign_report(spark, base, tenant).coalesce(1), path)

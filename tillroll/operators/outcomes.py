"""Outcomes of sent campaigns: gateway delivery codes, web-analytics traffic, recipient
labels and the per-campaign counters derived from them.

Repeated measurements (status polls, report fetches) are reduced to the latest one per
key with ``max(struct(time, tie-breaks...))`` aggregates, which combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_decimal, parse_integer
from tillroll.functions.phones import digits_key, phone_key
from tillroll.operators.catalog import OPEN_END, OPEN_START

# Gateway delivery codes and the counter each one feeds; any other code is an error.
FINISHED_CODES = ("1", "2", "4")
RESERVED_CODES = ("0",)
TIMED_OUT_CODES = ("8",)

CLICKED, NOT_CLICKED = "clicked", "not_clicked"


def latest_delivery_status(polls: DataFrame) -> DataFrame:
    """Current code per msgid: the usable poll (reply holding a tab) with the latest
    polled_at, ties by greatest reply; ``polls`` counts all of the msgid's rows."""
    usable = F.col("reply").isNotNull() & F.col("reply").contains("\t")
    agg = polls.groupBy("msgid").agg(
        F.count(F.lit(1)).alias("polls"),
        F.max(F.when(usable, F.struct("polled_at", "reply"))).alias("_l"))
    code = F.split(F.col("_l.reply"), "\t").getItem(1)
    return agg.filter(F.col("_l").isNotNull()).select(
        "msgid", F.col("_l.polled_at").alias("polled_at"), code.alias("code"), F.col("polls").cast("bigint"))


def split_source_medium(df: DataFrame) -> DataFrame:
    """Add campaign_id, phone and phone_key parsed from ``source_medium``
    ('cx-<campaign> / <medium>-<yyMMdd>-<phone>')."""
    sm = F.col("source_medium")
    at = F.instr(sm, " / ")
    source = F.when(at > 0, F.substring(sm, F.lit(1), at - 1)).otherwise(sm)
    medium = F.when(at > 0, F.substring(sm, at + 3, F.lit(1 << 30)))
    fields = F.split(source, "-")
    campaign = F.when(F.size(fields) >= 2, F.element_at(fields, 2))
    phone = F.element_at(F.split(medium, "-"), -1)
    return df.withColumn("campaign_id", campaign).withColumn("phone", phone) \
        .withColumn("phone_key", digits_key(F.col("phone")))


def latest_fetch(traffic: DataFrame) -> DataFrame:
    """Per source_medium only its latest fetch (figures are totals to date); ties by
    greater revenue, then greater visits."""
    rev, vis = parse_decimal(F.col("revenue")), parse_decimal(F.col("visits"))
    cols = ["fetched_at", "users", "visits", "conv_rate", "transactions", "revenue"]
    agg = traffic.groupBy("source_medium").agg(
        F.max(F.struct(F.col("fetched_at").alias("_t"), rev.alias("_r"), vis.alias("_v"),
                       *[F.col(c) for c in cols])).alias("_l"))
    return agg.select("source_medium", *[F.col(f"_l.{c}").alias(c) for c in cols])


def typed_figures(df: DataFrame) -> DataFrame:
    return df.select("source_medium", "fetched_at",
                     parse_integer(F.col("users")).alias("users"), parse_integer(F.col("visits")).alias("visits"),
                     parse_decimal(F.col("conv_rate")).alias("conv_rate"),
                     parse_integer(F.col("transactions")).alias("transactions"),
                     parse_decimal(F.col("revenue")).alias("revenue"))


def traffic_by_source(traffic: DataFrame, prefix: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Latest figures of each source/medium containing ``prefix`` fetched in [start, end]; None leaves an end open."""
    inside = traffic.filter(F.col("fetched_at").between(F.lit(start or OPEN_START).cast("timestamp_ntz"),
                                                        F.lit(end or OPEN_END).cast("timestamp_ntz"))
                            & F.col("source_medium").contains(prefix))
    return typed_figures(latest_fetch(inside))


def campaign_traffic(traffic: DataFrame) -> DataFrame:
    """Latest fetch of each campaign source/medium with campaign_id and phone key."""
    return split_source_medium(latest_fetch(traffic)).filter(F.col("campaign_id").isNotNull())


def sent(lists: DataFrame) -> DataFrame:
    return lists.filter(F.col("send_status") == "sent")


def label_recipients(message_rows: DataFrame, message_lists: DataFrame, traffic: DataFrame) -> DataFrame:
    """Label of every recipient row of sent campaigns.

    A purchase (revenue other than 0) beats a click (revenue 0): the label is the revenue
    text of the latest purchase (ties: greater revenue), else 'clicked' when any click
    matched, else the label left by the previous run, else 'not_clicked'.
    """
    t = campaign_traffic(traffic).withColumn("_rev", parse_decimal(F.col("revenue")))
    per_key = t.groupBy("campaign_id", "phone_key").agg(
        F.max(F.when(F.col("_rev") != 0, F.struct("fetched_at", "_rev", "revenue"))).alias("_buy"),
        F.max(F.coalesce(F.col("_rev") == 0, F.lit(False))).alias("_click"))
    rows = (message_rows.join(sent(message_lists).select("campaign_id"), "campaign_id", "left_semi")
            .withColumn("_key", phone_key(F.col("phone"))))
    joined = rows.join(per_key, (rows.campaign_id == per_key.campaign_id) & (rows._key == per_key.phone_key), "left")
    label = (F.when(F.col("_buy").isNotNull(), F.col("_buy.revenue"))
             .when(F.coalesce(F.col("_click"), F.lit(False)), F.lit(CLICKED))
             .otherwise(F.coalesce(F.col("user_label"), F.lit(NOT_CLICKED))))
    return joined.select(rows.campaign_id, "line_no", "phone", label.alias("label"))


def campaign_kpis(labels: DataFrame, message_lists: DataFrame) -> DataFrame:
    """Per sent campaign: clicked without buying, not clicked, transactions and the
    integer part of the revenue summed over numeric labels."""
    num = parse_decimal(F.col("label"))
    agg = labels.groupBy("campaign_id").agg(
        F.count_if(F.col("label") == CLICKED).alias("clicked"),
        F.count_if(F.col("label") == NOT_CLICKED).alias("not_clicked"),
        F.count(num).alias("transactions"),
        F.sum(num).alias("_rev"))
    base = sent(message_lists).select("campaign_id")
    out = base.join(agg, "campaign_id", "left")
    return out.select("campaign_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in ("clicked", "not_clicked", "transactions")],
                      F.coalesce(F.col("_rev").cast("bigint"), F.lit(0)).cast("bigint").alias("revenue"))


def delivery_rollup(message_rows: DataFrame, message_lists: DataFrame, polls: DataFrame) -> DataFrame:
    """Per sent list: finished / reserved / timed_out / error from each row's current code."""
    status = latest_delivery_status(polls).select("msgid", "code")
    rows = message_rows.join(sent(message_lists).select("campaign_id"), "campaign_id", "left_semi") \
        .select("campaign_id", "msgid")
    sizes = rows.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("size"))
    # Rows without an id, a large share, have no code and need no join.
    coded = rows.filter(F.col("msgid").isNotNull() & (F.col("msgid") != "-")).join(status, "msgid")
    c = F.col("code")
    agg = coded.groupBy("campaign_id").agg(
        F.count_if(c.isin(*FINISHED_CODES)).alias("finished"),
        F.count_if(c.isin(*RESERVED_CODES)).alias("reserved"),
        F.count_if(c.isin(*TIMED_OUT_CODES)).alias("timed_out"))
    out = sent(message_lists).select("campaign_id").join(sizes, "campaign_id", "left").join(agg, "campaign_id", "left")
    z = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    return out.select("campaign_id", z("size").alias("size"), z("finished").alias("finished"),
                      z("reserved").alias("reserved"), z("timed_out").alias("timed_out"),
                      (z("size") - z("finished") - z("reserved") - z("timed_out")).alias("error"))


def campaign_traffic_totals(message_lists: DataFrame, traffic: DataFrame) -> DataFrame:
    """Per sent campaign: users, visits, transactions and revenue of its latest fetches."""
    t = campaign_traffic(traffic)
    zero = lambda c: F.coalesce(c, F.lit(0))
    agg = t.groupBy("campaign_id").agg(
        F.sum(zero(parse_integer(F.col("users")))).alias("users"),
        F.sum(zero(parse_integer(F.col("visits")))).alias("visits"),
        F.sum(zero(parse_integer(F.col("transactions")))).alias("transactions"),
        F.sum(zero(parse_decimal(F.col("revenue")))).alias("revenue"))
    out = sent(message_lists).select("campaign_id").join(agg, "campaign_id", "left")
    return out.select("campaign_id", *[zero(F.col(c)).cast("bigint").alias(c) for c in ("users", "visits", "transactions")],
                      zero(F.col("revenue")).cast("double").alias("revenue"))


def measure_campaigns(message_rows: DataFrame, message_lists: DataFrame, polls: DataFrame,
                      traffic: DataFrame) -> DataFrame:
    """Send results per sent campaign: delivery counters plus clicks, transactions, revenue."""
    delivery = delivery_rollup(message_rows, message_lists, polls)
    kpis = campaign_kpis(label_recipients(message_rows, message_lists, traffic), message_lists)
    head = sent(message_lists).select("campaign_id", "tenant", "sent_at")
    return (head.join(delivery, "campaign_id").join(kpis, "campaign_id")
            .select("campaign_id", "tenant", "sent_at", "size", "finished", "reserved", "timed_out", "error",
                    F.col("clicked").alias("clicks"), "transactions", "revenue"))


def results_by_medium(measured: DataFrame, message_lists: DataFrame) -> DataFrame:
    """Send results rolled up per tenant and campaign medium."""
    m = measured.join(message_lists.select("campaign_id", "medium"), "campaign_id")
    agg = m.groupBy("tenant", "medium").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("size").alias("recipients"),
        F.sum("finished").alias("delivered"), F.sum("clicks").alias("clicks"),
        F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue"))
    return agg.select("tenant", "medium", *[F.col(c).cast("bigint").alias(c) for c in
                                            ("campaigns", "recipients", "delivered", "clicks", "transactions", "revenue")],
                      F.when(F.col("recipients") > 0, F.col("clicks") / F.col("recipients")).alias("click_rate"))


KPI_COLUMNS = ("clicks", "transactions", "revenue")


def update_results(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Send results after a measuring run: one row per campaign; the new delivery
    counters always apply, while the KPIs of a campaign keep their old values when the
    new ones are all zero and old ones exist (a failed traffic fetch must not wipe them)."""
    if old is None:
        return new
    o = old.select("campaign_id", *[F.col(c).alias(f"_old_{c}") for c in KPI_COLUMNS])
    j = new.join(o, "campaign_id", "left")
    all_zero = F.lit(True)
    for c in KPI_COLUMNS:
        all_zero = all_zero & (F.col(c) == 0)
    has_old = F.col("_old_clicks").isNotNull()
    keep = all_zero & has_old
    kept = j.select(*[F.when(keep, F.col(f"_old_{c}")).otherwise(F.col(c)).alias(c) if c in KPI_COLUMNS else F.col(c)
                      for c in new.columns])
    untouched = old.join(new.select("campaign_id"), "campaign_id", "left_anti").select(*new.columns)
    return kept.unionByName(untouched)

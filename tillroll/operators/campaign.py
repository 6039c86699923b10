"""Campaign building and dispatch: recipients, tracking links, short codes, messages,
send batches, gateway records and the message ids the gateway hands back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.phones import with_leading_zero
from tillroll.functions.text import encode_tag, percent_encode, remove_blanks
from tillroll.operators.indexing import ordered_index

# Prefix of the utm_source value that marks traffic of our campaigns.
SOURCE_PREFIX = "cx-"
# Characters of the short code taken from the SHA-256 of the link (64 bits).
SHORT_CODE_CHARS = 16


def first_per_phone(rows: DataFrame, list_col: str) -> DataFrame:
    """One row per (list, raw phone text), the smallest line_no winning; null phones dropped.

    An aggregate of ``min(struct(line_no, ...))`` rather than a window, so a list or a
    phone holding many rows is combined map-side instead of sorted in one task.
    """
    payload = [c for c in rows.columns if c not in (list_col, "phone", "line_no")]
    agg = (rows.filter(F.col("phone").isNotNull())
           .groupBy(list_col, "phone").agg(F.min(F.struct("line_no", *payload)).alias("_f")))
    return agg.select(list_col, F.col("_f.line_no").alias("line_no"), "phone",
                      *[F.col(f"_f.{c}").alias(c) for c in payload])


def tracking_link(base_url: Column, campaign_id: Column, campaign_name: Column, medium: Column,
                  day: Column, phone: Column) -> Column:
    """Per-recipient tracking URL with utm_source, optional utm_campaign and utm_medium.

    utm_medium = <medium without blanks, encoded>-<yyMMdd>-<phone>, the medium part
    omitted when empty; utm_campaign is omitted when the name is null or empty.
    """
    sep = F.when(base_url.contains("?"), F.lit("&")).otherwise(F.lit("?"))
    name = percent_encode(remove_blanks(campaign_name))
    med = percent_encode(remove_blanks(medium))
    name_part = F.when(F.coalesce(F.length(name), F.lit(0)) > 0, F.concat(F.lit("&utm_campaign="), name)) \
        .otherwise(F.lit(""))
    med_part = F.when(F.coalesce(F.length(med), F.lit(0)) > 0, F.concat(med, F.lit("-"))).otherwise(F.lit(""))
    return F.concat(base_url, sep, F.lit("utm_source=" + SOURCE_PREFIX), campaign_id, name_part,
                    F.lit("&utm_medium="), med_part, F.date_format(day, "yyMMdd"), F.lit("-"), phone)


def tagged_link(base_url: str, campaign_id: Column, day: str, phone: Column, name: str | None = None,
                term: str | None = None, content: str | None = None, medium: str | None = None) -> Column:
    """Tracking URL with all campaign tags; a tag that is null or empty is left out."""
    parts = [F.lit(base_url + ("&" if "?" in base_url else "?") + "utm_source=" + SOURCE_PREFIX), campaign_id]
    for tag, value in (("campaign", name), ("term", term), ("content", content)):
        if value:
            parts += [F.lit(f"&utm_{tag}="), encode_tag(F.lit(value))]
    parts += [F.lit("&utm_medium="), *([encode_tag(F.lit(medium)), F.lit("-")] if medium else []),
              F.date_format(F.lit(day).cast("date"), "yyMMdd"), F.lit("-"), phone]
    return F.concat(*parts)


def short_code(link: Column) -> Column:
    """Code of a link: equal links share it; a collision check guards distinct links."""
    return F.substring(F.sha2(link, 256), 1, SHORT_CODE_CHARS)


def build_messages(segment_rows: DataFrame, campaigns: DataFrame, short_base: str,
                   campaign_day: Column | None = None) -> DataFrame:
    """Message list of each campaign from its segment: one recipient per raw phone text
    (smallest line_no), a tracking link, its short code and the message text."""
    recipients = first_per_phone(segment_rows.select("segment_id", "line_no", "buyer_name", "phone"), "segment_id")
    camp = campaigns.select("campaign_id", "segment_id", "base_url", "medium", "campaign_name", "body_text",
                            (campaign_day if campaign_day is not None else F.col("created_at")).alias("_day"))
    joined = recipients.join(camp, "segment_id", "inner")
    link = tracking_link(F.col("base_url"), F.col("campaign_id"), F.col("campaign_name"), F.col("medium"),
                         F.col("_day"), F.col("phone"))
    with_link = joined.withColumn("link", link).withColumn("short_code", short_code(F.col("link")))
    return with_link.select("campaign_id", "line_no", "buyer_name", "phone", "link", "short_code",
                            F.concat(F.col("body_text"), F.lit(short_base), F.col("short_code")).alias("message"))


def short_code_collisions(messages: DataFrame) -> DataFrame:
    """Codes shared by different links (must be empty before a dictionary is stored)."""
    return (messages.groupBy("short_code").agg(F.count_distinct("link").alias("links"))
            .filter(F.col("links") > 1))


def short_code_dictionary(messages: DataFrame) -> DataFrame:
    """short_code -> link dictionary of the built lists."""
    return messages.select("short_code", "link").distinct()


def dispatch_plan(rows: DataFrame, after_h: int, gap_h: int, batch: int | None) -> DataFrame:
    """Send batches in list order (line_no, then phone): batch k waits after_h + k*gap_h hours."""
    ix = ordered_index(rows, ["line_no", "phone"], group=["campaign_id"])
    if batch:
        b = F.floor(F.col("position") / F.lit(int(batch))).cast("bigint")
    else:
        b = F.lit(0).cast("bigint")
    delay = ((F.lit(int(after_h)) + b * F.lit(int(gap_h) if batch else 0)) * F.lit(3600)).cast("bigint")
    return ix.withColumn("batch", b).withColumn("delay_seconds", delay)


def gateway_records(plan: DataFrame) -> DataFrame:
    """Per-recipient gateway send record: [dst]\\ndstaddr=dst\\nsmbody=message\\ndlvtime=delay\\n."""
    dst = with_leading_zero(F.col("phone"))
    record = F.concat(F.lit("["), dst, F.lit("]\ndstaddr="), dst, F.lit("\nsmbody="), F.col("message"),
                      F.lit("\ndlvtime="), F.col("delay_seconds").cast("string"), F.lit("\n"))
    return plan.select("campaign_id", "position", "batch", dst.alias("dstaddr"), record.alias("record"))


def parse_replies(replies: DataFrame) -> DataFrame:
    """Message id per bracketed phone of each bulk-send reply.

    The id is the text after the first '[phone]\r\nmsgid=' up to the next line break
    when it has exactly 10 characters; otherwise the whole text after the first
    '[phone]' up to the next '[' (or the end). A reply is cut once at every '[' into
    blocks 'phone]rest' (linear in its length); the blocks are exploded - small rows,
    never copies of the reply - and the first block / first id block of each
    (reply, phone) is chosen by an aggregate.

    The replies are dealt out before they are cut: stored together they are small, but one
    task that cut a whole file of them would have to sort all their recipients.
    """
    replies = replies.select("campaign_id", "batch_no", "reply").repartition("campaign_id", "batch_no")
    blocks = F.split(F.col("reply"), r"\[")
    exploded = replies.select("campaign_id", "batch_no",
                              F.posexplode(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))))
                              .alias("pos", "block"))
    block = F.col("block")
    phone = F.substring_index(block, "]", 1)
    rest = F.substring(block, F.length(phone) + 2, F.lit(1 << 30))
    marker = "\r\nmsgid="
    cand = F.substring_index(F.substring(rest, len(marker) + 1, 1 << 30), "\r\n", 1)
    tagged = (exploded.filter(block.contains("]"))
              .select("campaign_id", "batch_no", "pos", phone.alias("phone"), rest.alias("rest"),
                      F.when(rest.startswith(marker), cand).alias("cand")))
    firsts = tagged.groupBy("campaign_id", "batch_no", "phone").agg(
        F.min(F.struct("pos", "rest")).alias("_first"),
        F.min(F.when(F.col("cand").isNotNull(), F.struct("pos", "cand"))).alias("_id"))
    msgid = F.when(F.length(F.col("_id.cand")) == 10, F.col("_id.cand")).otherwise(F.col("_first.rest"))
    return firsts.select("campaign_id", "batch_no", "phone", msgid.alias("msgid"))


def attach_msgids(rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """msgid per message row: the reply phone must equal the row's phone text, or '0' +
    that text when it lacks a leading 0; the highest batch wins; no id gives '-'.

    Each reply phone is expanded to the recipient spellings it matches, so the join is
    an equi-join on (campaign_id, phone). There are as many ids as recipients, which the size of
    the reply texts doesn't tell, so both sides are merged and no task holds all ids."""
    p = F.col("phone")
    stripped = F.substring(p, 2, 1 << 30)
    spellings = F.array_distinct(F.array(p, F.when(p.startswith("0") & ~stripped.startswith("0"), stripped)))
    cand = (parsed.select("campaign_id", "batch_no", "msgid", F.explode(spellings).alias("_cand"))
            .filter(F.col("_cand").isNotNull())
            .groupBy("campaign_id", "_cand").agg(F.max(F.struct("batch_no", "msgid")).alias("_b")))
    joined = rows.join(cand.hint("merge"), (rows.campaign_id == cand.campaign_id) & (rows.phone == cand._cand), "left")
    return joined.select(rows["*"], F.coalesce(F.col("_b.msgid"), F.lit("-")).alias("new_msgid"))

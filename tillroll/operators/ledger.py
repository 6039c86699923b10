"""The contact ledger: per tenant and customer, the last campaign label and the
earliest date the customer may be contacted again.

The stored ledger is an append-only history; its current state is the latest row per
(tenant, phone key). Updates are expressed as "new entries win over old" set operations
(anti join + union), never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_day
from tillroll.functions.phones import phone_key

# Days a freshly messaged customer is left alone by default.
COOL_OFF_DAYS = 10
# Engagement level of the last campaign label and the pacing factor of each level.
LEVEL_OF_LABEL = {"clicked": "B", "not_clicked": "C"}
FACTOR_OF_LEVEL = {"A": 1.0, "B": 0.8, "C": 0.6}

KEY = ("tenant", "phone")


def day_literal(day) -> F.Column:
    return F.lit(str(day)[:10]).cast("date")


def current_ledger(history: DataFrame) -> DataFrame:
    """Latest entry per (tenant, phone key): latest written_at, ties by greatest label,
    then greatest next_contact text (nulls lowest). Invalid keys such as '-' are dropped."""
    keyed = history.withColumn("_key", phone_key(F.col("phone"))).filter(F.col("_key").isNotNull())
    agg = keyed.groupBy("tenant", "_key").agg(
        F.max(F.struct("written_at", "user_label", "next_contact")).alias("_l"))
    return agg.select("tenant", F.col("_key").alias("phone"), F.col("_l.user_label").alias("user_label"),
                      parse_day(F.col("_l.next_contact")).alias("next_contact"),
                      F.col("_l.written_at").alias("written_at"))


def seed_ledger(current: DataFrame, recipients: DataFrame, today) -> DataFrame:
    """Ledger after a send: every recipient key (tenant, phone) becomes 'not_clicked' with
    next contact today + 10 days; other entries unchanged. ``recipients`` carries
    tenant and the raw phone text."""
    fresh = (recipients.select("tenant", phone_key(F.col("phone")).alias("phone"))
             .filter(F.col("phone").isNotNull()).distinct()
             .select(*KEY, F.lit("not_clicked").alias("label"),
                     F.date_add(day_literal(today), COOL_OFF_DAYS).alias("next_contact")))
    kept = current.join(fresh.select(*KEY), list(KEY), "left_anti") \
        .select(*KEY, F.col("user_label").alias("label"), "next_contact")
    return kept.unionByName(fresh)


def merge_labels(current: DataFrame, labels: DataFrame, today) -> DataFrame:
    """Ledger after a measuring run: per key the last label row (by campaign sent_at,
    campaign_id, line_no) replaces the entry with no next contact; finally a missing
    next contact becomes today + 10 days. ``labels`` carries tenant, sent_at,
    campaign_id, line_no, phone (raw) and label."""
    keyed = labels.withColumn("_key", phone_key(F.col("phone"))).filter(F.col("_key").isNotNull())
    last = keyed.groupBy("tenant", F.col("_key").alias("phone")).agg(
        F.max(F.struct("sent_at", "campaign_id", "line_no", "label")).alias("_l"))
    fresh = last.select(*KEY, F.col("_l.label").alias("label"), F.lit(None).cast("date").alias("next_contact"))
    kept = current.join(fresh.select(*KEY), list(KEY), "left_anti") \
        .select(*KEY, F.col("user_label").alias("label"), "next_contact")
    merged = kept.unionByName(fresh)
    return merged.withColumn("next_contact", F.coalesce("next_contact", F.date_add(day_literal(today), COOL_OFF_DAYS)))


def engagement_level(current: DataFrame) -> DataFrame:
    """Level B (clicked), C (not clicked), A (bought / anything else), null without label,
    and its pacing factor (1.0 / 0.8 / 0.6, 0 when null)."""
    label = F.col("user_label")
    level = (F.when(label.isNull(), F.lit(None).cast("string"))
             .when(label == "clicked", F.lit(LEVEL_OF_LABEL["clicked"]))
             .when(label == "not_clicked", F.lit(LEVEL_OF_LABEL["not_clicked"]))
             .otherwise(F.lit("A")))
    factor = F.coalesce(F.when(level == "A", FACTOR_OF_LEVEL["A"]).when(level == "B", FACTOR_OF_LEVEL["B"])
                        .when(level == "C", FACTOR_OF_LEVEL["C"]), F.lit(0.0))
    return current.select(*KEY, level.alias("level"), factor.cast("double").alias("factor"))


def cooling_off_split(customers: DataFrame, current: DataFrame, today) -> DataFrame:
    """'held' when the ledger's next contact is today or later, else 'due'."""
    held = current.filter(F.col("next_contact") >= day_literal(today)).select(*KEY)
    flagged = customers.select(*KEY).join(held.withColumn("_held", F.lit(True)), list(KEY), "left")
    return flagged.select(*KEY, F.when(F.col("_held"), "held").otherwise("due").alias("status"))


def next_contact_dates(due: DataFrame, cycles: DataFrame, levels: DataFrame, today) -> DataFrame:
    """For due customers: days = round-half-even(cycle x factor); next contact = today +
    days when days > 0, else null."""
    j = due.select(*KEY).join(cycles.select(*KEY, "cycle"), list(KEY), "left") \
        .join(levels.select(*KEY, "factor"), list(KEY), "left")
    days = F.bround(F.coalesce(F.col("cycle"), F.lit(0.0)) * F.coalesce(F.col("factor"), F.lit(0.0)), 0).cast("int")
    return j.select(*KEY, days.alias("days"),
                    F.when(days > 0, F.date_add(day_literal(today), days)).alias("next_contact"))


def refresh_ledger(current: DataFrame, statuses: DataFrame, new_dates: DataFrame,
                   keep_unmatched: bool = True) -> DataFrame:
    """Rewrite: due customers with a new date get it, everyone else keeps theirs; labels
    are matched by customer. Without ``keep_unmatched`` rows that are neither held nor
    given a new date are left out."""
    nd = new_dates.filter(F.col("next_contact").isNotNull()).select(*KEY, F.col("next_contact").alias("_new"))
    j = current.join(nd, list(KEY), "left")
    if not keep_unmatched:
        held = statuses.filter(F.col("status") == "held").select(*KEY).withColumn("_held", F.lit(True))
        j = j.join(held, list(KEY), "left").filter(F.col("_new").isNotNull() | F.col("_held").isNotNull())
    return j.select(*KEY, "user_label", F.coalesce("_new", "next_contact").alias("next_contact"))


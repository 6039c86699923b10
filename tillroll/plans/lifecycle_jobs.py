"""Campaigns from saved segment to result: build the lists, send them, measure them.

Each step reads what the one before stored under ``out``: ``lists`` (recipients with link, message, message id and
label), ``links`` (short code to link), ``contacts`` (the contact ledger) and ``results``. A list is built and sent once;
measuring again starts from the stored labels. A step that was stopped leaves no trace and can be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import campaign, ledger, outcomes
from tillroll.plans.campaign_jobs import BUILD_CAMPAIGN_SQL, SEND_CAMPAIGN_SQL, SHORT_BASE
from tillroll.plans.outcome_jobs import MEASURE_CAMPAIGNS_SQL
from tillroll.session import checkpoint_dir
from tillroll.sources.outputs import StoredLists, VersionedTable
from tillroll.sources.tables import Tables


class ShortCodeCollision(RuntimeError):
    """Two different links received the same short code."""


class Campaigns:
    """The stored state of all campaigns of one input folder."""

    def __init__(self, spark: SparkSession, base: str, out: str):
        self.spark, self.tables, self.out = spark, Tables(spark, base), out.rstrip("/")
        self.catalog = self.tables.message_lists
        own = self.read("catalog")
        if own is not None:  # campaigns that were built here
            self.catalog = self.catalog.unionByName(own, allowMissingColumns=True)
        self.sent = outcomes.sent(self.catalog)

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.out}/{name}")

    def read(self, name: str) -> DataFrame | None:
        return self._table(name).read()

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        table = self._table(name)
        version = (table.latest_version() or 0) + 1
        table.commit(df, version)
        return table.read(version)

    def build(self, short_base: str = SHORT_BASE) -> DataFrame:
        """Store the message lists of sent campaigns that have none yet, from saved or newly cut segments."""
        messages = campaign.build_messages(self.tables.segment_rows, self.sent, short_base)
        cut = StoredLists(self.spark, f"{self.out}/segments").read()
        if cut is not None:
            # One stored segment holds rows of several tenants; a campaign only reaches its own.
            own = F.concat_ws("|", F.col("segment_id").cast("string"), "tenant").alias("segment_id")
            rows = cut.select(own, F.col("position").cast("int").alias("line_no"), "buyer_name", "phone")
            messages = messages.unionByName(campaign.build_messages(rows, self.sent.withColumn("segment_id", own), short_base))
        return self._keep(messages)

    def add(self, messages: DataFrame, entries: DataFrame) -> DataFrame:
        """Store lists built elsewhere with their catalog ``entries``; lists that are there already stay as they are."""
        old = self.read("catalog")
        self._store("catalog", entries if old is None else old.unionByName(entries.join(old, "campaign_id", "left_anti").select(old.columns)))
        return self._keep(messages)

    def mark_sent(self, campaign_id: str, at: str) -> None:
        """Note in the catalog that a list built here goes out at ``at``."""
        own = self.read("catalog")
        this = F.col("campaign_id") == campaign_id
        self._store("catalog", own.withColumn("send_status", F.when(this, "sent").otherwise(F.col("send_status")))
                    .withColumn("sent_at", F.when(this, F.lit(at).cast("timestamp_ntz")).otherwise(F.col("sent_at"))))
        self.__init__(self.spark, self.tables.base, self.out)

    def _keep(self, messages: DataFrame) -> DataFrame:
        none = F.lit(None).cast("string")
        messages = messages.select("*", none.alias("msgid"), none.alias("user_label"))
        links, old = campaign.short_code_dictionary(messages), self.read("lists")
        if old is not None:
            messages = messages.join(old.select("campaign_id").distinct(), "campaign_id", "left_anti").select(old.columns).unionByName(old)
            links = links.union(self.read("links")).distinct()
        links = self._store("links", links)
        if not campaign.short_code_collisions(links).isEmpty():
            raise ShortCodeCollision("a short code maps to two links; lengthen the code")
        return self._store("lists", messages)

    def _contacts(self) -> DataFrame:
        stored = self.read("contacts")
        return ledger.current_ledger(self.tables.contact_ledger) if stored is None else stored.withColumnRenamed("label", "user_label")

    def send(self, today: str) -> DataFrame:
        """Write the gateway's message ids into lists without any, and seed the contact ledger with their recipients."""
        lists = self.read("lists")
        new = lists.filter("msgid is null").join(self.sent.select("campaign_id"), "campaign_id", "left_semi")
        self._store("contacts", ledger.seed_ledger(
            self._contacts(), new.join(self.sent.select("campaign_id", "tenant"), "campaign_id"), today))
        with_ids = campaign.attach_msgids(new, campaign.parse_replies(self.tables.send_replies))
        return self._store("lists", with_ids.withColumn("msgid", F.col("new_msgid")).select(lists.columns)
                           .unionByName(lists.join(new.select("campaign_id").distinct(), "campaign_id", "left_anti").select(lists.columns)))

    def measure(self, today: str) -> DataFrame:
        """Write the labels into the lists and the contact ledger, and store one result row per campaign."""
        lists = self.read("lists")
        labels = outcomes.label_recipients(lists, self.catalog, self.tables.traffic_rows)
        lists = self._store("lists", lists.drop("user_label").join(
            labels.select("campaign_id", "phone", F.col("label").alias("user_label")), ["campaign_id", "phone"]).select(lists.columns)
                            .unionByName(lists.join(self.sent.select("campaign_id"), "campaign_id", "left_anti").select(lists.columns)))
        labels = lists.withColumn("label", F.col("user_label"))
        self._store("contacts", ledger.merge_labels(
            self._contacts(), labels.join(self.sent.select("campaign_id", "tenant", "sent_at"), "campaign_id"), today))
        delivery = outcomes.delivery_rollup(lists, self.catalog, self.tables.gateway_polls)
        kpis = outcomes.campaign_kpis(labels, self.catalog)
        new = self.sent.select("campaign_id", "tenant").join(delivery, "campaign_id").join(kpis, "campaign_id").select(
            "campaign_id", "tenant", "size", "finished", "reserved", "timed_out", "error", F.col("clicked").alias("clicks"),
            "transactions", "revenue")
        return self._store("results", outcomes.update_results(self.read("results"), new))


def campaign_lifecycle(spark: SparkSession, base: str, out: str | None = None, today: str | None = None) -> DataFrame:
    """Run every sent campaign from its segment to its result, and return the stored results.

    ``out`` keeps the state between runs (default: a new folder in the shared checkpoint folder); ``today`` dates
    the contact ledger (default: the day of the latest sending).
    """
    state = Campaigns(spark, base, out or f"{checkpoint_dir(spark).rstrip('/')}/campaigns-{uuid.uuid4().hex}")
    today = today or str(state.sent.agg(F.max("sent_at")).first()[0] or "1970-01-01")
    state.build()
    state.send(today)
    return state.measure(today)


# --- SQL statement of the same result ----------------------------------------------------

# The lists that the job builds stand in for those of the input.
CAMPAIGN_LIFECYCLE_SQL = f"""
WITH built AS (SELECT b.* FROM ({BUILD_CAMPAIGN_SQL}) b JOIN message_lists l ON b.campaign_id = l.campaign_id WHERE send_status = 'sent'),
ids AS ({SEND_CAMPAIGN_SQL.replace("message_rows", "built")}),
lists AS (SELECT b.*, i.msgid, NULL::VARCHAR AS user_label FROM built b JOIN ids i ON b.campaign_id = i.campaign_id AND b.phone = i.phone)
SELECT campaign_id, tenant, size, finished, reserved, timed_out, error, clicks, transactions, revenue
FROM ({MEASURE_CAMPAIGNS_SQL.replace("message_rows", "lists")})
"""

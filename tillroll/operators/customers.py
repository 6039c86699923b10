"""How customers behave over time: sales after campaigns, contact pressure, cohorts and repeat intervals.

One phone may own a large share of all rows. Every step first reduces a customer to one row per
day, week or month, so no window and no join key holds more than a calendar's worth of rows of one customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_day
from tillroll.functions.phones import phone_key
from tillroll.operators.outcomes import sent

CUSTOMER = ("tenant", "phone")


def purchases(master: DataFrame) -> DataFrame:
    """Master rows of known customers and times."""
    return master.filter(F.col("phone").isNotNull() & F.col("order_date").isNotNull())


def contacts(message_lists: DataFrame, message_rows: DataFrame) -> DataFrame:
    """Each customer that a sent campaign reached, once per campaign."""
    sendings = sent(message_lists).filter(F.col("sent_at").isNotNull()).select("campaign_id", "tenant", "sent_at")
    rows = message_rows.select("campaign_id", phone_key(F.col("phone")).alias("phone")).filter("phone is not null").distinct()
    return rows.join(sendings, "campaign_id")


def campaign_sales(master: DataFrame, message_lists: DataFrame, message_rows: DataFrame, days: int = 10) -> DataFrame:
    """Credit each order to the campaign that last reached its customer within ``days`` before it.

    An order is all lines of a customer with one time. Time is cut into spans of ``days``: a campaign
    can only win orders of its own span and the next one. So orders meet the few campaigns of that time by
    an equal key, and the orders of a very busy phone spread over the spans.
    """
    def span(time: str):
        return F.floor(F.unix_date(F.to_date(time)) / days)

    orders = (purchases(master).groupBy(*CUSTOMER, "order_date").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("value"))
              .withColumn("span", span("order_date")))
    reached = contacts(message_lists, message_rows)
    near = reached.withColumn("span", F.explode(F.array(span("sent_at"), span("sent_at") + 1)))
    fits = (F.col("sent_at") <= F.col("order_date")) & (F.col("order_date") < F.col("sent_at") + F.make_dt_interval(F.lit(days)))
    won = (orders.join(near, [*CUSTOMER, "span"]).filter(fits)
           .groupBy(*CUSTOMER, "order_date", "value").agg(F.max(F.struct("sent_at", "campaign_id"))["campaign_id"].alias("campaign_id"))
           .groupBy("campaign_id", "phone").agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("revenue"))
           .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    sizes = reached.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("recipients"))
    return (sent(message_lists).filter(F.col("sent_at").isNotNull()).select("campaign_id", "tenant")
            .join(sizes, "campaign_id", "left").join(won, "campaign_id", "left")
            .fillna(0, ["recipients", "buyers", "orders", "revenue"])
            .select("campaign_id", "tenant", "recipients", "buyers", "orders", "revenue"))


def _monday(time) -> F.Column:
    return F.to_date(F.date_trunc("week", time))


def contact_pressure(ledger: DataFrame, message_lists: DataFrame, message_rows: DataFrame) -> DataFrame:
    """Per tenant and week: customers messaged, messaged too early, held back and due.

    A customer's state at a moment is the last ledger entry before it. Only the last entry of a week decides the Monday
    after it; the weeks that it holds are counted by adding 1 where they begin and taking it away where they end.
    """
    entries = (ledger.select("tenant", phone_key(F.col("phone")).alias("phone"), "written_at", "user_label", "next_contact")
               .filter("phone is not null"))
    reached = contacts(message_lists, message_rows)

    last = (entries.groupBy(*CUSTOMER, F.date_add(_monday("written_at"), 7).alias("week_start"))
            .agg(F.max(F.struct("written_at", "user_label", "next_contact")).alias("_e")))
    of_customer = Window.partitionBy(*CUSTOMER).orderBy("week_start")
    until = F.least(F.lead("week_start").over(of_customer), F.date_add(_monday(parse_day(F.col("_e.next_contact"))), 7))
    states = last.select("tenant", "week_start", (F.row_number().over(of_customer) == 1).cast("int").alias("known"),
                         F.when(parse_day(F.col("_e.next_contact")).isNotNull(), until).alias("until"))
    held = F.col("until") > F.col("week_start")
    changes = (states.select("tenant", "week_start", "known", F.when(held, 1).otherwise(0).alias("held"))
               .unionAll(states.filter(held).select("tenant", F.col("until"), F.lit(0), F.lit(-1)))
               .groupBy("tenant", "week_start").agg(F.sum("known").alias("known"), F.sum("held").alias("held")))

    # The state at each sending: entries written at the same moment come after it.
    moments = (entries.groupBy(*CUSTOMER, F.col("written_at").alias("at")).agg(F.max(F.struct("user_label", "next_contact")).alias("_e"))
               .select(*CUSTOMER, "at", F.lit(1).alias("kind"), F.struct("_e.next_contact").alias("state"))
               .unionByName(reached.select(*CUSTOMER, F.col("sent_at").alias("at"), F.lit(0).alias("kind")).distinct(), True))
    before = F.last("state", True).over(Window.partitionBy(*CUSTOMER).orderBy("at", "kind"))
    messaged = (moments.withColumn("_before", before).filter("kind = 0")
                .groupBy(*CUSTOMER, _monday("at").alias("week_start"))
                .agg(F.max(F.coalesce(parse_day(F.col("_before.next_contact")) >= F.to_date("at"), F.lit(False))).alias("early"))
                .groupBy("tenant", "week_start").agg(F.count(F.lit(1)).alias("messaged"), F.count_if("early").alias("too_early")))

    known = entries.select("tenant", F.col("written_at").alias("at")).unionAll(
        sent(message_lists).filter("sent_at is not null").select("tenant", "sent_at"))
    weeks = (known.groupBy("tenant").agg(_monday(F.min("at")).alias("first"), _monday(F.max("at")).alias("last"))
             .select("tenant", F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start")))
    so_far = Window.partitionBy("tenant").orderBy("week_start")
    return (weeks.join(changes, ["tenant", "week_start"], "left").join(messaged, ["tenant", "week_start"], "left")
            .fillna(0, ["known", "held", "messaged", "too_early"])
            .withColumn("held", F.sum("held").over(so_far)).withColumn("due", F.sum("known").over(so_far) - F.col("held"))
            .select("tenant", "week_start", "messaged", "too_early", "held", "due"))


def cohort_retention(master: DataFrame) -> DataFrame:
    """Per tenant and month of first purchase, how many customers buy again in each later month, and for how much."""
    months = (purchases(master).groupBy(*CUSTOMER, F.to_date(F.date_trunc("month", "order_date")).alias("month"))
              .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))
              .withColumn("cohort", F.min("month").over(Window.partitionBy(*CUSTOMER))))
    after = F.months_between("month", "cohort").cast("int")
    bought = (months.groupBy("tenant", "cohort", after.alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")))
    whole = Window.partitionBy("tenant")
    grid = (bought.withColumn("_last", F.max(F.add_months("cohort", F.col("months_after"))).over(whole))
            .filter("months_after = 0")
            .select("tenant", "cohort", F.col("active").alias("customers"),
                    F.explode(F.sequence(F.lit(0), F.months_between("_last", "cohort").cast("int"))).alias("months_after")))
    return (grid.join(bought, ["tenant", "cohort", "months_after"], "left").fillna(0, ["active", "revenue"])
            .select("tenant", "cohort", "months_after", "customers", "active", "revenue",
                    (F.col("active") / F.col("customers")).alias("retention")))


def repeat_intervals(master: DataFrame) -> DataFrame:
    """Per tenant how often each number of days lies between two purchase days of a customer."""
    days = purchases(master).select(*CUSTOMER, F.to_date("order_date").alias("day")).distinct()
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy(*CUSTOMER).orderBy("day")))
    counts = (days.withColumn("days", gap).filter("days is not null")
              .groupBy(*CUSTOMER, "days").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("tenant", "days").agg(F.sum("n").alias("intervals"), F.count(F.lit(1)).alias("customers")))
    up_to = F.sum("intervals").over(Window.partitionBy("tenant").orderBy("days"))
    return counts.select("tenant", "days", "intervals", "customers",
                         (up_to / F.sum("intervals").over(Window.partitionBy("tenant"))).alias("share_up_to"))

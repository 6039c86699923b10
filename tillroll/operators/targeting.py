"""Figures for choosing whom to message and what to offer: customer scores, products bought
next, and phones that messages no longer reach.

One tenant may hold a large share of all customers, and one phone a large share of all rows. Customers
are ranked over ranges of values, not within one task per tenant, and a phone's rows are reduced to one per
product or sending before they are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.phones import phone_key
from tillroll.operators.customers import CUSTOMER, purchases
from tillroll.operators.indexing import ordered_index
from tillroll.operators.outcomes import FINISHED_CODES, RESERVED_CODES, latest_delivery_status, sent

CLASSES = 5


def rfm_scores(profiles: DataFrame) -> DataFrame:
    """Score every customer with a known last order from 1 to 5 on recency, frequency and spend.

    The score is the fifth of the tenant's customers that a customer's figure lies in, counted by those with a smaller
    one; equal figures get equal scores. Only the four least figures of the upper classes are kept per
    tenant, and every customer is compared with them. The row that places a customer's recency carries the
    other figures too, so the customers come from the placed rows and the profiles are computed once.
    """
    figures = {"recency": F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("last_order")),
               "frequency": F.col("orders"), "monetary": F.round("spend", 2)}
    known = (profiles.filter("last_order is not null and tenant is not null")
             .select(*CUSTOMER, *(c.cast("double").alias(name) for name, c in figures.items())))
    placing_recency = F.col("figure") == "recency"
    values = (known.select("*", F.explode(F.array(*(F.struct(F.lit(name).alias("figure"), F.col(name).alias("value"))
                                                    for name in figures))).alias("f")).select("*", "f.*")
              .select(*CUSTOMER, "figure", "value", *(F.when(placing_recency, F.col(name)).alias(name) for name in ("frequency", "monetary"))))
    placed = ordered_index(values, ["value", "phone"], group=["tenant", "figure"], name="smaller", with_group_size="n")
    least = (placed.groupBy("tenant", "figure", "value").agg(F.min("smaller").alias("smaller"), F.first("n").alias("n"))
             .groupBy("tenant").agg(*(F.min(F.when((F.col("figure") == name) & (CLASSES * F.col("smaller") >= i * F.col("n")), F.col("value")))
                                      .alias(f"{name}_{i}") for name in figures for i in range(1, CLASSES))))

    def score(name: str):
        reached = [F.coalesce(F.col(name) >= F.col(f"{name}_{i}"), F.lit(False)).cast("int") for i in range(1, CLASSES)]
        return sum(reached, F.lit(1)).alias(name)

    customers = placed.filter(placing_recency).withColumnRenamed("value", "recency")
    return customers.join(least, "tenant").select(*CUSTOMER, *map(score, figures))


def product_followups(master: DataFrame) -> DataFrame:
    """For each pair of products, how many buyers of the first start with the second later on.

    ``share`` relates them to the buyers of the first, ``lift`` compares that with the share of all customers who have
    the second. A customer counts once per pair, by the first purchase of each product.

    Two products of a customer meet once, for both directions. The starts are dealt out by customer for that, and
    buyers and customers are counted on the same rows, so the master is computed once.
    """
    starts = (purchases(master).filter("product_name is not null")
              .groupBy(*CUSTOMER, F.col("product_name").alias("product")).agg(F.min("order_date").alias("start"))
              .filter("start is not null"))
    # Each customer has one start with the number 1, so these count the tenant's customers.
    number = F.row_number().over(Window.partitionBy(*CUSTOMER).orderBy("start", "product"))
    counts = (starts.withColumn("number", number).groupBy("tenant", "product")
              .agg(F.count("start").alias("buyers"), F.count_if(F.col("number") == 1).alias("firsts")))
    # One row per product is left here, however many customers the tenant has.
    customers = F.sum("firsts").over(Window.partitionBy("tenant"))
    products = counts.select("tenant", "product", "buyers", (F.col("buyers") / customers).alias("rate"))

    later, earlier = (F.count_if(F.expr(f"b.start {sign} a.start")) for sign in "><")
    pairs = (starts.alias("a").join(starts.alias("b"), list(CUSTOMER)).filter("a.product < b.product and a.start != b.start")
             .groupBy("tenant", "a.product", F.col("b.product").alias("other_product")).agg(later.alias("later"), earlier.alias("earlier")))
    others = products.withColumnsRenamed({name: f"other_{name}" for name in ("product", "buyers", "rate")})
    both = F.stack(F.lit(2), "product", "other_product", "buyers", "later", "other_rate",
                   "other_product", "product", "other_buyers", "earlier", "rate")
    share = F.col("followers") / F.col("buyers")
    return (pairs.join(products, ["tenant", "product"]).join(others, ["tenant", "other_product"])
            .select("tenant", both.alias("product", "next_product", "buyers", "followers", "next_rate")).filter("followers > 0")
            .select("tenant", "product", "next_product", "buyers", "followers", share.alias("share"),
                    (share / F.col("next_rate")).alias("lift")))


def undeliverable_phones(message_lists: DataFrame, message_rows: DataFrame, polls: DataFrame) -> DataFrame:
    """Customers whose latest messages all failed, with the number of failures since the last one that arrived.

    Messages without a gateway code, or still waiting, say nothing. Most rows without a
    message id hold '-'; they are dropped before the join with the codes.
    """
    sendings = sent(message_lists).filter("sent_at is not null").select("campaign_id", "tenant", "sent_at")
    messages = (message_rows.filter("msgid != '-'").select("campaign_id", "msgid", phone_key(F.col("phone")).alias("phone"))
                .filter("phone is not null").join(sendings, "campaign_id"))
    codes = latest_delivery_status(polls).filter(~F.col("code").isin(*RESERVED_CODES)).select(
        "msgid", F.col("code").isin(*FINISHED_CODES).alias("arrived"))
    moments = messages.join(codes, "msgid").groupBy(*CUSTOMER, "sent_at").agg(
        F.max("arrived").alias("arrived"), F.count_if(~F.col("arrived")).alias("failed"))
    last = F.max(F.when(F.col("arrived"), F.col("sent_at"))).over(Window.partitionBy(*CUSTOMER))
    return (moments.withColumn("last_finished", last).filter("failed > 0 and (last_finished is null or sent_at > last_finished)")
            .groupBy(*CUSTOMER).agg(F.sum("failed").alias("failures"), F.min("sent_at").alias("first_failure"),
                                    F.first("last_finished").alias("last_finished")))

"""Approximate figures for dashboards and for picking segment thresholds.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna quantile
summary), which aggregate map-side and never gather a group's values in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (1 %: 5 % is five sigma).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000
SPEND_LEVELS = (0.5, 0.9, 0.99)


def approx_distinct_customers(master: DataFrame, uploads: DataFrame) -> DataFrame:
    """Estimated distinct customer keys per tenant and channel (null channel is a value)."""
    rows = master.filter(F.col("phone").isNotNull()).join(uploads.select("upload_id", "channel"), "upload_id", "left")
    return rows.groupBy("tenant", "channel").agg(
        F.approx_count_distinct("phone", DISTINCT_RSD).cast("double").alias("customers_est"))


def approx_spend_quantiles(master: DataFrame, levels: Sequence[float] = SPEND_LEVELS) -> DataFrame:
    """Approximate quantiles of total spend per customer, per tenant."""
    spend = (master.filter(F.col("phone").isNotNull()).groupBy("tenant", "phone")
             .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("spend")))
    qs = spend.groupBy("tenant").agg(
        F.percentile_approx("spend", list(levels), QUANTILE_ACCURACY).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in levels]).alias("q"), F.col("_v").alias("value"))
    return qs.select("tenant", F.inline(pairs)).select("tenant", F.col("q").cast("double"),
                                                       F.col("value").cast("double"))


def tenant_overview(uploads: DataFrame, lines: DataFrame, master: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per tenant: uploads, rejected uploads, master rows, customers, orders, revenue and
    customers with at least two distinct order dates."""
    ups = uploads.groupBy("tenant").agg(F.count(F.lit(1)).alias("uploads"))
    rej = (uploads.select("upload_id", "tenant").join(rejected, "upload_id", "left_semi")
           .groupBy("tenant").agg(F.count(F.lit(1)).alias("rejected")))
    per_cust = (master.filter(F.col("phone").isNotNull())
                .groupBy("tenant", "phone").agg(F.count_distinct("order_date").alias("_d")))
    cust = per_cust.groupBy("tenant").agg(F.count(F.lit(1)).alias("customers"),
                                          F.sum("_d").alias("orders"),
                                          F.count_if(F.col("_d") >= 2).alias("repeat_customers"))
    rows = master.groupBy("tenant").agg(F.count(F.lit(1)).alias("rows"),
                                        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))
    out = ups.join(rej, "tenant", "left").join(rows, "tenant", "left").join(cust, "tenant", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return out.select("tenant", z("uploads"), z("rejected"), z("rows"), z("customers"), z("orders"),
                      F.coalesce(F.col("revenue"), F.lit(0.0)).cast("double").alias("revenue"), z("repeat_customers"))

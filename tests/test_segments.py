"""Segment rules on small made-up order rows (phones and amounts invented for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import segments as seg
from tillroll.plans import segment_jobs

AS_OF = "2019-07-01 00:00:00"
D = dt.datetime


def rows(spark, data):
    return spark.createDataFrame(
        [(t, i, i, p, b, pr, d, a) for i, (t, p, b, pr, d, a) in enumerate(data)],
        "tenant string, upload_id bigint, line_no int, phone string, buyer_name string, product_name string, "
        "order_date timestamp_ntz, amount double")


def kept(df, rules):
    return sorted({(r.tenant, r.phone) for r in seg.segment(df, rules).collect()})


@pytest.fixture
def orders(spark):
    cutoff = D(2019, 6, 21)  # as_of minus 10 days
    return rows(spark, [
        ("t1", "1", "Ann", "Tea", cutoff, 100.0),
        ("t1", "1", "Ann", "Tea", D(2019, 6, 1), 50.0),
        ("t1", "2", "Bo", "Mochi", D(2019, 6, 25), 800.0),
        ("t1", "2", "Bo", "Mochi", D(2019, 6, 25), None),
        ("t1", "3", "Cy", "Soap", D(2019, 1, 1), 1000.0),
        ("t1", "3", "Cy", "Soap", None, 5.0),
        ("t2", "1", "Ann", "Tea", D(2019, 6, 30), 10.0),
        ("t1", None, "Nil", "Tea", D(2019, 6, 30), 10.0),
        ("t1", "4", "Dee", None, None, None),
    ])


def test_recency_truth_table(orders):
    # Customer 1 has an order exactly on the cutoff and one before it.
    assert kept(orders, [seg.Recency("bigger", 10, AS_OF)]) == [("t1", "1"), ("t1", "3")]
    assert kept(orders, [seg.Recency("biggerAnd", 10, AS_OF)]) == [("t1", "3")]
    assert kept(orders, [seg.Recency("equal", 10, AS_OF)]) == [("t1", "2"), ("t1", "3"), ("t2", "1")]
    assert kept(orders, [seg.Recency("smaller", 10, AS_OF)]) == [("t1", "2"), ("t2", "1")]
    assert kept(orders, [seg.Recency("smallerAnd", 10, AS_OF)]) == [("t1", "2"), ("t2", "1")]


def test_recency_drops_undated_rows(orders):
    out = seg.segment(orders, [seg.Recency("bigger", 10, AS_OF)])
    assert out.filter(F.col("order_date").isNull()).count() == 0


def test_order_count_counts_distinct_dates(orders):
    # Customer 2 has two lines of one order: one date.
    assert kept(orders, [seg.OrderCount("equal", 1)]) == [("t1", "2"), ("t1", "3"), ("t2", "1")]
    assert kept(orders, [seg.OrderCount("smaller", 5)]) == [("t1", "1"), ("t1", "2"), ("t1", "3"), ("t2", "1")]


def test_single_order_spend_strict_and_swapped(orders):
    assert kept(orders, [seg.SingleOrderSpend(100.0, 800.0)]) == []
    assert kept(orders, [seg.SingleOrderSpend(99.0, 801.0)]) == [("t1", "1"), ("t1", "2")]
    assert kept(orders, [seg.SingleOrderSpend(801.0, 99.0)]) == [("t1", "1"), ("t1", "2")]
    assert kept(orders, [seg.SingleOrderSpend(60.0)]) == [("t1", "1"), ("t2", "1")]


def test_total_spend_strict_not_swapped(orders):
    # Totals: t1/1 150, t1/2 800, t1/3 1005, t1/4 0 (only nulls), t2/1 10.
    assert kept(orders, [seg.TotalSpend(150.0, 1005.0)]) == [("t1", "2")]
    assert kept(orders, [seg.TotalSpend(149.0, 1006.0)]) == [("t1", "1"), ("t1", "2"), ("t1", "3")]
    assert kept(orders, [seg.TotalSpend(1006.0, 149.0)]) == []
    assert kept(orders, [seg.TotalSpend(-1.0, 1.0)]) == [("t1", "4")]


def test_product_rule_left_fold_and_absent_product(orders):
    # smaller 3 never matches a product the customer never bought.
    assert kept(orders, [seg.ProductCount([("Soap", "smaller", 3)])]) == [("t1", "3")]
    terms = [("Tea", "biggerAnd", 1), ("Mochi", "equal", 2), ("Soap", "bigger", None)]
    # (Tea or Mochi) and Soap: nobody has both.
    assert kept(orders, [seg.ProductCount(terms, ["or", "and"])]) == []
    # (Tea and Mochi) or Soap
    assert kept(orders, [seg.ProductCount(terms, ["and", "or"])]) == [("t1", "3")]


def test_include_exclude_partition_customers(orders):
    for column, op, value in [("product_name", "similar", "^T"), ("amount", "bigger", "100"),
                              ("order_date", "smallerAnd", "2019-06-01"), ("buyer_name", "equal", "Bo")]:
        inc = set(kept(orders, [seg.IncludeAny(column, op, value)]))
        exc = set(kept(orders, [seg.ExcludeAny(column, op, value)]))
        everyone = set(kept(orders, [seg.TotalSpend(-1e18, 1e18)]))
        assert inc.isdisjoint(exc) and inc | exc == everyone, (column, op, value)


def test_rule_order_does_not_matter(orders):
    a = [seg.Recency("bigger", 10, AS_OF), seg.TotalSpend(0.0, 2000.0), seg.IncludeAny("product_name", "similar", "a")]
    assert kept(orders, a) == kept(orders, list(reversed(a)))


def test_build_segment_computes_the_master_once(spark, orders, monkeypatch):
    computed = spark.sparkContext.accumulator(0)

    def count(row):
        computed.add(1)
        return row

    master = spark.createDataFrame(orders.rdd.map(count), orders.schema)
    monkeypatch.setattr(segment_jobs, "master_of", lambda spark, base: master)
    got = segment_jobs.build_segment(spark, "", AS_OF, days=10, n=0, lo=0.0, hi=5000.0).collect()
    assert sorted((r.position, r.phone, r.amount) for r in got) == [(0, "3", 1000.0), (1, "1", 50.0), (2, "1", 100.0)]
    assert computed.value == orders.count()


def _exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange"), plan


def test_exchange_count_constant_in_rules(spark, orders):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        one, _ = _exchanges(seg.segment(orders, [seg.TotalSpend(0.0, 10.0)]))
        many, plan = _exchanges(seg.segment(orders, [
            seg.TotalSpend(0.0, 10.0), seg.OrderCount("bigger", 1), seg.SingleOrderSpend(1.0, 5.0),
            seg.ProductCount([("Tea", "bigger", 0), ("Soap", "smaller", 3)], ["or"]),
            seg.IncludeAny("buyer_name", "similar", "A"), seg.ExcludeAny("amount", "bigger", "5"),
            seg.Recency("smaller", 400, AS_OF), seg.OrderCount("smaller", 9)]))
        assert one == many
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_customer_profile(spark, orders):
    prof = {(r.tenant, r.phone): r for r in seg.customer_profile(orders, AS_OF).collect()}
    c3 = prof[("t1", "3")]
    assert (c3.orders, c3.spend, c3.best_order, c3.products, c3.days_since_last) == (1, 1005.0, 1000.0, 1, 181)
    c4 = prof[("t1", "4")]
    assert (c4.orders, c4.spend, c4.best_order, c4.products, c4.days_since_last) == (0, 0.0, None, 0, None)

import random

from pyspark.sql import functions as F

from tillroll.operators.indexing import ordered_index


def test_positions_match_sorted_order_with_skew_and_nulls(spark):
    rnd = random.Random(7)
    data = []
    for i in range(3000):
        g = "hot" if i % 3 else rnd.choice(["a", "b", None, "c"])
        data.append((g, rnd.choice([None, rnd.randint(0, 50)]), i))
    df = spark.createDataFrame(data, "g string, v int, id int")
    out = ordered_index(df, ["v", "id"], group=["g"], with_group_size="n", partitions=7).collect()
    by_group = {}
    for g, v, i in data:
        by_group.setdefault(g, []).append((v is None, v if v is not None else 0, i))
    expected = {}
    for g, items in by_group.items():
        for pos, (_, _, i) in enumerate(sorted(items)):
            expected[i] = (pos, len(items))
    assert len(out) == len(data)
    for r in out:
        assert (r.position, r.n) == expected[r.id]


def test_global_positions_are_dense(spark):
    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000)
    out = ordered_index(df, ["k"], partitions=5)
    rows = sorted((r.k, r.position) for r in out.collect())
    assert [p for _, p in rows] == list(range(1000))


def test_hot_group_spreads_over_tasks(spark):
    # 90 % of the rows belong to one list; its positions must not be numbered in one task.
    df = spark.range(0, 20000).withColumn("g", F.when(F.col("id") % 10 == 0, F.lit("small")).otherwise(F.lit("hot")))
    out = ordered_index(df, ["id"], group=["g"], partitions=8)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert len(sizes) >= 6 and max(sizes) <= 2 * (20000 / len(sizes))
    hot = sorted((r.id, r.position) for r in out.filter(F.col("g") == "hot").collect())
    assert [p for _, p in hot] == list(range(len(hot)))

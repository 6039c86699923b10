"""Customer scores, follow-up products and unreachable phones, on rows written by hand."""

import datetime as dt

from tillroll.operators import targeting


def when(text):
    return dt.datetime.fromisoformat(text)


def test_scores_count_smaller_figures_of_the_tenant(spark):
    days = [1, 1, 2, 3, 4, 5, 6, 7, 8, 9]  # the first two are equal
    rows = [("t", str(i), when(f"2019-01-{d:02}"), 3, 10.001 if i < 9 else 10.009) for i, d in enumerate(days)]
    rows += [("t", "unknown", None, 9, 99.0), ("u", "0", when("2018-01-01"), 1, 0.0)]
    profiles = spark.createDataFrame(rows, "tenant string, phone string, last_order timestamp_ntz, orders bigint, spend double")
    got = {(r.tenant, r.phone): tuple(r)[2:] for r in targeting.rfm_scores(profiles).collect()}
    expected = {("t", str(i)): (1 + 5 * sum(x < d for x in days) // 10, 1, 5 if i == 9 else 1) for i, d in enumerate(days)}
    assert got == expected | {("u", "0"): (1, 1, 1)}
    assert targeting.rfm_scores(profiles.limit(0)).count() == 0


def test_scores_compute_the_profiles_once(spark):
    profiles = spark.range(20).selectExpr("'t' tenant", "string(id) phone", "timestamp_ntz '2019-01-01' last_order", "id orders", "double(id) spend")
    leaves = targeting.rfm_scores(profiles)._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert {leaves.apply(i).nodeName() for i in range(leaves.size())} == {"InMemoryRelation"}


def test_scores_keep_repeated_profiles_and_leave_out_unknown_tenants(spark):
    one, two = when("2019-01-01"), when("2019-01-02")
    rows = [("t", "1", one, 1, 5.0), ("t", "1", one, 1, 5.0), ("t", "2", two, 2, None), ("t", None, two, None, 7.0), (None, "3", two, 1, 1.0)]
    profiles = spark.createDataFrame(rows, "tenant string, phone string, last_order timestamp_ntz, orders bigint, spend double")
    got = sorted((tuple(r)[1:] for r in targeting.rfm_scores(profiles).collect()), key=str)
    assert got == [("1", 1, 1, 1), ("1", 1, 1, 1), ("2", 3, 3, 1), (None, 3, 1, 3)]


def test_followups_count_first_purchases(spark):
    rows = [("1", "tea", 1), ("1", "cup", 2), ("1", "tea", 3),  # buying tea again makes no follow-up of the cup
            ("2", "tea", 5), ("2", "cup", 5),                   # both at the same moment
            ("3", "cup", 1), ("3", "tea", 2), ("4", "tea", 1), ("5", None, 1), (None, "cup", 9)]
    master = spark.createDataFrame([("t", p, name, when(f"2019-01-0{d}")) for p, name, d in rows],
                                   "tenant string, phone string, product_name string, order_date timestamp_ntz")
    got = {tuple(r)[1:5]: (round(r.share, 6), round(r.lift, 6)) for r in targeting.product_followups(master).collect()}
    assert got == {("tea", "cup", 4, 1): (0.25, 0.333333), ("cup", "tea", 3, 1): (0.333333, 0.333333)}


def test_followups_compute_the_master_once(spark):
    master = spark.range(20).selectExpr("'t' tenant", "string(id % 5) phone", "string(id % 3) product_name", "timestamp_ntz '2019-01-01' order_date")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = targeting.product_followups(master)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("Range (") == 1


def test_followups_of_repeated_and_unknown_rows(spark):
    rows = [("t", "1", "tea", 1), ("t", "1", "tea", 1), ("t", "1", "cup", 2), ("t", "1", "", 3), ("t", "2", "cup", None), (None, "1", "tea", 1), (None, "1", "cup", 2),
            ("u", "1", "cup", 4), ("u", "1", "tea", 5), ("u", "2", "tea", 4), ("u", "2", "cup", 5)]
    master = spark.createDataFrame([(t, p, name, d and when(f"2019-01-0{d}")) for t, p, name, d in rows],
                                   "tenant string, phone string, product_name string, order_date timestamp_ntz")
    got = {tuple(r) for r in targeting.product_followups(master).collect()}
    assert got == {("t", "tea", "cup", 1, 1, 1.0, 1.0), ("t", "tea", "", 1, 1, 1.0, 1.0), ("t", "cup", "", 1, 1, 1.0, 1.0),
                   ("u", "cup", "tea", 2, 1, 0.5, 0.5), ("u", "tea", "cup", 2, 1, 0.5, 0.5)}


def test_failures_count_from_the_last_message_that_arrived(spark):
    lists = spark.createDataFrame([(c, "t", "sent", when(f"2019-01-0{d}")) for c, d in (("a", 1), ("b", 2), ("c", 3))]
                                  + [("d", "t", "sent", None), ("e", "t", "draft", when("2019-01-09"))],
                                  "campaign_id string, tenant string, send_status string, sent_at timestamp_ntz")
    sent = [  # campaign, phone, message id, code
        ("a", "0911", "m1", "5"), ("b", "911.0", "m2", "1"), ("c", "911", "m3", "8"), ("c", "911", "m4", "5"),
        ("a", "912", "m5", "5"), ("b", "912", "m6", "0"), ("c", "912", "-", "5"),
        ("a", "913", "m7", "5"), ("b", "913", "m8", "4"), ("d", "914", "m9", "5"), ("e", "914", "m10", "5"), ("a", "n/a", "m11", "5"),
        ("a", "915", None, "5")]
    rows = spark.createDataFrame([r[:3] for r in sent], "campaign_id string, phone string, msgid string")
    polls = spark.createDataFrame([(m, when("2019-02-01"), f"{m}\t{code}\tx") for _, _, m, code in sent],
                                  "msgid string, polled_at timestamp_ntz, reply string")
    got = {tuple(r)[1:] for r in targeting.undeliverable_phones(lists, rows, polls).collect()}
    assert got == {("911", 2, when("2019-01-03"), when("2019-01-02")), ("912", 1, when("2019-01-01"), None)}

"""Labels, delivery status and the ledger on made-up rows (phones and ids invented for the test)."""

import datetime as dt

from tillroll.operators import ledger, outcomes

D = dt.datetime


def test_latest_delivery_status_ties_and_unusable(spark):
    polls = spark.createDataFrame([
        ("m1", D(2019, 1, 1), "m1\t0\t5"), ("m1", D(2019, 1, 3), "m1\t1\t5"), ("m1", D(2019, 1, 3), "m1\t4\t5"),
        ("m1", D(2019, 1, 9), ""), ("m1", D(2019, 1, 9), None), ("m2", D(2019, 1, 1), "broken"),
        ("m3", D(2019, 1, 1), "m3\t8")], "msgid string, polled_at timestamp_ntz, reply string")
    got = {r.msgid: (r.code, r.polls) for r in outcomes.latest_delivery_status(polls).collect()}
    assert got == {"m1": ("4", 5), "m3": ("8", 1)}


def test_labels_purchase_beats_click(spark):
    lists = spark.createDataFrame([("c1", "t", "sent", D(2019, 1, 1)), ("c2", "t", "not_sent", None)],
                                  "campaign_id string, tenant string, send_status string, sent_at timestamp_ntz")
    rows = spark.createDataFrame([
        ("c1", 0, "0911", None), ("c1", 1, "912", "clicked"), ("c1", 2, "913.0", "500.0"), ("c1", 3, "914", None),
        ("c1", 4, "0911", None), ("c2", 0, "0911", None)],
        "campaign_id string, line_no int, phone string, user_label string")
    traffic = spark.createDataFrame([
        (D(2019, 1, 2), "cx-c1 / vip-190101-911", "1", "1", "0", "0", "0.0"),
        (D(2019, 1, 3), "cx-c1 / vip-190101-0911", "1", "2", "0", "1", "120.0"),
        (D(2019, 1, 4), "cx-c1 / vip-190101-912", "1", "2", "0", "0", "0.0"),
        (D(2019, 1, 2), "cx-c1 / vip-190101-913", "1", "1", "0", "0", "0.0"),
        (D(2019, 1, 1), "google / organic", "9", "9", "0", "0", "0.0")],
        "fetched_at timestamp_ntz, source_medium string, users string, visits string, conv_rate string, "
        "transactions string, revenue string")
    got = {(r.campaign_id, r.line_no): r.label for r in outcomes.label_recipients(rows, lists, traffic).collect()}
    assert got == {("c1", 0): "120.0", ("c1", 1): "clicked", ("c1", 2): "clicked", ("c1", 3): "not_clicked",
                   ("c1", 4): "120.0"}
    labels = outcomes.label_recipients(rows, lists, traffic)
    k = outcomes.campaign_kpis(labels, lists).first()
    assert (k.clicked, k.not_clicked, k.transactions, k.revenue) == (2, 1, 2, 240)


def test_current_ledger_and_updates(spark):
    hist = spark.createDataFrame([
        ("t", "0911", "clicked", "2019-07-03", D(2019, 1, 1)), ("t", "911", "not_clicked", "2019-07-09 00:00:00", D(2019, 2, 1)),
        ("t", "911.0", "clicked", None, D(2019, 2, 1)), ("t", "-", "x", None, D(2019, 3, 1)),
        ("t", "922", None, "bad", D(2019, 1, 1))],
        "tenant string, phone string, user_label string, next_contact string, written_at timestamp_ntz")
    cur = {r.phone: (r.user_label, str(r.next_contact) if r.next_contact else None)
           for r in ledger.current_ledger(hist).collect()}
    assert cur == {"911": ("not_clicked", "2019-07-09"), "922": (None, None)}
    current = ledger.current_ledger(hist)
    recips = spark.createDataFrame([("t", "0922"), ("t", "0922.0"), ("t", "n/a")], "tenant string, phone string")
    seeded = {r.phone: (r.label, str(r.next_contact)) for r in ledger.seed_ledger(current, recips, "2019-07-01").collect()}
    assert seeded == {"911": ("not_clicked", "2019-07-09"), "922": ("not_clicked", "2019-07-11")}
    lv = {r.phone: (r.level, r.factor) for r in ledger.engagement_level(current).collect()}
    assert lv == {"911": ("C", 0.6), "922": (None, 0.0)}

"""Campaign building and gateway replies on made-up rows (phones, ids and reply texts are
invented for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators import campaign

CRLF = "\r\n"


def test_parse_replies(spark):
    reply = ("[0900000001]" + CRLF + "msgid=0000000001" + CRLF + "statuscode=1" + CRLF
             + "[0900000002]" + CRLF + "msgid=00000000Z9XX" + CRLF + "statuscode=1" + CRLF
             + "[900000003]" + CRLF + "msgid=0000000003" + CRLF
             + "[0900000001]" + CRLF + "msgid=9999999999" + CRLF + "AccountPoint=5")
    df = spark.createDataFrame([("c1", 0, reply)], "campaign_id string, batch_no int, reply string")
    got = {r.phone: r.msgid for r in campaign.parse_replies(df).collect()}
    assert got["0900000001"] == "0000000001"
    assert got["0900000002"] == CRLF + "msgid=00000000Z9XX" + CRLF + "statuscode=1" + CRLF
    assert got["900000003"] == "0000000003"
    assert len(got) == 3


def test_attach_msgids_highest_batch_and_spelling(spark):
    parsed = spark.createDataFrame(
        [("c1", 0, "0900000001", "AAAAAAAAAA"), ("c1", 2, "0900000001", "BBBBBBBBBB"),
         ("c1", 1, "900000002", "CCCCCCCCCC"), ("c2", 0, "0900000003", "DDDDDDDDDD")],
        "campaign_id string, batch_no int, phone string, msgid string")
    rows = spark.createDataFrame(
        [("c1", 0, "900000001"), ("c1", 1, "0900000001"), ("c1", 2, "0900000002"), ("c1", 3, "900000002"),
         ("c1", 4, None), ("c2", 0, "900000003")], "campaign_id string, line_no int, phone string")
    got = {(r.campaign_id, r.line_no): r.new_msgid for r in campaign.attach_msgids(rows, parsed).collect()}
    assert got == {("c1", 0): "BBBBBBBBBB", ("c1", 1): "BBBBBBBBBB", ("c1", 2): "-", ("c1", 3): "CCCCCCCCCC",
                   ("c1", 4): "-", ("c2", 0): "DDDDDDDDDD"}


def test_tracking_link_and_short_codes(spark):
    segs = spark.createDataFrame(
        [(1, 0, "Ann", "912000001"), (1, 1, "Ann again", "912000001"), (1, 2, "Bo", "0912000002"), (1, 3, "Nil", None)],
        "segment_id long, line_no int, buyer_name string, phone string")
    lists = spark.createDataFrame(
        [("cid1", 1, dt.datetime(2019, 5, 18, 9, 0), "vip club", "Tea Week", "https://shop.example.com/sale?ref=sms", "Hi "),
         ("cid2", 1, dt.datetime(2019, 5, 19, 9, 0), "  ", None, "https://shop.example.com/", "Yo ")],
        "campaign_id string, segment_id long, created_at timestamp_ntz, medium string, campaign_name string, "
        "base_url string, body_text string")
    out = campaign.build_messages(segs, lists, "https://s.example/").collect()
    by = {(r.campaign_id, r.phone): r for r in out}
    assert len(out) == 4
    assert by[("cid1", "912000001")].line_no == 0
    assert by[("cid1", "912000001")].link == ("https://shop.example.com/sale?ref=sms&utm_source=cx-cid1"
                                              "&utm_campaign=TeaWeek&utm_medium=vipclub-190518-912000001")
    assert by[("cid2", "0912000002")].link == ("https://shop.example.com/?utm_source=cx-cid2"
                                               "&utm_medium=190519-0912000002")
    r = by[("cid2", "0912000002")]
    assert r.message == "Yo https://s.example/" + r.short_code
    df = spark.createDataFrame([(x.link, x.short_code) for x in out], "link string, short_code string")
    assert campaign.short_code_collisions(df).count() == 0


def test_dispatch_plan_laws(spark):
    rows = spark.createDataFrame([("c", i, f"09{i:08d}", "m") for i in range(23)] + [("d", 0, "0911", "m")],
                                 "campaign_id string, line_no int, phone string, message string")
    plan = campaign.dispatch_plan(rows, after_h=1, gap_h=2, batch=5).collect()
    sizes = {}
    for r in plan:
        sizes.setdefault((r.campaign_id, r.batch), 0)
        sizes[(r.campaign_id, r.batch)] += 1
        assert r.delay_seconds == (1 + r.batch * 2) * 3600
    assert [sizes[("c", b)] for b in range(5)] == [5, 5, 5, 5, 3]
    single = campaign.dispatch_plan(rows, after_h=3, gap_h=2, batch=None).collect()
    assert {(r.batch, r.delay_seconds) for r in single} == {(0, 3 * 3600)}
    rec = campaign.gateway_records(campaign.dispatch_plan(rows, 1, 2, 5)).filter(F.col("campaign_id") == "d").first()
    assert rec.record == "[0911]\ndstaddr=0911\nsmbody=m\ndlvtime=3600\n"


def test_no_task_holds_all_message_ids(spark):
    rows = spark.createDataFrame([("c", 0, "0911")], "campaign_id string, line_no int, phone string")
    replies = spark.createDataFrame([("c", 0, "[0911]" + CRLF + "msgid=0000000001" + CRLF)], "campaign_id string, batch_no int, reply string")
    out = campaign.attach_msgids(rows, campaign.parse_replies(replies))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    assert plan.rindex("REPARTITION_BY_COL") > plan.rindex("Generate")  # replies are dealt out before they are cut
    assert [r.new_msgid for r in out.collect()] == ["0000000001"]

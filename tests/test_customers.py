"""Customer behaviour and the audit of uploads, on rows written by hand."""

import datetime as dt

from tillroll.operators import audit, customers, mapping


def when(text):
    return dt.datetime.fromisoformat(text)


def master(spark, rows):
    return spark.createDataFrame([("t", p, when(d), a) for p, d, a in rows],
                                 "tenant string, phone string, order_date timestamp_ntz, amount double")


def lists(spark, rows):
    return spark.createDataFrame([(c, "t", "sent", when(d) if d else None) for c, d in rows],
                                 "campaign_id string, tenant string, send_status string, sent_at timestamp_ntz")


def recipients(spark, rows):
    return spark.createDataFrame(rows, "campaign_id string, phone string")


def test_orders_go_to_the_last_campaign_before_them(spark):
    orders = master(spark, [
        ("912", "2019-01-05 10:00:00", 5.0), ("912", "2019-01-05 10:00:00", 2.0),  # one order of two lines
        ("912", "2019-01-08 00:00:00", 1.0),   # after the second campaign
        ("912", "2019-01-18 00:00:00", 9.0),   # exactly ten days after it: too late
        ("912", "2018-12-31 23:59:59", 9.0),   # before any
        ("913", "2019-01-10 23:59:59", None)])
    sent = lists(spark, [("a", "2019-01-01 00:00:00"), ("b", "2019-01-08 00:00:00"), ("c", "2019-01-08 00:00:00"), ("d", None)])
    rows = recipients(spark, [("a", "0912"), ("a", "912.0"), ("a", "913"), ("b", "912"), ("c", "912"), ("c", "n/a"), ("d", "912")])
    got = {r.campaign_id: tuple(r)[2:] for r in customers.campaign_sales(orders, sent, rows).collect()}
    assert got == {"a": (2, 2, 2, 7.0), "b": (1, 0, 0, 0.0), "c": (1, 1, 1, 1.0)}


def test_contact_pressure_counts_every_week(spark):
    ledger = spark.createDataFrame([
        ("t", "0912", "not_clicked", "2019-01-21", when("2019-01-07 00:00:00")),  # a Monday: not yet known then
        ("t", "912", "clicked", "2019-01-25", when("2019-02-05 08:00:00")),
        ("t", "913", None, None, when("2019-01-09 08:00:00")), ("t", "-", None, None, when("2018-01-01 00:00:00"))],
        "tenant string, phone string, user_label string, next_contact string, written_at timestamp_ntz")
    sent = lists(spark, [("a", "2019-01-07 00:00:00"), ("b", "2019-01-21 12:00:00"), ("c", "2019-01-23 12:00:00")])
    rows = recipients(spark, [("a", "912"), ("b", "912"), ("b", "914"), ("c", "912"), ("c", "913")])
    got = [(str(r.week_start), *tuple(r)[2:]) for r in customers.contact_pressure(ledger, sent, rows).orderBy("week_start").collect()]
    assert got == [("2019-01-07", 1, 0, 0, 0), ("2019-01-14", 0, 0, 1, 1), ("2019-01-21", 3, 1, 1, 1),
                   ("2019-01-28", 0, 0, 0, 2), ("2019-02-04", 0, 0, 0, 2)]


def test_cohorts_hold_months_without_orders(spark):
    rows = master(spark, [("1", "2019-01-31 10:00:00", 5.0), ("1", "2019-03-01 00:00:00", 2.0), ("2", "2019-01-01 00:00:00", None),
                          ("3", "2019-03-05 00:00:00", 4.0), (None, "2019-09-01 00:00:00", 4.0)])
    got = sorted((str(r.cohort), *tuple(r)[2:]) for r in customers.cohort_retention(rows).collect())
    assert got == [("2019-01-01", 0, 2, 2, 5.0, 1.0), ("2019-01-01", 1, 2, 0, 0.0, 0.0), ("2019-01-01", 2, 2, 1, 2.0, 0.5),
                   ("2019-03-01", 0, 1, 1, 4.0, 1.0)]


def test_repeat_intervals(spark):
    rows = master(spark, [("1", "2019-01-01 10:00:00", 1.0), ("1", "2019-01-01 20:00:00", 1.0), ("1", "2019-01-03 01:00:00", 1.0),
                          ("1", "2019-01-05 01:00:00", 1.0), ("2", "2019-01-01 00:00:00", 1.0), ("2", "2019-01-11 00:00:00", 1.0),
                          ("3", "2019-01-01 00:00:00", 1.0)])
    assert sorted(tuple(r) for r in customers.repeat_intervals(rows).collect()) == [("t", 2, 2, 1, 2 / 3), ("t", 10, 1, 1, 1.0)]


def test_lines_carry_all_their_faults(spark):
    raw = [  # phone, date, total, price, quantity
        ("0912", "2019-01-02 10:00:00", "0.3", "0.1", "3"),
        ("0912", "2019-01-02 10:00:00", "0.30000000000000001", "0.1", "3"),
        ("+886912", "n/a", "1,280", "640", "2"),
        ("0912", "2018-12-31 10:00:00", "5.00", " 2.5 ", "+2."),
        ("0912", "2019-01-02 10:00:00", "7", None, "2")]
    orders = spark.createDataFrame([(1, i, *r) for i, r in enumerate(raw)] + [(1, 2, *raw[2])],
                                   "upload_id bigint, line_no int, phone string, day string, line_total string, unit_price string, quantity string")
    maps = spark.createDataFrame([(i, "t", 1, role, c) for i, (role, c) in enumerate(
        [("phone", "phone"), ("order_date", "day"), ("amount", "line_total")])],
        "map_no bigint, tenant string, upload_id bigint, role string, source_column string")
    files = spark.createDataFrame([(1, "t", when("2019-01-01"), None), (2, "t", None, None)],
                                  "upload_id bigint, tenant string, period_start timestamp_ntz, period_end timestamp_ntz")
    faults = audit.line_faults(mapping.canonical_lines(orders, maps, files, audit.TOTAL_COLUMNS), files)
    assert {r.line_no: r.faults for r in audit.quarantine(faults).collect()} == {
        1: ["bad_total"], 2: ["bad_phone", "bad_date", "bad_amount"], 3: ["out_of_period"]}
    assert sorted(tuple(r) for r in audit.audit_uploads(faults, files).collect()) == [
        (1, "t", 5, 1, 1, 1, 1, 1, 1, 3), (2, "t", 0, 0, 0, 0, 0, 0, 0, 0)]

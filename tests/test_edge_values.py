"""Values at the edge of what the tables may hold, with results written by hand."""

from tillroll.functions.phones import is_digits
from tillroll.operators import ingest, segments

LINE = ("tenant string, upload_id bigint, line_no int, phone string, phone_text string, buyer_name string, "
        "product_name string, date_text string, order_date timestamp_ntz, amount_text string, amount double")


def line(upload_id, line_no, phone="912", amount=5.0, phone_text=None):
    return ("t", upload_id, line_no, phone, phone_text or phone, "Ann", "Tea", "2019-01-01", None, str(amount), amount)


def test_a_trailing_line_break_is_no_digit(spark):
    df = spark.createDataFrame([("123",), ("123\n",), ("",), ("12a",), (None,)], "v string")
    assert [r[0] for r in df.select(is_digits(df.v)).collect()] == [True, False, False, False, None]


def test_first_line_wins_among_large_upload_ids(spark):
    rows = [line(2**62, 3), line(2**62, 2**31 - 1), line(2**40 + 5, 7), line(2**62 + 1, 0), line(2**62, 0, amount=6.0)]
    master = ingest.build_master(spark.createDataFrame(rows, LINE))
    assert sorted((r.amount, r.upload_id, r.line_no) for r in master.collect()) == [(5.0, 2**40 + 5, 7), (6.0, 2**62, 0)]


def test_one_bad_phone_rejects_the_upload(spark):
    rows = [line(1, 0), line(1, 1, phone_text="91-2"), line(2, 0, phone="913"), line(3, 0, phone="914", phone_text="914\n")]
    assert [r.upload_id for r in ingest.build_master(spark.createDataFrame(rows, LINE)).collect()] == [2]


def test_order_without_amounts_counts_as_zero_spend(spark):
    rows = spark.sql("select 't' tenant, '912' phone, timestamp_ntz'2019-01-01 00:00:00' order_date, cast(null as double) amount")
    assert segments.segment(rows, [segments.SingleOrderSpend(-5, 5)]).count() == 1
    assert segments.segment(rows, [segments.SingleOrderSpend(1, 5)]).count() == 0

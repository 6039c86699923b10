import math

from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_day, parse_decimal, parse_integer, parse_order_time
from tillroll.functions.phones import digits_key, phone_key, send_phone, with_leading_zero
from tillroll.functions.special import hyp2f1, log_gamma, np_log_gamma, series_terms
from tillroll.functions.text import percent_encode


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_phone_key_spellings(spark):
    # Phone numbers below are made up for the test.
    values = ["0912345678", "912345678", "912345678.0", " 0912345678 ", "0", None, "A912345678",
              "0912-345-678", "+886912345678", "０９１２", "", "912345678.0.0", "00"]
    got = {r.v: (r.k, r.s) for r in one_col(spark, values)
           .select("v", phone_key(F.col("v")).alias("k"), send_phone(phone_key(F.col("v"))).alias("s")).collect()}
    assert got["0912345678"] == ("912345678", "0912345678")
    assert got["912345678"][0] == got["912345678.0"][0] == got[" 0912345678 "][0] == "912345678"
    for bad in ["0", None, "A912345678", "0912-345-678", "+886912345678", "０９１２", "", "00"]:
        assert got[bad] == (None, None), bad
    assert got["912345678.0.0"] == (None, None)


def test_phone_key_is_idempotent(spark):
    df = one_col(spark, ["0912", "912.0", "000100", " 7 "])
    rows = df.select(phone_key(F.col("v")).alias("k")).select("k", phone_key(F.col("k")).alias("k2")).collect()
    assert all(r.k == r.k2 for r in rows)


def test_digits_and_leading_zero(spark):
    rows = one_col(spark, ["0912", "912", "x1", None]).select(
        digits_key(F.col("v")).alias("k"), with_leading_zero(F.col("v")).alias("z")).collect()
    assert [r.k for r in rows] == ["912", "912", None, None]
    assert [r.z for r in rows] == ["0912", "0912", "0x1", None]


def test_order_time_layouts(spark):
    values = ["2018-02-21 22:00:58", "2018-03-28T17:58:58", "9/6/16 23:18", "2016/9/6", " 2016/9/6 ",
              "2018-02-30 10:00:00", "2018-2-21 22:00:58", "n/a", "", None, "13/40/16 1:00", "99/1/1"]
    got = [r.t for r in one_col(spark, values).select(parse_order_time(F.col("v")).alias("t")).collect()]
    assert [str(t) if t else None for t in got] == [
        "2018-02-21 22:00:58", "2018-03-28 17:58:58", "2016-09-06 23:18:00", "2016-09-06 00:00:00",
        "2016-09-06 00:00:00", None, None, None, None, None, None, None]


def test_decimal_and_integer(spark):
    values = ["800", "799.5", " 800.0 ", "-423", "+5", "abc", "1,280", "1e3", "", None, ".5"]
    rows = one_col(spark, values).select(parse_decimal(F.col("v")).alias("d"), parse_integer(F.col("v")).alias("i"))
    got = [(r.d, r.i) for r in rows.collect()]
    assert got == [(800.0, 800), (799.5, None), (800.0, None), (-423.0, -423), (5.0, 5), (None, None),
                   (None, None), (None, None), (None, None), (None, None), (0.5, None)]


def test_parse_day(spark):
    got = [r.d for r in one_col(spark, ["2019-07-03", "2019-07-03 00:00:00", "2019-02-30", "x", None])
           .select(parse_day(F.col("v")).alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2019-07-03", "2019-07-03", None, None, None]


def test_percent_encode_matches_rfc3986(spark):
    got = one_col(spark, ["Tea Week", "週年慶", "a*b~c/d+e"]).select(percent_encode(F.col("v")).alias("e")).collect()
    assert [r.e for r in got] == ["Tea%20Week", "%E9%80%B1%E5%B9%B4%E6%85%B6", "a%2Ab~c%2Fd%2Be"]


def test_log_gamma_against_math(spark):
    values = [1e-6, 0.01, 0.5, 1.0, 2.5, 10.0, 123.4, 1e5]
    rows = one_col(spark, values, "double").select("v", log_gamma(F.col("v")).alias("g")).collect()
    for r in rows:
        assert abs(r.g - math.lgamma(r.v)) < 1e-9 * max(1.0, abs(math.lgamma(r.v)))
    for v in values:
        assert abs(float(np_log_gamma(v)) - math.lgamma(v)) < 1e-9 * max(1.0, abs(math.lgamma(v)))


def _series(a, b, c, z):
    term, total = 1.0, 1.0
    for k in range(100000):
        term *= (a + k) * (b + k) / ((c + k) * (k + 1)) * z
        total += term
        if abs(term) < 1e-18 * abs(total):
            break
    return total


def test_hyp2f1_against_series(spark):
    rows = [(a, b, c, z) for a, b, c in ((0.8, 3.0, 4.2), (5.8, 8.0, 9.2), (3.4, 1.2, 40.2), (-0.5, 1.2, 3.0))
            for z in (0.0, 0.05, 0.5, 0.9)]
    df = spark.createDataFrame(rows, "a double, b double, c double, z double")
    n = series_terms(F.col("a") + F.col("b") - F.col("c"), F.col("z"))
    for r in df.select("*", hyp2f1(F.col("a"), F.col("b"), F.col("c"), F.col("z"), n).alias("h")).collect():
        ref = _series(r.a, r.b, r.c, r.z)
        assert abs(r.h - ref) <= 1e-12 * abs(ref)


def test_slow_hypergeometric_series_is_summed_to_its_end(spark):
    """2F1(1, 1; 2; z) is -ln(1 - z) / z; close to 1 it takes hundreds of thousands of terms."""
    one, z = F.lit(1.0), F.col("z")
    rows = spark.createDataFrame([(0.5,), (0.9999,)], "z double")
    got = rows.select("z", hyp2f1(one, one, F.lit(2.0), z, series_terms(F.lit(0.0), z)).alias("f")).collect()
    assert all(abs(r.f + math.log(1 - r.z) / r.z) < 1e-9 for r in got)

"""Typing of text fields. Every coercion is a ``try_`` or regex-guarded expression so
that one bad value yields null instead of failing the job (ANSI mode is on).

Timestamps are built from their parts as timestamp_ntz: the session time zone never
takes part, so a wall-clock time in the file is the wall-clock time in the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.phones import trim_blanks

# Order-time layouts found in the channel exports, tried in this order. Each entry is
# (regex the whole trimmed text must match, the layout in datetime-pattern notation).
ORDER_TIME_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}$", "M/d/yy H:mm"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
)

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER = r"^[+-]?[0-9]+$"


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _from_parts(year, month, day, hour, minute, second) -> Column:
    """Wall-clock timestamp from its parts; null for impossible dates or times."""
    return F.try_make_timestamp_ntz(_int(year), _int(month), _int(day), _int(hour), _int(minute), _int(second))


def parse_order_time(c: Column) -> Column:
    """Order time of a raw text: the first layout that matches the trimmed text.

    Impossible calendar dates ('2018-02-30 10:00:00') and any other text give null.
    Two-digit years are 20yy; a bare date means midnight.
    """
    return parse_order_time_trimmed(trim_blanks(c))


def parse_order_time_trimmed(t: Column) -> Column:
    """``parse_order_time`` of a text already trimmed."""
    iso = _from_parts(F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2),
                      F.substring(t, 12, 2), F.substring(t, 15, 2), F.substring(t, 18, 2))
    us = F.split(t, "[/ :]")
    short_year = _from_parts(F.lit(2000) + _int(us.getItem(2)), us.getItem(0), us.getItem(1),
                             us.getItem(3), us.getItem(4), F.lit(0))
    ymd = F.split(t, "/")
    date_only = _from_parts(ymd.getItem(0), ymd.getItem(1), ymd.getItem(2), F.lit(0), F.lit(0), F.lit(0))
    out = F.lit(None).cast("timestamp_ntz")
    for (regex, _), parsed in reversed(list(zip(ORDER_TIME_LAYOUTS, (iso, iso, short_year, date_only)))):
        out = F.when(t.rlike(regex), parsed).otherwise(out)
    return out


def parse_iso_time(c: Column) -> Column:
    """Timestamp of 'yyyy-MM-dd HH:mm:ss' text exactly, else null."""
    return F.when(c.rlike(ORDER_TIME_LAYOUTS[0][0]), parse_order_time_trimmed(c))


def parse_iso_or_t_time(c: Column) -> Column:
    """Timestamp of 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss' text exactly, else null."""
    return F.when(c.rlike(ORDER_TIME_LAYOUTS[0][0]) | c.rlike(ORDER_TIME_LAYOUTS[1][0]), parse_order_time_trimmed(c))


def parse_decimal(c: Column) -> Column:
    """Trimmed text read as an optionally signed decimal number, else null ('1,280' is null)."""
    return parse_decimal_trimmed(trim_blanks(c))


def parse_decimal_trimmed(t: Column) -> Column:
    """``parse_decimal`` of a text already trimmed."""
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))


def parse_number(c: Column) -> Column:
    """Trimmed text read as a number the way a reporting service writes it, else null."""
    return parse_decimal(c)


def parse_integer(c: Column) -> Column:
    """Trimmed text read as a whole number (bigint), else null."""
    t = trim_blanks(c)
    return F.when(t.rlike(INTEGER), t.try_cast("bigint"))


def parse_day(c: Column) -> Column:
    """Date of the first 10 characters read as yyyy-MM-dd, null if unreadable."""
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))

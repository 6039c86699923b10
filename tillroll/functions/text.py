"""Text helpers for links and messages (native expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def remove_blanks(c: Column) -> Column:
    """Drop every white-space character."""
    return F.regexp_replace(c, r"\s+", "")


def encode_tag(c: Column) -> Column:
    """A campaign tag without spaces, percent-encoded but for letters, digits and ``_ . - /``."""
    encoded = F.url_encode(F.replace(c, F.lit(" "), F.lit("")))
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%2F"), F.lit("/"))


def percent_encode(c: Column) -> Column:
    """UTF-8 percent-encoding that leaves only the RFC 3986 unreserved characters
    (letters, digits, '-', '.', '_', '~') as they are."""
    encoded = F.url_encode(c)
    return F.replace(F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~")),
                     F.lit("+"), F.lit("%20"))

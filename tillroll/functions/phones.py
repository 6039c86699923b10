"""Phone numbers arrive as text, as integers exported to text, or as floats ('912345678.0').

One customer must get one key whatever the spelling, so joins and groupings use
``phone_key``; messages are sent to ``send_phone`` (the key with its leading 0 back).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z and not $, which also matches before a final line break.
DIGITS = r"\A[0-9]+\z"


def is_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits 0-9 (null stays null)."""
    return c.rlike(DIGITS)


# White-space characters removed around values: space, tab, line feed, carriage
# return, form feed.
WHITESPACE = " \t\n\r\f"


def trim_blanks(c: Column) -> Column:
    """Remove surrounding white space (native trim, no regular expression)."""
    return F.trim(c, F.lit(WHITESPACE))


def drop_one_suffix(c: Column, suffix: str) -> Column:
    """The text without one trailing ``suffix`` (unchanged when it does not end so)."""
    return F.when(c.endswith(suffix), F.substring(c, F.lit(1), F.length(c) - len(suffix))) \
        .otherwise(c)


def phone_key(c: Column) -> Column:
    """Join key of a raw phone text.

    Trim white space, drop one trailing '.0', drop all leading zeros; the key is null
    unless what remains is one or more ASCII digits ('0', 'n/a', '+886...' give null).
    """
    t = F.ltrim(drop_one_suffix(trim_blanks(c), ".0"), F.lit("0"))
    return F.when(is_digits(t), t)


def digits_key(c: Column) -> Column:
    """Key of an already clean phone field: leading zeros removed, null unless digits."""
    t = F.ltrim(c, F.lit("0"))
    return F.when(is_digits(t), t)


def send_phone(key: Column) -> Column:
    """Dialable form of a key: the domestic leading 0 put back."""
    return F.when(key.isNotNull(), F.concat(F.lit("0"), key))


def with_leading_zero(c: Column) -> Column:
    """The raw phone with a leading 0 added when it lacks one (no other cleaning)."""
    return F.when(c.startswith("0"), c).otherwise(F.concat(F.lit("0"), c))

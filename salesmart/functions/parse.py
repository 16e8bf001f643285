"""Lenient parsing of feed text into dates and numbers; failures give null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date forms, matched against the whole text.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# A plain decimal number: optional sign, digits with at most one point and at
# least one digit, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# White space removed around numbers: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

INT_MIN = -2147483648
INT_MAX = 2147483647


def parse_date(col: Column | str) -> Column:
    """Date of text in one of the accepted forms, else null.

    Forms: ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd'T'HH:mm:ss`` and
    ``M/d/yyyy``.  The time of day is dropped without any time-zone shift, and
    an impossible calendar date such as 2022-02-30 gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.rlike(ISO_DATE), c.try_cast("date"))
        .when(c.rlike(ISO_DATE_TIME), F.substring(c, 1, 10).try_cast("date"))
        .when(c.rlike(US_DATE), F.try_to_date(c, "M/d/yyyy"))
    )


def trim_space(col: Column | str) -> Column:
    """Text without surrounding white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def decimal_from_trimmed(trimmed: Column) -> Column:
    """Nearest double to an already trimmed plain decimal text, else null."""
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def int_from_double(v: Column) -> Column:
    """Integer part (toward zero) of a double; null outside the int range."""
    return F.when((v > INT_MIN - 1) & (v < INT_MAX + 1), v.cast("int"))


def parse_double(col: Column | str) -> Column:
    """Nearest double to a plain decimal text, after trimming white space.

    Currency signs, thousands separators, percent signs, words, ``inf`` and
    ``nan`` all give null.  (For wide tables prefer the staged form in
    :func:`salesmart.sources.feed.type_fields`, which evaluates each step once.)
    """
    return decimal_from_trimmed(trim_space(col))


def parse_int_truncated(col: Column | str) -> Column:
    """Integer part (toward zero) of a decimal text; null outside the int range."""
    return int_from_double(parse_double(col))

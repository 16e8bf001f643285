"""Column expressions shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so that no letter of another script changes."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its separator; a null text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """A stable bucket from the CRC-32 of an id written as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % buckets

"""Text handling: missing-value tokens and header-name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import NA_TOKENS


def na_to_null(col: Column | str) -> Column:
    """The text itself, or null when it is exactly one of the NA tokens.

    Matching is exact, so case and white space count: ``' NA'`` stays text.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def normalize_name(col: Column) -> Column:
    """A header name lower-cased with each space turned into ``_``.

    Nothing is trimmed and hyphens stay, so ``'Sub-Category'`` stays unusable
    and ``'Order Date '`` becomes ``'order_date_'``.
    """
    return F.replace(F.lower(col), F.lit(" "), F.lit("_"))


def normalize_header(header: Column | str) -> Column:
    """The comma-separated names of a raw header line, normalised, in order."""
    h = F.col(header) if isinstance(header, str) else header
    return F.transform(F.split(h, ",", -1), normalize_name)


def normalize_python_name(name: str) -> str:
    """Python twin of :func:`normalize_name`, for DataFrame column names."""
    return name.lower().replace(" ", "_")

"""Calendar attributes of a date, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Integer ``yyyymmdd`` key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """The ten date-dimension columns for date column ``d``.

    day_of_week runs 0 (Monday) to 6 (Sunday); week_of_year is the ISO week;
    year is the calendar year, so 2021-01-03 is week 53 of 2021.
    """
    return [
        date_key(d).alias("date_sk"),
        d.alias("full_date"),
        F.weekday(d).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]

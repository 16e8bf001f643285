"""Cleaning of staged lines before they enter the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.rounding import round_half_even_binary
from salesmart.operators.keys import rows_with_ids

LINE_KEY = ("order_id", "product_id")


def drop_null_measures(df: DataFrame) -> DataFrame:
    """Drop lines whose sales or profit is null."""
    return df.dropna(subset=["sales", "profit"])


def default_discount(df: DataFrame) -> DataFrame:
    """A null (or NaN) discount becomes 0.0, so it counts in later means."""
    return df.fillna({"discount": 0.0})


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str] = LINE_KEY, order_by: str = "row_id"
) -> DataFrame:
    """Keep only the first line (smallest ``order_by``) per key; nulls match.

    Later lines are discarded, not summed.  ``order_by`` is the lines' unique
    integer id.  Only the keys and ids are shuffled, a repeated key at most once
    per map task; the lines are then picked by id where they are.
    """
    first = df.groupBy(*keys).agg(F.min(order_by).alias(order_by))
    return rows_with_ids(df, order_by, first)


def derive_period(df: DataFrame) -> DataFrame:
    """Add order_month (1-12) and order_year of order_date."""
    return df.withColumn("order_month", F.month("order_date").cast("int")).withColumn(
        "order_year", F.year("order_date").cast("int")
    )


def profit_margin(df: DataFrame) -> DataFrame:
    """Add profit / sales rounded to four places, ties to even; 0.0 at zero sales."""
    ratio = F.try_divide(F.col("profit"), F.col("sales"))
    return df.withColumn(
        "profit_margin",
        F.when(F.col("sales") == 0, F.lit(0.0)).otherwise(round_half_even_binary(ratio, 4)),
    )


def clean_sales(staged: DataFrame) -> DataFrame:
    """Drop null measures, default discount, keep first per line key, derive."""
    return (
        staged.transform(drop_null_measures)
        .transform(default_discount)
        .transform(dedup_keep_first)
        .transform(derive_period)
        .transform(profit_margin)
    )


CLEAN_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "customer_id", "region", "state",
    "category", "sub_category", "product_id", "sales", "quantity", "discount", "profit",
    "order_month", "order_year", "profit_margin",
)


def clean_sales_lines(staged: DataFrame) -> DataFrame:
    """clean_sales, projected to the cleaned-line columns and, where lines carry it, their delivery_id."""
    return clean_sales(staged).select(*CLEAN_COLUMNS, *[c for c in staged.columns if c == "delivery_id"])

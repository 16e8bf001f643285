"""Dimension builds: first-appearance members and insert-only merges.

Every dimension comes from the cleaned lines.  A member's "first line" is the
line with its smallest row_id; a fresh dimension numbers members 1..n in that
order.  A merge keeps every stored row exactly as stored (slowly changing
dimension of type 0) and appends unseen members with keys above the stored
maximum, again in first-line order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import calendar_columns
from salesmart.operators.keys import int_bucket, number_rows
from salesmart.schemas import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIM_REGION, conform
from salesmart.session import work_table


def customer_members(clean: DataFrame) -> DataFrame:
    """customer_id and first_row of every non-null customer."""
    return (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("row_id").alias("first_row"))
    )


def first_category_pairs(lines: DataFrame, *keys: str) -> DataFrame:
    """Per key: ``first_row`` and, as ``pair``, that line's (category, sub_category).

    The first line of each key and pair is found first, which takes no sorting of lines;
    only these few are then compared.
    """
    pairs = lines.groupBy(*keys, "category", "sub_category").agg(F.min("row_id").alias("first_row"))
    pair = F.min_by(F.struct("category", "sub_category"), "first_row")
    return pairs.groupBy(*keys).agg(F.min("first_row").alias("first_row"), pair.alias("pair"))


def product_members(clean: DataFrame) -> DataFrame:
    """product_id, first_row and the category pair of the product's first line."""
    first = first_category_pairs(clean.where(F.col("product_id").isNotNull()), "product_id")
    return first.select("product_id", "first_row", "pair.category", "pair.sub_category")


def region_members(clean: DataFrame) -> DataFrame:
    """Distinct (region, state) pairs with a non-null region; null states group."""
    return (
        clean.where(F.col("region").isNotNull())
        .groupBy("region", "state")
        .agg(F.min("row_id").alias("first_row"))
    )


def _stamp(df: DataFrame, column: str, run_ts: dt.datetime) -> DataFrame:
    return df.withColumn(column, F.lit(run_ts).cast("timestamp_ntz"))


def dim_customer(clean: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fresh customer dimension numbered by first appearance."""
    members = number_rows(customer_members(clean), ["first_row"], "customer_sk", buckets=[int_bucket("first_row")])
    return conform(_stamp(members, "created_at", run_ts), DIM_CUSTOMER)


def dim_product(clean: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fresh product dimension; the category pair comes from the first line."""
    members = number_rows(product_members(clean), ["first_row"], "product_sk", buckets=[int_bucket("first_row")])
    return conform(_stamp(members, "created_at", run_ts), DIM_PRODUCT)


def dim_region(clean: DataFrame) -> DataFrame:
    """Fresh region dimension of distinct (region, state) pairs."""
    return conform(number_rows(region_members(clean), ["first_row"], "region_sk", buckets=[int_bucket("first_row")]), DIM_REGION)


def dim_date(clean: DataFrame) -> DataFrame:
    """Calendar rows for every distinct order or ship date; no gap filling."""
    dates = (
        clean.select(F.explode(F.array("order_date", "ship_date")).alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    return conform(dates.select(*calendar_columns(F.col("d"))), DIM_DATE)


def _max_key(stored: DataFrame, sk: str) -> int:
    """Largest stored key, or 0; a single value, so it is fetched to the driver."""
    value = stored.agg(F.max(sk)).first()[0]
    return int(value) if value is not None else 0


def new_members(
    stored: DataFrame,
    members: DataFrame,
    on: Column,
    sk: str,
    schema,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Members that match no stored row, keyed above the stored maximum.

    Keys increase in first-line order.  ``on`` is the (null-safe where needed)
    match condition between ``members`` (alias ``m``) and ``stored`` (alias ``s``).
    """
    new = work_table(members.alias("m").join(stored.alias("s"), on, "left_anti"), "new-members")  # read twice
    start = _max_key(stored, sk) + 1
    numbered = number_rows(new, ["first_row"], sk, start=start, buckets=[int_bucket("first_row")])
    for name, col in (extra or {}).items():
        numbered = numbered.withColumn(name, col)
    return conform(numbered, schema)


def _customer_on():
    return F.col("m.customer_id") == F.col("s.customer_id")


def _product_on():
    return F.col("m.product_id") == F.col("s.product_id")


def _region_on():
    return (F.col("m.region") == F.col("s.region")) & F.col("m.state").eqNullSafe(F.col("s.state"))


def new_customers(stored: DataFrame, clean: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Customers of the lines that the stored dimension lacks."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return new_members(stored, customer_members(clean), _customer_on(), "customer_sk", DIM_CUSTOMER, {"created_at": ts})


def new_products(stored: DataFrame, clean: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Products of the lines that the stored dimension lacks, with first-line pair."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return new_members(stored, product_members(clean), _product_on(), "product_sk", DIM_PRODUCT, {"created_at": ts})


def new_regions(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """(region, state) pairs of the lines not stored, null states matching."""
    return new_members(stored, region_members(clean), _region_on(), "region_sk", DIM_REGION)


def merge_dim_customer(stored: DataFrame, clean: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Stored customers unchanged plus unseen ones."""
    return conform(stored, DIM_CUSTOMER).unionByName(new_customers(stored, clean, run_ts))


def merge_dim_product(stored: DataFrame, clean: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Stored products unchanged (key and category pair) plus unseen ones."""
    return conform(stored, DIM_PRODUCT).unionByName(new_products(stored, clean, run_ts))


def merge_dim_region(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored (region, state) pairs unchanged plus unseen ones."""
    return conform(stored, DIM_REGION).unionByName(new_regions(stored, clean))

"""The sales fact table: cleaned lines with their dimension keys resolved."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_key
from salesmart.operators.joins import bounded_broadcast
from salesmart.operators.keys import id_sets, number_by_ids
from salesmart.schemas import FACT_SALES, conform

# Largest dimension whose ids and keys, about 100 bytes a row, are sent to every executor.
LOOKUP_ROWS = 4_000_000


def lookup_keys(clean: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Resolve customer_sk, product_sk, region_sk and date_sk for every line.

    All lookups are left joins on the natural key, so a null or unmatched key
    gives a null surrogate and the line stays.  The region key is the pair
    (region, state) with null states matching.  The date key is computed from
    order_date directly (yyyymmdd), which is the calendar dimension's key.
    A dimension of at most four million rows (counted first) is broadcast; a
    larger one is sort-merge joined, with adaptive execution splitting skewed
    keys (a house account, house-brand products) across tasks.
    """
    c = bounded_broadcast(dim_customer.select("customer_sk", F.col("customer_id").alias("_c_id")), LOOKUP_ROWS)
    p = bounded_broadcast(dim_product.select("product_sk", F.col("product_id").alias("_p_id")), LOOKUP_ROWS)
    r = bounded_broadcast(
        dim_region.select("region_sk", F.col("region").alias("_r_region"), F.col("state").alias("_r_state")))
    out = (
        clean.join(c, clean["customer_id"] == c["_c_id"], "left")
        .join(p, clean["product_id"] == p["_p_id"], "left")
        .join(r, (clean["region"] == r["_r_region"]) & clean["state"].eqNullSafe(r["_r_state"]), "left")
        .drop("_c_id", "_p_id", "_r_region", "_r_state")
    )
    return out.withColumn("date_sk", date_key(F.col("order_date")))


def fact_sales(
    clean: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_region: DataFrame,
    run_ts: dt.datetime,
    start: int = 1,
) -> DataFrame:
    """One fact per cleaned line, numbered from ``start`` by row_id, natural ids dropped."""
    numbered = number_by_ids(clean, id_sets(clean, "row_id"), "row_id", "sale_sk", start)
    numbered = lookup_keys(numbered, dim_customer, dim_product, dim_region)
    return conform(numbered.withColumn("loaded_at", F.lit(run_ts).cast("timestamp_ntz")), FACT_SALES)


def not_yet_loaded(clean: DataFrame, fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Cleaned lines whose (order_id, product_id) no stored fact has; nulls match nulls.

    Both sides hold a pair at most once, so no join key is hot.
    """
    p = bounded_broadcast(dim_product.select("product_sk", F.col("product_id").alias("_p_id")))
    held = fact.select(F.col("order_id").alias("_o_id"), "product_sk").join(p, "product_sk", "left")
    return clean.join(held, clean["order_id"].eqNullSafe(held["_o_id"]) & clean["product_id"].eqNullSafe(held["_p_id"]), "left_anti")


def sales_star_lines(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Facts joined to all four dimensions, for BI tools."""
    c = dims["dim_customer"].select("customer_sk", "customer_id")
    p = dims["dim_product"].select("product_sk", "product_id", "category", "sub_category")
    r = dims["dim_region"].select("region_sk", "region", "state")
    d = dims["dim_date"].select("date_sk", "day_name", "is_weekend")
    joined = fact.join(c, "customer_sk").join(p, "product_sk").join(r, "region_sk").join(d, "date_sk")
    return joined.select(
        "sale_sk", "order_id", "order_date", "customer_id", "product_id", "category", "sub_category",
        "region", "state", "day_name", "is_weekend", "sales", "quantity", "discount", "profit",
    )

"""Typed schemas of the seven warehouse tables and the raw feed field names."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 13 fields a delivery's header must name (after normalisation), in the
# order the staging table stores them.
REQUIRED_COLUMNS = (
    "order_id",
    "order_date",
    "ship_date",
    "customer_id",
    "region",
    "state",
    "category",
    "sub_category",
    "product_id",
    "sales",
    "quantity",
    "discount",
    "profit",
)

# Fields whose null value after typing makes a line corrupt, in report order.
CORRUPT_IF_NULL = ("order_date", "ship_date", "sales", "quantity", "profit")

# Text the feed writes for a missing value: the empty string and the 18
# not-available spellings that common CSV readers treat as null.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _f(name, dtype, nullable=True):
    return StructField(name, dtype, nullable)


STG_SALES = StructType([
    _f("row_id", LongType(), False),
    _f("order_id", StringType()),
    _f("order_date", DateType()),
    _f("ship_date", DateType()),
    _f("customer_id", StringType()),
    _f("region", StringType()),
    _f("state", StringType()),
    _f("category", StringType()),
    _f("sub_category", StringType()),
    _f("product_id", StringType()),
    _f("sales", DoubleType()),
    _f("quantity", IntegerType()),
    _f("discount", DoubleType()),
    _f("profit", DoubleType()),
    _f("ingested_at", TimestampNTZType()),
])

DIM_CUSTOMER = StructType([
    _f("customer_sk", LongType(), False),
    _f("customer_id", StringType(), False),
    _f("created_at", TimestampNTZType()),
])

DIM_PRODUCT = StructType([
    _f("product_sk", LongType(), False),
    _f("product_id", StringType(), False),
    _f("category", StringType()),
    _f("sub_category", StringType()),
    _f("created_at", TimestampNTZType()),
])

DIM_REGION = StructType([
    _f("region_sk", LongType(), False),
    _f("region", StringType(), False),
    _f("state", StringType()),
])

DIM_DATE = StructType([
    _f("date_sk", IntegerType(), False),
    _f("full_date", DateType(), False),
    _f("day_of_week", IntegerType()),
    _f("day_name", StringType()),
    _f("week_of_year", IntegerType()),
    _f("month", IntegerType()),
    _f("month_name", StringType()),
    _f("quarter", IntegerType()),
    _f("year", IntegerType()),
    _f("is_weekend", BooleanType()),
])

FACT_SALES = StructType([
    _f("sale_sk", LongType(), False),
    _f("order_id", StringType(), False),
    _f("customer_sk", LongType()),
    _f("product_sk", LongType()),
    _f("region_sk", LongType()),
    _f("date_sk", IntegerType()),
    _f("order_date", DateType()),
    _f("ship_date", DateType()),
    _f("sales", DoubleType()),
    _f("quantity", IntegerType()),
    _f("discount", DoubleType()),
    _f("profit", DoubleType()),
    _f("profit_margin", DoubleType()),
    _f("order_month", IntegerType()),
    _f("order_year", IntegerType()),
    _f("loaded_at", TimestampNTZType()),
])

AGG_SALES_SUMMARY = StructType([
    _f("agg_sk", LongType(), False),
    _f("agg_date", DateType(), False),
    _f("region", StringType(), False),
    _f("category", StringType(), False),
    _f("total_sales", DoubleType()),
    _f("total_profit", DoubleType()),
    _f("total_orders", LongType()),
    _f("avg_discount", DoubleType()),
    _f("profit_margin", DoubleType()),
    _f("refreshed_at", TimestampNTZType()),
])

# The seven tables in creation order.
WAREHOUSE_TABLES = {
    "stg_sales": STG_SALES,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_region": DIM_REGION,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
    "agg_sales_summary": AGG_SALES_SUMMARY,
}

# The six tables a warehouse build publishes together.
PUBLISHED_TABLES = (
    "dim_customer",
    "dim_product",
    "dim_region",
    "dim_date",
    "fact_sales",
    "agg_sales_summary",
)


def conform(df, schema: StructType):
    """Select and cast ``df``'s columns to ``schema``'s names, order and types."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

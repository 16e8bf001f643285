"""Category history of products: versions with the dates on which each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.rounding import half_up_double, money, money_sum
from salesmart.operators.dims import first_category_pairs
from salesmart.operators.joins import bounded_broadcast


def product_versions(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Every product's (category, sub_category) versions, in order of time.

    A day's pair is that of its first line.  Stored products begin with the stored pair, valid
    since ever; others with their first day's.  Another pair starts a new version if the next
    day with orders shows it too; else it is a slip.  So the version valid before a day is that
    of the last pair shown twice in a row, and windows over a product's days find them all.
    A product has at most one row per calendar day there, however many lines it has.
    """
    pair = F.struct("category", "sub_category")
    days = first_category_pairs(clean.where("product_id IS NOT NULL"), "product_id", "order_date").drop("first_row")
    known = stored.select("product_id", F.lit(None).cast("date").alias("order_date"), pair.alias("pair"))
    by_day = Window.partitionBy("product_id").orderBy(F.col("order_date").asc_nulls_first())
    shown = known.unionByName(days).select(
        "*", (F.row_number().over(by_day) == 1).alias("first"), F.col("pair").eqNullSafe(F.lead("pair").over(by_day)).alias("twice"))
    settled = F.last(F.when(F.col("first") | F.col("twice"), F.col("pair")), ignorenulls=True)
    valid = settled.over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = shown.withColumn("valid", valid).where(F.col("first") | (F.col("twice") & ~F.col("pair").eqNullSafe(F.col("valid"))))
    return starts.select(
        "product_id", F.row_number().over(by_day).alias("version_no"), "pair.category", "pair.sub_category",
        F.col("order_date").alias("valid_from"), F.date_sub(F.lead("order_date").over(by_day), 1).alias("valid_to"))


def lines_by_version(clean: DataFrame, versions: DataFrame) -> DataFrame:
    """Cleaned lines with the key of the product version valid on their order date.

    An as-of join: lines meet the few versions of their product, and the dates choose one.
    Lines without a product have no version.
    """
    spans = bounded_broadcast(versions.select("product_version_sk", F.col("product_id").alias("_id"), "valid_from", "valid_to"))
    since = F.col("valid_from").isNull() | (F.col("order_date") >= F.col("valid_from"))
    until = F.col("valid_to").isNull() | (F.col("order_date") <= F.col("valid_to"))
    return clean.join(spans, (F.col("product_id") == F.col("_id")) & since & until, "left").drop("_id", "valid_from", "valid_to")


def version_sales(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Each version with the number and revenue of the lines ordered while it was valid."""
    sold = lines.where("product_version_sk IS NOT NULL").groupBy("product_version_sk").agg(
        F.count(F.lit(1)).alias("lines"), half_up_double(money_sum(money("sales")), 2).alias("revenue"))
    return versions.join(sold, "product_version_sk", "left").fillna({"lines": 0, "revenue": 0.0}).drop("product_version_sk")

"""Sets of products that customers repeatedly buy in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import bounded_broadcast
from salesmart.session import work_table


def frequent_product_sets(fact: DataFrame, dim_product: DataFrame, least_orders: int = 3, smallest: int = 3) -> DataFrame:
    """All sets of ``smallest`` or more products that at least ``least_orders`` orders hold completely.

    Works level by level: two frequent sets of an order that differ in their last product
    only make a set with one more, and sets in too few orders are dropped before the next
    level, as no larger set can hold them.  Sets are joined within orders, on the order and
    the products they share.  Facts without an order or product are left out.  ``lift`` tells
    how much more often than by chance a set is bought together.
    """
    bought = fact.where("order_id IS NOT NULL AND product_sk IS NOT NULL").select("order_id", "product_sk").distinct()
    level = work_table(bought.select("order_id", F.array().cast("array<bigint>").alias("head"), F.col("product_sk").alias("last")), "baskets")
    n_orders = level.select(F.count_distinct("order_id")).first()[0]
    alone = level.groupBy(F.col("last").alias("product_sk")).agg(F.count(F.lit(1)).alias("own"))
    found, size = None, 1
    while True:
        counts = work_table(level.groupBy("head", "last").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= least_orders), "product-sets")
        if size >= smallest:
            found = counts if found is None else found.unionByName(counts)
        if counts.isEmpty():
            break
        kept = level.join(bounded_broadcast(counts.drop("orders")), ["head", "last"], "left_semi")
        pairs = kept.alias("a").join(kept.alias("b"), ["order_id", "head"]).where("a.last < b.last")
        level = work_table(pairs.select("order_id", F.array_append("head", F.col("a.last")).alias("head"), F.col("b.last").alias("last")), "baskets")
        size += 1
    if found is None:
        found = counts
    products = bounded_broadcast(alone.join(dim_product.select("product_sk", "product_id"), "product_sk"))
    sets = found.select(F.array_append("head", F.col("last")).alias("set"), "orders")
    members = sets.select("*", F.explode("set").alias("product_sk")).join(products, "product_sk")
    named = members.groupBy("set", "orders").agg(F.array_sort(F.collect_list(F.struct("product_id", "own"))).alias("m"))
    share = F.aggregate("m", F.lit(1.0), lambda total, x: total * x["own"] / n_orders)
    return named.select(F.col("m.product_id").alias("products"), F.size("set").alias("size"), "orders", (F.col("orders") / F.lit(n_orders) / share).alias("lift"))

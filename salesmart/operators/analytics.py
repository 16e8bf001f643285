"""BI queries over the summary and the star schema.

Totals use exact four-place decimal sums and half-away-from-zero rounding
(see :mod:`salesmart.functions.rounding`), so they do not depend on how the
facts are partitioned.  Reports by a dimension attribute first aggregate the
facts by the dimension's surrogate key (map-side partial aggregation), join
the much smaller result to the dimension and regroup, so fact-sized data is
never shuffled for a join.  Every top-k breaks ties on its group key, and is
planned as a per-partition top-k before a single small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.rounding import SUM4, half_up_double, money, money_mean, money_sum, ratio_half_up
from salesmart.operators.joins import bounded_broadcast


def _money_total(col: str):
    return money_sum(money(col))


def _by_key(fact: DataFrame, key: str, **aggs) -> DataFrame:
    """Facts with a non-null ``key`` aggregated per key value."""
    return fact.where(F.col(key).isNotNull()).groupBy(key).agg(*[c.alias(n) for n, c in aggs.items()])


def daily_revenue_by_region(summary: DataFrame) -> DataFrame:
    """Date, region, sales and profit of every summary cell, by date."""
    return summary.select("agg_date", "region", "total_sales", "total_profit").orderBy("agg_date")


def category_revenue(summary: DataFrame) -> DataFrame:
    """Sum of the cells' (already rounded) total_sales per category."""
    return (
        summary.groupBy("category")
        .agg(half_up_double(_money_total("total_sales")).alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("category"))
    )


def top_customers(fact: DataFrame, dim_customer: DataFrame, n: int = 20) -> DataFrame:
    """The n customers with the highest sales, with their fact-line counts."""
    c = dim_customer.select("customer_sk", "customer_id")
    per_key = _by_key(fact, "customer_sk", _n=F.count(F.lit(1)), _s=_money_total("sales"))
    return (
        per_key.join(c, "customer_sk")
        .groupBy("customer_id")
        .agg(F.sum("_n").cast("long").alias("orders"), half_up_double(money_sum(F.col("_s"))).alias("total"))
        .orderBy(F.desc("total"), F.asc("customer_id"))
        .limit(n)
    )


def kpi_totals(fact: DataFrame) -> DataFrame:
    """Total revenue, profit, distinct orders and mean discount of all facts."""
    return fact.agg(
        half_up_double(_money_total("sales"), 2).alias("total_revenue"),
        half_up_double(_money_total("profit"), 2).alias("total_profit"),
        F.count_distinct("order_id").cast("long").alias("total_orders"),
        money_mean(_money_total("discount"), F.count(F.lit(1))).alias("avg_discount"),
    )


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Revenue and profit per yyyy-MM of order date, ascending."""
    return (
        fact.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(half_up_double(_money_total("sales"), 2).alias("revenue"),
             half_up_double(_money_total("profit"), 2).alias("profit"))
        .orderBy("month")
    )


def daily_trend(fact: DataFrame) -> DataFrame:
    """Revenue and profit per order date, ascending."""
    return (
        fact.groupBy("order_date")
        .agg(half_up_double(_money_total("sales"), 2).alias("revenue"),
             half_up_double(_money_total("profit"), 2).alias("profit"))
        .orderBy("order_date")
    )


def category_performance(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue and profit per product-dimension category."""
    p = dim_product.select("product_sk", "category")
    per_key = _by_key(fact, "product_sk", _s=_money_total("sales"), _p=_money_total("profit"))
    return (
        per_key.join(p, "product_sk")
        .groupBy("category")
        .agg(money_sum(F.col("_s")).alias("_rev"), money_sum(F.col("_p")).alias("_profit"))
        .select("category", half_up_double(F.col("_rev"), 2).alias("revenue"),
                half_up_double(F.col("_profit"), 2).alias("profit"), "_rev")
        .orderBy(F.desc("_rev"), F.asc("category"))
        .drop("_rev")
    )


def region_revenue(fact: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Revenue per region text of the region dimension, by region name."""
    r = dim_region.select("region_sk", "region")
    per_key = _by_key(fact, "region_sk", _s=_money_total("sales"))
    return (
        per_key.join(r, "region_sk")
        .groupBy("region")
        .agg(half_up_double(money_sum(F.col("_s")), 2).alias("revenue"))
        .orderBy(F.col("region").asc())
    )


def top_subcategories(fact: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """The n product-dimension sub-categories with the highest revenue."""
    p = dim_product.select("product_sk", "sub_category")
    per_key = _by_key(fact, "product_sk", _s=_money_total("sales"))
    return (
        per_key.join(p, "product_sk")
        .groupBy("sub_category")
        .agg(money_sum(F.col("_s")).alias("_rev"))
        .orderBy(F.desc("_rev"), F.asc_nulls_last("sub_category"))
        .limit(n)
        .select("sub_category", half_up_double(F.col("_rev"), 2).alias("revenue"))
    )


def top_products(fact: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest revenue, with profit and units."""
    p = dim_product.select("product_sk", "product_id", "category")
    per_key = _by_key(fact, "product_sk", _s=_money_total("sales"), _p=_money_total("profit"),
                      _u=F.sum("quantity"))
    return (
        per_key.join(p, "product_sk")
        .groupBy("product_id", "category")
        .agg(money_sum(F.col("_s")).alias("_rev"), money_sum(F.col("_p")).alias("_profit"),
             F.sum("_u").cast("long").alias("units"))
        .orderBy(F.desc("_rev"), F.asc("product_id"))
        .limit(n)
        .select("product_id", "category", half_up_double(F.col("_rev"), 2).alias("revenue"),
                half_up_double(F.col("_profit"), 2).alias("profit"), "units")
    )


def customer_purchase_profile(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer: lines, distinct orders, revenue, profit, first/last order
    date and average order value.

    Distinct orders are counted in two steps (per customer and order, then per
    customer) so that a house account with a large share of all lines is
    pre-aggregated on the map side instead of landing whole on one task.
    """
    c = dim_customer.select("customer_sk", "customer_id")
    per_order = (
        fact.where(F.col("customer_sk").isNotNull())
        .groupBy("customer_sk", "order_id")
        .agg(F.count(F.lit(1)).alias("n"), _money_total("sales").alias("s"), _money_total("profit").alias("p"),
             F.min("order_date").alias("d0"), F.max("order_date").alias("d1"))
    )
    per_customer = per_order.groupBy("customer_sk").agg(
        F.sum("n").cast("long").alias("lines"),
        F.count("order_id").cast("long").alias("orders"),
        money_sum(F.col("s")).alias("_rev"),
        money_sum(F.col("p")).alias("_profit"),
        F.min("d0").alias("first_order_date"),
        F.max("d1").alias("last_order_date"),
    ).join(c, "customer_sk")
    return per_customer.select(
        "customer_id", "lines", "orders",
        half_up_double(F.col("_rev"), 2).alias("revenue"),
        half_up_double(F.col("_profit"), 2).alias("profit"),
        "first_order_date", "last_order_date",
        money_mean(F.col("_rev"), F.col("orders"), 2).alias("avg_order_value"),
    )


def approx_monthly_orders(fact: DataFrame, dim_region: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per (month, region), with exact line counts.

    Uses HyperLogLog++ with relative standard deviation ``rsd`` (1% by
    default), so about 95% of estimates fall within 2% and nearly all within
    4% of the exact count -- well inside a 5%/10% error budget -- while each
    group's state stays a fixed few kilobytes however many orders it has.
    """
    r = dim_region.select("region_sk", "region")
    return (
        fact.join(bounded_broadcast(r), "region_sk")
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "region")
        .agg(F.count(F.lit(1)).cast("long").alias("exact_lines"),
             F.approx_count_distinct("order_id", rsd).cast("long").alias("approx_orders"))
    )


def _month_number(date: str):
    """Calendar months since year 0."""
    return F.year(date) * 12 + F.month(date)


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed month by month.

    One row per cohort and number of months since with at least one fact: the
    cohort's size, its customers still buying, their distinct orders and revenue,
    and the share still buying.  Facts without a customer are left out.
    """
    known = fact.where(F.col("customer_sk").isNotNull())
    first = known.groupBy("customer_sk").agg(F.min("order_date").alias("_first"))
    cells = (
        known.join(bounded_broadcast(first), "customer_sk")
        .groupBy(F.date_format("_first", "yyyy-MM").alias("cohort_month"),
                 (_month_number("order_date") - _month_number("_first")).cast("int").alias("months_since"))
        .agg(F.count_distinct("customer_sk").alias("active_customers"), F.count_distinct("order_id").alias("orders"),
             half_up_double(_money_total("sales"), 2).alias("revenue"))
    )
    # Everyone buys in the month of their first order, so that month's row has the cohort's size.
    start = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_customers", start).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers", "orders", "revenue",
        ratio_half_up(F.col("active_customers").cast(SUM4), F.col("cohort_customers").cast(SUM4)).alias("retention"),
    )


def products_bought_together(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Pairs of products that share an order, how often, and how much more often than by chance.

    Orders are joined with themselves on their id alone, so the work follows the
    number of pairs within orders; both sides use the same shuffle.  Names and
    per-product counts are added after the pairs are counted.
    """
    bought = fact.where("order_id IS NOT NULL AND product_sk IS NOT NULL").select("order_id", "product_sk").distinct()
    n_orders = bought.select(F.count_distinct("order_id")).first()[0]
    pairs = (
        bought.withColumnRenamed("product_sk", "_a").join(bought.withColumnRenamed("product_sk", "_b"), "order_id")
        .where("_a < _b").groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    products = bounded_broadcast(
        bought.groupBy("product_sk").agg(F.count(F.lit(1)).alias("orders"))
        .join(dim_product.select("product_sk", "product_id"), "product_sk"))

    def described(side: str) -> DataFrame:
        return products.select(F.col("product_sk").alias(side), F.struct("product_id", "orders").alias(f"{side}_product"))

    named = pairs.join(described("_a"), "_a").join(described("_b"), "_b").select(
        "orders_together", F.array_sort(F.array("_a_product", "_b_product")).alias("p"))
    a, b = F.col("p")[0], F.col("p")[1]
    return named.select(
        a["product_id"].alias("product_a"), b["product_id"].alias("product_b"), "orders_together",
        a["orders"].alias("orders_a"), b["orders"].alias("orders_b"),
        (F.col("orders_together") * F.lit(float(n_orders)) / (a["orders"].cast("double") * b["orders"])).alias("lift"),
    )


def shipping_times(fact: DataFrame, dim_region: DataFrame) -> DataFrame:
    """How many days lines waited for shipping, per month of the order, region and state.

    Lines shipped before their order date are counted as impossible and left out of the
    other figures.  Facts are first counted by waiting time, so each place has one row per
    number of days when the middle and the 90 % mark are looked up.
    """
    days = F.date_diff("ship_date", "order_date").alias("days")
    month = F.date_format("order_date", "yyyy-MM").alias("month")
    counted = fact.where(F.col("region_sk").isNotNull()).groupBy("region_sk", month, days).agg(F.count(F.lit(1)).alias("n"))
    place = ["month", "region", "state"]
    waits = counted.join(bounded_broadcast(dim_region.select("region_sk", "region", "state")), "region_sk").groupBy(*place, "days").agg(F.sum("n").alias("n"))
    possible = F.when(F.col("days") >= 0, F.col("n"))
    so_far = F.sum(possible).over(Window.partitionBy(*place).orderBy("days"))
    waits = waits.withColumn("_mark", 10 * so_far >= 9 * F.sum(possible).over(Window.partitionBy(*place)))
    waited = F.when(F.col("days") >= 0, F.col("days"))
    return waits.groupBy(*place).agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(F.col("days") < 0, F.col("n"))), F.lit(0)).alias("impossible_lines"),
        F.percentile(waited, F.lit(0.5), F.col("n")).alias("median_days"), F.min(F.when(F.col("_mark"), waited)).alias("p90_days"), F.max(waited).alias("max_days"))

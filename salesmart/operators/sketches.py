"""Small mergeable counters and quantile summaries that stand for large sets of facts.

Distinct orders and common customers can't be added up from totals, and neither can
the spread of amounts.  Sketches can: each is a few kilobytes, made in one pass with
map-side partial aggregation, and any union of them answers for the union of facts.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import bounded_broadcast
from salesmart.operators.summary import cell_lines

#: Base-2 logarithm of the entries of an order counter: a standard error of 1.6 %.
ORDER_ENTRIES = 12
#: The same for customer sets: a standard error of 0.8 % of the customers in either group.
CUSTOMER_ENTRIES = 14
#: Accuracy of quantile summaries: ranks are off by about 0.3 % at most.
QUANTILE_K = 1600
#: Values that stand for a spread when two are compared.
RANKS = 800
MEASURES = ("sales", "quantity", "discount", "profit")
#: Deliveries whose baselines are put together in one task.
DELIVERY_BLOCK = 200


def order_counters(fact: DataFrame, dim_region: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One counter of distinct orders per order date, region and category, with the number of lines.

    Facts with a null region or product key are left out, and null order ids are not counted.
    """
    order = F.when(F.col("order_id").isNotNull(), F.xxhash64("order_id"))
    return cell_lines(fact, dim_region, dim_product).groupBy("agg_date", "region", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg(order, ORDER_ENTRIES).alias("orders"))


def order_count_rollups(counters: DataFrame) -> DataFrame:
    """Lines and estimated distinct orders by month, year and in all, for each region and category and over all of them.

    Days are first united to months, so that only months meet the combinations.
    """
    united = (F.sum("lines").alias("lines"), F.hll_union_agg("orders").alias("orders"))
    months = counters.groupBy(F.date_format("agg_date", "yyyy-MM").alias("month"), "region", "category").agg(*united)
    choice = F.explode(F.array(*[F.struct(F.lit(p).alias("p"), F.lit(r).alias("r"), F.lit(c).alias("c"))
                                 for p, r, c in product(("month", "year", "all"), (False, True), (False, True))])).alias("by")
    period = F.when(F.col("by.p") == "month", F.col("month")).when(F.col("by.p") == "year", F.substring("month", 1, 4)).otherwise("all")
    return months.select("*", choice).groupBy(
        period.alias("period"), F.col("by.r").alias("all_regions"), F.when(~F.col("by.r"), F.col("region")).alias("region"),
        F.col("by.c").alias("all_categories"), F.when(~F.col("by.c"), F.col("category")).alias("category"),
    ).agg(*united).withColumn("orders", F.hll_sketch_estimate("orders"))


def customer_overlap(fact: DataFrame, dim_region: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Estimated customers of any two regions, categories or months, and those found in both.

    Facts without a customer are left out, and a fact without a region, category or date
    has no group of that kind.  Pairs are made of groups, each reduced to one sketch before.
    """
    facts = fact.where(F.col("customer_sk").isNotNull()).select("customer_sk", "region_sk", "product_sk", "order_date")
    facts = facts.join(bounded_broadcast(dim_region.select("region_sk", "region")), "region_sk", "left")
    facts = facts.join(bounded_broadcast(dim_product.select("product_sk", "category")), "product_sk", "left")
    kinds = {"region": F.col("region"), "category": F.col("category"), "month": F.date_format("order_date", "yyyy-MM")}
    group = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("name")) for k, v in kinds.items()])).alias("g")
    groups = (
        facts.select("customer_sk", group).where("g.name IS NOT NULL").groupBy("g.kind", "g.name")
        .agg(F.theta_sketch_agg("customer_sk", CUSTOMER_ENTRIES).alias("customers"))
    ).persist()
    a, b = (groups.select("kind", F.col("name").alias(f"group_{s}"), F.col("customers").alias(s)) for s in "ab")
    size = F.theta_sketch_estimate
    return a.join(b, "kind").where("group_a < group_b").select(
        "kind", "group_a", "group_b", size("a").alias("customers_a"), size("b").alias("customers_b"),
        size(F.theta_intersection("a", "b")).alias("common"))


def _distance(a: Column, b: Column) -> Column:
    """The largest difference between two spreads' shares of values up to any value.

    Each spread is read as RANKS values that stand for equal shares of it.  In order of value,
    one side's count up and the other's down; equal values count together.
    """
    ranks = F.array(*[F.lit((i + 0.5) / RANKS) for i in range(RANKS)])
    side = lambda sketch, way: F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), lambda v: F.struct(v.alias("v"), F.lit(way).alias("way")))
    start = F.struct(F.lit(float("-inf")).alias("v"), F.lit(0).alias("ahead"), F.lit(0).alias("most"))

    def step(so_far: Column, x: Column) -> Column:
        settled = F.when(x["v"] > so_far["v"], F.abs(so_far["ahead"])).otherwise(0)
        return F.struct(x["v"].alias("v"), (so_far["ahead"] + x["way"]).alias("ahead"), F.greatest(so_far["most"], settled).alias("most"))

    return F.aggregate(F.array_sort(F.concat(side(a, 1), side(b, -1))), start, step, lambda end: end["most"] / RANKS)


def delivery_drift(lines: DataFrame, manifest: DataFrame, baseline: int = 10, least: float = 0.05) -> DataFrame:
    """How far each delivery's amounts are spread unlike those of the sender's deliveries before it.

    ``lines`` are staged lines with their ``delivery_id``; ``manifest`` tells sender and arrival.
    The baseline joins the ``baseline`` deliveries before, in order of arrival.  ``distance`` lies
    between 0 (equal spreads) and 1; ``drifted`` is set when it exceeds both ``least`` and what
    chance would explain in samples of these sizes.  A delivery without one before has no rows.
    """
    sketches = lines.groupBy("delivery_id").agg(
        *[F.struct(F.count(m).alias("n"), F.kll_sketch_agg_double(F.col(m).cast("double"), QUANTILE_K).alias("s")).alias(m) for m in MEASURES])
    arrival = Window.partitionBy("sender").orderBy("delivered_at", "delivery_id")
    sent = manifest.dropDuplicates(["delivery_id"]).select("delivery_id", "sender", "delivered_at")
    placed = sent.join(sketches.select("delivery_id"), "delivery_id", "left_semi").withColumn("place", F.row_number().over(arrival) - 1)
    # A busy sender's deliveries are dealt to blocks; the last ones of a block also open the next.
    own = F.floor(F.col("place") / DELIVERY_BLOCK)
    blocks = F.explode(F.array_distinct(F.array(own, F.floor((F.col("place") + baseline) / DELIVERY_BLOCK))))
    dealt = sketches.join(placed, "delivery_id").withColumn("own", own).withColumn("block", blocks)
    measure = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in MEASURES])).alias("m")
    before = Window.partitionBy("sender", "block", "m.measure").orderBy("place").rowsBetween(-baseline, -1)
    compared = dealt.select("delivery_id", "sender", "place", "own", "block", measure).select(
        "*", F.collect_list("m.v.s").over(before).alias("past"), F.sum("m.v.n").over(before).alias("baseline_lines"))
    compared = compared.where("own = block AND place > 0").withColumn(
        "joined", F.reduce(F.slice("past", F.lit(2), F.size("past")), F.col("past")[0], F.kll_sketch_merge_double))
    n, m = F.col("m.v.n"), F.col("baseline_lines")
    compared = compared.select(
        "delivery_id", "m.measure", "sender", n.alias("lines"), "baseline_lines",
        F.when((n > 0) & (m > 0), _distance(F.col("m.v.s"), F.col("joined"))).alias("distance"))
    chance = 2 * F.sqrt(1 / F.col("lines") + 1 / F.col("baseline_lines"))
    drifted = F.when(F.col("distance").isNull(), False).otherwise((F.col("distance") > least) & (F.col("distance") > chance))
    return compared.withColumn("drifted", drifted)

"""Audits that explain where lines went and which values a build kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.rounding import SUM4, half_up_double, money, money_sum
from salesmart.operators.clean import LINE_KEY
from salesmart.operators.dims import first_category_pairs

COMPARED = ("order_date", "ship_date", "customer_id", "region", "state", "category", "sub_category",
            "sales", "quantity", "discount", "profit")


def duplicate_line_groups(staged: DataFrame) -> DataFrame:
    """Repeated (order_id, product_id) keys among lines with sales and profit.

    Per key: lines, the kept (smallest) row_id, how many were discarded, and
    whether any discarded line differs from the kept one.  Computed in one
    aggregation: the kept line's values are taken with min_by, and a second,
    pre-aggregated pass compares every line with them, so a hot key never has
    to be gathered whole.
    """
    lines = staged.dropna(subset=["sales", "profit"])
    kept = lines.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("row_id").alias("kept_row_id"),
        F.min_by(F.struct(*COMPARED), "row_id").alias("_kept"),
    ).where("lines > 1")
    differs = None
    for c in COMPARED:
        d = ~F.col(f"l.{c}").eqNullSafe(F.col(f"k._kept.{c}"))
        differs = d if differs is None else (differs | d)
    on = [F.col(f"l.{k}").eqNullSafe(F.col(f"k.{k}")) for k in LINE_KEY]
    flags = (
        lines.alias("l").join(kept.alias("k"), on[0] & on[1], "inner")
        .select(*[F.col(f"k.{k}").alias(k) for k in LINE_KEY], "k.lines", "k.kept_row_id", differs.alias("_d"))
        .groupBy(*LINE_KEY, "lines", "kept_row_id")
        .agg(F.max(F.col("_d").cast("int")).alias("_any"))
    )
    return flags.select(
        *LINE_KEY,
        F.col("lines").cast("long").alias("lines"),
        "kept_row_id",
        (F.col("lines") - 1).cast("long").alias("discarded"),
        (F.col("_any") == 1).alias("values_differ"),
    )


def product_category_conflicts(clean: DataFrame) -> DataFrame:
    """Products whose cleaned lines carry more than one (category, sub_category).

    Shows the pair of the first line, which the fresh product dimension keeps.
    """
    lines = clean.where(F.col("product_id").isNotNull())
    pairs = lines.groupBy("product_id", "category", "sub_category").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row"))
    per_product = pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.sum("n").cast("long").alias("lines"),
        F.min_by(F.struct("category", "sub_category", "n"), "first_row").alias("_kept"),
    ).where("pairs > 1")
    return per_product.select(
        "product_id", "pairs",
        F.col("_kept.category").alias("kept_category"),
        F.col("_kept.sub_category").alias("kept_sub_category"),
        "lines",
        (F.col("lines") - F.col("_kept.n")).cast("long").alias("conflicting_lines"),
    )


def recategorised_products(stored_products: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored products whose first cleaned line carries another category pair."""
    first = first_category_pairs(clean.where(F.col("product_id").isNotNull()), "product_id").select(
        "product_id", F.col("pair").alias("_f"))
    s = stored_products.select("product_id", "product_sk", F.col("category").alias("stored_category"),
                               F.col("sub_category").alias("stored_sub_category"))
    joined = s.join(first, "product_id")
    same = F.col("stored_category").eqNullSafe(F.col("_f.category")) & F.col("stored_sub_category").eqNullSafe(
        F.col("_f.sub_category"))
    return joined.where(~same).select(
        "product_id", "product_sk", "stored_category", "stored_sub_category",
        F.col("_f.category").alias("feed_category"), F.col("_f.sub_category").alias("feed_sub_category"),
    )


def _breakdown(name: str, grouped: DataFrame) -> DataFrame:
    """One row (breakdown, groups, lines, total) from per-group (n, t) rows."""
    return grouped.agg(
        F.lit(name).alias("breakdown"),
        F.count(F.lit(1)).cast("long").alias("groups"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"),
        money_sum(F.col("t")).alias("total"),
    )


def revenue_reconciliation(fact: DataFrame, dim_product: DataFrame, dim_region: DataFrame,
                           summary: DataFrame) -> DataFrame:
    """Do the month, category, region and summary breakdowns add up to the facts?

    Five rows: breakdown, groups, lines, total_sales (rounded to 2 places) and
    matches_facts (unrounded total within 0.005 per group of the fact total).
    Each breakdown is a pre-aggregated group-by; only five rows are combined.
    """
    def grouped(df, *keys):
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), money_sum(money("sales")).alias("t"))

    by_product = fact.join(dim_product.select("product_sk", "category"), "product_sk")
    by_region = fact.join(dim_region.select("region_sk", "region"), "region_sk")
    behind = by_product.join(dim_region.select("region_sk"), "region_sk")
    cells = summary.select(F.lit(0).alias("n"), money("total_sales").alias("t"))
    summary_lines = behind.agg(F.count(F.lit(1)).alias("lines"))
    summary_row = _breakdown("summary", cells).select("breakdown", "groups", "total").join(
        summary_lines.select("lines", F.lit("summary").alias("breakdown")), "breakdown")
    rows = (
        _breakdown("facts", fact.select(F.lit(1).alias("n"), money("sales").alias("t")).groupBy().agg(
            F.sum("n").alias("n"), money_sum(F.col("t")).alias("t")))
        .unionByName(_breakdown("month", grouped(fact, F.date_format("order_date", "yyyy-MM"))))
        .unionByName(_breakdown("category", grouped(by_product, "category")))
        .unionByName(_breakdown("region", grouped(by_region, "region")))
        .unionByName(summary_row.select("breakdown", "groups", F.col("lines").cast("long").alias("lines"), "total"))
    )
    everything = Window.partitionBy(F.lit(1))
    fact_total = F.max(F.when(F.col("breakdown") == "facts", F.col("total"))).over(everything)
    exact = lambda total: F.coalesce(total["exact"], F.lit(0).cast(SUM4))
    amount, fact_amount = half_up_double(F.col("total")), half_up_double(fact_total)
    only_exact = (F.col("total")["large"] == 0) & (fact_total["large"] == 0)
    # Plain sums of very large amounts depend on their order in the last digits.
    nearly = (amount == fact_amount) | (F.abs(amount - fact_amount) <= F.abs(fact_amount) * 1e-9)
    tolerance = F.lit(0.005).cast(SUM4) * F.col("groups")
    return rows.select(
        "breakdown", "groups", "lines",
        half_up_double(F.col("total"), 2).alias("total_sales"),
        F.when(only_exact, F.abs(exact(F.col("total")) - exact(fact_total)) <= tolerance).otherwise(nearly).alias("matches_facts"),
    )

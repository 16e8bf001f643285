"""The KPI summary: one row per (order date, region, category) cell.

Money is rounded half away from zero to four places and summed as exact
decimals, so totals do not depend on partitioning.  Distinct orders are
counted in two exact steps -- first per (cell, order), then per cell -- which
also spreads a hot cell over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.rounding import half_up_double, money, money_mean, money_ratio, money_sum
from salesmart.operators.joins import bounded_broadcast
from salesmart.operators.keys import number_rows
from salesmart.schemas import AGG_SALES_SUMMARY, conform

CELL = ("agg_date", "region", "category")
KPI = ("total_sales", "total_profit", "total_orders", "avg_discount", "profit_margin")


def cell_lines(fact: DataFrame, dim_region: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Facts with their cell: order date, the region dimension's region and the
    product dimension's category.  Facts with a null region or product key drop out."""
    r = bounded_broadcast(dim_region.select("region_sk", "region"))
    p = bounded_broadcast(dim_product.select("product_sk", "category"))
    return fact.join(r, "region_sk").join(p, "product_sk").select(
        F.col("order_date").alias("agg_date"), "region", "category", "order_id", "sales", "profit", "discount"
    )


def cell_totals(lines: DataFrame) -> DataFrame:
    """Per cell: exact sums, line count and distinct (non-null) order count.

    The sums are added up before they are shuffled, so only the cells' order ids
    are dealt out line by line.
    """
    sums = lines.groupBy(*CELL).agg(
        money_sum(money("sales")).alias("s_sales"),
        money_sum(money("profit")).alias("s_profit"),
        money_sum(money("discount")).alias("s_discount"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    orders = lines.where("order_id IS NOT NULL").select(*CELL, "order_id").distinct()
    orders = orders.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n_orders"))
    return added_up(sums.unionByName(orders, allowMissingColumns=True))


def added_up(totals: DataFrame) -> DataFrame:
    """One row per cell from several with parts of its totals."""
    return totals.groupBy(*CELL).agg(
        money_sum(F.col("s_sales")).alias("s_sales"), money_sum(F.col("s_profit")).alias("s_profit"),
        money_sum(F.col("s_discount")).alias("s_discount"), F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).alias("n_orders"),
    )


def kpis(totals: DataFrame) -> DataFrame:
    """The five rounded KPIs of each cell from its exact totals."""
    margin = F.when(half_up_double(F.col("s_sales")) == 0, F.lit(0.0)).otherwise(money_ratio(F.col("s_profit"), F.col("s_sales")))
    return totals.select(
        *CELL,
        half_up_double(F.col("s_sales"), 2).alias("total_sales"),
        half_up_double(F.col("s_profit"), 2).alias("total_profit"),
        F.col("n_orders").cast("long").alias("total_orders"),
        money_mean(F.col("s_discount"), F.col("n_lines")).alias("avg_discount"),
        margin.alias("profit_margin"),
    )


def summary_cells(fact: DataFrame, dim_region: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The KPI columns per cell, without the surrogate key and audit time."""
    return kpis(cell_totals(cell_lines(fact, dim_region, dim_product)))


def sales_summary(fact: DataFrame, dim_region: DataFrame, dim_product: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The summary table: cells numbered by (agg_date, region, category)."""
    cells = summary_cells(fact, dim_region, dim_product)
    numbered = number_rows(cells, list(CELL), "agg_sk", buckets=["agg_date"])
    return conform(numbered.withColumn("refreshed_at", F.lit(run_ts).cast("timestamp_ntz")), AGG_SALES_SUMMARY)


def summary_upsert(existing: DataFrame, incoming: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Merge incoming cells into the stored summary.

    A cell on both sides takes the incoming KPIs, keeps its stored agg_sk and
    gets the run time; a stored-only cell is unchanged; an incoming-only cell
    gets a new agg_sk above the stored maximum, in cell order.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    s = existing.alias("s")
    i = incoming.select(*CELL, *KPI).alias("i")
    on = [F.col(f"s.{c}").eqNullSafe(F.col(f"i.{c}")) for c in CELL]
    cond = on[0] & on[1] & on[2]
    matched_or_stored = s.join(i, cond, "left").select(
        F.col("s.agg_sk").alias("agg_sk"),
        *[F.col(f"s.{c}").alias(c) for c in CELL],
        *[F.when(F.col("i.agg_date").isNotNull(), F.col(f"i.{k}")).otherwise(F.col(f"s.{k}")).alias(k) for k in KPI],
        F.when(F.col("i.agg_date").isNotNull(), ts).otherwise(F.col("s.refreshed_at")).alias("refreshed_at"),
    )
    new_cells = i.join(s, cond, "left_anti")
    top = existing.agg(F.max("agg_sk")).first()[0]
    start = (int(top) if top is not None else 0) + 1
    new_rows = number_rows(new_cells, list(CELL), "agg_sk", start=start, buckets=["agg_date"]).withColumn("refreshed_at", ts)
    return conform(matched_or_stored, AGG_SALES_SUMMARY).unionByName(conform(new_rows, AGG_SALES_SUMMARY))

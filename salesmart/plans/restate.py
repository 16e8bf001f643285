"""Restatement: corrected re-sends take the place of the files they correct."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.summary import CELL, KPI
from salesmart.plans.build import build_warehouse, ingest_to_warehouse, init_warehouse
from salesmart.sources.feed import Feed, deliveries, header_check
from salesmart.sources.warehouse import Warehouse

CORRECTION_SUFFIX = "_v2.csv"


def withdrawn_deliveries(manifest: DataFrame) -> DataFrame:
    """Accepted deliveries that a correction replaces: delivery_id, file_name and the id that replaces it, replaced_by.

    Of a file's corrections the latest stays (by arrival, then delivery id); its other
    corrections and every send of the file itself are withdrawn, later ones too.
    """
    accepted = header_check(manifest).where("accepted").select("delivery_id")
    sent = deliveries(manifest).join(accepted, "delivery_id").select("delivery_id", "file_name", "delivered_at")
    name = F.col("file_name")
    original = F.concat(F.expr(f"left(file_name, length(file_name) - {len(CORRECTION_SUFFIX)})"), F.lit(".csv"))
    corrections = sent.where(name.endswith(CORRECTION_SUFFIX)).withColumn("corrects", original)
    latest = corrections.groupBy("corrects").agg(F.max_by("delivery_id", F.struct("delivered_at", "delivery_id")).alias("replaced_by"))
    older = corrections.join(latest, "corrects").where("delivery_id != replaced_by")
    replaced = sent.join(latest, sent["file_name"] == latest["corrects"])
    columns = ("delivery_id", "file_name", "replaced_by")
    return older.select(*columns).unionByName(replaced.select(*columns)).dropDuplicates(["delivery_id"])


def restate(wh: Warehouse, feed: Feed, run_ts: dt.datetime) -> DataFrame:
    """Build ``wh``, a new warehouse, from the deliveries that stay; return those withdrawn.

    Facts and summary are published together, by one manifest.  The warehouse keeps the
    list of withdrawn deliveries, with the one that replaces each, as ``withdrawn_deliveries``.
    """
    withdrawn = withdrawn_deliveries(feed.manifest)
    staying = feed.manifest.join(withdrawn, "delivery_id", "left_anti")
    init_warehouse(wh.spark, wh)
    ingest_to_warehouse(wh, Feed(feed.lines, staying), run_ts, {"withdrawn_deliveries": withdrawn})
    build_warehouse(wh, run_ts, audit=False)
    return wh.read("withdrawn_deliveries")


def changed_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Summary cells that only one side has, or whose KPIs differ, with both sides' figures."""
    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*CELL, *[F.col(k).alias(f"{prefix}_{k}") for k in KPI], F.lit(True).alias(f"_{prefix}"))

    both = side(old, "old").join(side(new, "new"), list(CELL), "full")
    same = reduce(and_, [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in KPI])
    one_sided = reduce(or_, [F.col("_old").isNull(), F.col("_new").isNull()])
    return both.where(one_sided | ~same).drop("_old", "_new")

"""Line accounting: where every delivered line went in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.clean import clean_sales_lines
from salesmart.sources import feed as feedmod
from salesmart.sources.feed import Feed


def delivery_reconciliation(feed: Feed, staged: DataFrame | None = None, corrupt: DataFrame | None = None) -> DataFrame:
    """Per delivery: declared vs received lines, and how many were rejected,
    quarantined as corrupt or staged.

    All counts come from one grouped pass over the typed lines; received =
    staged + corrupt + rejected holds by construction of the ingestion rules.
    """
    checked = feedmod.header_check(feed.manifest).select("delivery_id", "file_name", "accepted")
    declared = feedmod.deliveries(feed.manifest).select("delivery_id", "declared_lines")
    typed = feedmod.type_fields(feed.lines.select("delivery_id", *feedmod.text_fields()), ["delivery_id"])
    per_delivery = typed.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("received_lines"),
        F.count_if(feedmod.is_corrupt()).alias("_corrupt"),
    )
    joined = checked.join(declared, "delivery_id").join(per_delivery, "delivery_id", "left")
    received = F.coalesce(F.col("received_lines"), F.lit(0)).cast("long")
    bad = F.coalesce(F.col("_corrupt"), F.lit(0)).cast("long")
    return joined.select(
        "delivery_id",
        "file_name",
        F.col("declared_lines").cast("long").alias("declared_lines"),
        received.alias("received_lines"),
        F.when(F.col("accepted"), F.lit(0)).otherwise(received).cast("long").alias("rejected_lines"),
        F.when(F.col("accepted"), bad).otherwise(F.lit(0)).cast("long").alias("corrupt_lines"),
        F.when(F.col("accepted"), received - bad).otherwise(F.lit(0)).cast("long").alias("staged_lines"),
        F.when(F.col("declared_lines").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("declared_lines") == received).alias("count_ok"),
    )


def row_reconciliation(feed: Feed, staged: DataFrame, corrupt: DataFrame, fact: DataFrame) -> DataFrame:
    """One row counting lines read, rejected, corrupt, staged, removed by
    cleaning and loaded as facts, with a flag that the books balance."""
    accepted = feedmod.accepted_deliveries(feed.manifest).select("delivery_id", F.lit(True).alias("_ok"))
    lines = feed.lines.select("delivery_id").join(accepted, "delivery_id", "left").agg(
        F.count(F.lit(1)).alias("v_read"), F.count_if(F.col("_ok").isNull()).alias("v_rejected"))
    counts = (
        lines.select(F.lit(1).alias("k"), "v_read", "v_rejected")
        .join(corrupt.agg(F.count(F.lit(1)).alias("v_corrupt")).select(F.lit(1).alias("k"), "v_corrupt"), "k")
        .join(staged.agg(F.count(F.lit(1)).alias("v_staged")).select(F.lit(1).alias("k"), "v_staged"), "k")
        .join(clean_sales_lines(staged).agg(F.count(F.lit(1)).alias("v_clean")).select(F.lit(1).alias("k"), "v_clean"), "k")
        .join(fact.agg(F.count(F.lit(1)).alias("v_facts")).select(F.lit(1).alias("k"), "v_facts"), "k")
    )
    return counts.select(
        F.col("v_read").cast("long").alias("lines_read"),
        F.col("v_rejected").cast("long").alias("lines_rejected"),
        F.col("v_corrupt").cast("long").alias("lines_corrupt"),
        F.col("v_staged").cast("long").alias("lines_staged"),
        (F.col("v_staged") - F.col("v_clean")).cast("long").alias("lines_removed"),
        F.col("v_facts").cast("long").alias("facts_loaded"),
        ((F.col("v_read") == F.col("v_rejected") + F.col("v_corrupt") + F.col("v_staged"))
         & (F.col("v_staged") == (F.col("v_staged") - F.col("v_clean")) + F.col("v_facts"))).alias("balanced"),
    )

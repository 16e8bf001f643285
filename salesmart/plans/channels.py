"""Channel-level views of the landing feed: lateness and delivery health.

Each sales channel (sender) drops a file covering the days since its previous
drop.  A line whose order date falls before that window arrived late; the
streaming summary absorbs such lines, and these reports size the problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import bounded_broadcast
from salesmart.sources import feed as feedmod
from salesmart.sources.feed import Feed

# Lateness bands, in days before the first day the delivery covers.
LATE_BANDS = ((0, 0, "on_time"), (1, 7, "1-7"), (8, 30, "8-30"), (31, 90, "31-90"), (91, None, "91+"))


def delivery_windows(manifest: DataFrame) -> DataFrame:
    """Per distinct delivery: sender, business_date and the first day it covers.

    The window starts the day after the sender's latest earlier business date;
    a re-send shares its original's window.  A sender's first delivery has an
    open window (null start).  The window function runs per sender over the
    manifest only, never over lines.
    """
    d = feedmod.deliveries(manifest).select("delivery_id", "sender", "business_date")
    day = F.datediff("business_date", F.lit("1970-01-01").cast("date"))
    earlier = Window.partitionBy("sender").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    return d.select("delivery_id", "sender", "business_date",
                    F.date_add(F.max("business_date").over(earlier), 1).alias("window_start"))


def _band(days: F.Column) -> F.Column:
    expr = None
    for lo, hi, label in LATE_BANDS:
        cond = (days >= lo) if hi is None else days.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def late_lines(feed: Feed) -> DataFrame:
    """Staged lines per sender and lateness band.

    days_late is how many days the order date lies before the first day its
    delivery covers (0 when inside the window or when the window is open).
    Columns: sender, band, lines, max_days_late.
    """
    staged = feedmod.clean_typed_lines(feedmod.typed_lines(feed)).select("delivery_id", "order_date")
    windows = bounded_broadcast(delivery_windows(feed.manifest))
    days = F.greatest(F.coalesce(F.datediff("window_start", "order_date"), F.lit(0)), F.lit(0))
    return (
        staged.join(windows, "delivery_id")
        .select("sender", days.alias("days_late"))
        .groupBy("sender", _band(F.col("days_late")).alias("band"))
        .agg(F.count(F.lit(1)).cast("long").alias("lines"), F.max("days_late").cast("int").alias("max_days_late"))
    )


def channel_delivery_health(feed: Feed) -> DataFrame:
    """Per sender: deliveries, rejections, re-sends, repeats, trailers, arrival
    delays and line counts.

    Columns: sender, deliveries, manifest_rows, rejected, resends,
    missing_trailer, short_deliveries, late_arrivals (delivered more than one
    day after the business date), lines_received, lines_corrupt, lines_staged.
    """
    from salesmart.plans.reconcile import delivery_reconciliation

    per_delivery = delivery_reconciliation(feed).select(
        "delivery_id", "declared_lines", "received_lines", "rejected_lines", "corrupt_lines", "staged_lines")
    checked = feedmod.header_check(feed.manifest).select("delivery_id", "accepted")
    base = feedmod.deliveries(feed.manifest).select("delivery_id", "sender", "file_name", "business_date", "delivered_at")
    repeats = feed.manifest.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_rows"))
    d = base.join(checked, "delivery_id").join(per_delivery, "delivery_id").join(repeats, "delivery_id")
    late = F.col("delivered_at") > F.to_timestamp(F.date_add("business_date", 2))
    return d.groupBy("sender").agg(
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.sum("_rows").cast("long").alias("manifest_rows"),
        F.count_if(~F.col("accepted")).cast("long").alias("rejected"),
        F.count_if(F.col("file_name").rlike(r"_v2\.[^/]*$")).cast("long").alias("resends"),
        F.count_if(F.col("declared_lines").isNull()).cast("long").alias("missing_trailer"),
        F.count_if(F.col("received_lines") < F.col("declared_lines")).cast("long").alias("short_deliveries"),
        F.count_if(late).cast("long").alias("late_arrivals"),
        F.sum("received_lines").cast("long").alias("lines_received"),
        F.sum("corrupt_lines").cast("long").alias("lines_corrupt"),
        F.sum("staged_lines").cast("long").alias("lines_staged"),
    )


AMOUNT_FIELDS = ("sales", "quantity", "discount", "profit")


def resend_pairs(manifest: DataFrame) -> DataFrame:
    """Each corrected re-send (``..._v2.<ext>``) with the first earlier send of
    the same file name from the same sender.  Columns: resend_id, original_id,
    file_name."""
    d = feedmod.deliveries(manifest).select("delivery_id", "sender", "file_name", "delivered_at")
    resends = d.where(F.col("file_name").rlike(r"_v2\.[^/.]*$")).select(
        F.col("delivery_id").alias("resend_id"), "sender", "file_name",
        F.regexp_replace("file_name", r"_v2(\.[^/.]*)$", "$1").alias("_base"),
        F.col("delivered_at").alias("_resent_at"))
    firsts = d.select(F.col("delivery_id").alias("original_id"), F.col("sender").alias("_s"),
                      F.col("file_name").alias("_f"), F.col("delivered_at").alias("_sent_at"))
    joined = resends.join(firsts, (F.col("_s") == F.col("sender")) & (F.col("_f") == F.col("_base"))
                          & (F.col("_sent_at") < F.col("_resent_at")))
    return joined.groupBy("resend_id", "file_name").agg(
        F.min_by("original_id", F.struct("_sent_at", "original_id")).alias("original_id"))


def resend_changes(feed: Feed) -> DataFrame:
    """What a corrected re-send changed against the first send of its file.

    Lines are matched on (order_id, product_id) and, for repeats of that pair
    within a file, on their order of appearance.  Per re-send: lines of both
    sends, matched lines, matched lines whose amounts (sales, quantity,
    discount, profit as delivered) differ, and lines only in the first send
    (missing) or only in the re-send (added).  Only the lines of re-sent files
    are read and compared; pairs are matched by a join, never by collecting a
    file.
    """
    pairs = bounded_broadcast(resend_pairs(feed.manifest))
    text = feed.lines.select("delivery_id", "line_no", *feedmod.text_fields())
    occ = Window.partitionBy("delivery_id", "order_id", "product_id").orderBy("line_no")
    text = text.withColumn("_occ", F.row_number().over(occ))
    keys = ["resend_id", "order_id", "product_id", "_occ"]

    def side(id_col: str, prefix: str) -> DataFrame:
        ids = pairs.select(F.col("resend_id").alias(f"{prefix}resend_id"), F.col(id_col).alias("delivery_id"))
        return text.join(ids, "delivery_id").select(
            *[F.col(f"{prefix}resend_id" if k == "resend_id" else k).alias(f"{prefix}{k}") for k in keys],
            *[F.col(c).alias(f"{prefix}{c}") for c in AMOUNT_FIELDS], F.lit(True).alias(f"{prefix}in"))

    orig, new = side("original_id", "o_"), side("resend_id", "n_")
    on = None
    for k in keys:
        cond = F.col(f"o_{k}").eqNullSafe(F.col(f"n_{k}"))
        on = cond if on is None else (on & cond)
    both = orig.join(new, on, "full_outer").select(
        F.coalesce("o_resend_id", "n_resend_id").alias("resend_id"),
        F.col("o_in").isNotNull().alias("in_o"), F.col("n_in").isNotNull().alias("in_n"),
        *[(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))).alias(f"d_{c}") for c in AMOUNT_FIELDS])
    changed = None
    for c in AMOUNT_FIELDS:
        changed = F.col(f"d_{c}") if changed is None else (changed | F.col(f"d_{c}"))
    matched = F.col("in_o") & F.col("in_n")
    counts = both.groupBy("resend_id").agg(
        F.count_if(F.col("in_o")).cast("long").alias("original_lines"),
        F.count_if(F.col("in_n")).cast("long").alias("resend_lines"),
        F.count_if(matched).cast("long").alias("matched_lines"),
        F.count_if(matched & changed).cast("long").alias("changed_lines"),
        F.count_if(F.col("in_o") & ~F.col("in_n")).cast("long").alias("missing_lines"),
        F.count_if(F.col("in_n") & ~F.col("in_o")).cast("long").alias("added_lines"),
    )
    return pairs.join(counts, "resend_id", "left").select(
        F.col("resend_id").alias("delivery_id"), "file_name", F.col("original_id").alias("original_delivery_id"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
            "original_lines", "resend_lines", "matched_lines", "changed_lines", "missing_lines", "added_lines")])

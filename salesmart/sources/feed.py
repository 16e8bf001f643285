"""The landing feed: a manifest of deliveries and the lines each one carried.

``order_feed`` holds one row per data line of a delivered file, its fields
already bound to canonical names; ``feed_deliveries`` is the landing service's
manifest, one row per logged delivery with the file's raw header line.  A
manifest row can be logged twice; both copies are identical.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.parse import (
    decimal_from_trimmed, int_from_double, parse_date, trim_space,
)
from salesmart.functions.text import na_to_null, normalize_header
from salesmart.operators.joins import bounded_broadcast
from salesmart.schemas import CORRUPT_IF_NULL, REQUIRED_COLUMNS
from salesmart.session import path_exists

FEED_KEY = ("delivery_id", "line_no")
# Staging order of lines: arrival of the delivery, then delivery id, then line.
INPUT_ORDER = ("delivered_at", "delivery_id", "line_no")


@dataclass(frozen=True)
class Feed:
    """The two landing tables of one feed."""

    lines: DataFrame
    manifest: DataFrame


def read_feed(spark: SparkSession, lines_path: str, manifest_path: str) -> Feed:
    """Open the feed's lines and manifest; a missing path is an error."""
    for p in (lines_path, manifest_path):
        if not path_exists(spark, p):
            raise FileNotFoundError(f"feed input not found: {p}")
    return Feed(spark.read.parquet(lines_path), spark.read.parquet(manifest_path))


def spread_small_input(lines: DataFrame, keys=FEED_KEY) -> DataFrame:
    """Spread a scan that has fewer partitions than the session has cores.

    Parsing is CPU-bound, and a feed held in a handful of files (or one row
    group) would otherwise be typed by a single task.  A large feed already
    arrives in many partitions and is left untouched, so this never adds a
    shuffle at scale.
    """
    target = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < target:
        return lines.repartition(target, *keys)
    return lines


def deliveries(manifest: DataFrame) -> DataFrame:
    """One row per distinct delivery_id; a twice-logged row counts once."""
    return manifest.dropDuplicates(["delivery_id"])


def header_check(manifest: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Per delivery: normalised header, missing required columns, acceptance.

    Columns: delivery_id, file_name, normalized_header, missing_columns,
    accepted.  Column order and extra names never matter.
    """
    required_arr = F.array(*[F.lit(c) for c in required])
    norm = normalize_header("header")
    missing = F.array_sort(F.array_except(required_arr, norm))
    return deliveries(manifest).select(
        "delivery_id",
        "file_name",
        norm.alias("normalized_header"),
        missing.alias("missing_columns"),
        (F.size(missing) == 0).alias("accepted"),
    )


def accepted_deliveries(manifest: DataFrame) -> DataFrame:
    """delivery_id and delivered_at of every accepted delivery."""
    checked = header_check(manifest).where("accepted").select("delivery_id")
    arrivals = deliveries(manifest).select("delivery_id", "delivered_at")
    return arrivals.join(checked, "delivery_id")


def text_fields() -> list[Column]:
    """The 13 required fields as text, NA tokens read as null."""
    return [na_to_null(c).alias(c) for c in REQUIRED_COLUMNS]


def feed_lines(feed: Feed) -> DataFrame:
    """Lines of accepted deliveries bound to the required names as text.

    Columns: delivery_id, line_no and the 13 required fields.
    """
    accepted = bounded_broadcast(accepted_deliveries(feed.manifest).select("delivery_id"))
    return feed.lines.join(accepted, "delivery_id", "left_semi").select(
        "delivery_id", "line_no", *text_fields()
    )


def parse_dates(lines: DataFrame) -> DataFrame:
    """Raw and parsed order and ship dates of every line."""
    od = na_to_null("order_date")
    sd = na_to_null("ship_date")
    return lines.select(
        "delivery_id",
        "line_no",
        F.col("order_date").alias("order_date_text"),
        parse_date(od).alias("order_date"),
        F.col("ship_date").alias("ship_date_text"),
        parse_date(sd).alias("ship_date"),
    )


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Parsed sales, quantity, discount and profit of every line."""
    text = lines.select("delivery_id", "line_no", *text_fields())
    return type_fields(text, ["delivery_id", "line_no"]).select(
        "delivery_id", "line_no", "sales", "quantity", "discount", "profit")


NUMBER_FIELDS = ("sales", "quantity", "discount", "profit")


def type_fields(text: DataFrame, keep: list[str | Column] | tuple = ()) -> DataFrame:
    """Typed staging fields from a frame of NA-nulled text fields.

    Each parsing step is its own projection so that the optimiser evaluates
    every trim, pattern test and cast once per field instead of once per use.
    ``keep`` names further columns to carry through.
    """
    return reduce(lambda df, columns: df.select(*columns), typing_steps(keep), text)


def typing_steps(keep: list[str | Column] | tuple = ()) -> list[list[str | Column]]:
    """The projections of :func:`type_fields`, one after another.

    Making these hundreds of expressions takes a second or so; a job that types many small
    inputs can make them once.
    """
    keep = list(keep)
    trimmed = [*keep, *[F.col(c) for c in REQUIRED_COLUMNS], *[trim_space(c).alias(f"_t_{c}") for c in NUMBER_FIELDS]]
    numbers = [
        *keep, *[F.col(c) for c in REQUIRED_COLUMNS],
        *[decimal_from_trimmed(F.col(f"_t_{c}")).alias(f"_v_{c}") for c in NUMBER_FIELDS],
    ]
    typed = {
        "order_date": parse_date("order_date"),
        "ship_date": parse_date("ship_date"),
        "sales": F.col("_v_sales"),
        "quantity": int_from_double(F.col("_v_quantity")),
        "discount": F.col("_v_discount"),
        "profit": F.col("_v_profit"),
    }
    fields = [typed[c].alias(c) if c in typed else F.col(c) for c in REQUIRED_COLUMNS]
    return [trimmed, numbers, [*keep, *fields, F.array(*[F.col(c) for c in REQUIRED_COLUMNS]).alias("raw_fields")]]


def typed_lines(feed: Feed) -> DataFrame:
    """Accepted lines with typed fields, delivered_at, and raw text fields.

    Raw fields are kept in ``raw_fields`` (13 texts) for quarantine.
    """
    accepted = bounded_broadcast(accepted_deliveries(feed.manifest))
    text = feed.lines.join(accepted, "delivery_id").select(
        "delivery_id", "line_no", "delivered_at", *text_fields()
    )
    return type_fields(text, ["delivery_id", "line_no", "delivered_at"])


def corrupt_reasons() -> Column:
    """Names of the corrupt-making fields that are null, in report order."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in CORRUPT_IF_NULL]),
        lambda x: x.isNotNull(),
    )


def is_corrupt() -> Column:
    """True when order_date, ship_date, sales, quantity or profit is null."""
    cond = None
    for c in CORRUPT_IF_NULL:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    return cond


def corrupt_lines(typed: DataFrame) -> DataFrame:
    """Quarantined lines: key, reasons and the 13 raw fields."""
    return typed.where(is_corrupt()).select(
        "delivery_id", "line_no", corrupt_reasons().alias("reasons"), "raw_fields"
    )


def clean_typed_lines(typed: DataFrame) -> DataFrame:
    """Typed lines that are not corrupt, still keyed and without raw text."""
    return typed.where(~is_corrupt()).drop("raw_fields")

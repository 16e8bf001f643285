"""Ingestion: accepted deliveries -> typed, numbered staging lines.

One scan of the feed: the manifest decides which deliveries are accepted, the
accepted lines are typed, corrupt lines are split off for quarantine, and the
rest are numbered 1..n in input order (arrival of the delivery, delivery id,
line number) without funnelling rows through a single task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import bounded_broadcast
from salesmart.operators.keys import id_sets, number_by_ids
from salesmart.schemas import STG_SALES, conform
from salesmart.session import scratch_path
from salesmart.sources import feed as feedmod
from salesmart.sources.feed import Feed
from salesmart.sources.warehouse import FileStore


@dataclass
class Ingested:
    """Staged lines plus what ingestion set aside."""

    staged: DataFrame
    corrupt: DataFrame
    rejected: DataFrame  # header check of deliveries that were not accepted
    work_path: str  # typed lines kept while the outputs are written

    def release(self) -> None:
        """Remove the typed lines once staging and quarantine are written."""
        FileStore(self.staged.sparkSession).delete(self.work_path)


def number_staged(good: DataFrame, accepted: DataFrame, start: int = 1, cached: list[DataFrame] | None = None) -> DataFrame:
    """Number good lines of accepted deliveries 1..n in input order.

    Which line numbers a delivery has is kept as one bit each.  Only these sets, a
    table thousands of times smaller, are shuffled and meet the manifest, which
    supplies arrival times and acceptance; the lines stay where they are, and
    those of rejected deliveries find no set and drop out.  A list passed as ``cached``
    gets the frames to unpersist once the numbered lines are written.
    """
    sets = id_sets(good, "line_no", ["delivery_id"])
    sets = sets.join(bounded_broadcast(accepted.select("delivery_id", "delivered_at")), "delivery_id")
    return number_by_ids(good, sets, "line_no", "row_id", start, within=["delivery_id"],
                         order_by=["delivered_at", "delivery_id", "_is_block"], cached=cached)


def stage_lines(feed: Feed, run_ts: dt.datetime) -> Ingested:
    """Type, filter and number the lines of accepted deliveries.

    The feed is read and typed once, into a work table that staging and quarantine
    are written from (call :meth:`Ingested.release` afterwards).
    """
    text = feedmod.feed_lines(Feed(feedmod.spread_small_input(feed.lines), feed.manifest))
    typed = feedmod.type_fields(text, ["delivery_id", "line_no"])
    raw = F.when(feedmod.is_corrupt(), F.col("raw_fields"))  # no one asks for those of good lines
    path = scratch_path(typed.sparkSession, "typed-lines")
    typed.withColumn("raw_fields", raw).write.parquet(path)
    typed = typed.sparkSession.read.schema(typed.schema).parquet(path)
    accepted = feedmod.accepted_deliveries(feed.manifest)
    numbered = number_staged(feedmod.clean_typed_lines(typed), accepted)
    staged = conform(numbered.withColumn("ingested_at", F.lit(run_ts).cast("timestamp_ntz")), STG_SALES)
    checked = feedmod.header_check(feed.manifest)
    return Ingested(staged, feedmod.corrupt_lines(typed), checked.where(~F.col("accepted")), path)


def ingest_order_feed(feed: Feed, run_ts: dt.datetime) -> DataFrame:
    """The staging rows a run writes (see :func:`stage_lines`)."""
    return stage_lines(feed, run_ts).staged

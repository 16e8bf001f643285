"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.scratch import stored


def balanced_shards(rows: DataFrame, shards: int, order: list[str], size: str = "size") -> DataFrame:
    """Cut ``rows``, in the given order, into ``shards`` runs of nearly equal total ``size``.

    Rows are range-partitioned by ``order``; the total of each partition gives the
    offset of the next one, so prefix sums over the whole table need only a window
    inside each partition.  A row belongs to the shard in which the middle of its
    bytes falls: a shard misses its target by less than one row at either end.
    A single value of the first order column cannot gather in one task as long as
    ``order`` has further columns that tell its rows apart.

    Adds ``shard`` (from 0) and ``slot``, the row's gapless position in its shard.
    ``rows`` should hold the order and size columns and what the caller wants back,
    not the texts themselves.  Nulls in the order come first.  Rows equal in all
    order columns are interchangeable.  An empty table gives an empty result.
    """
    kept = rows.columns
    placed = stored(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "shards")
    parts = placed.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(  # one row for each partition, however large the table
        "_part",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_bytes_before") + F.sum(size).over(inside) - F.col(size) / 2
    numbered = placed.join(F.broadcast(parts), "_part").select(
        *kept,
        F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.count("*").over(inside) - 1).alias("_row"),
    )
    firsts = numbered.groupBy("shard").agg(F.min("_row").alias("_first"))
    return numbered.join(F.broadcast(firsts), "shard").select(*kept, "shard", (F.col("_row") - F.col("_first")).alias("slot"))

"""Dense surrogate keys in a given order, without a single-task window.

A global ``row_number()`` would pull every row into one task.  Three
distributed ways are offered:

* **Id sets** (preferred for rows with a unique integer id): which ids exist
  is kept as one bit each, 4,096 to a block.  A row's key is the number of bits
  before its own, so only the small table of blocks is shuffled and sent to the
  rows; the rows themselves stay where they are.
* **Buckets** (when the order key has a natural, order-preserving
  prefix, e.g. the delivery of a line, or ``row_id`` divided by 2**16): rows
  are counted per bucket, the bucket counts -- a table far smaller than the
  input -- are turned into running offsets, and each row's key is its bucket's
  offset plus its rank inside the bucket.  A bucket holds a bounded number of
  rows by construction, so a hot prefix value (one delivery holding a third
  of all lines) is simply spread over many buckets.  Everything is a
  deterministic function of the data, so no checkpoint is needed.
* **Ranges** (any order key): rows are range-partitioned and sorted, each row
  gets its position inside its partition, and per-partition counts (one row
  per partition, a proven small table) give the offsets.  The tagged rows are
  checkpointed to the shared checkpoint folder first, because sampled range
  boundaries and partition positions could differ on recomputation.

Either way the result depends only on the order key, never on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root

_PART_BITS = 33  # monotonically_increasing_id keeps the partition above bit 33
# Bucket tables up to this many rows get their offsets from one window.
SMALL_TABLE_ROWS = 2_000_000
# Bucket tables up to this many rows are broadcast to the rows they number.
BROADCAST_ROWS = 200_000
# Rows per bucket when a dense integer column is bucketed (see ``int_bucket``).
BUCKET_ROWS = 1 << 16


def int_bucket(col: str | Column, rows: int = BUCKET_ROWS) -> Column:
    """Order-preserving bucket of a dense integer column: ``col div rows``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(rows)).cast("long")


def _cols(cols):
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    start: int = 1,
    partitions: int | None = None,
    buckets: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Add column ``name`` numbering rows ``start, start+1, ...`` by ``order_by``.

    ``order_by`` should be unique per row; ties are numbered in an arbitrary
    but fixed order.  ``buckets``, when given, must be an order-preserving
    prefix of ``order_by`` (ordering by the buckets, then by ``order_by``, is
    the same as ordering by ``order_by``) that puts a bounded number of rows
    in each bucket.
    """
    if buckets:
        return _number_by_buckets(df, order_by, name, start, buckets, partitions)
    return _number_by_ranges(df, order_by, name, start, partitions)


def bucket_offsets(counts: DataFrame, bucket_names: Sequence[str], count_col: str, order_by: Sequence[str] | None = None,
                   partitions: int | None = None, cached: list[DataFrame] | None = None) -> tuple[DataFrame, int]:
    """Rows before each bucket, for a table of per-bucket row counts.

    ``counts`` has one row per bucket (``bucket_names``) with its row count in
    ``count_col``; buckets are taken in ``order_by`` order (default: the
    bucket columns).  Returns the bucket columns with ``_nb_off`` and the
    number of buckets.  A table of up to two million buckets is summed with
    one window; a larger one with the range method, so nothing ever runs as
    one task over an unbounded table.  ``counts`` is cached; a caller that passes
    a list as ``cached`` finds it there, to release it when the offsets were used.
    """
    order = list(order_by or bucket_names)
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    if cached is not None:
        cached.append(counts)
    n_buckets = counts.count()
    if n_buckets <= SMALL_TABLE_ROWS:
        before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(*bucket_names, F.coalesce(F.sum(count_col).over(before), F.lit(0)).alias("_nb_off"))
    else:
        ranked = _number_by_ranges(counts.withColumnRenamed(count_col, "_nb_n"), order, "_nb_rank", 0, partitions)
        offsets = _number_by_ranges_running(ranked, bucket_names)
    return offsets, n_buckets


def rank_in_buckets(tagged: DataFrame, offsets: DataFrame, n_buckets: int, bucket_names: Sequence[str],
                    order_by: Sequence[str | Column], name: str, start: int = 1) -> DataFrame:
    """Key = start + bucket offset + rank inside the bucket.

    The inner join with ``offsets`` also drops rows of buckets it lacks.  The
    window is partitioned by the bucket, which the join already shuffled on,
    so the rows move once.
    """
    if n_buckets <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    within = Window.partitionBy(*bucket_names).orderBy(*_cols(order_by))
    return (
        tagged.join(offsets, list(bucket_names))
        .withColumn(name, (F.lit(start) + F.col("_nb_off") + F.row_number().over(within) - 1).cast("long"))
        .drop("_nb_off")
    )


def id_sets(df: DataFrame, ids: str, within: Sequence[str] = ()) -> DataFrame:
    """The integer ids in ``df``, one row per block of 4,096 ids of each ``within`` group.

    ``_is_words`` lists the block's non-empty words of 64 ids, ``_is_bits`` their bits and
    ``_is_before`` the ids of the block before each; ``_is_n`` counts rows, ``_is_ids`` ids.
    Rows without an id are left out.
    """
    block = [*within, "_is_block"]
    words = df.where(F.col(ids).isNotNull()).groupBy(*within, _id_block(ids).alias("_is_block"), _id_word(ids).alias("word")).agg(
        F.bit_or(_id_bit(ids)).alias("bits"), F.count(F.lit(1)).alias("n"))
    before = F.sum(F.bit_count("bits")).over(Window.partitionBy(*block).orderBy("word").rowsBetween(Window.unboundedPreceding, -1))
    words = words.withColumn("before", F.coalesce(before, F.lit(0)).cast("smallint"))
    sets = words.groupBy(*block).agg(
        F.sort_array(F.collect_list(F.struct("word", "before", "bits"))).alias("s"),
        F.sum("n").alias("_is_n"), F.sum(F.bit_count("bits")).alias("_is_ids"))
    return sets.select(*block, F.col("s.word").alias("_is_words"), F.col("s.before").alias("_is_before"),
                       F.col("s.bits").alias("_is_bits"), "_is_n", "_is_ids")


def _id_block(ids: str) -> Column:
    return F.shiftright(F.col(ids).cast("long"), 12)


def _id_word(ids: str) -> Column:
    return F.shiftright(F.col(ids).cast("long"), 6).bitwiseAND(F.lit(63)).cast("tinyint")


def _id_place(ids: str) -> Column:
    return F.col(ids).cast("long").bitwiseAND(F.lit(63)).cast("int")


def _id_bit(ids: str) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), _id_place(ids))


def _meet_sets(df: DataFrame, sets: DataFrame, n_sets: int, ids: str, within: Sequence[str]) -> DataFrame:
    """Rows of ``df`` beside the word of their id: ``_is_bits`` and ``_is_before``."""
    sets = F.broadcast(sets) if n_sets <= BROADCAST_ROWS else sets
    word = (F.array_position("_is_words", _id_word(ids)) - 1).cast("int")
    met = df.withColumn("_is_block", _id_block(ids)).join(sets, [*within, "_is_block"]).withColumn("_is_at", word)
    return met.withColumns({c: F.get(c, F.col("_is_at")) for c in ("_is_bits", "_is_before")}).drop("_is_block", "_is_words", "_is_at")


def rows_with_ids(df: DataFrame, ids: str, chosen: DataFrame) -> DataFrame:
    """The rows of ``df`` whose integer id is among those of ``chosen``; the rows are not moved."""
    sets = id_sets(chosen, ids).drop("_is_n", "_is_ids").persist(StorageLevel.MEMORY_AND_DISK)
    met = _meet_sets(df, sets, sets.count(), ids, ())
    return met.where(F.col("_is_bits").bitwiseAND(_id_bit(ids)) != 0).select(*df.columns)


def number_by_ids(df: DataFrame, sets: DataFrame, ids: str, name: str, start: int = 1,
                  within: Sequence[str] = (), order_by: Sequence[str] | None = None,
                  cached: list[DataFrame] | None = None) -> DataFrame:
    """Number rows by their integer id, given the :func:`id_sets` of ``df``.

    With ``within`` groups, ``order_by`` puts the sets in order; its columns may have been
    joined to them.  Rows of groups that ``sets`` lacks drop out.  Rows that share an id are
    numbered in an arbitrary order, which takes a shuffle of the rows.  ``cached`` is as in
    :func:`bucket_offsets`.
    """
    block = [*within, "_is_block"]
    parts = ["_is_words", "_is_before", "_is_bits"]
    offsets, n_sets = bucket_offsets(sets, [*block, *parts], "_is_n", order_by=order_by or block, cached=cached)
    if sets.where("_is_n != _is_ids").isEmpty():
        met = _meet_sets(df, offsets, n_sets, ids, within)
        lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), _id_place(ids)))
        earlier = F.bit_count(F.col("_is_bits").bitwiseAND(lower))
        number = F.lit(start) + F.col("_nb_off") + F.col("_is_before") + earlier
        return met.select(*df.columns, number.cast("long").alias(name))
    tagged = df.withColumn("_is_block", _id_block(ids))
    return rank_in_buckets(tagged, offsets.drop(*parts), n_sets, block, [ids], name, start).drop("_is_block")


def _number_by_buckets(df, order_by, name, start, buckets, partitions):
    bucket_names = [f"_nb_{i}" for i in range(len(buckets))]
    tagged = df.select("*", *[c.alias(n) for c, n in zip(_cols(buckets), bucket_names)])
    counts = tagged.groupBy(*bucket_names).agg(F.count(F.lit(1)).alias("_nb_n"))
    offsets, n_buckets = bucket_offsets(counts, bucket_names, "_nb_n", partitions=partitions)
    return rank_in_buckets(tagged, offsets, n_buckets, bucket_names, order_by, name, start).drop(*bucket_names)


def _number_by_ranges_running(ranked: DataFrame, bucket_names) -> DataFrame:
    """Running sum of ``_nb_n`` before each bucket, for a large bucket table.

    ``ranked`` carries dense ranks ``_nb_rank`` (0-based); a second bucket
    level (rank div 2**16) keeps every window bounded.
    """
    level = ranked.withColumn("_nb_l2", int_bucket("_nb_rank"))
    l2 = level.groupBy("_nb_l2").agg(F.sum("_nb_n").alias("_nb_l2n"))
    before = Window.orderBy("_nb_l2").rowsBetween(Window.unboundedPreceding, -1)
    l2_off = l2.select("_nb_l2", F.coalesce(F.sum("_nb_l2n").over(before), F.lit(0)).alias("_nb_l2off"))
    inner = Window.partitionBy("_nb_l2").orderBy("_nb_rank").rowsBetween(Window.unboundedPreceding, -1)
    return (
        level.join(F.broadcast(l2_off), "_nb_l2")
        .select(*bucket_names, (F.col("_nb_l2off") + F.coalesce(F.sum("_nb_n").over(inner), F.lit(0))).alias("_nb_off"))
    )


def _number_by_ranges(df, order_by, name, start, partitions):
    checkpoint_root(df.sparkSession)
    cols = _cols(order_by)
    n = _partitions(df, partitions)
    tagged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_nr_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_nr_id", _PART_BITS)
    tagged = tagged.withColumn("_nr_part", part).withColumn(
        "_nr_pos", F.col("_nr_id") - F.shiftleft("_nr_part", _PART_BITS)
    )
    counts = tagged.groupBy("_nr_part").agg(F.count(F.lit(1)).alias("_nr_n"))
    before = Window.orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_nr_part", F.coalesce(F.sum("_nr_n").over(before), F.lit(0)).alias("_nr_off")
    )
    return (
        tagged.join(F.broadcast(offsets), "_nr_part")
        .withColumn(name, (F.lit(start) + F.col("_nr_off") + F.col("_nr_pos")).cast("long"))
        .drop("_nr_id", "_nr_part", "_nr_pos", "_nr_off")
    )

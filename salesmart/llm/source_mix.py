"""Mix the sources of a corpus to target weights by taking whole documents, none too often.

How often a document is taken follows from its source: a source of 100 words with a
target of 140 takes each document once and two fifths of them again.  Which ones is
decided by the cube method: the documents' fractional chances move together, in
directions that change neither the number of words nor that of documents taken,
until all but a few are 0 or 1.  Only these few are drawn without that balance; of
several such draws the one that misses the number of words least is taken.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.scratch import stored
from salesmart.operators.joins import bounded_broadcast

#: Documents of one source whose chances move together in one task, on average.
BLOCK = 2_000
#: Draws for the last block of a source, of which the one nearest to its number of words counts.
DRAWS = 16
#: Chances so near to 0 or 1 count as settled.
SETTLED = 1e-9


def target_sizes(sources: DataFrame, most: int) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``: all sizes together, shared by weight.

    No target exceeds ``most`` times its source's size; what is over goes to the other
    sources by weight.  In the order in which a growing share would fill the sources,
    each is full if the share of those from it onwards is more than it can hold.
    The windows run over one row for each source.
    """
    limit = F.col("source_size") * float(most)
    order = Window.orderBy(limit / F.col("weight"), "source")
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    shares = sources.withColumn("_share", left / F.sum("weight").over(onwards))
    full = F.col("_share") * F.col("weight") > limit
    shares = shares.withColumn("_level", F.min(F.when(~full, F.struct(limit / F.col("weight"), "source", "_share"))).over(everything)["_share"])
    return shares.withColumn("target", F.when(full, limit).otherwise(F.col("_level") * F.col("weight"))).drop("_share", "_level")


def settle(sizes: list[int], chances: list[float], draw: random.Random, last: bool) -> list[float]:
    """Move chances to 0 or 1 while the sums of chances and of chance times size stay as they are.

    Three unsettled documents always leave one direction for that, so at most two stay
    unsettled.  With ``last``, these are settled too: two of them keep the sum of sizes
    alone, and one is drawn by its chance.  Every chance is kept on average.
    """
    chances, free, upcoming = list(chances), [], iter(range(len(sizes)))
    while True:
        while len(free) < 3 and (i := next(upcoming, None)) is not None:
            if SETTLED < chances[i] < 1 - SETTLED:
                free.append(i)
            else:
                chances[i] = float(round(chances[i]))
        if len(free) < 3 and not (last and free):
            return chances
        s = [sizes[i] for i in free]
        if len(free) == 3:
            way = (s[1] - s[2], s[2] - s[0], s[0] - s[1]) if len(set(s)) > 1 else (1, -1, 0)
        elif len(free) == 2:
            way = (s[1], -s[0]) if any(s) else (1, -1)
        else:
            way = (1,)
        moves = [(chances[i], v) for i, v in zip(free, way, strict=True) if v]
        ahead = min((1 - p) / v if v > 0 else p / -v for p, v in moves)
        back = min(p / v if v > 0 else (1 - p) / -v for p, v in moves)
        step = ahead if draw.random() * (ahead + back) < back else -back
        for i, v in zip(free, way, strict=True):
            p = chances[i] + step * v
            chances[i] = p if SETTLED < p < 1 - SETTLED else float(round(p))
        free = [i for i in free if 0 < chances[i] < 1]


def _mover(level: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Settles one block of a source; its draws depend on the source, the block and the level alone."""

    def move(group: pa.Table) -> pa.Table:
        group = group.sort_by([("order", "ascending"), ("size", "ascending")])
        draw = random.Random(f"{group['source'][0]} {group['block'][0]} {level}")
        sizes, chances = group["size"].to_pylist(), group["chance"].to_pylist()
        words = lambda chances: sum(s * p for s, p in zip(sizes, chances, strict=True))
        wanted = words(chances)
        draws = (settle(sizes, chances, draw, last) for _ in range(DRAWS if last else 1))
        chances = min(draws, key=lambda drawn: abs(words(drawn) - wanted))
        group = group.drop_columns(["block", "order"])
        return group.set_column(group.column_names.index("chance"), "chance", pa.array(chances, pa.float64()))

    return move


def mix_sources(docs: DataFrame, weights: DataFrame, most: int = 3, id_column: str = "doc_id", block: int = BLOCK) -> DataFrame:
    """How often to take each document so that every source comes near its target.

    ``docs`` has an id, ``source`` and ``size`` (a whole number, such as words; null counts
    as 0), ``weights`` one row for each source with ``weight`` over 0.  All documents
    together keep their total size, shared by :func:`target_sizes`.  The result has the id,
    ``source``, ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``most``), a row
    for each row of ``docs``; other columns are left out.  A source misses its target by
    less than the size of its largest document.

    Null is a source like any other, and a null id an id.  Repeated rows are separate
    documents.  Sources without a weight are taken once as they are and have no target;
    those of size 0 have the target 0 and no copies.  An empty table gives an empty one.
    The choice depends on the rows alone, not on their order or on the cluster.

    Only ids and sizes move.  The documents of one source are dealt to blocks by a hash of
    their ids, however large the source is; at most two of each block are left to the next
    round, until one block holds the rest of each source.
    """
    units = stored(docs.select(F.col(id_column).alias("id"), "source", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size")), "sizes")
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sizes = sizes.alias("s").join(bounded_broadcast(weights.select("source", "weight")).alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
    targets = stored(target_sizes(sizes.select("s.source", "source_size", "n", F.col("weight").cast("double")), most), "targets")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(F.lit(0.0))
    rated = targets.select("source", "source_size", "target", rate.alias("rate"), "n").alias("t")
    placed = units.alias("u").join(bounded_broadcast(rated), F.col("u.source").eqNullSafe(F.col("t.source")), "left")
    rate = F.coalesce("rate", F.lit(1.0))
    open_ = placed.select("id", "u.source", "size", "source_size", "target", F.floor(rate).cast("long").alias("whole"), (rate - F.floor(rate)).alias("chance"), F.coalesce("n", F.lit(1)).alias("n"))

    most_docs, done = targets.agg(F.max("n")).first()[0] or 0, []
    unsettled = (F.col("chance") > 0) & (F.col("chance") < 1)
    level = 0
    while True:
        done.append(open_.where(~unsettled))
        last = most_docs <= block
        dealt = open_.where(unsettled).withColumn("block", F.pmod(F.xxhash64("id", F.lit(level)), F.ceil(F.col("n") / block)))
        moved = dealt.withColumn("order", F.xxhash64("id", F.lit(-1))).groupBy("source", "block").applyInArrow(_mover(level, last), open_.schema)
        open_ = stored(moved.withColumn("n", 2 * F.ceil(F.col("n") / block)), "chances")
        if last:
            done.append(open_)
            break
        most_docs, level = 2 * -(-most_docs // block), level + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select(F.col("id").alias(id_column), "source", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("long")).alias("copies"))

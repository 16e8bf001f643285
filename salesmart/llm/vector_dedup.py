"""Near-duplicate vectors: learned binary codes find candidates, the original vectors confirm them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.blocks import key_groups
from salesmart.llm.components import components
from salesmart.llm.scratch import stored

#: Vectors that the rotations are learned from; every vector is coded and compared.
FIT_ROWS = 20_000
#: The share of links at the threshold that the tables are made to find; closer pairs are found more surely.
RECALL = 0.995
#: Vectors are coded around their mean, which evens out the buckets, unless some lie so near to it (in squared distances
#: of a pair at the threshold, halved) that near pairs would need too many tables; then they are coded around zero.
NARROW = 12
#: Vectors of one bucket that a task compares at a time.
BLOCK = 1500


def fit_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Iterative quantisation: a rotation under which the vectors lie close to the corners of a cube.

    Starting from a random rotation, the nearest corners and the rotation that brings
    the vectors closest to them are found in turn.
    """
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(vectors.shape[1],) * 2))
    for _ in range(rounds):
        u, _, v = np.linalg.svd(vectors.T @ np.where(vectors @ turn >= 0, 1.0, -1.0))
        turn = u @ v
    return turn


def table_shape(rows: int, dims: int, cosine: float, spread: np.ndarray, recall: float = RECALL) -> tuple[int, int]:
    """Bits for each Hamming table and the number of tables.

    ``spread`` has squared distances of unit vectors from the point that codes are taken
    around: the closer a pair is to it, the wider its angle there and the more tables it takes.

    The bits grow with the logarithm of the rows, so unrelated vectors rarely share a
    bucket at any size; the tables make up for near pairs that a longer code splits.
    """
    bits = min(dims, 62, max(8, ceil(log2(max(2, rows)))))
    together = (1 - np.arccos(np.maximum(1 - (1 - cosine) / np.maximum(spread, 1e-9), -1)) / pi) ** bits
    tables = 1
    while ((1 - together) ** tables).mean() > 1 - recall:
        tables += 1
    return bits, tables


def _linked(x: np.ndarray, y: np.ndarray, cosine: float, codes_x: np.ndarray, codes_y: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs are linked, and which of these no earlier table holds in one bucket."""
    near = x @ y.T >= cosine
    i, j = np.nonzero(near)
    first = np.zeros_like(near)
    new = np.ones(len(i), bool)
    for t in range(table):
        new &= codes_x[i, t] != codes_y[j, t]
    first[i[new], j[new]] = True
    return near, first


def near_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", cosine: float = 0.98) -> DataFrame:
    """Links between vectors of one label: ``vec_id``, ``n_links`` and ``component_id`` for every row.

    Two vectors are linked if their labels are equal and not null and their cosine, in
    double precision, is at least ``cosine``.  ``n_links`` counts the other rows linked
    directly, equal vectors included; ``component_id`` is the smallest id reachable.
    Vectors that are null, zero or hold a null or non-finite component are linked with
    nothing, and so are rows without an id or label.  Vectors of different lengths
    are never linked.

    Equal vectors are reduced to one with a count.  Rotations learned on a sample give
    each vector binary codes, cut into several Hamming tables; vectors that share a
    bucket are compared by their original values.  Large buckets are cut into blocks,
    and pairs of blocks are compared in separate tasks, which return a count for each
    vector and a spanning set of links, never the pairs.
    """
    rows = rows.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("v"), F.col(label_column).alias("label"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("v", finite) & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("key1", F.when(valid, F.xxhash64("label", "v"))).withColumn("key2", F.when(valid, F.xxhash64(F.lit(1), "v")))
    whole = stored(rows.where("key1 is not null").groupBy("key1", "key2").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("label").cast("string").alias("label"), F.first("v").alias("v")), "vectors")

    n = whole.count()
    fit = [r.v for r in whole.sample(min(1.0, FIT_ROWS / max(1, n)), 3).select("v").limit(2 * FIT_ROWS).collect()]
    dims = max((len(v) for v in fit), default=1)
    fit = np.array([v for v in fit if len(v) == dims]).reshape(-1, dims)
    fit /= np.linalg.norm(fit, axis=1, keepdims=True)
    middle = fit.mean(axis=0) if len(fit) else np.zeros(dims)
    spread = ((fit - middle) ** 2).sum(axis=1)
    if not len(fit) or np.quantile(spread, (1 - RECALL) / 2) < NARROW * (1 - cosine):
        middle, spread = np.zeros(dims), np.ones(1)
    bits, tables = table_shape(n, dims, cosine, spread)
    each = dims // bits
    turns = np.concatenate([fit_rotation(fit - middle, seed)[:, : each * bits] for seed in range(ceil(tables / each))], axis=1)[:, : tables * bits]

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.empty((batch.num_rows, tables), np.int64)
            lengths = batch.column("v").value_lengths().to_numpy()
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                v = np.zeros((len(at), dims))
                v[:, :length] = batch.column("v").take(pa.array(at)).flatten().to_numpy().reshape(-1, length)[:, :dims]
                side = ((v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-300) - middle) @ turns >= 0).reshape(-1, tables, bits)
                codes[at] = (side.astype(np.int64) << np.arange(bits)).sum(axis=2)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * tables, pa.int32()), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, flat], names=[*batch.schema.names, "codes"])

    coded = stored(whole.select("rep", "copies", F.concat_ws(":", F.size("v"), "label").alias("label"), "v").mapInArrow(code, "rep long, copies long, label string, v array<double>, codes array<long>"), "codes")
    entries = coded.select("*", F.posexplode("codes").alias("table", "code"))
    bucket = ["label", "table", "code"]
    sizes = coded.select("label", F.posexplode("codes").alias("table", "code")).groupBy(*bucket).count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    dealt = (
        entries.join(sizes, bucket)
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other")).alias("task"), "table", (F.col("own") <= F.col("other")).alias("left"), (F.col("own") == F.col("other")).alias("same"), "rep", "copies", "v", "codes")
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, "task"):
            links = _compare_block(group, cosine)
            if links is not None:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in links], names=["rep", "links", "to"])

    found = stored(dealt.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "rep long, links long, to long"), "vector-links")
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(found.select("rep", "to"))
    of = rows.select("vec_id", "key1", "key2").join(whole.select("key1", "key2", "rep", "copies"), ["key1", "key2"], "left")
    of = of.join(counts, "rep", "left").join(groups.toDF("rep", "component"), "rep", "left")
    return of.select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"), F.coalesce("component", "rep", "vec_id").alias("component_id"))


def _compare_block(group: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """For each linked vector of a block pair: its new links, and one vector of its component to link to."""
    n = group.num_rows
    flat = lambda name: group.column(name).combine_chunks().flatten().to_numpy().reshape(n, -1)
    v, codes = flat("v"), flat("codes")
    v = v / np.linalg.norm(v, axis=1, keepdims=True)
    rep, copies, left, same = (group.column(c).to_numpy() for c in ("rep", "copies", "left", "same"))
    a = np.flatnonzero(left)
    b = a if same[0] else np.flatnonzero(~left)
    near, first = _linked(v[a], v[b], cosine, codes[a], codes[b], group.column("table")[0].as_py())
    if same[0]:
        np.fill_diagonal(near, False)
        np.fill_diagonal(first, False)
    if not near.any():
        return None
    links = np.zeros(n, np.int64)
    links[a] += first @ copies[b]
    if not same[0]:
        links[b] += first.T @ copies[a]
    to = rep.copy()
    while True:  # the smallest id reachable within the block
        before = to.copy()
        to[a] = np.minimum(to[a], np.where(near, to[b], np.iinfo(np.int64).max).min(axis=1))
        to[b] = np.minimum(to[b], np.where(near, to[a][:, None], np.iinfo(np.int64).max).min(axis=0))
        if (before == to).all():
            break
    some = (links > 0) | (to != rep)
    return rep[some], links[some], to[some]

"""Near-duplicate documents by shingle overlap: MinHash candidates, Bayesian pruning, exact confirmation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.blocks import key_groups
from salesmart.llm.components import components
from salesmart.llm.filters import SeenFilter, build_filter, filter_bits
from salesmart.llm.scratch import stored
from salesmart.llm.words import Words, hashed_words, mixed, powers

#: Bands of equal hashes that make two documents candidates: at a similarity of 0.8 one pair in 2,900 shares none.
BANDS, ROWS = 20, 5
#: Signature hashes, compared in batches of 32 with two bits of each.
HASHES, BATCH = 128, 32
#: The chance, at each batch, of giving up a pair that is similar enough.
MISS = 1e-4
#: Documents of one band that a task compares at a time.
BLOCK = 1000

_seeds = np.random.default_rng(11).integers(1, 2**32, (2, HASHES, 1), dtype=np.uint32) | np.uint32(1)


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    h, n = words.hashes, len(words.hashes) - width + 1
    rolled = np.zeros(max(n, 0), np.uint64)
    for i in range(width if n > 0 else 0):
        rolled = mixed(rolled + h[i : i + n] + np.uint64(i))
    for lo, hi in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if hi - lo >= width:
            yield np.unique(rolled[lo : hi - width + 1])
        else:
            yield mixed((h[lo:hi] * powers(width + 1)[0][1 : hi - lo + 1]).sum(keepdims=True, dtype=np.uint64) + np.uint64(hi - lo)) if hi > lo else h[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    x, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(x), 4096):
        np.minimum(least, ((x[i : i + 4096] ^ _seeds[0]) * _seeds[1]).min(axis=1), out=least)
    return least


def most_mismatches(compared: int, similarity: float, miss: float = MISS) -> int:
    """The most differing hashes among ``compared`` at which a pair may still be similar enough.

    Under an even prior over all similarities, the posterior probability that the
    pair reaches ``similarity`` is then at least ``miss``.  Two bits of a hash also
    agree by chance, once in four times.
    """
    s = (np.arange(4000) + 0.5) / 4000
    agree = s + (1 - s) / 4
    for m in range(compared, -1, -1):
        weight = np.exp((compared - m) * np.log(agree) + m * np.log1p(-agree) - 1e-9)
        if weight[s >= similarity].sum() >= miss * weight.sum():
            return m
    return 0


def _mismatches(a: Column, b: Column, batch: int) -> Column:
    x = F.get(a, F.lit(batch)).bitwiseXOR(F.get(b, F.lit(batch)))
    return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 32)).bitwiseAND(F.lit(2**32 - 1)))


def _plausible(a: Column, b: Column, similarity: float) -> Column:
    """Whether two signatures survive every batch; later batches are read only while the pair is alive."""
    seen, fine = F.lit(0), F.lit(True)
    for i in range(HASHES // BATCH):
        seen = seen + _mismatches(a, b, i)
        fine = fine & (seen <= most_mismatches((i + 1) * BATCH, similarity))
    return fine


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates: ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Two documents are linked if they share at least ``percent`` % of the distinct
    shingles (runs of ``width`` words, A-Z lower-cased) that either has.
    ``component_id`` is the smallest id reachable by links, the document's own
    included.  A text with fewer words is one shingle; a null text or one without
    words has none and is linked with nothing.  Rows that share an id are one node.
    Rows without an id count in no group and get a null component.

    Documents with equal shingle sets are first reduced to one.  Every document is
    then compared with the smallest id in each of its MinHash bands, and linked to
    the most similar one once the full sets confirm it.  What these links leave apart
    within a band is compared in blocks, again under the Bayesian bound and then
    exactly; only links that join two components come out.  So no group is ever
    spelled out in pairs, yet no link between components is lost.
    """
    similarity = percent / 100
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    factors = np.random.default_rng(13).integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_no, shifts = np.arange(BANDS, dtype=np.uint64), np.arange(BATCH, dtype=np.uint64)
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                sets = list(shingle_sets(words, width))
                sums = np.array([[s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)] for s in sets], np.uint64).reshape(-1, 2)
                least = np.array([signature(s) for s in sets], np.uint32).reshape(-1, HASHES)
                rows = least[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
                keys = mixed((mixed(rows) * factors).sum(axis=2, dtype=np.uint64) + band_no)
                two = (least * np.uint32(0x9E3779B1) >> np.uint32(30)).astype(np.uint64).reshape(-1, HASHES // BATCH, BATCH)
                bits = (((two & np.uint64(1)) | ((two >> np.uint64(1)) << np.uint64(32))) << shifts).sum(axis=2, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id")[words.first : words.last],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(sums[:, 0].view(np.int64)),
                        pa.array(sums[:, 1].view(np.int64)),
                        _lists(keys),
                        _lists(bits),
                    ],
                    names=["id", "n_shingles", "set1", "set2", "bands", "bits"],
                )

    signed = stored(texts.mapInArrow(sign, "id long, n_shingles long, set1 long, set2 long, bands array<long>, bits array<long>"), "signatures")
    same = ["n_shingles", "set1", "set2"]
    classes = stored(
        signed.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("rep"), F.first("bands").alias("bands"), F.first("bits").alias("bits")),
        "classes",
    )
    bits = classes.select("rep", "bits")
    banded = classes.select("rep", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("rep").alias("hub"), F.max("rep").alias("_last")).where("hub < _last").drop("_last")
    shared = stored(banded.join(hubs, "band"), "bands")
    sets = _full_sets(texts, shared.select("rep").distinct(), width)

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
        both = both.withColumn("common", F.size(F.array_intersect("sa", "sb")))
        return both.where(100 * F.col("common") >= percent * (F.size("sa") + F.size("sb") - F.col("common"))).select("a", "b")

    to_hub = shared.where("rep > hub").select(F.col("rep").alias("a"), F.col("hub").alias("b")).distinct()
    to_hub = to_hub.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
    apart = sum((_mismatches(F.col("bits_a"), F.col("bits_b"), i) for i in range(HASHES // BATCH)), F.lit(0))
    nearest = to_hub.where(_plausible(F.col("bits_a"), F.col("bits_b"), similarity)).groupBy("a").agg(F.min(F.struct(apart.alias("apart"), F.col("b"))).alias("m"))
    groups = components(confirmed(nearest.select("a", F.col("m.b").alias("b"))))

    known = shared.join(groups.toDF("rep", "group"), "rep", "left").withColumn("group", F.coalesce("group", "rep"))
    known = stored(known.select("band", "rep", "group"), "groups")
    split = known.groupBy("band").agg(F.min(F.struct("rep", "group")).alias("m"), F.min("group").alias("lo"), F.max("group").alias("hi"))
    split = known.join(split.where("lo < hi").select("band", F.col("m.group").alias("main")), "band")
    rest = _links_between(split, sets.join(bits, F.col("id") == bits.rep).drop("id"), similarity, percent)
    groups = components(rest.unionByName(groups.toDF("a", "b")))

    member = signed.select("id", *same).join(classes.select(*same, "rep"), same, "left").join(groups.toDF("rep", "component"), "rep", "left")
    return member.select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "rep", "id")).alias("component_id")
    )


def _links_between(members: DataFrame, sets: DataFrame, similarity: float, percent: int) -> DataFrame:
    """Links that join the components within each band.

    ``members`` has ``band``, ``rep``, its component ``group`` and ``main``, the
    component of the band's smallest id.  Only members outside ``main`` are compared
    with the others: each task gets a block of these and a block of all members.
    """
    outside = F.col("group") != F.col("main")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = members.groupBy("band").agg(blocks(F.count("*")).alias("all"), blocks(F.count_if(outside)).alias("some"))
    dealt = members.join(sizes, "band").join(sets, "rep").withColumn("hash", F.xxhash64("rep"))
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    task = lambda x, y: F.xxhash64("band", x, y).alias("task")
    own = lambda n: F.pmod(F.col("hash"), F.col(n)).cast("int")
    columns = ["rep", "group", "bits", "shingles"]
    firsts = dealt.where(outside).withColumn("other", upto("all")).select(task(own("some"), F.col("other")), F.lit(True).alias("first"), *columns)
    seconds = dealt.withColumn("other", upto("some")).select(task(F.col("other"), own("all")), F.lit(False).alias("first"), *columns)
    bounds = [most_mismatches((i + 1) * BATCH, similarity) for i in range(HASHES // BATCH)]

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in key_groups(batches, "task"):
            found = _join_groups(members, bounds, percent)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return firsts.unionByName(seconds).repartition("task").sortWithinPartitions("task").mapInArrow(link, "a long, b long")


def _join_groups(members: pa.Table, bounds: list[int], percent: int) -> list[tuple[int, int]]:
    """Confirmed links between different groups, the likeliest first, until no pair is left that could join two."""
    rep, group, first = (members.column(c).to_numpy() for c in ("rep", "group", "first"))
    bits = members.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(rep), -1)
    a, b = np.flatnonzero(first), np.flatnonzero(~first)
    i, j = np.nonzero(group[a][:, None] != group[b])
    i, j = a[i], b[j]
    apart = np.zeros(len(i), np.int64)
    for batch, most in enumerate(bounds):
        x = bits[i, batch] ^ bits[j, batch]
        apart += np.bitwise_count((x | (x >> np.uint64(32))) & np.uint64(2**32 - 1))
        alive = apart <= most
        i, j, apart = i[alive], j[alive], apart[alive]
    order = np.argsort(apart, kind="stable")
    parent = {g: g for g in group.tolist()}

    def root(g: int) -> int:
        while parent[g] != g:
            parent[g] = g = parent[parent[g]]
        return g

    sets: dict[int, frozenset[int]] = {}
    links = []
    for x, y in zip(i[order].tolist(), j[order].tolist(), strict=True):
        gx, gy = root(int(group[x])), root(int(group[y]))
        if gx != gy:
            for k in (x, y):
                if k not in sets:
                    sets[k] = frozenset(members.column("shingles")[k].as_py())
            common = len(sets[x] & sets[y])
            if 100 * common >= percent * (len(sets[x]) + len(sets[y]) - common):
                parent[gx] = gy
                links.append((int(rep[x]), int(rep[y])))
    return links


def _lists(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(np.ascontiguousarray(values).ravel().view(np.int64)))


def _full_sets(texts: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Shingle sets of the given documents.  A Bloom filter of the ids keeps the others from being shuffled."""
    of = lambda batch, name: batch.column(name).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.uint64)
    seen = build_filter(ids, lambda batch: mixed(of(batch, "rep")), filter_bits(ids.count()))
    parts = texts.sparkSession.sparkContext.broadcast((seen.bits, seen.once, seen.twice))

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = SeenFilter(*parts.value)
        for batch in batches:
            batch = batch.filter(pa.array(wanted.seen(mixed(of(batch, "id")))))
            for words in hashed_words(batch.column("text")):
                sets = list(shingle_sets(words, width))
                bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                listed = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("id")[words.first : words.last], listed], names=["id", "shingles"])

    return stored(texts.mapInArrow(collect, "id long, shingles array<long>").join(ids, F.col("id") == ids.rep, "left_semi"), "shingles")

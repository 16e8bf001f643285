"""Benchmark items that leaked into documents, whole or with small edits."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import stored
from salesmart.llm.words import hashed_words, mixed

#: Items of fewer words are found only if nothing is changed.
SHORTEST = 8
#: A piece of an item is looked up by this many of its words at most.
WIDEST = 8
#: Cells of the tables in which edit distances are computed at once.
CELLS = 1 << 19
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def pieces(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and width of the pieces of an item, one of which outlasts any ``edits`` edits.

    An edit changes one piece at most, so one piece more than there are edits suffices.
    """
    cuts = [i * length // (edits + 1) for i in range(edits + 2)]
    return [(a, min(b - a, WIDEST)) for a, b in zip(cuts, cuts[1:])]


def edit_distances(items: np.ndarray, lengths: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """The fewest words to insert, delete or replace to turn each item into some run of words in its region.

    Items and regions are columns.  ``lengths`` are those of the items; what follows in
    a column is not read.  Shorter regions end in zeros, which equal no word.
    """
    along = np.arange(len(regions) + 1, dtype=np.int32)[:, None]
    row = np.zeros((len(regions) + 1, len(lengths)), np.int32)
    best = np.zeros(len(lengths), np.int32)
    for i in range(1, int(lengths.max(initial=0)) + 1):
        step = np.minimum(row[1:] + 1, row[:-1] + (regions != items[i - 1]))
        row[0], row[1:] = i, step
        row -= along
        np.minimum.accumulate(row, axis=0, out=row)
        row += along
        ends = np.flatnonzero(lengths == i)
        best[ends] = row[:, ends].min(axis=0)
    return best


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text", tolerance: float = 0.2) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``distance`` and ``item_words``, a row for each pair.

    An item is found if a run of the document's words turns into it with at most
    ``tolerance`` times its length in inserted, missing or replaced words.  Words end
    at white space, and A-Z is lower-cased.  Items of fewer than 8 words must
    occur unchanged, as a few edits would make them any common phrase.  Null texts hold
    nothing; rows without an id are not reported.

    No such pair is missed: an item is cut along its whole length into one piece more
    than it may have edits, so each leak holds a piece unchanged.  Documents are looked
    up by all pieces, and around each one found the exact edit distance decides.  What
    tasks get to know of the items is a filter of bounded size, however many there are.
    """
    spark = docs.sparkSession

    def item_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                rows = []
                for i in range(words.last - words.first):
                    h = words.hashes[words.bounds[i] : words.bounds[i + 1]]
                    if not len(h):
                        continue
                    edits = math.floor(tolerance * len(h)) if len(h) >= SHORTEST else 0
                    for start, width in pieces(len(h), edits):
                        key = _keys(h[start : start + width], width)[0]
                        rows.append((batch.column("item")[words.first + i].as_py(), int(key.view(np.int64)), width, start + edits, len(h) - start + edits, edits, h.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(fields)], schema=fields)

    fields = pa.schema([("item", pa.int64()), ("key", pa.int64()), *((k, pa.int32()) for k in ("width", "before", "after", "edits")), ("words", pa.list_(pa.int64()))])
    wanted = items.select(F.col(item_column).cast("long").alias("item"), F.col(item_text).cast("binary").alias("text"))
    keys = stored(wanted.mapInArrow(item_keys, "item long, key long, width int, before int, after int, edits int, words array<long>"), "items")
    known = keys.groupBy("width").count().collect()
    widths = {r.width for r in known}
    slots = 1 << min(24, max(16, (256 * sum(r["count"] for r in known)).bit_length()))
    # how many words around a piece may belong to its item, as the number's bits; no bits after it: no such piece
    reach = np.zeros((2, slots), np.uint8)
    places = F.explode(F.array(F.col("key").bitwiseAND(slots - 1), F.shiftrightunsigned("key", 40).bitwiseAND(slots - 1))).alias("slot")
    marked = keys.select(places, "before", "after").groupBy("slot").agg(F.max("before").alias("before"), F.max("after").alias("after")).toPandas()
    reach[:, marked["slot"].to_numpy(np.int64)] = np.frexp(marked[["before", "after"]].to_numpy(float).T)[1]
    shared = spark.sparkContext.broadcast(reach)

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = shared.value
        last = np.uint64(slots - 1)
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                h, found = words.hashes, []
                for width in widths:
                    key = _keys(h, width)
                    at = np.flatnonzero(after[key & last])
                    at = at[after[key[at] >> np.uint64(40) & last] > 0]
                    doc = np.searchsorted(words.bounds, at, "right") - 1
                    whole = at + width <= words.bounds[doc + 1]
                    at, doc, key = at[whole], doc[whole], key[at[whole]]
                    if width < SHORTEST:  # a piece that is a short item in full proves it at once, and further copies add nothing
                        full = np.minimum(before[key & last], before[key >> np.uint64(40) & last]) == 0
                        once = np.unique(mixed(key[full] + doc[full].astype(np.uint64)), return_index=True)[1]
                        some = np.concatenate((np.flatnonzero(~full), np.flatnonzero(full)[once]))
                        at, doc, key = at[some], doc[some], key[some]
                    found.append((at, doc, key))
                at, doc, key = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
                for i in range(0, len(at), 4096):
                    a, d, k = (x[i : i + 4096] for x in (at, doc, key))
                    one, two = k & last, k >> np.uint64(40) & last
                    since = np.maximum(a - (1 << np.minimum(before[one], before[two]).astype(np.int64)), words.bounds[d])
                    upto = np.minimum(a + (1 << np.minimum(after[one], after[two]).astype(np.int64)), words.bounds[d + 1])
                    ends = np.concatenate(([0], np.cumsum(upto - since)))
                    region = h[np.arange(ends[-1]) + np.repeat(since - ends[:-1], upto - since)].view(np.int64)
                    ids = batch.column("doc")[words.first : words.last].take(pa.array(d))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(k.view(np.int64)), pa.array((a - since).astype(np.int32)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(region))], names=["doc", "key", "at", "region"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, before, after, edits = (batch.column(k).to_numpy() for k in ("at", "before", "after", "edits"))
            words, first = _lists(batch.column("words"))
            region, begin = _lists(batch.column("region"))
            lengths = np.diff(first)
            since, upto = begin[:-1] + np.maximum(at - before, 0), np.minimum(begin[:-1] + at + after, begin[1:])
            distance, order, i = np.zeros(len(at), np.int32), np.argsort(lengths, kind="stable"), 0
            while i < len(order):
                longest = int(lengths[order[min(i + 4096, len(order)) - 1]])
                some = order[i : i + min(4096, max(1, CELLS // (2 * longest)))]
                distance[some] = edit_distances(_columns(words, first[some], first[some + 1]), lengths[some], _columns(region, since[some], upto[some]))
                i += len(some)
            near = np.flatnonzero(distance <= edits)
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(near)), batch.column("item").take(pa.array(near)), pa.array(distance[near]), pa.array(lengths[near].astype(np.int32))], names=["doc_id", "item_id", "distance", "item_words"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("binary").alias("text")).where("doc is not null")
    pairs = texts.mapInArrow(candidates, "doc long, key long, at int, region array<long>").join(keys.drop("width"), "key")
    near = pairs.mapInArrow(compare, "doc_id long, item_id long, distance int, item_words int")
    return near.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"), F.first("item_words").alias("item_words"))


def _keys(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words."""
    n = max(0, len(words) - width + 1)
    key = np.zeros(n, np.uint64)
    for i in range(width):
        key *= _FACTOR
        key += words[i : i + n]
    return key ^ (key >> np.uint64(29))


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each list begins in them."""
    return column.values.to_numpy(), column.offsets.to_numpy().astype(np.int64)


def _columns(values: np.ndarray, since: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """Runs of values side by side as columns, filled up with zeros."""
    at = since + np.arange(int((upto - since).max(initial=0)))[:, None]
    return np.where(at < upto, values[np.minimum(at, len(values) - 1)], 0)

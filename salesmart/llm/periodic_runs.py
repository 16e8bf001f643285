"""Stretches of words that repeat themselves: ``a b a b a b a b ...``.

A suffix array over the words of each text answers where a block of words occurs,
and a wavelet tree over that array where it occurs next.  Blocks have dyadic lengths
and lie so densely that every run holds one whose next occurrence is exactly one
period away; only the neighbouring window, at most one block length ahead, is of
interest.  Such a progression of occurrences gives a candidate period, which is then
extended both ways as far as the words repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import BLANK, Words, hashed_words

RUN = "array<struct<start:bigint,length:bigint,period:bigint>>"


class WordIndex(NamedTuple):
    """Suffix array of several texts, each text's words in one stretch of it.

    ``ranks[k][i]`` is where the suffixes that begin with the 2**k words at i start in
    the suffix array: equal ranks mean equal blocks.  ``lo`` and ``hi`` bound the text of each word.
    """

    suffixes: np.ndarray
    ranks: list[np.ndarray]
    sizes: list[np.ndarray]
    lo: np.ndarray
    hi: np.ndarray


def index_words(hashes: np.ndarray, bounds: np.ndarray) -> WordIndex:
    """Sort all suffixes by prefixes of 1, 2, 4, ... words; groups of one are left alone."""
    n = len(hashes)
    lengths = np.diff(bounds)
    lo, hi = np.repeat(bounds[:-1], lengths), np.repeat(bounds[1:], lengths)
    _, word = np.unique(hashes, return_inverse=True)
    key = lo * n + word
    suffixes = np.argsort(key, kind="stable")
    slots, key = np.arange(n), key[suffixes]
    rank, size = np.empty(n, np.int64), np.ones(n, np.int64)
    ranks, sizes, width = [], [], 1
    while True:
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else slots
        counts = np.diff(np.append(first, len(key)))
        at = suffixes[slots]
        rank[at], size[at] = np.repeat(slots[first], counts), np.repeat(counts, counts)
        ranks.append(rank.astype(np.int32))
        sizes.append(size.astype(np.int32))
        slots = slots[np.repeat(counts > 1, counts)]
        if not len(slots):
            return WordIndex(suffixes, ranks, sizes, lo, hi)
        at = suffixes[slots]
        after = at + width
        key = rank[at] * (n + 1) + np.where(after < hi[at], rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(key, kind="stable")
        suffixes[slots], key = at[order], key[order]
        width *= 2


class WaveletTree:
    """Answers for many stretches of an array at once which of their values comes next after a given one."""

    def __init__(self, values: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(int(values.max(initial=1)).bit_length() - 1, -1, -1):
            high = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int64)
            np.cumsum(~high, out=zeros[1:])
            self.levels.append((bit, zeros, int(zeros[-1])))
            values = np.concatenate((values[~high], values[high]))

    def successor(self, first: np.ndarray, last: np.ndarray, above: np.ndarray) -> np.ndarray:
        """The smallest value over ``above`` in each stretch [first, last), or -1."""
        least = above + 1
        left, right, smaller = first, last, np.zeros(len(first), np.int64)
        inside = least < 1 << len(self.levels)
        for bit, zeros, total in self.levels:
            a, b = zeros[left], zeros[right]
            high = (least >> bit & 1).astype(bool)
            smaller += np.where(high, b - a, 0)
            left, right = np.where(high, total + left - a, a), np.where(high, total + right - b, b)
        found = inside & (smaller < last - first)
        left, right, skip = first[found], last[found], smaller[found]
        value = np.zeros(len(skip), np.int64)
        for bit, zeros, total in self.levels:
            a, b = zeros[left], zeros[right]
            high = skip >= b - a
            skip = np.where(high, skip - (b - a), skip)
            value |= high.astype(np.int64) << bit
            left, right = np.where(high, total + left - a, a), np.where(high, total + right - b, b)
        result = np.full(len(first), -1)
        result[found] = value
        return result


@lru_cache(maxsize=None)
def _spacing(width: int, times: int, shortest: int) -> int:
    """How far apart blocks may lie so that each run of a period in (width / 2, width] holds one and its next occurrence."""
    periods = (width // 2 + 1, max(width // 2 + 1, min(width, shortest // times)), max(width // 2 + 1, min(width, shortest // times + 1)))
    return min(max(shortest, times * q) - q for q in periods) + 1 - width


def _same(index: WordIndex, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """For how many words the text reads the same from a as from b > a, onwards (step 1) or backwards (step -1)."""
    start, top = a, len(index.lo) - 1
    lo, hi = index.lo[a], index.hi[a]
    for k in range(len(index.ranks) - 1, -1, -1):
        width, rank = 1 << k, index.ranks[k]
        x, y = (a, b) if step > 0 else (a - width, b - width)
        equal = (x >= lo) & (y + width <= hi)
        equal &= rank[np.clip(x, 0, top)] == rank[np.clip(y, 0, top)]
        a, b = a + step * width * equal, b + step * width * equal
    return np.abs(a - start)


def runs_of(hashes: np.ndarray, bounds: np.ndarray, times: int = 4, shortest: int = 6) -> np.ndarray:
    """All runs of several texts as rows of (start, length, period), by start and then period.

    The words of text i are ``hashes[bounds[i]:bounds[i + 1]]``; starts count through all texts.
    """
    if not len(hashes):
        return np.zeros((0, 3), np.int64)
    index = index_words(hashes, bounds)
    tree = WaveletTree(index.suffixes - index.lo[index.suffixes])
    found = [np.zeros((0, 3), np.int64)]
    for k, (rank, size) in enumerate(zip(index.ranks, index.sizes, strict=True)):
        width = 1 << k
        at = np.arange(0, len(hashes), _spacing(width, times, shortest))
        at = at[size[at] > 1]
        lo, first = index.lo[at], rank[at].astype(np.int64)
        period = tree.successor(first, first + size[at], at - lo) + lo - at
        near = (period > width // 2) & (period <= width)
        at, period = at[near], period[near]
        start = at - _same(index, at, at + period, -1)
        length = at + period + _same(index, at, at + period, 1) - start
        long = length >= np.maximum(shortest, times * period)
        found.append(np.stack([start, length, period], axis=1)[long])
    runs = np.concatenate(found)
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    """The texts with one space between words, each run cut down to its first period."""
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    text = np.searchsorted(words.bounds, kept, "right")
    more = np.append(text[1:] == text[:-1], False)[: len(kept)]  # a blank follows: another word of the text comes
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.starts[kept]] += 1
    edge[words.ends[kept] + more] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    data = words.data[inside]
    sizes = np.bincount(text - 1, words.ends[kept] + more - words.starts[kept], len(words.bounds) - 1).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    whole = pa.py_buffer(np.where(BLANK[data], np.uint8(32), data))
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), whole]).cast(pa.string())


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", times: int = 4, shortest: int = 6) -> DataFrame:
    """The periodic runs of every text: ``doc_id``, ``n_words``, ``runs`` and ``collapsed``.

    Words are stretches between blanks (space and control characters 9 to 13), upper
    and lower case apart, numbered from 0.  A run is a stretch whose words equal those
    one period later, at least ``times`` (3 or more) periods and ``shortest`` words long,
    that no neighbouring word extends.  ``runs`` holds each one's start, length and smallest
    period, by start and then period.  ``collapsed`` is the text with one space between
    words and without all that a run holds after its first period.

    There is one result for each row, also for repeated ones and those without an id.
    Null and empty texts have no words, no runs and an empty collapsed text; an empty table
    gives an empty one.  Texts are handled whole: the work grows with n log n, and a task
    needs about 300 bytes for each word of its longest text.  Further columns are left out.
    """
    if times < 3:
        raise ValueError("times must be 3 or more")
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), 1 << 19, cased=True):
                runs = runs_of(words.hashes, words.bounds, times, shortest)
                text = np.searchsorted(words.bounds, runs[:, 0], "right") - 1
                local = [runs[:, 0] - words.bounds[text], runs[:, 1], runs[:, 2]]
                offsets = np.searchsorted(text, np.arange(len(words.bounds)))
                spans = pa.StructArray.from_arrays([pa.array(x) for x in local], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[words.first : words.last],
                        pa.array(np.diff(words.bounds)),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                        _collapsed(words, runs),
                    ],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(search, f"doc_id {kind}, n_words bigint, runs {RUN}, collapsed string")

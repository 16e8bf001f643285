"""Bloom filters over a whole table, built in parallel and merged in pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: 64-bit words in the pieces that are merged separately.
PIECE = 512
HASHES = 3
#: The largest filter: 2**28 bits are 32 MB.  A fuller filter passes more rows on, but never loses one.
MOST_BITS = 28


def filter_bits(items: int) -> int:
    """The base-2 logarithm of a filter's size for so many items, at 12 bits or more for each."""
    return min(MOST_BITS, max(16, (12 * items).bit_length()))


class SeenFilter:
    """Two Bloom filters: one for hashes seen once, one for those seen at least twice.

    Neither ever misses a hash that belongs in it.
    """

    def __init__(self, bits: int, once: np.ndarray | None = None, twice: np.ndarray | None = None):
        self.bits = bits
        self.once = np.zeros(1 << (bits - 6), np.uint64) if once is None else once
        self.twice = np.zeros(1 << (bits - 6), np.uint64) if twice is None else twice

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        return np.stack([hashes + np.uint64(i) * step for i in range(HASHES)]) & np.uint64((1 << self.bits) - 1)

    @staticmethod
    def _set(words: np.ndarray, places: np.ndarray) -> None:
        places = np.unique(places)
        at = (places >> np.uint64(6)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        if len(first):
            words[at[first]] |= np.bitwise_or.reduceat(np.uint64(1) << (places & np.uint64(63)), first)

    @staticmethod
    def _all_set(words: np.ndarray, places: np.ndarray) -> np.ndarray:
        return ((words[(places >> np.uint64(6)).astype(np.int64)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=0)

    def add(self, hashes: np.ndarray) -> None:
        """Add the hashes of one or more documents, each at most once for a document."""
        hashes, counts = np.unique(hashes, return_counts=True)
        places = self._places(hashes)
        self._set(self.twice, places[:, (counts > 1) | self._all_set(self.once, places)])
        self._set(self.once, places)

    def seen(self, hashes: np.ndarray) -> np.ndarray:
        return self._all_set(self.once, self._places(hashes))

    def seen_twice(self, hashes: np.ndarray) -> np.ndarray:
        return self._all_set(self.twice, self._places(hashes))


def build_filter(rows: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], bits: int) -> SeenFilter:
    """One filter over the ``hashes`` of all rows.

    Each task fills a filter of its own and passes its non-empty pieces on; a hash
    that two tasks have seen is in the intersection of their first filters.  The
    driver receives only the merged filter, at most 64 MB.
    """

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SeenFilter(bits)
        for batch in batches:
            own.add(hashes(batch))
        once, twice = own.once.reshape(-1, PIECE), own.twice.reshape(-1, PIECE)
        used = np.flatnonzero(once.any(axis=1))
        for some in np.array_split(used, len(used) // 1000 + 1):
            yield _pieces(some, once[some], twice[some])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, once, twice = None, None, None
        for batch in batches:
            for no, a, b in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                if no == piece:
                    twice, once = twice | b | (once & a), once | a
                else:
                    if piece is not None:
                        yield _pieces([piece], [once], [twice])
                    piece, once, twice = no, a, b
        if piece is not None:
            yield _pieces([piece], [once], [twice])

    schema = "piece int, once binary, twice binary"
    merged = rows.mapInArrow(fill, schema).repartition("piece").sortWithinPartitions("piece").mapInArrow(merge, schema)
    whole = SeenFilter(bits)
    for piece, once, twice in merged.collect():
        at = slice(piece * PIECE, (piece + 1) * PIECE)
        whole.once[at], whole.twice[at] = np.frombuffer(once, np.uint64), np.frombuffer(twice, np.uint64)
    return whole


def _pieces(no: Iterable[int], once: Iterable[np.ndarray], twice: Iterable[np.ndarray]) -> pa.RecordBatch:
    packed = [pa.array([x.tobytes() for x in some], pa.binary()) for some in (once, twice)]
    return pa.RecordBatch.from_arrays([pa.array(no, pa.int32()), *packed], names=["piece", "once", "twice"])

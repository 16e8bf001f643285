"""Words of texts, hashed for whole Arrow batches at once.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z lower-cased unless told otherwise.  Its hash is a polynomial over random
byte values modulo 2**64, taken from one running sum over the bytes, so no text is
split in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CASED = _VALUES.copy()
_VALUES[65:91] = _VALUES[97:123]
_powers: list[np.ndarray] = []


class Words(NamedTuple):
    """Words of the texts ``first`` to ``last``; those of text i are ``hashes[bounds[i]:bounds[i + 1]]``.

    Its bytes are ``data[texts[i]:texts[i + 1]]``; ``starts`` and ``ends`` count within ``data``.
    """

    first: int
    last: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    texts: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit of the input."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the polynomial's base and of its inverse."""
    if not _powers or len(_powers[0]) < n:
        size = 1 << max(19, (n - 1).bit_length())
        with np.errstate(over="ignore"):
            made = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                made.append(np.multiply.accumulate(steps))
        _powers[:] = made
    return _powers[0][:n], _powers[1][:n]


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and where each text begins in them; null texts are empty."""
    if texts.null_count:
        texts = texts.fill_null(b"")
    texts = texts.cast(pa.large_binary())
    _, at, data = texts.buffers()
    bounds = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1] if at else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


def hashed_words(texts: pa.Array, chunk: int = 1 << 18, cased: bool = False) -> Iterator[Words]:
    """Hash all words of a binary column, in runs of whole texts of about ``chunk`` bytes.

    With ``cased``, words that differ in A-Z and a-z only are different words.
    """
    data, at = buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + chunk, "right")) - 1)
        yield _hash(data[at[first] : at[last]], at[first : last + 1] - at[first], first, last, _CASED if cased else _VALUES)
        first = last


def _hash(data: np.ndarray, at: np.ndarray, first: int, last: int, values: np.ndarray) -> Words:
    n = len(data)
    full = ~BLANK[data]
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    before = np.concatenate(([False], full[:-1])) if n else full
    starts = np.flatnonzero(full & (~before | edge[:-1]))
    after = np.concatenate((full[1:], [False])) if n else full
    ends = np.flatnonzero(full & (~after | edge[1:])) + 1
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * up[:n], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return Words(first, last, hashes, np.searchsorted(starts, at), starts, ends, data, at)


def word_hash(word: bytes) -> int:
    """The hash of one word, as ``hashed_words`` gives it."""
    return int(next(hashed_words(pa.array([word], pa.binary()))).hashes[0])

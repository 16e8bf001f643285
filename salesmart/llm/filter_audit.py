"""How text filters act on each other: what each removes depends on those that run before it.

Each document's failures are reduced to one bit mask, the masks to counts, and all
orders of the filters are answered from these counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesmart.llm.words import hashed_words

#: Marks that are rare in prose and frequent in code, markup and tables.
MARKS = "#$%&*|"


def measure_texts(docs: DataFrame, text_column: str = "text", marks: str = MARKS) -> DataFrame:
    """Add what quality filters look at: ``n_words``, ``n_distinct``, ``n_upper``, ``n_chars`` and ``n_marks``.

    Words are stretches between blanks (space and control characters 9 to 13), upper and
    lower case apart; ``n_upper`` counts A-Z, ``n_chars`` code points and ``n_marks`` the
    ASCII characters in ``marks``.  Null and empty texts have 0 of each.  Existing columns of
    these names are replaced, all others stay.  An empty table gives an empty one.
    """
    added = ["n_words", "n_distinct", "n_upper", "n_chars", "n_marks"]
    docs = docs.drop(*added)
    names = docs.columns
    kinds = np.zeros((3, 256), bool)
    kinds[0, 65:91] = True
    kinds[1] = (np.arange(256) & 0xC0) != 0x80
    kinds[2, list(marks.encode("ascii"))] = True

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.zeros((0, 5), np.int64)]
            for words in hashed_words(batch.column("_bytes"), 1 << 20, cased=True):
                n = words.last - words.first
                text = np.repeat(np.arange(n), np.diff(words.bounds))
                _, word = np.unique(words.hashes, return_inverse=True)
                distinct = np.unique(text * (len(word) + 1) + word) // (len(word) + 1)
                sums = np.zeros((3, len(words.data) + 1), np.int64)
                np.cumsum(kinds[:, words.data], axis=1, out=sums[:, 1:])
                parts = np.diff(sums[:, words.texts], axis=1)
                counts.append(np.stack([np.diff(words.bounds), np.bincount(distinct, minlength=n), *parts], axis=1))
            found = np.concatenate(counts)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *(pa.array(found[:, i]) for i in range(5))], names=[*names, *added])

    schema = StructType([*docs.schema.fields, *(StructField(name, LongType()) for name in added)])
    return docs.withColumn("_bytes", F.col(text_column).cast("binary")).mapInArrow(measure, schema)


def failure_mask(failures: Iterable[Column]) -> Column:
    """One bit for each filter, the first one's lowest: set where the row fails it; unknown counts as passed."""
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)]
    return sum(bits[1:], bits[0])


def audit_filters(failures: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What every filter removes, in every order of all filters.

    ``failures`` has a row for each document: ``part`` (counted separately), ``mask`` from
    :func:`failure_mask`, and the booleans ``good`` and ``toxic`` (null: neither).  ``filters``
    names each filter with one letter, at most six.  The result has a row for each part,
    ``filter_order`` and ``step`` (from 1), also where nothing is removed: documents ``kept``
    after the step and ``removed`` in it; ``redundant`` ones fail its filter but are gone
    already; ``unique_fails`` fail only this one.  ``good_lost`` and ``toxic_lost`` are among
    the removed.  ``shapley`` sums what its filter removes over all orders.

    A null part is a part of its own, repeated rows count each, and an empty table gives an
    empty result.  Only counts by part and mask meet the table of orders, whose size is fixed.
    """
    if not 1 <= len(filters) <= 6:
        raise ValueError("one to six filters can be audited")
    counts = failures.groupBy("part", "mask").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    orders = factorial(len(filters))
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, at in enumerate(order, 1):
            own = 1 << at
            for mask in range(1 << len(filters)):
                gone, fails = bool(mask & before), bool(mask & own)
                share = orders // mask.bit_count() if fails else 0
                steps.append((mask, "".join(filters[i] for i in order), step, int(not mask & (before | own)), int(fails and not gone), int(fails and gone), int(mask == own), share))
            before |= own
    roles = failures.sparkSession.createDataFrame(steps, "mask int, filter_order string, step int, stays long, goes long, late long, only long, share long")
    total = lambda count, role: F.sum(F.col(count) * F.col(role))
    return counts.join(F.broadcast(roles), "mask").groupBy("part", "filter_order", "step").agg(
        total("n", "stays").alias("kept"), total("n", "goes").alias("removed"), total("n", "late").alias("redundant"), total("n", "only").alias("unique_fails"),
        total("good", "goes").alias("good_lost"), total("toxic", "goes").alias("toxic_lost"), total("n", "share").alias("shapley"),
    )

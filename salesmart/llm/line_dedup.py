"""Removal of lines that repeat across documents, such as menus, licences and footers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from salesmart.llm.filters import MOST_BITS, SeenFilter, build_filter, filter_bits
from salesmart.llm.scratch import stored

SPACES = b" \t\n\x0b\x0c\r"
NO_ID = 2**63 - 1
#: Passes over the digests of lines, each with filters for its share of them.  Were more needed,
#: the filters would get fuller instead: more digests travel, but none is lost.
MOST_PASSES = 16
#: A line held by more than this share of all suspected repeats is common; there are at most 100,000.
COMMON = 1e-5


def _keys(text: bytes | None, least: int) -> list[bytes | None]:
    """The key of each line: stripped, with A-Z lower-cased; None where it is shorter than ``least`` characters."""
    keys = [line.strip(SPACES).lower() for line in (text or b"").split(b"\n")]
    return [k if len(k) >= 4 * least or len(k) >= least and len(k.decode("utf-8", "replace")) >= least else None for k in keys]


def _digest(key: bytes) -> bytes:
    return blake2b(key, digest_size=16).digest()


def dedup_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = 10, most_bits: int = MOST_BITS) -> DataFrame:
    """Keep a line that several documents hold only in the document with the smallest id.

    Lines are compared by their key: without surrounding white space and with A-Z
    lower-cased.  Keys shorter than ``least`` characters never count as repeats, and
    repeats within one document stay.  All columns are returned, with the shortened
    text, and with ``n_lines`` (before) and ``n_dropped`` in place of any columns of
    those names.

    The keys are written once as digests of 128 bits.  Two Bloom filters, for digests
    seen once and seen twice, are filled from them; only digests that the second one
    knows, and so may repeat, are shuffled to find the first document that holds each.
    Filters of 2 ** ``most_bits`` bits take a share of the digests at a time where they
    can't hold all.

    A null or empty text is one empty line, and comes back as empty text.  Rows that
    share an id count as one document; rows without an id count together as one
    document that comes last.  An empty table gives an empty result.
    """
    docs = docs.drop("n_lines", "n_dropped")
    doc = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("_doc")
    texts = docs.select(doc, F.col(text_column).cast("binary").alias("_text"))

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[_digest(k) for k in set(_keys(t, least)) - {None}] for t in batch.column("_text").to_pylist()]
            docs = batch.column("_doc").to_numpy().repeat([len(x) for x in found])
            halves = np.frombuffer(b"".join(d for x in found for d in x), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(docs), *(pa.array(halves[:, i].copy()) for i in (0, 1))], names=["_doc", "_a", "_b"])

    lines = stored(texts.mapInArrow(digests, "_doc long, _a long, _b long"), "line-digests")
    n = lines.count()
    passes = min(MOST_PASSES, (12 * n >> most_bits) + 1)
    shares = (lines.where(F.pmod("_b", F.lit(passes)) == i) for i in range(passes))
    bits = min(most_bits, filter_bits(n // passes))
    held = stored(reduce(DataFrame.unionByName, [_suspects(share, bits) for share in shares]), "suspected-lines")

    digest = ["_a", "_b"]
    firsts = held.groupBy(*digest).agg(F.min("_doc").alias("_first"), F.max("_doc").alias("_last"), F.count("*").alias("_n")).where("_first < _last")
    firsts = stored(firsts.select(*digest, "_first", (F.col("_n") > COMMON * held.count()).alias("_common")), "repeated-lines")
    # Common lines are known to every task, so that none gathers all documents with one of them.
    marked = held.join(F.broadcast(firsts.where("_common").select(*digest, "_first")), digest, "left")
    others = marked.where("_first is null").drop("_first").join(firsts.where("not _common").select(*digest, "_first"), digest)
    drops = marked.where("_first is not null").unionByName(others).where("_doc > _first")
    drops = drops.groupBy("_doc").agg(F.collect_set(F.struct(*digest)).alias("_d")).select("_doc", F.col("_d._a").alias("_a"), F.col("_d._b").alias("_b"))

    names = [*docs.columns, "n_lines", "n_dropped"]

    def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, before, dropped = [], [], []
            for text, *drop in zip(batch.column(text_column).cast(pa.binary()).to_pylist(), *(batch.column(c).to_pylist() for c in digest), strict=True):
                lines = (text or b"").split(b"\n")
                before.append(len(lines))
                if drop[0]:
                    gone = {x.tobytes() for x in np.array(drop, np.int64).T}
                    lines = [x for x, k in zip(lines, _keys(text, least), strict=True) if k is None or _digest(k) not in gone]
                dropped.append(before[-1] - len(lines))
                kept.append(b"\n".join(lines))
            new = {text_column: pa.array(kept, pa.binary()).cast(pa.string()), "n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in names], names=names)

    schema = StructType([*docs.schema.fields]).add("n_lines", LongType()).add("n_dropped", LongType())
    return docs.withColumn("_doc", doc).join(drops, "_doc", "left").drop("_doc").mapInArrow(shorten, schema)


def _suspects(lines: DataFrame, bits: int) -> DataFrame:
    """The lines whose digests may occur twice, by filters of 2 ** ``bits`` bits."""
    hashes = lambda batch: batch.column("_a").to_numpy().view(np.uint64)
    shared = lines.sparkSession.sparkContext.broadcast(build_filter(lines, hashes, bits).twice)

    def suspected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = SeenFilter(bits, twice=shared.value)
        for batch in batches:
            yield batch.filter(pa.array(known.seen_twice(hashes(batch))))

    return lines.mapInArrow(suspected, lines.schema)

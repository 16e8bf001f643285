"""Repeated texts, found in radix tries over ranges of the text's beginning."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from salesmart.llm.scratch import stored

#: Characters by which texts are sorted into ranges; texts that agree in them are told apart by a hash.
PREFIX = 64
#: Bytes of text that a task remembers while it looks for repeats within its own input.
REMEMBERED = 64 << 20


def _shared(a: bytes, b: bytes, at: int) -> int:
    """How many bytes of ``a`` and of ``b`` from ``at`` on agree."""
    lo, hi = 0, min(len(a), len(b) - at)
    while lo < hi:
        mid = (lo + hi + 1) // 2
        if a[lo:mid] == b[at + lo : at + mid]:
            lo = mid
        else:
            hi = mid - 1
    return lo


class TextTrie:
    """A compressed trie of whole texts; the end of each text holds the smallest id that came with it.

    A node maps a first byte to a branch: its label, the node below, and the id if a text ends there.
    """

    def __init__(self) -> None:
        self.root: dict[int, list] = {}
        self.empty = None  # the smallest id of the empty text
        self.bytes = 0

    def smaller(self, text: bytes, own) -> bool:
        """Add a text under an id; whether the same text is known under a smaller one."""
        if not text:
            known, self.empty = self.empty, own if self.empty is None else min(self.empty, own)
            return known is not None and known < own
        node, at = self.root, 0
        while True:
            branch = node.get(text[at])
            if branch is None:
                node[text[at]] = [text[at:], {}, own]
                self.bytes += len(text) - at
                return False
            label = branch[0]
            if not text.startswith(label, at):
                cut = _shared(label, text, at)
                below = [label[cut:], branch[1], branch[2]]
                branch[:] = [label[:cut], {label[cut]: below}, None]
                label = branch[0]
            at += len(label)
            if at == len(text):
                known, branch[2] = branch[2], own if branch[2] is None else min(branch[2], own)
                return known is not None and known < own
            node = branch[1]


def mark_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row without its text, with ``repeated``: whether a row with a smaller id has the same text.

    Null texts count as empty ones.  A row without an id is never repeated and makes no other
    row so; neither does one with the same id.  All other columns stay, but an existing
    ``repeated`` is replaced.  An empty table gives an empty one.  Texts are compared whole,
    and a task holds those of one beginning at a time.

    Each task first marks the repeats within its own input, which need no further look, so a
    text that very many rows share moves once for each task.  The other texts are sorted into
    ranges of their beginnings, as narrow as their number calls for, and enter tries there
    in the order of their ids.
    """
    names = [c for c in docs.columns if c not in (text_column, "repeated")]
    texts = docs.select(*names, F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("_text"))
    schema = StructType([*(StructField(f.name, f.dataType) for f in texts.schema), StructField("repeated", BooleanType())])

    def own_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie()
        for batch in batches:
            ids, found, left = batch.column(id_column).to_pylist(), [False] * len(batch), batch.column("_text").to_pylist()
            for i in sorted((i for i, own in enumerate(ids) if own is not None), key=ids.__getitem__):
                found[i] = trie.smaller(left[i], ids[i]) or None
                if trie.bytes > REMEMBERED:
                    trie = TextTrie()
            left = [text if known is None else None for text, known in zip(left, found, strict=True)]
            found = pa.array([known for known in found], pa.bool_())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(left, pa.binary()), found], names=schema.names)

    def all_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, begins = TextTrie(), None
        for batch in batches:
            found = []
            for own, text, start in zip(*(batch.column(n).to_pylist() for n in (id_column, "_text", "_start")), strict=True):
                if start != begins:
                    trie, begins = TextTrie(), start
                found.append(trie.smaller(text, own))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(found, pa.bool_())], names=[*names, "repeated"])

    first = stored(texts.mapInArrow(own_repeats, schema), "texts")
    rest = first.where("repeated is null").withColumn("_start", F.substring("_text", 1, PREFIX))
    rest = rest.repartitionByRange("_start", F.xxhash64("_text")).sortWithinPartitions("_start", id_column)
    checked = rest.mapInArrow(all_repeats, first.select(*names, "repeated").schema)
    return first.where("repeated is not null").select(*names, "repeated").unionByName(checked)

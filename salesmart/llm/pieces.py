"""Encoding and decoding of texts with the pieces of a SentencePiece model."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

#: Different words whose pieces a task remembers.
REMEMBERED = 300_000
SPACE = "▁"


class _Neighbours(dict):
    """Whether merging the characters of two neighbouring pieces gives these two pieces again."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= 4 * REMEMBERED:
            self.clear()
        if pair[0] and pair[0] + pair[1] in self.scores:  # these two would merge with each other
            self[pair] = False
            return False
        parts = [*pair[0], *pair[1]]
        while True:
            merges = [(-self.scores[x + y], k) for k, (x, y) in enumerate(zip(parts, parts[1:], strict=False)) if x + y in self.scores]
            if not merges:
                break
            k = min(merges)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        self[pair] = parts == [p for p in pair if p]
        return self[pair]


def _is_text(sp: sentencepiece.SentencePieceProcessor, i: int) -> bool:
    return not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))


def piece_bytes(sp: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece id of a model spells; control, unknown and unused pieces spell nothing."""
    letters = {sp.piece_to_id(f"<0x{b:02X}>"): bytes([b]) for b in range(256)}
    return [letters[i] if sp.is_byte(i) else sp.id_to_piece(i).replace(SPACE, " ").encode() if _is_text(sp, i) else b"" for i in range(sp.get_piece_size())]


class PieceDecoder:
    """Spells whole columns of piece ids at once, from one table of the pieces' bytes."""

    def __init__(self, model: bytes):
        spelled = piece_bytes(sentencepiece.SentencePieceProcessor(model_proto=model))
        self.spelled = spelled
        self.table = np.frombuffer(b"".join(spelled), np.uint8)
        self.sizes = np.array([len(s) for s in spelled], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """The texts, without the space that every encoded text begins with; invalid bytes become U+FFFD."""
        ids = pieces.flatten().to_numpy(zero_copy_only=False)
        counts = pieces.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        bounds = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        starts, sizes = self.starts[ids], self.sizes[ids]
        first = bounds[:-1][counts > 0]
        if (sizes[first] > 0).all():
            starts[first] += 1
            sizes[first] -= 1
            ends = np.concatenate(([0], np.cumsum(sizes)))
            data = self.table[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
            texts = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends[bounds]), pa.py_buffer(data)])
            try:
                return texts.cast(pa.large_string()).cast(pa.string())
            except pa.ArrowInvalid:  # ids that no text was encoded to
                pass
        whole = (b"".join(map(self.spelled.__getitem__, ids[a:b].tolist()))[1:] for a, b in zip(bounds[:-1], bounds[1:], strict=True))
        return pa.array([t.decode("utf-8", "replace") for t in whole], pa.string())


class PieceCoder(dict):
    """Pieces of a model, and the encoded form of each word met so far.

    An Aho-Corasick automaton reports the pieces that end at each character; each is
    tried as the last step of a path from the word's start.  For unigram models the
    path of the highest total score wins.  The scores of BPE models only rank merges,
    so the best sum would not be the model's encoding.  There a step must also be one
    that the merges would leave standing next to the piece before it; exactly one path
    consists of such steps, and it is the encoding that merging gives.
    """

    def __init__(self, model: bytes):
        super().__init__()
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        text = {i: sp.id_to_piece(i).replace(SPACE, " ") for i in ids if _is_text(sp, i)}
        scores = {t: sp.get_score(i) for i, t in text.items()}
        self.ids = {t: i for i, t in text.items()}
        self.letters = {t for t in self.ids if len(t) == 1}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unigram = any(s != round(s) for s in scores.values())
        if any(" " in t.lstrip(" ") for t in text.values()):
            raise ValueError("pieces that span several words are not supported")
        self.automaton = ahocorasick.Automaton()
        for t in self.ids:
            self.automaton.add_word(t, (len(t), t, scores[t]))
        self.automaton.make_automaton()
        self.stand = _Neighbours(scores)
        # No piece crosses these places, so that texts can be cut there into words that recur more often.
        alphabet = "".join(c for c in self.letters if c.isalpha())
        inside = set(re.findall(f"(?<=[{alphabet}])[^{alphabet}]", "\n".join(self.ids)))
        apart = "".join(c for c in ",.;:!?" if c not in inside)
        line = "" if any("\n" in t for t in self.ids) else "\n"
        self.words = re.compile(f" *[{alphabet}]++(?=[ {apart}{line}]|$)|{line or '(?!)'}| *[^ {line}]+| +")

    def __missing__(self, word: str) -> bytes:
        if self.letters.issuperset(word):
            ids = self._best(word)
        else:  # a character without a piece is spelled in bytes
            ids, known = [], ""
            for letter in word:
                if letter in self.letters:
                    known += letter
                else:
                    ids += self._best(known) + [self.byte_ids[b] for b in letter.encode()]
                    known = ""
            ids += self._best(known)
        packed = array("i", ids).tobytes()
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = packed
        return packed

    def _best(self, word: str) -> list[int]:
        """Piece ids of the best path through a word, of which each step is kept by its last piece."""
        last: list[str | None] = ["", *[None] * len(word)]
        if self.unigram:
            total = [0.0] * len(last)
            for end, (length, piece, score) in self.automaton.iter(word):
                begin = end + 1 - length
                if last[begin] is not None and (last[end + 1] is None or total[begin] + score > total[end + 1]):
                    last[end + 1], total[end + 1] = piece, total[begin] + score
        else:
            stand = self.stand
            for end, (length, piece, _) in self.automaton.iter(word):
                if last[end + 1] is None:
                    before = last[end + 1 - length]
                    if before is not None and stand[before, piece]:
                        last[end + 1] = piece
        ids, at = [], len(word)
        while at:
            piece = last[at]
            ids.append(self.ids[piece])
            at -= len(piece)
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Piece ids of a text, as packed 32-bit numbers."""
        return b"".join(map(self.__getitem__, self.words.findall(" " + text))) if text else b""


def encode_texts(docs: DataFrame, model: bytes, text_column: str = "text", to: str = "pieces") -> DataFrame:
    """Add the piece ids of each text, as an array of integers.

    The ids are those of the model's own library, with one exception: a text's own
    U+2581, which the model uses for spaces, is spelled in bytes, so that decoding
    always gives the text back.  Null and empty texts have no pieces.
    """
    docs = docs.drop(to)
    names = docs.columns

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model)
        for batch in batches:
            for some in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                packed = [coder.encode(t or "") for t in some.column(text_column).to_pylist()]
                bounds = np.cumsum([0, *(len(p) // 4 for p in packed)])
                ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([*some.columns, ids], names=[*names, to])

    return docs.mapInArrow(encode, StructType([*docs.schema.fields]).add(to, ArrayType(IntegerType())))


def decode_pieces(docs: DataFrame, model: bytes, pieces: str = "pieces", to: str = "decoded") -> DataFrame:
    """Add the text that an array of piece ids spells; a null array gives an empty text."""
    docs = docs.drop(to)
    names = docs.columns

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(model)
        for batch in batches:
            for some in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                yield pa.RecordBatch.from_arrays([*some.columns, decoder.decode(some.column(pieces))], names=[*names, to])

    return docs.mapInArrow(decode, StructType([*docs.schema.fields]).add(to, StringType()))

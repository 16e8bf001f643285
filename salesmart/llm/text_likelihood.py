"""Log-likelihood of whole texts under a word model learned from the corpus itself."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.gated_network import Network, new_network, score, train
from salesmart.llm.scratch import stored
from salesmart.llm.words import Words, hashed_words

#: Words of at least this share of all tokens are known to every task: a million at most.
COMMON = 1e-6
#: The network's own words grow with the square root of the corpus: so many times the root, within what a task can hold.
OWN, MOST_OWN = 2, 1 << 18
#: A network is trained on so many tokens for each of its items at least, so that all networks to be averaged stay smaller than the corpus.
READ = 200
#: Times that the networks trained on separate parts of the corpus are averaged; each time reads another part of the texts.
ROUNDS = 2
SHAPES = 18
END = 1
CHUNK = 64


def word_shapes(words: Words) -> np.ndarray:
    """Rare words fall into 18 shapes by their last character, length and script."""
    last = words.data[words.ends - 1] if len(words.ends) else np.zeros(0, np.uint8)
    foreign = np.concatenate(([0], np.cumsum(words.data >= 128)))
    length = words.ends - words.starts
    ending = np.where(last == ord(","), 1, np.where(last == ord("."), 2, 0))
    return ending + 3 * ((length > 5).astype(int) + (length > 10)) + 9 * (foreign[words.ends] > foreign[words.starts])


class Lexicon:
    """What tasks know of words: log counts of common words, and the network's item for each word.

    Item 0 is a text's end and the next ones are shapes of rarer words; the most
    ``own`` most frequent words have items of their own.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, own: int):
        by_hash = np.argsort(words)
        self.words, self.counts, self.own = words[by_hash], counts[by_hash], min(own, len(words))
        self.item = np.full(len(words), -1)
        self.item[np.argsort(-self.counts, kind="stable")[: self.own]] = np.arange(SHAPES + 1, SHAPES + 1 + self.own)
        self.logs = np.log10(self.counts + 1)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word: its place in the lexicon, whether it is there, and its item."""
        if not len(self.words):
            return np.zeros(len(words.hashes), int), np.zeros(len(words.hashes), bool), 1 + word_shapes(words)
        at = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
        known = self.words[at] == words.hashes
        own = known & (self.item[at] >= 0)
        return at, known, np.where(own, self.item[at], 1 + word_shapes(words))


def _texts_of_items(lexicon: Lexicon, words: Words) -> tuple[list[np.ndarray], tuple[np.ndarray, ...]]:
    """The items of each text, with its end, and what the lexicon found."""
    found = lexicon.find(words)
    n = np.diff(words.bounds)
    items = np.zeros(len(words.hashes) + len(n), np.int64)
    items[np.arange(len(words.hashes)) + np.repeat(np.arange(len(n)), n)] = found[2]
    return np.split(items, (words.bounds[1:] + np.arange(1, len(n) + 1))[:-1]), found


def text_likelihoods(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Word counts, and the weights of a gated recurrent network, are learned from all
    texts for which ``learn`` holds.  Tokens are a text's words (A-Z lower-cased) and
    its end.  ``base_score`` is the log10 likelihood of independent words with one added
    to each count; ``score`` is the network's.  The network predicts the most frequent
    words, the more the larger the corpus, and the shapes of all others; a rarer word's probability within its shape
    follows from its count, with one added.  ``n_known`` counts tokens met in learning.

    Networks are trained in parallel on the parts of the corpus, and their weights are
    averaged.  Rare words are joined with their counts; common ones, a set of
    bounded size, are known to every task.  A null or empty text is only its end.
    Repeated rows are scored alike.  Without texts to learn from, all words are unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("t"), F.coalesce(learn, F.lit(False)).alias("learn"))
    texts = texts.select("id", F.xxhash64("id", "t").alias("key"), "learn", F.col("t").cast("binary").alias("text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text"), 1 << 23):
                found, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                shapes = word_shapes(words)[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(found, np.uint64(END)).view(np.int64)), pa.array(np.append(shapes, -1).astype(np.int32)), pa.array(np.append(n, words.last - words.first))], names=["word", "shape", "n"]
                )

    counts = texts.where("learn").select("text").mapInArrow(count, "word long, shape int, n long")
    counts = stored(counts.groupBy("word").agg(F.min("shape").alias("shape"), F.sum("n").alias("n")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where((F.col("n") >= COMMON * tokens) & (F.col("word") != END)).toPandas()
    hashes = common["word"].to_numpy(np.int64).view(np.uint64)
    lexicon = Lexicon(hashes, common["n"].to_numpy(float), min(MOST_OWN, int(OWN * tokens**0.5)))
    own = lexicon.item >= 0
    rarer = np.zeros((2, SHAPES))  # tokens and distinct words of each shape, without words that have their own item
    for r in counts.where(F.col("word") != END).groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        rarer[:, r["shape"]] = r.n, r.types
    shapes = common["shape"].to_numpy(np.int64)[np.argsort(hashes)][own]
    rarer -= np.bincount(shapes, lexicon.counts[own], SHAPES), np.bincount(shapes, minlength=SHAPES)
    shape_logs = np.log10(rarer.sum(axis=0) + 1)
    ends = counts.where(F.col("word") == END).select("n").first()

    begin = np.zeros(1 + SHAPES + lexicon.own)
    begin[0] = ends[0] if ends else 1
    begin[1 : SHAPES + 1] = rarer[0] + 1
    begin[lexicon.item[own]] = lexicon.counts[own]
    net = new_network(begin)
    for i in range(ROUNDS):
        part = F.pmod(F.xxhash64("key"), F.lit(ROUNDS)) == i
        net = _trained(texts.where(F.col("learn") & part).select("text").coalesce(max(1, tokens // (ROUNDS * READ * len(begin)))), net, lexicon)
    shared = spark.sparkContext.broadcast((lexicon.words, lexicon.counts, lexicon.own, net))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *known_words, net = shared.value
        lexicon, done, facts, names = Lexicon(*known_words), [], {}, itertools.count()

        def read() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                for words in hashed_words(batch.column("text")):
                    some, (at, known, item) = _texts_of_items(lexicon, words)
                    log = np.where(known, lexicon.logs[at] if len(lexicon.words) else 0, 0)
                    shaped = (item >= 1) & (item <= SHAPES)
                    inner = np.where(shaped, log - shape_logs[np.clip(item - 1, 0, SHAPES - 1)], 0)
                    sums = [np.concatenate(([0], np.cumsum(x)))[words.bounds] for x in (known, log, inner)]
                    for i, text in enumerate(some):
                        name, row = next(names), words.first + i
                        facts[name] = (batch.column("id")[row], batch.column("key")[row], len(text), *(s[i + 1] - s[i] for s in sums))
                        yield name, text

        for name, log_p in score(net, read()):
            done.append((*facts.pop(name), log_p / np.log(10)))
            if len(done) >= 5000:
                yield _rows(done)
                done.clear()
        yield _rows(done)

    kind = docs.schema[id_column].dataType
    schema = f"id {kind.simpleString()}, key long, n_tokens long, common long, log double, inner double, network double"
    judged = texts.select("id", "key", "text").mapInArrow(judge, schema)

    def rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*shared.value[:3])
        for batch in batches:
            for words in hashed_words(batch.column("text"), 1 << 20):
                left = np.flatnonzero(~lexicon.find(words)[1])
                text = np.searchsorted(words.bounds, left, "right") - 1
                keys = batch.column("key")[words.first : words.last]
                word = pa.concat_arrays([pa.array(words.hashes[left].view(np.int64)), pa.array(np.full(len(keys), END))])
                yield pa.RecordBatch.from_arrays([pa.concat_arrays([keys.take(pa.array(text)), keys]), word], names=["key", "word"])

    met = F.col("n").isNotNull() & (F.col("word") != END)
    rest = texts.select("key", "text").mapInArrow(rare, "key long, word long").join(counts.select("word", "n"), "word", "left")
    rest = rest.groupBy("key").agg(
        F.count_if(F.col("word") == END).alias("rows"), F.count_if(met).alias("known"), F.sum(F.when(met, F.log10(F.col("n") + 1)).otherwise(0.0)).alias("rare")
    )
    rare_log = F.col("rare") / F.col("rows")
    end_log = float(np.log10((ends[0] if ends else 0) + 1))
    return judged.join(rest, "key").select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        (F.col("common") + (F.col("known") / F.col("rows")).cast("long") + int(bool(ends))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("log") + rare_log + end_log - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("network") + F.col("inner") + rare_log).alias("score"),
    )


def _rows(done: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*done, strict=True)) or [()] * 7
    kinds = [None, pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
    plain = [[x.as_py() for x in c] if i < 2 else c for i, c in enumerate(columns)]
    names = ["id", "key", "n_tokens", "common", "log", "inner", "network"]
    first = done[0][0].type if done else pa.int64()
    return pa.RecordBatch.from_arrays([pa.array(c, k or first) for c, k in zip(plain, kinds, strict=True)], names=names)


def _trained(texts: DataFrame, net: Network, lexicon: Lexicon) -> Network:
    """The mean of the networks that all partitions of the texts make of ``net``, weighted by their words."""
    shared = texts.sparkSession.sparkContext.broadcast((lexicon.words, lexicon.counts, lexicon.own, net))

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *known_words, given = shared.value
        lexicon, net = Lexicon(*known_words), {k: v.copy() for k, v in given.items()}
        read = train(net, ((0, t) for b in batches for w in hashed_words(b.column("text")) for t in _texts_of_items(lexicon, w)[0]))
        if read:
            flat = np.concatenate([v.ravel() for v in net.values()])
            flat = np.pad(flat, (0, -len(flat) % CHUNK)).astype(np.float32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, CHUNK), pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(lists)), pa.int32()), pa.array(np.full(len(lists), read)), lists], names=["part", "n", "weights"])

    made = texts.mapInArrow(learn, "part int, n long, weights array<float>")
    mean = made.groupBy("part").agg(*(F.sum(F.col("n") * F.get("weights", F.lit(i))) / F.sum("n") for i in range(CHUNK))).toPandas()
    if mean.empty:
        return net
    flat, result, at = mean.sort_values("part").iloc[:, 1:].to_numpy(np.float32).ravel(), {}, 0
    for k, v in net.items():
        result[k] = flat[at : at + v.size].reshape(v.shape)
        at += v.size
    return result

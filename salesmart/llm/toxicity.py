"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

As in Kneser-Ney smoothing, a word counts by the number of different contexts that hold it,
here documents, and something is taken off each count.  What is taken off is shared out by
the counts of both classes together, so a rare word gets the same probability from both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import id_bucket, lower_ascii
from salesmart.llm.words import hashed_words

#: Taken off a word's count in each class; so much is no more than chance.
WORD_DISCOUNT = 2.0
#: A word counts only as far as its log-likelihood ratio exceeds this; smaller ones are chance.
CLEAR = 1.0
#: Labelled documents of each class that the models are fitted on, at most.
FIT_DOCS = 1500


def known_words(words: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of counted words, and the log of how much likelier each is in toxic text than in ordinary text."""
    hashes = np.concatenate([w.hashes for w in hashed_words(pa.array(words, pa.binary()))])
    left = np.maximum(counts - WORD_DISCOUNT, 0)
    both = counts.sum(axis=1, keepdims=True) / counts.sum()
    off = 1 - left.sum() / counts.sum()  # the same part of either class, though the smaller one has more rare words
    share = (1 - off) * left / np.maximum(left.sum(axis=0), 1) + off * both
    order = np.argsort(hashes)
    return hashes[order], np.log(share[order, 1] / share[order, 0])


def _score_texts(docs: DataFrame, known: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Add ``_gain``: how far the toxic log-likelihood of a text's words exceeds the ordinary one, per word."""
    packed = docs.sparkSession.sparkContext.broadcast(known)
    names = [n for n in docs.columns if n != "_text"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ratios = packed.value
        clear = np.maximum(ratios - CLEAR, 0)
        for batch in batches:
            result = [np.zeros(0)]
            for words in hashed_words(batch.column("_text"), 1 << 20):
                at = np.minimum(np.searchsorted(hashes, words.hashes), len(hashes) - 1)
                sums = np.concatenate(([0], np.cumsum(np.where(hashes[at] == words.hashes, clear[at], 0))))
                result.append(np.sqrt((sums[words.bounds[1:]] - sums[words.bounds[:-1]]) / np.maximum(np.diff(words.bounds), 1)))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(np.concatenate(result))], names=[*names, "_gain"])

    schema = docs.drop("_text").schema.add("_gain", "double")
    return docs.mapInArrow(score, schema)


def _calibrate(gain: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn a gain into the probability of the toxic label (logistic regression)."""
    scale = max(gain.std(), 1e-9)
    x = np.stack([gain / scale, np.ones_like(gain)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (weight * (toxic - p)) - 1e-2 * w)
    return w[0] / scale, w[1]


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", learn: Column | None = None, fit_docs: int = FIT_DOCS) -> DataFrame:
    """Add ``score``: the probability (0 to 1) that a document is toxic.

    ``labels`` has the id column and ``toxic`` (0 or 1).  The models are fitted on at
    most about ``fit_docs`` labelled documents of each class that meet ``learn``; every
    document is scored over its whole text, from the text alone.  Two thirds of the
    fitting documents train the models, and the others turn the difference of
    length-normalised log-likelihoods into a probability.  A word counts only as far as
    it clearly speaks for toxic text: topics differ between documents of either class,
    and over a long text the small differences of ordinary words would drown an insult.

    A null or empty text scores as a text that speaks for neither class.  Labels that
    are null, or that match no document, are ignored.  Without labels of both classes
    every score is the share of toxic labels, or 0.  An existing ``score`` column is
    replaced; all other columns stay.
    """
    labelled = labels.where("toxic in (0, 1)").select(F.col(id_column).alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
    if learn is not None:
        labelled = labelled.where(learn)
    sizes = {r._toxic: r["count"] for r in labelled.groupBy("_toxic").count().collect()}
    docs = docs.drop("score")
    if len(sizes) < 2:
        return docs.withColumn("score", F.lit(float(bool(sizes.get(1)))))
    part = F.pmod(F.xxhash64("_id"), F.lit(1_000_003)) / 1_000_003
    share = F.when(F.col("_toxic") == 1, min(1.0, fit_docs / sizes[1])).otherwise(min(1.0, fit_docs / sizes[0]))
    chosen = labelled.where(part < share).withColumn("_fold", F.pmod(F.xxhash64("_id", F.lit(5)), F.lit(3)))
    fitting = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(F.broadcast(chosen), "_id")  # about 2 * fit_docs rows at most

    # Each document counts a word once: one that repeats a word of its own says little about its class.
    word = F.explode(F.array_distinct(F.split(lower_ascii(F.col("_text")), r"[\x20\x09-\x0D]+"))).alias("word")
    count = lambda c: F.sum((F.col("_toxic") == c).cast("long"))
    counted = fitting.where("_fold > 0").select("_toxic", word).where("word != ''").groupBy("word").agg(count(0), count(1)).toPandas()
    if counted.empty:
        return docs.withColumn("score", F.lit(sizes[1] / (sizes[0] + sizes[1])))
    words, counts = [w.encode() for w in counted["word"]], counted.iloc[:, 1:].to_numpy(float)
    known = known_words(words, counts)

    tried = _score_texts(fitting.where("_fold = 0").select("_toxic", F.col("_text").cast("binary").alias("_text")), known).toPandas()
    toxic = tried["_toxic"].to_numpy(float)
    each = np.where(toxic == 1, sizes[1] / max(1, toxic.sum()), sizes[0] / max(1, (1 - toxic).sum()))
    slope, offset = _calibrate(tried["_gain"].to_numpy(), toxic, each * len(toxic) / max(1, each.sum()))
    scored = _score_texts(docs.withColumn("_text", F.col(text_column).cast("binary")), known)
    return scored.withColumn("score", 1 / (1 + F.exp(-(F.col("_gain") * float(slope) + float(offset))))).drop("_gain")


def learnable(folds: int) -> Column:
    """Labels outside the held-out fold, which holds the ids whose CRC-32 is divisible by ``folds``."""
    return id_bucket(F.col("_id"), folds) != 0

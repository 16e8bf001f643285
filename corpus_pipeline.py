"""Clean a corpus of documents for language-model training, stage by stage.

``run(spark, folder)`` reads ``documents`` and the tables beside it, and applies
STAGES in order.  Each stage works on all that the one before has kept, and its
result is written to the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontaminate import find_leaks
from salesmart.llm.jobs import piece_model
from salesmart.llm.line_dedup import dedup_lines
from salesmart.llm.minhash_dedup import near_duplicates
from salesmart.llm.pieces import encode_texts
from salesmart.llm.scratch import stored
from salesmart.llm.toxicity import score_toxicity


def _apart(docs: DataFrame) -> DataFrame:
    """The documents with all columns but id and text renamed, so that no stage's own columns clash with them."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"_own_{c}" for c in docs.columns))


def _back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(c if c in ("doc_id", "text") else F.col(f"_own_{c}").alias(c) for c in columns))


def _identified(docs: DataFrame) -> DataFrame:
    """Add ``_id``: the document's id, or for rows without one a number of their own above all ids."""
    return _apart(docs).withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(1 << 62) + F.monotonically_increasing_id()))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic."""
    scored = score_toxicity(_apart(docs), spark.read.parquet(f"{folder}/labels.parquet"))
    return _back(scored.where("score < 0.5"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without the lines that one with a smaller id already has."""
    kept = _back(dedup_lines(_apart(docs)), docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Documents without an id come after all others.  Rows that share an id stay or go together.
    """
    rows = _identified(docs)
    found = near_duplicates(rows.select("_id", "text"), id_column="_id")
    copies = found.where("doc_id != component_id").select(F.col("doc_id").alias("_id")).distinct()
    return _back(rows.join(copies, "_id", "left_anti"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; rows that share an id stay or go together."""
    rows = _identified(docs)
    leaks = find_leaks(rows.select(F.col("_id").alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _back(rows.join(leaks.select(F.col("doc_id").alias("_id")).distinct(), "_id", "left_anti"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of each document that is left."""
    return encode_texts(docs, piece_model()).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs

"""Ready-made corpus jobs.  Each takes a session and the folder that holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.columns import id_bucket, text_bytes
from salesmart.llm.decontaminate import find_leaks
from salesmart.llm.filter_audit import audit_filters, failure_mask, measure_texts
from salesmart.llm.line_dedup import dedup_lines
from salesmart.llm.minhash_dedup import near_duplicates
from salesmart.llm.pieces import decode_pieces, encode_texts
from salesmart.llm.secret_scan import described, find_secrets
from salesmart.llm.sharding import balanced_shards
from salesmart.llm.source_mix import mix_sources
from salesmart.llm.text_likelihood import text_likelihoods
from salesmart.llm.text_tries import mark_repeats
from salesmart.llm.toxicity import learnable, score_toxicity
from salesmart.llm.url_rules import judge_urls
from salesmart.llm.vector_dedup import near_vectors

#: Sites to keep and to leave out of a crawl: host, path, verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by the site rules."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules, "page_id").withColumnRenamed("id", "page_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What removing cross-document repeats leaves of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of eight shards of equal byte size."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select("doc_id", text_bytes(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = balanced_shards(docs, 8, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, and where they are."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    plain = F.filter("secrets", lambda x: x["kind"] != "entropy")
    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(described(plain).cast("binary"), 256).alias("base_sha256"), described(F.col("secrets")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles; the smallest id of each is kept."""
    found = near_duplicates(_table(spark, folder, "documents"), width=4)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98; the smallest id of each is kept."""
    found = near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; one fifth of the labels is held out for tests."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, _table(spark, folder, "labels"), learn=learnable(5))
    return scored.select("doc_id", (id_bucket(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives the text back."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = piece_model()
    coded = decode_pieces(encode_texts(docs, model), model)
    return coded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, whole or slightly edited."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is, learned from six sevenths of the documents."""
    held_out = id_bucket(F.col("doc_id"), 7) == 2
    scored = text_likelihoods(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in every order.

    A: fewer than 200 words.  B: under half of the words are distinct.  C: over 3 % of the
    characters are capitals A-Z.  D: marks of code or markup.  E: a text seen before.
    """
    docs = measure_texts(_table(spark, folder, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")))
    of_text = failure_mask([
        F.col("n_words") < 200, 100 * F.col("n_distinct") < 50 * F.col("n_words"), 100 * F.col("n_upper") > 3 * F.col("n_chars"), F.col("n_marks") > 0,
    ])
    marked = mark_repeats(docs.select("doc_id", "text", "part", of_text.alias("mask")))
    labels = _table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    failed = marked.withColumn("mask", F.col("mask") + F.when(F.col("repeated"), 16).otherwise(0)).join(labels, "doc_id", "left")
    return audit_filters(failed)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources in the proportions 5, 2, 1, repeating by name; no document counts more than three times."""
    docs = _table(spark, folder, "documents")
    docs = docs.select("doc_id", "source", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # over one row for each source
    weights = docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, (5, 2, 1))), (place - 1) % 3).alias("weight"))
    mix = mix_sources(docs, weights, most=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

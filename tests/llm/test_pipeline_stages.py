"""Every stage of the corpus pipeline on odd documents: without ids or texts, repeated, and with clashing columns."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline


@pytest.fixture
def folder(spark, tmp_path):
    # Insults and texts made up for the test.
    draw = random.Random(21)
    prose = lambda n, start="w": " ".join(f"{start}{draw.randrange(3000)}" for _ in range(n))
    toxic = [f"{prose(20)} blockhead {prose(9)} nitwit blockhead" for _ in range(60)]
    item, copied = prose(40, "b"), prose(60)
    line = "this very line stands in many documents"
    rows = [(i, prose(60)) for i in range(200)] + [(200 + i, t) for i, t in enumerate(toxic)]
    rows += [(900, copied), (901, copied), (None, copied), (None, copied + " end"), (902, f"{prose(20)}\n{line}"), (903, f"{line}\n{prose(20)}"), (None, f"{prose(9)} {item} {prose(9)}"), (904, f"{item} x")]
    rows += [(905, None), (906, ""), (907, prose(30))] + [(908, prose(30))] * 1
    docs = spark.createDataFrame([(i, t, 7.5, 99, 1, "mine") for i, t in rows], "doc_id long, text string, score double, n_lines int, n_chars int, _id string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i >= 200)) for i in range(260)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), item, copied, line


def test_stages_keep_clean_documents_and_their_columns(spark, folder):
    path, item, copied, line = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in pipeline.STAGES[:4]:
        kept = stage(spark, docs, path)
        assert kept.columns == docs.columns
        rows, before = kept.collect(), docs.count()
        assert {(r.score, r.n_lines, r._id) for r in rows} == {(7.5, 99, "mine")}
        texts = [r.text or "" for r in rows]
        if name == "toxicity":
            assert sum("blockhead" in t for t in texts) <= 3 and sum("blockhead" not in t for t in texts) >= 205
        elif name == "line_dedup":
            assert sum(line in t for t in texts) == 1 and len(rows) == before and all(r.n_chars == len(r.text or "") for r in rows)
        elif name == "minhash_dedup":
            assert [r.doc_id for r in rows if copied in (r.text or "")] == [900] and len(rows) == before - 3
        else:
            assert not any(item in t for t in texts) and len(rows) == before - 2
        assert stage(spark, docs.limit(0), path).count() == 0


def test_whole_pipeline(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    encoded = pipeline.run(spark, folder[0])
    assert encoded.columns == ["doc_id", "n_pieces", "pieces"]
    assert {900, 905, 906, 907} <= {r.doc_id for r in encoded.collect()}

"""Periodic runs, repeated texts, filter audits and source mixes against brute force and plain SQL."""

from __future__ import annotations

import os
import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from salesmart.llm import jobs, sql_checks
from salesmart.llm.filter_audit import audit_filters, failure_mask, measure_texts
from salesmart.llm.periodic_runs import find_runs
from salesmart.llm.source_mix import mix_sources, settle
from salesmart.llm.text_tries import TextTrie, mark_repeats
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for


def plain_runs(words: list[str], times: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(shortest, times * q):
                found.setdefault((i, j + q - i), q)  # a multiple of the smallest period gives the same stretch
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs(spark):
    draw = random.Random(4)
    texts = [None, "", " \n", "a a a a a", "a A a A a A a A", "x " * 6, "a b c " * 5 + "a b", "\t".join("ab" * 4) + "\x0b" + " ".join("abb" * 5)]
    for _ in range(60):
        letters = draw.choice(["ab", "abcdefgh"])
        unit = draw.choices(letters, k=draw.randrange(1, 12))
        texts.append(" ".join(draw.choices(letters, k=draw.randrange(20)) + unit * draw.randrange(1, 8) + draw.choices(letters, k=draw.randrange(9))))
    texts.append("long " + " ".join(f"w{i % 977}" for i in range(60_000)) + " é é é é é é")
    rows = [(i if i % 7 else None, t, "x") for i, t in enumerate(texts)] + [(8, texts[8], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    expected = []
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(1, 60_000, 977), (60_001, 6, 1)]
        dropped = {w for s, n, q in runs for w in range(s + q, s + n)}
        expected.append((i, len(words), runs, " ".join(w for j, w in enumerate(words) if j not in dropped)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert find_runs(docs.limit(0)).count() == 0
    twice = {(i, tuple(plain_runs((t or "").split(), 3, 1))) for i, t, _ in rows[3:60] if i}
    assert twice <= {(r.doc_id, tuple(map(tuple, r.runs))) for r in find_runs(docs, times=3, shortest=1).collect()}
    with pytest.raises(ValueError, match="times"):
        find_runs(docs, times=2)


def test_repeated_texts(spark):
    draw = random.Random(5)
    texts = ["", None, "a", "ab", "abc", "é", "z" * 100, "z" * 100 + "!", "z" * 5000, "y" * 70 + "1", "y" * 70 + "2"]
    rows = [(draw.choice([None, *range(200)]), draw.choice(texts), "x", i) for i in range(400)]
    rows += [(1000, "same row", "x", -1)] * 2 + [(1001, "same row", "x", -2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeated string, row long").repartition(5)
    least = {}
    for i, text, _, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    got = mark_repeats(docs)
    assert got.columns == ["doc_id", "row", "repeated"]
    expected = [(i, n, i is not None and i > least[t or ""]) for i, t, _, n in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert mark_repeats(docs.limit(0)).count() == 0


def test_trie_holds_the_smallest_id():
    draw = random.Random(6)
    trie, least = TextTrie(), {}
    for _ in range(3000):
        text, own = bytes(draw.choices(b"ab", k=draw.randrange(9))), draw.randrange(10_000)
        assert trie.smaller(text, own) == (least.get(text, own) < own)
        least[text] = min(own, least.get(text, own))


def test_text_measures(docs):
    rows = [(1, None), (2, ""), (3, "Aa aa Aa\x0bÉ é#"), (4, "X| " * 50_000)]
    got = {r.doc_id: tuple(r[3:]) for r in measure_texts(docs(rows)).collect()}
    assert got == {1: (0,) * 5, 2: (0,) * 5, 3: (5, 4, 2, 13, 1), 4: (50_000, 1, 50_000, 150_000, 50_000)}
    assert measure_texts(docs([])).count() == 0


def test_audit_of_every_order(spark):
    draw = random.Random(7)
    rows = [(draw.choice([None, "", "de"]), draw.randrange(8), draw.choice([None, True, False]), draw.random() < 0.2) for _ in range(300)]
    got = {tuple(r[:3]): tuple(r[3:]) for r in audit_filters(spark.createDataFrame(rows, "part string, mask int, good boolean, toxic boolean"), "xyz").collect()}
    expected, shares = {}, {}
    for part in (None, "", "de"):
        for order in permutations("xyz"):
            left = [r for r in rows if r[0] == part]
            for step, letter in enumerate(order, 1):
                bit = 1 << "xyz".index(letter)
                out = [r for r in left if r[1] & bit]
                every = [r for r in rows if r[0] == part and r[1] & bit]
                left = [r for r in left if not r[1] & bit]
                shares[part, letter] = shares.get((part, letter), 0) + len(out)
                expected[part, "".join(order), step] = (len(left), len(out), len(every) - len(out), sum(r[1] == bit for r in every), sum(bool(r[2]) for r in out), sum(r[3] for r in out))
    assert got == {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    masks = spark.createDataFrame([(1, None), (None, 5), (0, 0)], "a int, b int").select(failure_mask([F.col("a") > 0, F.col("b") > 0]).alias("m"))
    assert [r.m for r in masks.collect()] == [1, 2, 0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filter_interactions_match_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    expected = duck_for(path, ("documents", "labels")).execute(sql_checks.FILTER_INTERACTIONS).df()
    assert_same_rows(jobs.filter_interactions(spark, path).toPandas(), expected)


def test_settled_chances_keep_sums_and_averages():
    sizes, chance = [draw * draw % 97 for draw in range(400)], 0.37
    taken = [0.0] * len(sizes)
    for seed in range(200):
        settled = settle(sizes, [chance] * len(sizes), random.Random(seed), last=False)
        assert sum(0 < p < 1 for p in settled) <= 2
        assert sum(settled) == pytest.approx(chance * len(sizes))
        assert sum(p * s for p, s in zip(settled, sizes)) == pytest.approx(chance * sum(sizes))
        final = settle(sizes, settled, random.Random(seed), last=True)
        assert set(final) <= {0.0, 1.0} and abs(sum(p * s for p, s in zip(final, sizes)) - chance * sum(sizes)) < 97
        taken = [a + b for a, b in zip(taken, final)]
    assert sum(taken) / 200 == pytest.approx(chance * len(sizes), rel=0.02)
    assert all(abs(t / 200 - chance) < 0.2 for t in taken)


def reshared(sizes: dict, weights: dict) -> dict:
    """Targets by the rule itself: stop at three times the size, share what is over by weight, and again."""
    full: dict = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        free = {s: w for s, w in weights.items() if s not in full}
        shares = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]}
        if not over:
            return full | shares
        full |= over


def test_mixed_sources(spark):
    draw = random.Random(8)
    rows = [(i if i % 50 else None, s, draw.choice([None, 0, *range(1, 60)]), "x") for i in range(3000) for s in [draw.choices(["a", "b", None, "big"], [1, 2, 2, 9])[0]]]
    rows += [(5000 + i, "nothing", 0, "x") for i in range(3)] + [(6000, "unweighted", 7, "x")] + [(7000, "a", 9, "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, copies string")
    weights = spark.createDataFrame([("a", 20.0), ("b", 1.0), (None, 3.0), ("big", 2.0), ("nothing", 1.0), ("absent", 9.0)], "source string, weight double")
    got = mix_sources(docs, weights, block=100).collect()
    assert sorted((r.doc_id or -1, r.source or "", r["size"]) for r in got) == sorted((i or -1, s or "", n or 0) for i, s, n, _ in rows)
    sizes = {s: sum(n or 0 for _, t, n, _ in rows if t == s) for s in ("a", "b", None, "big")}
    targets = reshared(sizes, {"a": 20, "b": 1, None: 3, "big": 2})
    assert targets["a"] == 3 * sizes["a"] and targets["b"] < 3 * sizes["b"]
    for s, target in targets.items():
        own = [r for r in got if r.source == s]
        assert own[0].source_size == sizes[s] and own[0].target == pytest.approx(target)
        assert abs(sum(r["size"] * r.copies for r in own) - target) < 60 and max(r.copies for r in own) <= 3
    assert {(r.copies, r.target) for r in got if r.source == "nothing"} == {(0, 0.0)}
    assert [(r.copies, r.target) for r in got if r.source == "unweighted"] == [(1, None)]
    again = mix_sources(docs.orderBy(F.rand(1)).repartition(7), weights, block=100).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mix_sources(docs.limit(0), weights).count() == 0

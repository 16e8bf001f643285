"""URL rules, secret scans and piece decoding against plain Python versions, on odd and very long input."""

from __future__ import annotations

import os
import random
import re
import string
import time
from collections import Counter
from itertools import product
from math import log2

import pytest

from salesmart.llm import secret_scan
from salesmart.llm.pieces import decode_pieces, encode_texts
from salesmart.llm.secret_scan import find_secrets
from salesmart.llm.url_rules import judge_urls


def test_url_rules_match_brute_force(spark):
    rules = [("org", "/", "allow"), ("com", "/de/", "block"), ("com", "/", "allow"), ("a.com", "/d", "block"), ("com y", "/", "block"), ("com:80", "/de/", "allow"), ("b..com", "/", "block")]
    hosts = ["com", "COM", "com y", "x.com y", "org x", "org", "a.com", "b.a.com", "aa.com", "com:80", "a.com:80", ".com", "com.", "b..com", "x.b..com", "..", "", "com\t", "é.com", "com!a"]
    urls = [f"http://{h}{p}" for h, p in product(hosts, ["", "/", "/de/1", "/d", "/de?/de/", "/x#/de/"])]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.id: (r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), "page_id").collect()}
    for i, url in enumerate(urls):
        host, path = re.match(r"http://([^/?#]*)([^?#]*)", url).groups()
        host = host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
        assert got[i] == ((best[0] + best[1], best[2]) if best else (None, "allow")), url


def plain_secrets(text: str, window: int = 20) -> list[tuple]:
    found = []
    for no, pattern in enumerate((secret_scan.ASSIGNED, secret_scan.ACCESS_KEY, secret_scan.HEX)):
        for m in re.finditer(pattern, text):
            if no or len(m[2]) >= 8:
                found.append((m.start(), no, m.end()))
    for m in re.finditer(secret_scan.CANDIDATE, text):
        if any(re.search(p, m[0]) for p in secret_scan.ALLOWED):
            continue
        bits = secret_scan.HEX_BITS if re.fullmatch("[0-9a-fA-F]+", m[0]) else secret_scan.MIXED_BITS
        high = []
        for i in range(len(m[0]) - window + 1):
            counts = Counter(m[0][i : i + window]).values()
            if log2(window) - sum(c * log2(c) for c in counts) / window >= bits - 1e-9:
                high.append(i)
        if high:
            found.append((m.start() + high[0], 3, m.start() + high[-1] + window))
    return sorted(found)


def test_secrets_match_a_plain_scan(docs):
    # All credentials here are random and made up for the test.
    draw = random.Random(11)
    some = lambda letters, n: "".join(draw.choices(letters, k=n))
    makers = [
        lambda: some(string.ascii_lowercase, draw.randrange(1, 9)), lambda: draw.choice(["Password", "api_key", "TOKEN"]) + draw.choice([": ", "='", " = "]) + some(string.ascii_letters + string.digits, draw.randrange(4, 14)),
        lambda: "AKIA" + some(string.ascii_uppercase + string.digits, draw.randrange(9, 18)), lambda: some("0123456789abcdef", draw.randrange(28, 50)),
        lambda: some(string.ascii_letters + string.digits + "+/", draw.randrange(15, 60)), lambda: "é🙂", lambda: some("ab1", 40),
    ]
    texts = [draw.choice(" \n,").join(draw.choice(makers)() for _ in range(draw.randrange(1, 30))) for _ in range(120)] + ["", None]
    texts.append(" ".join(draw.choice(makers)() for _ in range(1500)))  # more matches than one block holds
    got = {r.doc_id: [(s["start"], s["kind_no"], s["end"]) for s in r.secrets] for r in find_secrets(docs(list(enumerate(texts)))).collect()}
    assert got == {i: plain_secrets(t or "") for i, t in enumerate(texts)}
    assert find_secrets(docs([])).count() == 0


def test_very_long_texts_are_scanned_in_seconds(docs):
    # Random strings made up for the test.
    draw = random.Random(12)
    many = " ".join("".join(draw.choices(string.ascii_letters + string.digits, k=32)) for _ in range(30_000))
    one = "".join(draw.choices(string.ascii_letters + string.digits, k=50_000))
    began = time.time()
    got = {r.doc_id: r.secrets for r in find_secrets(docs([(1, many), (2, one)])).collect()}
    assert time.time() - began < 60
    assert len(got[1]) > 25_000 and [(s["start"], s["end"]) for s in got[2]][0][0] < 100


def test_any_piece_ids_can_be_decoded(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    byte = library.piece_to_id("<0xE6>")
    hello = library.encode("Hello world")
    rows = [(1, hello), (2, []), (3, None), (4, [1, *hello]), (5, [*hello, byte]), (6, [byte, byte])]
    got = {r.doc_id: r.decoded for r in decode_pieces(spark.createDataFrame(rows, "doc_id long, pieces array<int>"), model).collect()}
    assert got[1] == "Hello world" and got[2] == got[3] == "" and got[4].endswith("Hello world") and got[5] == "Hello world�" and got[6] == "�"
    draw = random.Random(13)
    long = "".join(draw.choices("abc é漢\n.", k=300_000))
    docs = spark.createDataFrame([(1, long), (2, "x")], "doc_id long, text string")
    assert {r.doc_id: r.decoded for r in decode_pieces(encode_texts(docs, model), model).collect()} == {1: long, 2: "x"}
    assert decode_pieces(encode_texts(docs.limit(0), model), model).count() == 0

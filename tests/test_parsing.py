"""Feed text parsing against plain-Python statements of the same rules.

The texts are generated: well-formed values, near misses and junk, including
white space, signs, exponents, impossible dates and NA tokens.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from salesmart.functions.parse import parse_date, parse_double, parse_int_truncated
from salesmart.functions.text import na_to_null
from salesmart.schemas import NA_TOKENS

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
WS = " \t\n\r\f\v"


def py_number(text):
    if text is None or text in NA_TOKENS:
        return None
    t = text.strip(WS)
    if not NUMBER.fullmatch(t):
        return None
    return float(t)


def py_int(text):
    v = py_number(text)
    if v is None or not (-2147483649 < v < 2147483648):
        return None
    return int(v)


def py_date(text):
    if text is None or text in NA_TOKENS:
        return None
    forms = [
        (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d", 10),
        (r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", "%Y-%m-%d", 10),
        (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y", None),
    ]
    for pattern, fmt, cut in forms:
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text[:cut] if cut else text, fmt).date()
            except ValueError:
                return None
    return None


def number_texts(rng, n):
    pieces = ["0", "7", "12", "003", "2.7", "3.0", ".5", "5.", "1e3", "2E-2", "-4", "+8", "1,204.50", "$9.99",
              "20%", "inf", "nan", "5d", "1.2.3", "-", "none", "abc", "1e", "e5", "--1", "", "1 000"]
    out = []
    for _ in range(n):
        t = rng.choice(pieces)
        if rng.random() < 0.3:
            t = rng.choice(["", " ", "  ", "\t"]) + t + rng.choice(["", " ", "\n"])
        if rng.random() < 0.2:
            t = f"{rng.uniform(-1e6, 1e6):.{rng.randint(0, 6)}f}"
        if rng.random() < 0.05:
            t = rng.choice(NA_TOKENS)
        out.append(t)
    return out + [None, "3000000000", "-2147483648.5", "2147483647.9"]


def date_texts(rng, n):
    out = []
    for _ in range(n):
        y, m, d = rng.randint(1999, 2030), rng.randint(0, 13), rng.randint(0, 32)
        form = rng.randint(0, 7)
        if form == 0:
            t = f"{y:04d}-{m:02d}-{d:02d}"
        elif form == 1:
            t = f"{y:04d}-{m:02d}-{d:02d} {rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}:{rng.randint(0, 61):02d}"
        elif form == 2:
            t = f"{y:04d}-{m:02d}-{d:02d}T{rng.randint(0, 23):02d}:30:00"
        elif form == 3:
            t = f"{m}/{d}/{y}"
        elif form == 4:
            t = f"{d:02d}.{m:02d}.{y}"
        elif form == 5:
            t = " " + f"{y:04d}-{m:02d}-{d:02d}"
        elif form == 6:
            t = rng.choice(NA_TOKENS + ("yesterday", "2022-02-30", "2/29/2023", "2/29/2024", "12/31/2024x"))
        else:
            t = f"{y}-{m}-{d}"
        out.append(t)
    return out + [None]


def test_numbers_match_plain_rules(spark):
    rng = random.Random(7)
    texts = number_texts(rng, 600)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", parse_double(na_to_null("t")).alias("v"), parse_int_truncated(na_to_null("t")).alias("q")).collect()
    for r in rows:
        want = py_number(texts[r.i])
        if want is None or r.v is None:
            assert want is None and r.v is None, (texts[r.i], r.v, want)
        else:
            assert r.v == want or (math.isinf(want) and math.isinf(r.v)), (texts[r.i], r.v, want)
        assert r.q == py_int(texts[r.i]), (texts[r.i], r.q)


def test_dates_match_plain_rules(spark):
    rng = random.Random(11)
    texts = date_texts(rng, 800)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for r in df.select("i", parse_date(na_to_null("t")).alias("d")).collect():
        assert r.d == py_date(texts[r.i]), (texts[r.i], r.d)


def test_na_tokens_are_exact(spark):
    texts = list(NA_TOKENS) + [" NA", "na", "NULL ", "Nan", "N/a", "none"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(na_to_null(F.col("t")).alias("v")).collect()]
    assert got[: len(NA_TOKENS)] == [None] * len(NA_TOKENS)
    assert got[len(NA_TOKENS):] == texts[len(NA_TOKENS):]

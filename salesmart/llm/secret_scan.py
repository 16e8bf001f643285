"""Credentials and random-looking strings in texts, found with Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A value assigned to a name that promises a secret; the value is group 2.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")

#: Matches whose positions are summed together.
BLOCK = 256

#: Strings that look random to the entropy test but are harmless.
ALLOWED = (
    r"^[0-9_=+/-]+$",  # numbers, rulers
    r"^[A-Za-z_=+/-]+$",  # words, identifiers and paths without a digit
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"(?i)example|placeholder|changeme",
)
#: Bits per character from which a window counts as random, by the class of its string.
HEX_BITS, MIXED_BITS = 2.8, 3.7


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` or a function within it reads it."""
    return F.transform(F.array(value), use)[0]


def _found(text: Column, pattern: str) -> Column:
    """Matches of ``pattern``, leftmost first: their start, end and text, in code points.

    Positions are summed within blocks of matches and over the blocks, so that a list
    is never copied for each match that a long text adds to it.
    """
    empty = F.expr("cast(array() as array<struct<start:int,end:int,hit:string>>)")
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    length = lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0))

    def listed(pairs: Column) -> Column:
        block = lambda b: F.slice(pairs, b * BLOCK + 1, F.lit(BLOCK))
        blocks = F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int"))

        def add(done: Column, x: Column) -> Column:
            start = done["at"] + F.length(x["gap"])
            end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
            return F.struct(end.alias("at"), F.concat(done["found"], F.array(F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("hit")))).alias("found"))

        sums = F.transform(blocks, lambda b: F.aggregate(block(b), F.lit(0), lambda n, x: n + length(x)))
        starts = F.aggregate(sums, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
        within = lambda at, b: F.aggregate(block(b), F.struct(at.alias("at"), empty.alias("found")), add, lambda done: done["found"])
        return _once(starts, lambda starts: F.flatten(F.transform(blocks, lambda b: within(F.get(starts, b), b))))

    # The text after the last match is a pair without one.
    return F.when(text.rlike(pattern), F.filter(_once(pairs, listed), lambda x: x["hit"].isNotNull())).otherwise(empty)


def _random_part(hit: Column, window: int) -> Column:
    """From the first to the last window of a string whose Shannon entropy is high, as (start, end) or null.

    Entropy is log2(w) - sum(c * log2(c)) / w over the counts c of a window's
    characters.  As the window moves, only the terms of the character that leaves
    and of the one that enters change.
    """
    return _once(F.split(hit, ""), lambda chars: _random_window(hit, chars, window))


def _random_window(hit: Column, chars: Column, window: int) -> Column:
    bits = F.when(hit.rlike("^[0-9a-fA-F]+$"), F.lit(HEX_BITS)).otherwise(F.lit(MIXED_BITS))
    term = lambda c: F.when(c > 1, c * F.log2(F.greatest(c, F.lit(1)).cast("double"))).otherwise(F.lit(0.0))

    def among(char: Column, start: Column, length: Column) -> Column:
        part = F.slice(chars, start, length)
        return F.size(part) - F.size(F.array_remove(part, char))

    def leave(state: Column, i: Column) -> Column:
        count = among(F.get(chars, i - window - 1), i - window, F.lit(window))
        return F.when(i > window, term(count) - term(count - 1)).otherwise(F.lit(0.0))

    def step(state: Column, i: Column) -> Column:
        length = F.least(i - 1, F.lit(window - 1))
        count = among(F.get(chars, i - 1), i - length, length)
        terms = state["terms"] - F.when(i > window, leave(state, i)).otherwise(F.lit(0.0)) + term(count + 1) - term(count)
        return F.struct(terms.alias("terms"), state["start"].alias("start"), state["end"].alias("end"))

    def mark(state: Column, i: Column) -> Column:
        high = (i >= window) & (F.log2(F.lit(float(window))) - state["terms"] / window >= bits)
        return F.struct(
            state["terms"].alias("terms"),
            F.when(high & state["start"].isNull(), i - window).otherwise(state["start"]).alias("start"),
            F.when(high, i).otherwise(state["end"]).alias("end"),
        )

    begin = F.expr("named_struct('terms', 0.0D, 'start', cast(null as int), 'end', cast(null as int))")
    return F.aggregate(F.sequence(F.lit(1), F.length(hit)), begin, lambda s, i: mark(step(s, i), i))


def find_secrets(docs: DataFrame, text: str = "text", window: int = 20, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add ``secrets``: all secret spans of each text, as (start, kind_no, end, kind), sorted.

    Positions count code points from 0 and ends are exclusive.  Kinds are
    ``assign`` (a value of 8 or more characters given to a name like ``password``;
    the span holds the name too), ``access`` (an access key id), ``hex`` (32 or more
    hexadecimal digits) and ``entropy``: the part of a long string in which sliding
    windows have a high Shannon entropy for the string's character class.  Strings
    that an ``allowed`` pattern fits give no entropy span; the other kinds are never
    suppressed.  Spans of different kinds may overlap.

    A null or empty text gives an empty list, and an empty table an empty one.  Very long
    texts and strings take time in proportion to their length.  All other columns stay.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def spans(found: Column, kind: str) -> Column:
        no = KINDS.index(kind)
        return F.transform(found, lambda x: F.struct(x["start"].alias("start"), F.lit(no).alias("kind_no"), x["end"].alias("end"), F.lit(kind).alias("kind")))

    value = lambda x: F.regexp_extract(x["hit"], ASSIGNED, 2)
    plain = F.concat(
        spans(F.filter(_found(body, ASSIGNED), lambda x: F.length(value(x)) >= 8), "assign"),
        spans(_found(body, ACCESS_KEY), "access"),
        spans(_found(body, HEX), "hex"),
    )
    harmless = "|".join(f"(?:{x})" for x in allowed)
    candidates = F.filter(_found(body, CANDIDATE), lambda x: ~x["hit"].rlike(harmless) if allowed else F.lit(True))
    parts = F.transform(candidates, lambda x: F.struct(x["start"].alias("at"), _random_part(x["hit"], window).alias("part")))
    random = F.transform(
        F.filter(parts, lambda x: x["part"]["start"].isNotNull()),
        lambda x: F.struct((x["at"] + x["part"]["start"]).alias("start"), (x["at"] + x["part"]["end"]).alias("end")),
    )
    return docs.withColumn("secrets", F.array_sort(F.concat(plain, spans(random, "entropy"))))


def described(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

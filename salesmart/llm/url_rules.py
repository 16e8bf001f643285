"""Allow and block rules for URLs, matched by a sort-merge range join."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import lower_ascii

#: Sorts after every character of a host or path.
LAST = "\U0010ffff"
#: About how many URLs are looked at to place the cuts between ranges; they decide the balance only, never a result.
CUT_SAMPLE = 20_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``, or for a null URL."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def _host_key(host: Column) -> Column:
    """Labels in reverse, each ended by ``/``, which no host holds: a host's key begins those of all its subdomains."""
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/")))


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go once through sorted rules and URLs, keeping the rules of all enclosing hosts on a stack."""
    stack: list[tuple[str, dict[int, dict[str, tuple[str, str]]]]] = []
    part = None
    for batch in batches:
        c = {n: batch.column(n).to_pylist() for n in ("_part", "_key", "_path", "_is_url", "_rule", "_verdict")}
        rules, verdicts, urls = [], [], []
        for i, (p, key, path, is_url, rule, verdict) in enumerate(zip(*c.values(), strict=True)):
            if p != part:
                part, stack = p, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                stack[-1][1].setdefault(len(path), {})[path] = (rule, verdict)
                continue
            best = None
            for _, by_length in stack:
                for length, of in by_length.items():
                    if (hit := of.get(path[:length])) and (best is None or len(hit[0]) >= len(best[0])):
                        best = hit
            urls.append(i)
            rules.append(best and best[0])
            verdicts.append(best and best[1])
        taken = batch.take(pa.array(urls, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [taken.column("_id"), taken.column("_host"), taken.column("_path"), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
            names=["id", "host", "path", "rule", "verdict"],
        )


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str, url_column: str = "url", default: str = "allow") -> DataFrame:
    """The rule and verdict for every URL: ``id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains where the URL's path starts with the rule's path.  The longest rule
    (host and path together) wins, then the one with the longer host.  Rules that
    repeat a host and path count once, and ``block`` beats ``allow``.  Rules with a
    null host, path or verdict are ignored.  URLs without a rule get a null rule
    and the ``default`` verdict; so do null URLs and texts without ``://``.

    Hosts become keys of reversed labels, so a host and its subdomains are one
    interval of the sort order.  URLs are dealt into ranges of (key, path); equal
    URLs spread over all ranges that their key spans, and each rule goes to the
    ranges that its interval meets.  As intervals nest, only the few rules around a
    range's start are repeated there.  One sorted sweep of each range answers all its
    URLs; memory holds the rules of one host and of its parent domains.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("_id"), host.alias("_host"), path.alias("_path")).withColumn("_key", _host_key(F.col("_host")))
    cuts_wanted = int(spark.conf.get("spark.sql.shuffle.partitions")) - 1
    share = min(1.0, CUT_SAMPLE / max(1, pages.count()))
    sample = urls.sample(share, 5).select(F.concat("_key", "_path").alias("k")).collect()
    sample = sorted(r.k for r in sample)
    cuts = [sample[len(sample) * i // (cuts_wanted + 1)] for i in range(1, cuts_wanted + 1)] if sample else []

    @F.pandas_udf("struct<low:int,high:int>")
    def span(first: pd.Series, last: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"low": [bisect_left(cuts, x) for x in first], "high": [bisect_right(cuts, x) for x in last]})

    kept = (
        rules.dropna(subset=["host", "path", "verdict"])
        .groupBy(lower_ascii(F.col("host")).alias("_host"), F.col("path").alias("_path"))
        .agg(F.max("verdict").alias("_verdict"))
        .withColumn("_key", _host_key(F.col("_host")))
        .withColumn("_span", span("_key", F.concat("_key", F.lit(LAST))))
        .withColumn("_part", F.explode(F.sequence("_span.low", "_span.high")))
        .select("_part", "_key", "_path", F.lit(False).alias("_is_url"), F.lit(None).cast(urls.schema["_id"].dataType).alias("_id"), "_host", F.concat("_host", "_path").alias("_rule"), "_verdict")
    )
    whole = F.concat("_key", "_path")
    dealt = urls.withColumn("_span", span(whole, whole)).select(
        (F.col("_span.low") + F.pmod(F.xxhash64("_id"), F.col("_span.high") - F.col("_span.low") + 1)).cast("int").alias("_part"),
        "_key", "_path", F.lit(True).alias("_is_url"), "_id", "_host", F.lit(None).cast("string").alias("_rule"), F.lit(None).cast("string").alias("_verdict"),
    )
    ordered = kept.unionByName(dealt).repartition("_part").sortWithinPartitions("_part", "_key", "_is_url", "_path")
    kind = pages.schema[id_column].dataType.simpleString()
    judged = ordered.mapInArrow(_sweep, f"id {kind}, host string, path string, rule string, verdict string")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))

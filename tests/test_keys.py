"""Dense key numbering must not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.operators.keys import id_sets, number_by_ids, number_rows, rows_with_ids


def test_dense_and_ordered(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5003).repartition(7)
    out = number_rows(df, ["k"], "sk", start=11)
    got = [r.sk for r in out.orderBy("k").collect()]
    assert got == list(range(11, 11 + 5000))


def test_independent_of_partition_count(spark):
    df = spark.range(0, 3000).withColumn("a", F.col("id") % 17).withColumn("b", -F.col("id"))
    one = {r.id: r.sk for r in number_rows(df.coalesce(1), ["a", "b"], "sk", partitions=1).collect()}
    many = {r.id: r.sk for r in number_rows(df.repartition(9), ["a", "b"], "sk", partitions=13).collect()}
    assert one == many


def test_empty_input(spark):
    df = spark.range(0).withColumn("k", F.col("id"))
    assert number_rows(df, ["k"], "sk").count() == 0


def test_skewed_key_prefix(spark):
    # A third of the rows share one leading key value; numbering stays dense.
    df = spark.range(0, 3000).withColumn("hot", F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")))
    out = number_rows(df, ["hot", "id"], "sk")
    rows = out.orderBy("hot", "id").collect()
    assert [r.sk for r in rows] == list(range(1, 3001))


def test_ids_are_numbered_where_they_are(spark):
    ids = [*range(-70, 9_000, 3), 63, 64, 2**40, None]
    rows = [(g, i) for g in ("b", "a") for i in ids]
    df = spark.createDataFrame(rows, "g string, id long").repartition(7)
    out = number_by_ids(df, id_sets(df, "id", ["g"]), "id", "sk", 5, within=["g"])
    want = sorted({r for r in rows if r[1] is not None})
    assert sorted((r.g, r.id, r.sk) for r in out.collect()) == [(g, i, n) for n, (g, i) in enumerate(want, 5)]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan.split("Join")[0]  # the rows are not ranked in a shuffle
    twice = df.where("g = 'a' AND id < 100").unionByName(df.where("g = 'a' AND id < 0"))  # rows may share an id
    out = number_by_ids(twice, id_sets(twice, "id"), "id", "sk").orderBy("sk").collect()
    assert [r.sk for r in out] == list(range(1, len(out) + 1)) and [r.id for r in out] == sorted(r.id for r in twice.collect())


def test_rows_are_picked_by_id(spark):
    df = spark.range(10_000).withColumn("text", F.col("id").cast("string"))
    chosen = df.where("id % 7 = 3 OR id BETWEEN 4000 AND 4200")
    out = rows_with_ids(df, "id", chosen.select("id"))
    assert sorted(out.collect()) == sorted(chosen.collect())

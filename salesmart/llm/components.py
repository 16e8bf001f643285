"""Connected components of a large graph, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``id`` and ``component``, the smallest id that it reaches.

    ``links`` has two id columns; direction, repeats and self-links do not matter, and
    links with a null end are ignored.  Nodes without a link to another are absent.

    Each round hangs the larger neighbours of every node, and then the smaller ones,
    on its smallest neighbour, until only stars around the smallest ids are left.
    The number of rounds grows with the logarithm of the longest path.  Neighbours
    are reduced to their minimum before they are shuffled, so a node with very many
    links is no burden on one task.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to"))).first()
        if now == state or not now[0]:
            return edges.withColumnRenamed("to", "component")
        state = now
        both = edges.unionByName(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.first("id")).alias("least"))
        larger = both.join(least, "id").where("to > id").select(F.col("to").alias("id"), F.col("least").alias("to"))
        least = larger.groupBy("id").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "id").where("to > least").select(F.col("to").alias("id"), F.col("least").alias("to"))
        edges = stored(smaller.unionByName(least.withColumnRenamed("least", "to")).distinct(), "links")

"""Connected components of a link table, by alternating star contractions.

Each pass replaces the links of a node by links to its smallest neighbour,
first for the larger neighbours, then for the smaller ones (Kiveris et al.,
"Connected Components in MapReduce and Beyond"). The number of passes grows
with the logarithm of the longest chain. All work is on aggregates and joins,
so a hub with very many links never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.llm.words import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    onward = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return onward.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows ``(node, root)`` for every node with a link to another; ``root`` is the smallest node it can reach.

    Links are undirected; repeated links, links of a node to itself and nulls change nothing.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links = checkpointed(links)
    before = _state(links)
    while True:
        links = checkpointed(_small_star(_large_star(links)))
        after = _state(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after

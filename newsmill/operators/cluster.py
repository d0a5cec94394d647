"""Clustering of article term vectors: k-means, bisecting k-means, silhouette, centres.

Fits are MLlib estimators over the persisted vector table; summaries are
joins and aggregations over the long-form term counts, so centre weights are
the exact means of each cluster's members.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.functions.joins import lookup_join
from newsmill.functions.ranking import top_rank

KEYS = ("id", "copy")
# A split ends when no member changes sides; this many passes are never reached in practice.
SPLIT_PASSES = 1000
# Squared distance per member that rounding alone can leave between equal members.
EQUAL_COST = 1e-9


def kmeans_assign(vectors: DataFrame, k: int, seed: int = 1, features: str = "text_vec") -> DataFrame:
    """Cluster of each article under k-means (squared Euclidean), iterated to a tight tolerance."""
    model = KMeans(k=k, seed=seed, featuresCol=features, predictionCol="cluster", maxIter=100, tol=1e-9).fit(vectors)
    return model.transform(vectors).select(*KEYS, "fake", F.col("cluster").cast("int").alias("cluster"), features)


class SplitTree:
    """Clusters made by splitting the largest one in two, again and again.

    Every split runs 2-means until no member changes sides. The number of the
    split cluster stays with one side, the other side gets the next number, so
    the first k - 1 splits give the same k clusters whatever is split later.
    ``parents[i]`` is the cluster that number i was split off from. A cluster
    whose members are all equal isn't split, so there may be fewer than ``k``.
    """

    def __init__(self, vectors: DataFrame, k: int, seed: int = 1, features: str = "text_vec"):
        self.parents = [0]
        self.features = features
        table = vectors.select(*KEYS, "fake", features, F.lit(0).alias("cluster"))
        sizes = {0: table.count()}
        while len(self.parents) < k and any(size > 1 for size in sizes.values()):
            largest = max(sizes, key=lambda cluster: (sizes[cluster], -cluster))
            members = table.where(F.col("cluster") == largest)
            model = _two_means(members, seed, features)
            if model is None:
                sizes[largest] = 0
                continue
            new = len(self.parents)
            moved = (F.col("cluster") == largest) & (F.col("_side") == 1)
            split = model.transform(table).withColumn("cluster", F.when(moved, F.lit(new)).otherwise(F.col("cluster")))
            table = split.drop("_side")
            self.parents.append(largest)
            sizes[new] = table.where(F.col("cluster") == new).count()
            sizes[largest] -= sizes[new]
        self.table = table

    def assigned(self, k: int) -> DataFrame:
        """The articles in the clusters of the first k - 1 splits."""
        numbers = []
        for cluster in range(len(self.parents)):
            while cluster >= k:
                cluster = self.parents[cluster]
            numbers.append(F.lit(cluster))
        return self.table.select(*KEYS, "fake", F.get(F.array(*numbers), F.col("cluster")).alias("cluster"), self.features)


def _two_means(members: DataFrame, seed: int, features: str) -> KMeansModel | None:
    """Two centres with every member on the side whose mean is nearer; None when all members are equal."""
    for attempt in itertools.count():
        model = KMeans(
            k=2, seed=seed + attempt, featuresCol=features, predictionCol="_side", maxIter=SPLIT_PASSES, tol=1e-9
        ).fit(members)
        if len(model.clusterCenters()) == 2 and min(model.summary.clusterSizes) > 0:
            return model
        # Unlucky first centres can leave one side empty although the members differ.
        if model.summary.trainingCost <= EQUAL_COST * members.count():
            return None


def bisecting_assign(vectors: DataFrame, k: int, seed: int = 1, features: str = "text_vec") -> DataFrame:
    """Cluster of each article after k - 1 splits (fewer if no cluster can be split)."""
    return SplitTree(vectors, k, seed, features).assigned(k)


def silhouette(assigned: DataFrame, features: str, cluster: str = "cluster") -> float | None:
    """Mean silhouette under squared Euclidean distance; None with fewer than two groups."""
    groups = assigned.select(cluster).distinct().limit(2).count()
    if groups < 2:
        return None
    labelled = assigned
    if dict(assigned.dtypes)[cluster] == "string":
        codes = assigned.select(cluster).distinct().withColumn("_code", F.xxhash64(cluster).cast("double"))
        labelled = lookup_join(assigned, codes, cluster).withColumnRenamed(cluster, "_name").withColumnRenamed("_code", cluster)
    evaluator = ClusteringEvaluator(
        featuresCol=features, predictionCol=cluster, metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    return float(evaluator.evaluate(labelled))


def sizes(assigned: DataFrame, method: str) -> DataFrame:
    """Articles per cluster with fake and true counts."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.count_if(F.col("fake") == 1).alias("fake_count"),
        F.count_if(F.col("fake") == 0).alias("true_count"),
    ).select(F.lit(method).alias("method"), "cluster", "size", "fake_count", "true_count")


def centre_terms(assigned: DataFrame, term_counts: DataFrame, k: int = 10) -> DataFrame:
    """Top k terms of each cluster centre (members' mean count), ties by term."""
    size = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("_size"))
    summed = term_counts.join(assigned.select(*KEYS, "cluster"), list(KEYS)).groupBy("cluster", "term").agg(
        F.sum("count").alias("_sum")
    )
    weights = lookup_join(summed, size, "cluster").select("cluster", "term", (F.col("_sum") / F.col("_size")).alias("weight"))
    ranked = top_rank(weights, [F.desc("weight"), F.asc("term")], k, by=["cluster"])
    return ranked.select("cluster", F.col("rank").cast("int").alias("rank"), "term", "weight")


def nearest_centres(
    counts: DataFrame, members: DataFrame, group_col: str, order: Sequence[str], keys: Sequence[str] = KEYS,
    rel_tol: float = 1e-9,
) -> DataFrame:
    """Nearest centre of each article, centres being the mean count vector of each group.

    counts: (keys, term, count) long form; members: (keys, group_col) for every
    article, including articles without terms. order lists the groups by
    preference for ties (distance within ``rel_tol`` relative).

    Squared distance = |x|^2 + |c|^2 - 2 x.c. Each term carries its weight in
    every centre as one array, so the products with all centres are added up in
    one pass over the counts, with partial sums before the shuffle.
    """
    sizes = dict(members.groupBy(group_col).count().collect())
    in_group = [F.sum(F.when(F.col(group_col) == g, F.col("count")).otherwise(0)) / F.lit(sizes[g]) for g in order]
    centres = counts.join(members, list(keys)).groupBy("term").agg(F.array(*in_group).alias("_c"))
    centres = centres.persist(StorageLevel.MEMORY_AND_DISK)
    norms = centres.agg(*[F.sum(F.get("_c", F.lit(i)) * F.get("_c", F.lit(i))) for i in range(len(order))]).first()
    products = [F.sum(F.col("count") * F.get("_c", F.lit(i))) for i in range(len(order))]
    summed = lookup_join(counts, centres, "term").groupBy(*keys).agg(
        F.sum(F.col("count") * F.col("count")).cast("double").alias("_xx"), F.array(*products).alias("_xc")
    )
    distances = F.array(*[
        F.greatest(F.coalesce(F.col("_xx") - 2 * F.get("_xc", F.lit(i)), F.lit(0.0)) + F.lit(norm or 0.0), F.lit(0.0))
        for i, norm in enumerate(norms)
    ])
    measured = members.select(*keys).join(summed, list(keys), "left").select(*keys, distances.alias("_d"))
    least = F.array_min("_d")
    chosen = F.array_position(F.transform("_d", lambda d: d - least <= F.lit(rel_tol) * least), True).cast("int") - 1
    names = F.array(*map(F.lit, order))
    return measured.select(*keys, F.get(names, chosen).alias("center"), F.get("_d", chosen).alias("distance"))

"""Exact top-k search by inner product, term at a time.

Vectors are sparse rows of whole-number weights. Queries and candidates are cut
into blocks by a hash of their ids, and every pair of blocks is one task. There
the postings of one component after the other are scattered into a dense table
of scores, queries by candidates; a partition of each row selects its k best,
and the k best of all blocks are merged. Nothing is skipped or approximated.
The sizes of the blocks are bounded, so only the number of tasks grows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsmill.llm.words import read_table

# Rows in a block. Candidate blocks start small, so that small tables still give work to many tasks.
QUERY_BLOCK, CANDIDATE_BLOCK, LEAST_BLOCK, TASKS = 2048, 32_768, 1024, 64
# Queries and candidates whose scores are added up together, few enough to stay in a processor's cache.
TILE_QUERIES, TILE_CANDIDATES = 32, 2048


def whole_weights(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component x, taken as double; null if the vector or a component is null or not finite."""
    doubles = vector.cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(doubles, lambda x: F.floor(x * scale).cast("bigint")))


def _dense(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per component, one column per vector; missing components weigh 0."""
    out = np.zeros((width, len(vectors)), np.int64)
    for i, vector in enumerate(vectors):
        out[: len(vector), i] = vector
    return out


def _accumulate(wanted: np.ndarray, postings: np.ndarray, scores: np.ndarray) -> None:
    """Add every component's weighted postings to the scores, queries by candidates, one component after the other."""
    sums = np.zeros(scores.shape, scores.dtype)
    product = np.empty_like(sums)
    for weights, posting in zip(wanted, postings):
        rows, columns = np.flatnonzero(weights), np.flatnonzero(posting)
        if 2 * len(rows) * len(columns) > sums.size:
            sums += np.multiply(weights[:, None], posting, out=product)
        elif len(rows) and len(columns):
            sums[np.ix_(rows, columns)] += weights[rows, None] * posting[columns]
    scores += sums


def block_top_k(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of each query within one block, ties to the smaller id; never the query's own id."""
    candidates = candidates.sort_values("id", kind="stable")
    ids = candidates["id"].to_numpy(np.int64)
    width = max([0, *map(len, queries["vector"]), *map(len, candidates["vector"])])
    wanted, postings = _dense(queries["vector"], width), _dense(candidates["vector"], width)
    # Scores that can't leave 32 bits are added up in 32 bits.
    highest = int(np.abs(wanted).max(initial=0)) * int(np.abs(postings).max(initial=0)) * width
    if highest < 1 << 31:
        wanted, postings = wanted.astype(np.int32), postings.astype(np.int32)
    best = []
    for at in range(0, len(queries), TILE_QUERIES):
        some = wanted[:, at : at + TILE_QUERIES]
        scores = np.zeros((some.shape[1], len(ids)), wanted.dtype)
        for start in range(0, len(ids), TILE_CANDIDATES):
            _accumulate(some, postings[:, start : start + TILE_CANDIDATES], scores[:, start : start + TILE_CANDIDATES])
        for query, row in zip(queries["id"].iloc[at : at + TILE_QUERIES], scores):
            others = ids != query
            row, names = (row, ids) if others.all() else (row[others], ids[others])
            if len(row) > k:
                edge = np.partition(row, len(row) - k)[len(row) - k]
                above = np.flatnonzero(row > edge)
                pick = np.concatenate([above, np.flatnonzero(row == edge)[: k - len(above)]])
            else:
                pick = np.arange(len(row))
            best.append(pd.DataFrame({"query_id": query, "vec_id": names[pick], "score": row[pick]}))
    return pd.concat(best) if best else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)


def top_k_inner_product(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k candidates with the highest inner product for every query.

    Both tables have ``id`` (bigint) and ``vector`` (array<bigint>). Rows with a
    null id or vector take no part. Vectors may differ in length; missing
    components count as 0. A candidate with the query's id is left out. Of
    candidates that repeat an id each is a result of its own; queries that repeat
    an id are searched once, with the smallest of their vectors. A query with fewer
    than k candidates gets all; an empty table gives an empty result.
    """
    queries = queries.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    candidates = candidates.select("id", "vector").where("id is not null and vector is not null")
    count = candidates.count()
    size = min(CANDIDATE_BLOCK, max(LEAST_BLOCK, count // TASKS))
    columns, rows = -(-count // size) or 1, -(-queries.count() // QUERY_BLOCK) or 1
    spread = lambda n: F.pmod(F.xxhash64("id", F.lit("block")), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("row", spread(rows)).withColumn("column", every(columns))
    right = candidates.withColumn("column", spread(columns)).withColumn("row", every(rows))

    def search(some: pd.DataFrame, against: pd.DataFrame) -> pd.DataFrame:
        return block_top_k(some, against, k)

    found = (
        left.groupBy("row", "column")
        .cogroup(right.groupBy("row", "column"))
        .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every vector whose id is divisible by 50, among all other vectors."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("bigint").alias("id"), whole_weights(F.col("embedding")).alias("vector")
    )
    return top_k_inner_product(vectors.where("id % 50 = 0"), vectors, k=5)

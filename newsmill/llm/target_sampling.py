"""Drawing documents that resemble a target text collection.

Words and pairs of neighbouring words are hashed into buckets. A bucket's gain
is the logarithm of how much more frequent it is in the target than in the
corpus, and a document weighs the mean gain of its features. Adding Gumbel noise
to the weights and taking the highest sums draws documents without replacement,
each with a chance proportional to its importance (Xie et al., "Data Selection
for Language Models via Importance Resampling").

Weights are exact sums over bit slices: the bucket counts of a document are
written as planes of one bit per bucket, and so are the gains. The common bits
of a count plane and a gain plane, counted and shifted by the places of both
planes, add up to the sum of counts times gains.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.ranking import global_rank
from newsmill.llm.words import checkpointed, read_table, terms_of

BUCKETS = 10_000


def feature_counts(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words of a text, and how many of its words and word pairs fall into each bucket."""
    words, counts, before = 0, np.zeros(BUCKETS, np.int64), None
    for some in terms_of(text):
        hashes = list(map(crc32, some))
        # The checksum of a pair goes on from that of its first word.
        first = hashes[:-1] if before is None else [before, *hashes[:-1]]
        second = some[1:] if before is None else some
        pairs = list(map(crc32, [b" " + word for word in second], first))
        counts += np.bincount(np.array(hashes + pairs, np.int64) % BUCKETS, minlength=BUCKETS)
        words, before = words + len(some), hashes[-1] if hashes else before
    return words, counts


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 as rows of packed bits: row i has bit i of every number."""
    shifts = np.arange(max(1, int(numbers.max(initial=0)).bit_length()))
    packed = np.packbits((numbers >> shifts[:, None] & 1).astype(np.uint8), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def sliced_sum(counts: np.ndarray, gains: np.ndarray) -> int:
    """Sum of counts times gains, both given as bit planes."""
    common = np.bitwise_count(counts[:, None] & gains[None]).sum(axis=2, dtype=np.int64)
    return int((common << (np.arange(len(counts))[:, None] + np.arange(len(gains)))).sum())


def bucket_totals(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += feature_counts(text)[1]
        held = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": held, "n": counts[held]})

    counted = texts.select(F.col(text_col).cast("binary").alias("text")).mapInPandas(run, "bucket int, n bigint")
    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's smoothed share in the target over that in the corpus, rounded down."""
    of_corpus, of_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = [(t + 1) * of_corpus / ((s + 1) * of_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for every row; a text without words weighs 0."""
    shared = docs.sparkSession.sparkContext.broadcast((bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))))

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        up, down = shared.value
        rows = []
        for text in texts:
            words, counts = feature_counts(text)
            features = int(counts.sum())
            planes = bit_planes(counts)
            rows.append((words, features, (sliced_sum(planes, up) - sliced_sum(planes, down)) // max(1, features)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return docs.select(F.col(id_col).alias("doc_id"), weigh(F.col(text_col).cast("binary")).alias("_found")).select("doc_id", "_found.*")


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn
    and ranked from 1, highest score first, ties to the smaller id; ``rank`` is
    null for all others. The noise is a hash of seed and id, so reruns draw the
    same. Rows that repeat an id are documents of their own with the same noise.
    Rows without an id have no score and are never drawn. Null texts have no
    words; other columns are ignored; an empty table gives an empty result.
    """
    gains = bucket_gains(bucket_totals(docs, text_col), bucket_totals(target, text_col))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(4294967296.0)
    score = F.col("weight") + F.floor(F.lit(-1000.0) * F.ln(-F.ln(chance)))
    rows = checkpointed(importance_weights(docs, gains, id_col, text_col).withColumn("score", score))
    enough = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    wanted = percent * rows.where(enough).count() // 100
    order = [F.desc("score"), F.asc("doc_id"), F.asc("n_features"), F.asc("weight")]
    ranked = global_rank(rows.where(enough), order)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(rows.where(~enough).withColumn("rank", F.lit(None).cast("bigint")))


def draw_documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    drawn = draw_like_target(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")

"""SimHash fingerprints of documents and a search over them.

Every term of a text, a word with the one before it, votes with its weight for
or against each of the 128 bits of its hash; the signs of the sums are the
fingerprint. The share of equal bits estimates the cosine between the weighted
terms of two texts.

``count_within_radius`` finds all fingerprints within a Hamming radius with
permuted block tables: fingerprints are cut into ``radius + 1`` blocks, one of
which two near fingerprints must share, so each table brings another block to
the front and joins on it. A pair is counted in the first table that finds it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.llm.words import scramble, word_hashes

BITS = 128
DIGITS = BITS // 4
# Terms whose bits are unpacked at once, so that memory does not follow the length of a text.
VOTE_BLOCK = 1 << 14
SEEDS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def fingerprint(text: str | None) -> str:
    """Fingerprint of a text as hex digits; all zero without words."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return "0" * DIGITS
    single = word_hashes(words)
    before = np.concatenate([np.zeros(1, np.uint64), single[:-1]])
    terms, counts = np.unique(scramble(single + scramble(before)), return_counts=True)
    weights = (1 + np.log(counts)).astype(np.float32)
    votes = np.zeros(BITS)
    for at in range(0, len(terms), VOTE_BLOCK):
        some = terms[at : at + VOTE_BLOCK]
        bits = np.stack([scramble(some ^ SEEDS[0]), scramble(some ^ SEEDS[1])], axis=1).view(np.uint8)
        weight = weights[at : at + VOTE_BLOCK]
        votes += 2 * (weight @ np.unpackbits(bits, axis=1).astype(np.float32)) - weight.sum()
    return np.packbits(votes > 0).tobytes().hex()


def document_fingerprint(text: Column) -> Column:
    """Fingerprint column, ``DIGITS`` hex digits. Equal texts have equal fingerprints; null counts as empty."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text) for text in texts], dtype=object)

    return of(text)


def differing_bits(a: Column, b: Column) -> Column:
    """Hamming distance of two fingerprints."""
    word = lambda fingerprint, at: F.conv(F.substring(fingerprint, at, 8), 16, 10).cast("bigint")
    parts = [F.bit_count(word(a, at).bitwiseXOR(word(b, at))) for at in range(1, DIGITS, 8)]
    return sum(parts[1:], parts[0])


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine between the terms of two texts, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * F.lit(np.pi / BITS).cast("double")))


def count_within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 7) -> DataFrame:
    """For every distinct query ``fingerprint`` the number of rows of ``fingerprints`` within ``radius`` bits, as ``n_near``.

    Both tables have the column ``fingerprint``; nulls take no part. Equal
    fingerprints are merged before the search and count as many rows as they
    stand for. ``radius + 1`` must divide the number of hex digits.
    """
    tables = radius + 1
    if DIGITS % tables:
        raise ValueError(f"radius + 1 must divide {DIGITS}")
    width = DIGITS // tables
    block = lambda fingerprint, number: F.substring(fingerprint, number * width + 1, F.lit(width))
    keys = lambda name: F.explode(F.array(*[F.concat(F.lit(f"{i}:"), block(F.col(name), F.lit(i))) for i in range(tables)]))
    wanted = queries.select(F.col("fingerprint").alias("q")).where("q is not null").distinct()
    stored = fingerprints.where("fingerprint is not null").groupBy(F.col("fingerprint").alias("f")).agg(F.count(F.lit(1)).alias("n"))
    table = F.split_part("key", F.lit(":"), F.lit(1)).cast("int")
    first = F.get(F.filter(F.sequence(F.lit(0), F.lit(tables - 1)), lambda i: block(F.col("q"), i) == block(F.col("f"), i)), F.lit(0))
    left, right = wanted.withColumn("key", keys("q")), stored.withColumn("key", keys("f")).withColumnRenamed("key", "other")
    near = left.join(right, (F.col("key") == F.col("other")) & (differing_bits(F.col("q"), F.col("f")) <= radius) & (first == table))
    return near.groupBy(F.col("q").alias("fingerprint")).agg(F.sum("n").alias("n_near"))

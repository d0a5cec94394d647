"""Text and article features: vocabularies, term counts, subject index, one-hot, date parts.

Everything has a long form (one row per article and non-zero feature), which
is what SQL can check, and an MLlib vector form built from the same
vocabularies, which is what the estimators take. Vocabularies are ordered by
total count, highest first, ties by the term. Both forms keep every term: a
vocabulary of up to ``MAX_VOCAB`` terms is sent to all tasks, and vectors over
a larger one are put together by joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.functions.joins import lookup_join
from newsmill.functions.ranking import global_rank
from newsmill.operators.packed_rows import sparse_vector

MAX_VOCAB = 262_144
DATE_PARTS = ("year", "month", "day")
KEYS = ("id", "copy")


def term_counts(tokens: DataFrame, col: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per article and distinct term of ``col`` with its count there."""
    exploded = tokens.select(*keys, F.explode(col).alias("term"))
    return exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("count"))


def term_totals(tokens: DataFrame, col: str) -> DataFrame:
    """Per term: n (occurrences) and df (rows holding it), one pass with partial sums."""
    occ = F.concat(
        F.transform(F.col(col), lambda w: F.struct(w.alias("term"), F.lit(1).alias("o"), F.lit(0).alias("d"))),
        F.transform(F.array_distinct(col), lambda w: F.struct(w.alias("term"), F.lit(0).alias("o"), F.lit(1).alias("d"))),
    )
    return tokens.select(F.inline(occ)).groupBy("term").agg(
        F.sum("o").cast("bigint").alias("n"), F.sum("d").cast("bigint").alias("df")
    )


def vocabulary(totals: DataFrame, max_size: int | None = None) -> DataFrame:
    """Terms with 0-based ``slot`` by n descending, then term; all terms, or the first ``max_size``."""
    ranked = global_rank(totals, [F.desc("n"), F.asc("term")])
    kept = ranked if max_size is None else ranked.where(F.col("rank") <= max_size)
    return kept.select(
        "term", "n", "df", (F.col("rank") - 1).cast("int").alias("slot")
    )


def pruned_terms(totals: DataFrame, articles: int, min_df: float = 0.01, max_df: float = 0.9) -> DataFrame:
    """Terms with min_df * N <= df <= max_df * N, compared exactly as fractions of N."""
    lo_num, lo_den = _fraction(min_df)
    hi_num, hi_den = _fraction(max_df)
    return totals.where(
        (F.col("df") * lo_den >= F.lit(articles) * lo_num) & (F.col("df") * hi_den <= F.lit(articles) * hi_num)
    )


def _fraction(x: float) -> tuple[int, int]:
    """A decimal fraction such as 0.01 as (numerator, denominator) integers."""
    from fractions import Fraction

    f = Fraction(str(x))
    return f.numerator, f.denominator


def subject_index(clean: DataFrame) -> DataFrame:
    """Distinct subjects with row count n and 0-based index by n descending, then subject."""
    counts = clean.groupBy("subject").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_rank(counts, [F.desc("n"), F.asc("subject")])
    return ranked.select("subject", "n", (F.col("rank") - 1).cast("int").alias("index"))


def subject_onehot(clean: DataFrame, index: DataFrame) -> DataFrame:
    """Each article's one-hot slot (its subject's index; null when unknown) and vector size."""
    size = index.count()
    joined = lookup_join(clean, index.select("subject", F.col("index").alias("slot")), "subject", "left")
    return joined.select(*KEYS, "subject", "slot", F.lit(size).cast("int").alias("size"))


def date_parts(date: Column) -> list[Column]:
    """year, month, day as integers from a ``yyyy-MM-d`` date string."""
    parts = F.split(date, "-")
    return [F.get(parts, i).cast("int").alias(name) for i, name in enumerate(DATE_PARTS)]


def feature_rows(
    tokens: DataFrame, title_vocab: DataFrame, text_vocab: DataFrame, index: DataFrame
) -> DataFrame:
    """Long-form features (id, copy, block, name, slot, value) of every article."""
    blocks = []
    for block, col, vocab in (("title", "title_tokens", title_vocab), ("text", "text_tokens", text_vocab)):
        counts = term_counts(tokens, col)
        named = lookup_join(counts, vocab.select("term", "slot"), "term")
        blocks.append(
            named.select(*KEYS, F.lit(block).alias("block"), F.col("term").alias("name"), "slot",
                         F.col("count").cast("double").alias("value"))
        )
    subj = lookup_join(tokens.select(*KEYS, "subject"), index.select("subject", F.col("index").alias("slot")), "subject")
    blocks.append(subj.select(*KEYS, F.lit("subject").alias("block"), F.col("subject").alias("name"), "slot",
                              F.lit(1.0).alias("value")))
    parts = F.split("date", "-")
    dated = tokens.select(*KEYS, F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(i).alias("slot"), F.get(parts, i).cast("double").alias("value"))
        for i, name in enumerate(DATE_PARTS)
    ])))
    blocks.append(dated.select(*KEYS, F.lit("date").alias("block"), "name", "slot", "value").where(F.col("value") != 0))
    out = blocks[0]
    for b in blocks[1:]:
        out = out.unionByName(b)
    return out


def slot_names(blocks: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Slot table (block, name, slot) of blocks laid out in order.

    Each block is a DataFrame of (name, position); slot = sizes of earlier
    blocks + position.
    """
    offset = 0
    out = None
    for block, names in blocks:
        size = names.count()
        part = names.select(F.lit(block).alias("block"), "name", (F.col("position") + offset).cast("int").alias("slot"))
        out = part if out is None else out.unionByName(part)
        offset += size
    return out


def vocab_list(vocab: DataFrame, name_col: str = "term", slot_col: str = "slot") -> list[str]:
    """Terms of a bounded vocabulary in slot order, for MLlib models."""
    return [r[0] for r in vocab.orderBy(slot_col).select(name_col).collect()]


def count_vectors(tokens: DataFrame, col: str, terms: list[str], out: str) -> DataFrame:
    """Sparse term-count vectors of ``col`` over a fixed vocabulary (unknown terms ignored)."""
    model = CountVectorizerModel.from_vocabulary(terms, inputCol=col, outputCol=out)
    return model.transform(tokens)


def joined_vectors(df: DataFrame, counts: DataFrame, vocab: DataFrame, size: int, out: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Sparse count vectors made by joins, for a vocabulary of any length.

    ``counts`` has keys, term and count; ``vocab`` has term and slot. Terms
    outside the vocabulary are ignored; rows without terms get an empty vector.
    """
    numbered = lookup_join(counts, vocab.select("term", "slot"), "term")
    entry = F.struct(F.col("slot").cast("int").alias("slot"), F.col("count").cast("double").alias("value"))
    entries = numbered.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    filled = F.coalesce("_entries", F.array().cast("array<struct<slot:int,value:double>>"))
    return df.join(entries, list(keys), "left").withColumn(out, sparse_vector(size, filled["slot"], filled["value"])).drop("_entries")


def vocabulary_vectors(
    df: DataFrame, col: str, vocab: DataFrame, size: int, out: str, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Sparse term-count vectors of ``col`` over all ``size`` terms of a vocabulary."""
    if size <= MAX_VOCAB:
        return count_vectors(df, col, vocab_list(vocab) or ["\u0000"], out)
    return joined_vectors(df, term_counts(df, col, keys), vocab, size, out, keys)


def subject_vectors(df: DataFrame, subjects: list[str], out: str = "subject_vec") -> DataFrame:
    """One-hot subject vectors, one slot per known subject; unknown or null gives all zeros."""
    wrapped = df.withColumn("_subject_list", F.when(F.col("subject").isNull(), F.array().cast("array<string>"))
                            .otherwise(F.array("subject")))
    model = CountVectorizerModel.from_vocabulary(subjects or ["\u0000"], inputCol="_subject_list", outputCol=out)
    return model.transform(wrapped).drop("_subject_list")


def date_vectors(df: DataFrame, out: str = "date_vec") -> DataFrame:
    """``[year, month, day]`` vectors from the year, month and day columns."""
    assembler = VectorAssembler(inputCols=list(DATE_PARTS), outputCol=out, handleInvalid="keep")
    casted = df.select("*", *[F.col(p).cast("double").alias(f"_{p}") for p in DATE_PARTS])
    assembler.setInputCols([f"_{p}" for p in DATE_PARTS])
    return assembler.transform(casted).drop(*[f"_{p}" for p in DATE_PARTS])


def assemble(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)

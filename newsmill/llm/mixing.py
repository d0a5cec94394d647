"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A source that must give r times
its own words gives floor(r) whole copies of each document for certain; the
rest is a sample without repeats. Documents are ranked by the odds of a random
number divided by their inclusion odds, and taken in that order until the
words that are left to fill are filled (Rosen's Pareto sampling). The inclusion
probability falls with the length of a document, so that a few very long
documents do not decide what a small source gives.

The random number is a hash of the document id: reruns give the same mix.
Order statistics need no sort of a whole source in one task. Ranks are cut into
fine bins, word totals per bin are summed, and only documents in the bin where
the target is reached are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsmill.functions.joins import lookup_join
from newsmill.llm.words import WORD_PATTERN, checkpointed, read_table

BINS = 4096
# Documents longer than this many times their source's mean get a proportionally smaller inclusion probability.
LONG = 4.0
# Up to so many sources, their targets are sent to every task; beyond that the rows are joined by shuffle.
MANY_SOURCES = 10_000


def repeating_weights(source: str = "source", weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> Column:
    """Weights dealt out in turn to the sources in code point order, null last; for a table with one row per source."""
    turn = (F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1) % len(weights)
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))


def source_targets(sources: DataFrame, weight: Column, share: float, most: float) -> DataFrame:
    """Add ``target`` to a table with one row per source and its ``source_size``.

    ``share`` times all words are split by weight, no source gives more than
    ``most`` times its size, and what it can't give goes to the others by
    weight. All targets are then min(limit, level * weight) for one level: the
    highest that follows from filling the sources with the lowest limits first.
    """
    table = sources.withColumn("_w", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    order = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source"))
    full = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_ = F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = table.withColumn("_level", (total - full) / open_)
    level = F.max("_level").over(Window.partitionBy())
    return levels.withColumn("target", F.least("_cap", level * F.col("_w"))).drop("_w", "_cap", "_level")


def mix_copies(
    docs: DataFrame,
    weight: Column | None = None,
    share: float = 1.5,
    most: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per input row: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` counts words (0 for a null text), ``taken`` is ``copies * size``.
    A null source is a source of its own. A source without words has target 0
    and gives each document once if the certain copies say so, else not at all.
    Rows that repeat an id share a random number and are ordered by size. Other
    columns are ignored; an empty table gives an empty result.
    """
    rows = checkpointed(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint").alias("size"),
        )
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    targets = source_targets(sizes, repeating_weights() if weight is None else weight, share, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(ratio)).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))
    )
    # The join is null-safe through a text key, as one side's sources may be null.
    key = F.concat(F.when(F.col("source").isNull(), "n").otherwise("s"), F.coalesce("source", F.lit("")))
    targets = checkpointed(targets.withColumn("_key", key).drop("source"))

    typical = F.coalesce(F.least(F.lit(0.999), F.greatest(F.lit(1e-6), F.col("rest") / F.col("source_size"))), F.lit(0.5))
    mean = F.col("source_size") / F.col("_docs")
    chance = F.coalesce(typical * F.least(F.lit(1.0), F.lit(LONG) * mean / F.greatest(F.col("size"), F.lit(1))), F.lit(0.5))
    random = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) + 0.5) / F.lit(float(1 << 53))
    odds = (random / (1 - random)) / (chance / (1 - chance))
    # On this scale the ranks of documents of usual length are spread evenly over the bins, whatever their chance.
    even = F.col("_odds") * typical / (1 - typical)
    ranked = (
        lookup_join(rows.withColumn("_key", key), targets, "_key", limit=MANY_SOURCES)
        .withColumn("_odds", odds)
        .withColumn("_bin", F.floor(even / (1 + even) * BINS))
    )

    bins = ranked.groupBy("_key", "_bin", "rest").agg(F.sum("size").alias("_words"))
    before = F.sum("_words").over(Window.partitionBy("_key").orderBy("_bin")) - F.col("_words")
    bins = bins.withColumn("_before", before)
    reached = bins.where((F.col("_before") <= F.col("rest")) & (F.col("_before") + F.col("_words") > F.col("rest")))
    reached = checkpointed(reached.select("_key", F.col("_bin").alias("_last"), "_before"))
    placed = lookup_join(ranked, reached, "_key", "left", limit=MANY_SOURCES)

    # A document at the edge is taken if that brings the sum closer to the target.
    edge = placed.where("_bin = _last")
    sums = F.sum("size").over(Window.partitionBy("_key").orderBy("_odds", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    edge = edge.withColumn("extra", (F.col("_before") + sums - F.col("size") / 2 <= F.col("rest")).cast("int"))
    others = placed.where("_last is null or _bin <> _last")
    others = others.withColumn("extra", ((F.col("rest") > 0) & (F.col("_last").isNull() | (F.col("_bin") < F.col("_last")))).cast("int"))
    copies = (F.col("whole") + F.col("extra")).alias("copies")
    return edge.unionByName(others).select(
        "doc_id", "source", "size", "source_size", "target", copies, (copies * F.col("size")).alias("taken")
    )


def mixed_rows(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: the input table with each row as often as :func:`mix_copies` says.

    Rows that repeat an id, or have none, are taken as often as the one of them with the most copies.
    """
    copies = mix_copies(docs, id_col=id_col, **options).where("copies > 0")
    copies = copies.groupBy(F.col("doc_id").alias("_mix_id")).agg(F.max("copies").cast("int").alias("_mix_copies"))
    joined = docs.join(copies, F.col(id_col).eqNullSafe(F.col("_mix_id")))
    return joined.withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(0), F.col("_mix_copies")))).select(docs.columns)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix of all documents: 150 % of all words, sources weighing 3, 1, 2 in turn, none above twice its size."""
    mixed = mix_copies(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")

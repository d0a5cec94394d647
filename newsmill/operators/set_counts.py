"""Exact numbers of frequent word sets and rules, without listing the sets.

At low support the frequent word sets of article text number in the
billions, far beyond what can be listed, but their number and the number of
one-word-consequent rules can still be counted exactly.

The count is a depth-first search over sets in a fixed word order
(support ascending, then word), on basket-id bitmasks. At a set X, every
later word that lies in all baskets of X (a perfect extension) is set aside:
each of the 2^m choices of such words gives a set with the same baskets, so
the subtree is counted once and weighted by 2^m instead of being walked 2^m
times. Rules A -> y are counted at their antecedent A: y qualifies when
freq(A + y) >= the minimum count and freq(A + y) / freq(A) reaches the
confidence, which needs the count of y in A's baskets for every word y, not
only the later ones.

The search space is split by the first word of each set (the lowest in the
order), in the way parallel FP-growth splits it: every basket is sent to the
group of each frequent word it holds, and each group is searched in one
task. A group holds the baskets of one word, so its size is that word's
support.
"""

from __future__ import annotations

import sys
from fractions import Fraction

import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.functions.joins import lookup_join
from newsmill.functions.ranking import global_rank
from newsmill.operators.patterns import min_count

COUNT_SCHEMA = "p int, itemsets bigint, rules bigint"
_INT64_MAX = 2**63 - 1

# The per-group search is shipped to Python workers with its code, so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _ceil_frac(s: int, num: int, den: int) -> int:
    return -((-num * s) // den)


def count_subtree(masks: dict[int, int], root: int, s: int, m0: int, t: int, num: int, den: int) -> tuple[int, int]:
    """Frequent sets whose lowest word is ``root``, and the rules with those sets as antecedent.

    ``masks`` maps word number -> bitmask of the baskets (of ``root``'s group)
    holding it; the group has ``s`` baskets, all holding ``root``. ``m0`` words
    lie in every basket of the whole input and are taken out beforehand; they
    multiply every count. ``t`` is the minimum count; confidence is num / den.
    """
    itemsets = 0
    rules = 0

    def visit(tids: int, size: int, m: int, alive: list[tuple[int, int, int]], last: int) -> None:
        nonlocal itemsets, rules
        perfect = {w for w, _, c in alive if w > last and c == size}
        m += len(perfect)
        rest = [a for a in alive if a[0] not in perfect]
        thr = max(t, _ceil_frac(size, num, den))
        q = sum(1 for a in rest if a[2] >= thr)
        itemsets += 1 << m
        rules += (q << m) + ((m << (m - 1)) if m else 0)
        for w, mask, c in rest:
            if w <= last:
                continue
            sub = tids & mask
            nxt = []
            for other in rest:
                if other[0] != w:
                    k = (sub & other[1]).bit_count()
                    if k >= t:
                        nxt.append((other[0], other[1], k))
            visit(sub, c, m, nxt, w)

    full = (1 << s) - 1
    alive = [(w, mask, mask.bit_count()) for w, mask in masks.items() if w != root]
    alive = [a for a in alive if a[2] >= t]
    visit(full, s, m0, alive, root)
    return itemsets, rules


def _group_counter(grid: list[tuple[int, int]], m0: int, num: int, den: int):
    """The per-group function: one output row per support of the grid the root word reaches."""

    def count_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        root = int(key[0])
        masks: dict[int, int] = {}
        for i, words in enumerate(pdf["items"]):
            bit = 1 << i
            for w in words:
                masks[int(w)] = masks.get(int(w), 0) | bit
        s = len(pdf)
        limit = sys.getrecursionlimit()
        sys.setrecursionlimit(max(limit, 10 * len(masks) + 1000))
        out = []
        for p, t in grid:
            if s < t:
                continue
            itemsets, rules = count_subtree(masks, root, s, m0, t, num, den)
            if itemsets > _INT64_MAX or rules > _INT64_MAX:
                raise OverflowError(f"counts at support {p}% exceed a 64-bit integer")
            out.append((p, itemsets, rules))
        return pd.DataFrame(out, columns=["p", "itemsets", "rules"]).astype({"p": "int32", "itemsets": "int64", "rules": "int64"})

    return count_group


def root_groups(words: DataFrame, ordered: DataFrame, roots: int) -> DataFrame:
    """For every frequent word (``root``) the baskets that hold it, as sorted lists of word numbers.

    ``words`` has one row per basket and word, ``ordered`` numbers the ``roots`` frequent words.
    """
    spark = words.sparkSession
    numbered = lookup_join(words, ordered.select("word", "w"), "word")
    per_basket = numbered.groupBy("id", "copy").agg(F.array_sort(F.collect_list("w")).alias("items"))
    # The groups are few and small in bytes but costly to search, so they
    # are spread over a fixed number of tasks that adaptive execution keeps
    # (it would merge small partitions by size into one task); the grouping
    # reuses this partitioning without another shuffle.
    tasks = max(1, min(roots, max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    return per_basket.select(F.explode("items").alias("root"), "items").repartition(tasks, "root")


def count_sweep(baskets: DataFrame, n: int, percents, min_confidence: float = 0.6) -> DataFrame:
    """Per support p (percent): min_count, number of frequent sets, number of rules.

    ``baskets`` has columns id, copy, items (distinct words); ``n`` is its row
    count. A set is frequent at p when freq >= ceil(p n / 100); rules have one
    consequent word and confidence >= ``min_confidence`` (exact fraction).
    """
    spark = baskets.sparkSession
    frac = Fraction(str(min_confidence))
    num, den = frac.numerator, frac.denominator
    grid = [(p, min_count(p, n)) for p in sorted(percents)]
    grid_df = spark.createDataFrame(grid, "p int, min_count bigint")
    if n == 0:
        return grid_df.select("p", "min_count", F.lit(0).cast("bigint").alias("itemsets"), F.lit(0).cast("bigint").alias("rules"))
    lowest = min(t for _, t in grid)

    words = baskets.select("id", "copy", F.explode("items").alias("word"))
    # One pass over the baskets gives the support of every frequent word;
    # the small result is kept for the several uses below.
    support = (
        words.groupBy("word").agg(F.count(F.lit(1)).alias("supp")).where(F.col("supp") >= lowest)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Words in every basket are in every set's closure: they double every
    # count and are taken out of the search.
    everywhere = support.where(F.col("supp") == n).count()
    ordered = global_rank(support.where(F.col("supp") < n), [F.asc("supp"), F.asc("word")], "w").select(
        "word", F.col("w").cast("int").alias("w"), "supp"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    roots = ordered.count()

    # Root level: the sets made only of words in every basket, and rules
    # among them and towards other words with enough support.
    top = ordered.select(F.explode(F.array(*[F.struct(F.lit(p).alias("p"), F.lit(t).alias("t")) for p, t in grid])).alias("g"), "supp")
    q0 = dict(
        top.where(F.col("supp") >= F.greatest(F.col("g.t"), F.lit(_ceil_frac(n, num, den))))
        .groupBy(F.col("g.p").alias("p")).agg(F.count(F.lit(1)).alias("q"))
        .collect()
    )
    root_rows = []
    for p, _ in grid:
        q = q0.get(p, 0)
        m = everywhere
        itemsets = (1 << m) - 1
        rules = (q << m) + ((m << (m - 1)) if m else 0) - q - m
        root_rows.append((p, itemsets, rules))
    root_df = spark.createDataFrame(root_rows, COUNT_SCHEMA)

    groups = root_groups(words, ordered, roots)
    counted = groups.groupBy("root").applyInPandas(_group_counter(grid, everywhere, num, den), COUNT_SCHEMA)

    totals = counted.unionByName(root_df).groupBy("p").agg(
        F.sum("itemsets").cast("bigint").alias("itemsets"), F.sum("rules").cast("bigint").alias("rules")
    )
    return grid_df.join(totals, "p", "left").select(
        "p",
        "min_count",
        F.coalesce("itemsets", F.lit(0)).cast("bigint").alias("itemsets"),
        F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules"),
    )

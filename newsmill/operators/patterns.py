"""Frequent word sets and association rules over article baskets.

Frequent sets come from MLlib's FP-Growth (distributed conditional trees).
Its support threshold is set so that the minimum count is exactly
``ceil(p * n / 100)``; rules, their counts and the support sweep are then
plain joins and aggregations over the set table, with confidence compared
as exact integer fractions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmill.functions.joins import lookup_join
from newsmill.functions.ranking import global_rank

# The most rules that are sent to all tasks.
TREE_RULES = 200_000


def min_count(percent: int, baskets: int) -> int:
    """ceil(percent * baskets / 100) in integer arithmetic."""
    return -((-percent * baskets) // 100)


def frequent_sets(baskets: DataFrame, min_freq: int, partitions: int | None = None) -> DataFrame:
    """Word sets held by at least ``min_freq`` baskets: items (sorted), size, freq.

    FP-Growth keeps sets with freq >= ceil(minSupport * n); minSupport is set
    half a basket below ``min_freq`` so that ceil lands on it exactly.
    """
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, size int, freq bigint")
    support = max(min_freq - 0.5, 0.5) / n
    fp = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0)
    if partitions:
        fp.setNumPartitions(partitions)
    model = fp.fit(baskets.select("items"))
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"))
    return sets.where(F.col("freq") >= min_freq).select("items", F.size("items").cast("int").alias("size"), "freq")


def rules_from_sets(sets: DataFrame, baskets: int, min_confidence: float = 0.6) -> DataFrame:
    """Rules A -> [y] for every frequent set X of size >= 2 and y in X, A = X - y.

    confidence = freq(X) / freq(A), kept when at least ``min_confidence``
    (compared as an exact fraction); support = freq(X) / n;
    lift = confidence / (freq([y]) / n). Also returns freq of X as ``freq``.
    """
    frac = Fraction(str(min_confidence))
    split = sets.where(F.col("size") >= 2).select(
        F.col("freq").alias("freq"), F.explode("items").alias("_y"), F.col("items").alias("_x")
    ).select("freq", "_y", F.array_remove("_x", F.col("_y")).alias("antecedent"))
    ante = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_fa"))
    single = sets.where(F.col("size") == 1).select(F.col("items")[0].alias("_y"), F.col("freq").alias("_fy"))
    joined = split.join(ante, "antecedent").join(lookup_join(split.select("_y").distinct(), single, "_y"), "_y")
    kept = joined.where(F.col("freq") * frac.denominator >= F.col("_fa") * frac.numerator)
    conf = F.col("freq") / F.col("_fa")
    return kept.select(
        "antecedent",
        F.array("_y").alias("consequent"),
        conf.alias("confidence"),
        (conf / (F.col("_fy") / F.lit(baskets))).alias("lift"),
        (F.col("freq") / F.lit(baskets)).alias("support"),
        "freq",
    )


def rule_predictions(baskets: DataFrame, rules: DataFrame, keys=("id", "copy")) -> DataFrame:
    """Per basket: consequents of every rule whose antecedent lies in the basket, minus its items.

    Up to ``TREE_RULES`` rules are sent to all tasks as a prefix tree of their
    antecedents, which is walked along the words of each basket. More rules
    are joined with the basket words.
    """
    listed = rules.select(F.array_sort("antecedent").alias("words"), F.col("consequent")[0].alias("word"))
    rows = listed.limit(TREE_RULES + 1).collect()
    if len(rows) > TREE_RULES:
        predicted = _joined_predictions(baskets, rules, keys)
    else:
        tree = baskets.sparkSession.sparkContext.broadcast(rule_tree(rows))
        known = sorted({word for row in rows for word in row["words"]})

        @F.pandas_udf("array<string>")
        def walk(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for words in batches:
                yield words.map(lambda some: sorted(predicted_words(tree.value, sorted(some))))

        useful = F.array_intersect("items", F.lit(known) if known else F.array().cast("array<string>"))
        predicted = baskets.select(*keys, "items", walk(useful).alias("_pred"))
    new = F.array_except(F.coalesce("_pred", F.array().cast("array<string>")), F.col("items"))
    return predicted.select(*keys, "items", F.array_sort(new).alias("prediction"))


def rule_tree(rules: Iterable[tuple[Sequence[str], str]]) -> dict:
    """Prefix tree of sorted antecedents; the words that a path predicts are listed under ``None``.

    A rule is left out where a rule with fewer of its words predicts the same.
    """
    root: dict = {}
    for words, predicted in sorted(((sorted(words), word) for words, word in rules), key=lambda rule: len(rule[0])):
        if predicted in predicted_words(root, words):
            continue
        node = root
        for word in words:
            node = node.setdefault(word, {})
        node.setdefault(None, []).append(predicted)
    return root


def predicted_words(tree: dict, words: Sequence[str]) -> set[str]:
    """What the rules in the tree predict for sorted words."""
    found, open_nodes = set(), [(tree, 0)]
    while open_nodes:
        node, start = open_nodes.pop()
        found.update(node.get(None, ()))
        open_nodes += [(node[words[at]], at + 1) for at in range(start, len(words)) if words[at] in node]
    return found


def _joined_predictions(baskets: DataFrame, rules: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Baskets with the words that rules predict; a rule holds where all its antecedent words matched."""
    rule_words = rules.select(
        F.col("antecedent").alias("_rule"), F.col("consequent")[0].alias("_c"),
        F.size("antecedent").alias("_k"), F.explode("antecedent").alias("_w"),
    )
    matched = lookup_join(baskets.select(*keys, F.explode("items").alias("_w")), rule_words, "_w")
    hits = matched.groupBy(*keys, "_rule", "_k", "_c").agg(F.count(F.lit(1)).alias("_hits"))
    fired = hits.where(F.col("_hits") == F.col("_k"))
    return baskets.join(fired.groupBy(*keys).agg(F.collect_set("_c").alias("_pred")), list(keys), "left")


def ranked_rule_counts(rules: DataFrame, side: str) -> DataFrame:
    """Rules per distinct antecedent or consequent, ranked by count then words joined by a blank."""
    counts = rules.groupBy(side).agg(F.count(F.lit(1)).alias("rules"))
    ranked = global_rank(counts, [F.desc("rules"), F.asc(F.array_join(side, " "))])
    return ranked.select(side, "rules", F.col("rank").cast("int").alias("rank"))


def top_sets(sets: DataFrame, k: int = 10) -> DataFrame:
    """Sets whose freq is among the k largest (repeats counted), all ties kept, with a shared rank."""
    row = sets.orderBy(F.desc("freq")).limit(k).agg(F.min("freq").alias("t")).first()
    if row is None or row["t"] is None:
        return sets.select("items", "freq", F.lit(1).alias("rank")).limit(0)
    kept = sets.where(F.col("freq") >= row["t"])
    levels = kept.groupBy("freq").agg(F.count(F.lit(1)).alias("_c"))
    # At most k distinct freq values reach the threshold, so this window is tiny.
    larger = Window.orderBy(F.desc("freq")).rowsBetween(Window.unboundedPreceding, -1)
    above = levels.select("freq", (F.coalesce(F.sum("_c").over(larger), F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(F.broadcast(above), "freq").select("items", "freq", "rank")


def support_sweep(sets: DataFrame, rules: DataFrame, baskets: int, percents=range(5, 95, 5)) -> DataFrame:
    """Frequent sets and rules at each support p (percent), from one mining pass at the lowest p.

    A set with freq f is frequent at p when f >= ceil(p n / 100), i.e. for every
    p up to 100 f / n; each set and rule is counted once at the largest grid
    p it reaches, and the counts are summed downwards over the grid.
    """
    ps = sorted(percents)
    step = ps[1] - ps[0] if len(ps) > 1 else ps[0]

    def reach(freq):
        top = F.floor(F.col(freq) * 100 / F.lit(max(baskets, 1) * step)) * step
        return F.least(top, F.lit(ps[-1])).cast("int")

    set_counts = sets.groupBy(reach("freq").alias("p")).agg(F.count(F.lit(1)).alias("itemsets"))
    rule_counts = rules.groupBy(reach("freq").alias("p")).agg(F.count(F.lit(1)).alias("rules"))
    spark = sets.sparkSession
    grid = spark.createDataFrame([(p, min_count(p, baskets)) for p in ps], "p int, min_count bigint")
    per = grid.join(set_counts, "p", "left").join(rule_counts, "p", "left")
    down = Window.orderBy(F.desc("p")).rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "p", "min_count",
        F.sum(F.coalesce("itemsets", F.lit(0))).over(down).cast("bigint").alias("itemsets"),
        F.sum(F.coalesce("rules", F.lit(0))).over(down).cast("bigint").alias("rules"),
    )

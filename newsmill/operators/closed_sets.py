"""Closed frequent word sets: those to which no word can be added without losing baskets.

They say all that the frequent sets say, since the frequency of any set is that
of the smallest closed set around it, and stay listable where the plain sets run
into billions. Plain sets are never formed. The search goes from one closed set
to the next: add a word, then every other word that all remaining baskets hold
(its closure). A closure that brings in a word before the added one would be
found from elsewhere too and is left out, so each set is found exactly once
(Uno et al., "LCM: An Efficient Algorithm for Enumerating Frequent Closed Item Sets").

Each set belongs to its first word in the order of rising support. The baskets
of every frequent word form a group, and groups are searched in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.functions.ranking import global_rank
from newsmill.operators.set_counts import root_groups

SCHEMA = "items array<string>, size int, freq bigint"


def closed_sets_of_root(masks: dict[int, int], root: int, baskets: int, least: int) -> Iterator[tuple[list[int], int]]:
    """Closed sets whose first word is ``root``, with their frequency.

    ``masks`` gives for every word the baskets that hold it, as bits; all ``baskets`` of them hold the root.
    """
    everyone = (1 << baskets) - 1
    closure = [word for word, mask in masks.items() if mask == everyone]
    if min(closure) < root:
        return
    others = [(word, mask) for word, mask in masks.items() if mask != everyone and mask.bit_count() >= least]
    waiting = [(closure, everyone, root, others)]
    while waiting:
        items, held, last, others = waiting.pop()
        yield items, held.bit_count()
        for word, mask in others:
            if word <= last:
                continue
            both = held & mask
            freq = both.bit_count()
            joined, open_ = [word], []
            for other, other_mask in others:
                shared = (both & other_mask).bit_count()
                if shared == freq and other != word:
                    if other < word:
                        break
                    joined.append(other)
                elif shared >= least and other != word:
                    open_.append((other, other_mask))
            else:
                waiting.append((items + joined, both, word, open_))


def closed_frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """Closed word sets held by at least ``least`` baskets: ``items`` (sorted), ``size``, ``freq``.

    ``baskets`` has ``id``, ``copy`` and ``items`` (distinct words); repeated and
    empty baskets count as they are. The frequent words are held by the driver:
    with a mean of m words in a basket there are at most m * n / ``least`` of them.
    """
    spark = baskets.sparkSession
    count = baskets.count()
    words = baskets.select("id", "copy", F.explode("items").alias("word"))
    support = words.groupBy("word").agg(F.count(F.lit(1)).alias("supp")).where(F.col("supp") >= max(1, least)).persist()
    everywhere = [row["word"] for row in support.where(F.col("supp") == count).collect()]
    ordered = global_rank(support.where(F.col("supp") < count), [F.asc("supp"), F.asc("word")], "w").select("word", F.col("w").cast("int").alias("w"))
    names = {row["w"]: row["word"] for row in ordered.collect()}
    whole = spark.createDataFrame([(sorted(everywhere), len(everywhere), count)] if everywhere else [], SCHEMA)
    if not names:
        return whole

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        masks: dict[int, int] = {}
        for i, items in enumerate(group["items"]):
            for word in items.tolist():
                masks[word] = masks.get(word, 0) | 1 << i
        found = closed_sets_of_root(masks, int(key[0]), len(group), max(1, least))
        rows = [(sorted(everywhere + [names[w] for w in items]), len(everywhere) + len(items), freq) for items, freq in found]
        return pd.DataFrame(rows, columns=["items", "size", "freq"])

    return root_groups(words, ordered, len(names)).groupBy("root").applyInPandas(search, SCHEMA).unionByName(whole)

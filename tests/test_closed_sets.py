"""Closed word sets against all subsets of small made-up baskets, and against the plain frequent sets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from newsmill.operators.closed_sets import closed_frequent_sets
from newsmill.plans import mining


def plain_closed(baskets, least):
    words = sorted(set().union(*baskets))
    freq = {}
    for size in range(1, len(words) + 1):
        for items in combinations(words, size):
            n = sum(set(items) <= basket for basket in baskets)
            if n >= max(1, least):
                freq[items] = n
    return {x: n for x, n in freq.items() if not any(set(x) < set(y) and n == m for y, m in freq.items())}


@pytest.mark.parametrize("everywhere, least", [((), 2), (("z",), 3), (("a", "z"), 1)])
def test_closed_sets_equal_brute_force(spark, everywhere, least):
    rng = random.Random(least)
    baskets = [{w for w in "bcdefgh" if rng.random() < 0.55} | set(everywhere) for _ in range(14)]
    baskets += [baskets[0], baskets[0], set(everywhere)]
    table = spark.createDataFrame([(i, 1, sorted(b)) for i, b in enumerate(baskets)], "id long, copy int, items array<string>")
    rows = closed_frequent_sets(table, least).collect()
    assert {tuple(r["items"]): r["freq"] for r in rows} == plain_closed(baskets, least)
    assert len({tuple(r["items"]) for r in rows}) == len(rows) and all(r["size"] == len(r["items"]) for r in rows)


def test_no_baskets_or_one_basket(spark):
    schema = "id long, copy int, items array<string>"
    assert closed_frequent_sets(spark.createDataFrame([], schema), 1).count() == 0
    assert closed_frequent_sets(spark.createDataFrame([(1, 1, [])], schema), 1).count() == 0
    assert [tuple(r) for r in closed_frequent_sets(spark.createDataFrame([(1, 1, ["a", "b"])], schema), 1).collect()] == [(["a", "b"], 2, 1)]


def test_closed_sets_agree_with_frequent_sets(spark, sf001):
    plain = {tuple(r["items"]): r["freq"] for r in mining.mine_fake_word_sets(spark, sf001).collect()}
    least = mining.PT.min_count(25, mining.baskets(spark, sf001).count())
    closed = {tuple(r["items"]): r["freq"] for r in mining.closed_word_sets(spark, sf001).where(f"freq >= {least}").collect()}
    assert closed and closed.items() <= plain.items()
    for items, freq in plain.items():
        assert max(n for x, n in closed.items() if set(items) <= set(x)) == freq

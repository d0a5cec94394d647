"""Word-set mining against SQL (baskets, sets of size 1 and 2) and a brute-force miner."""

from __future__ import annotations

import math

from newsmill.operators import patterns as PT
from newsmill.plans import mining as P
from tests.oracle import assert_same


def test_baskets_against_sql(spark, sf01, duck01):
    assert_same(P.baskets(spark, sf01), duck01, P.BASKETS_SQL)


def test_freq_pairs_against_sql(spark, sf01, duck01):
    assert_same(P.freq_pairs(spark, sf01), duck01, P.FREQ_PAIRS_SQL)


def brute_sets(baskets, m):
    """Depth-first enumeration of every frequent set (small inputs only)."""
    tids = {}
    for i, b in enumerate(baskets):
        for w in b:
            tids.setdefault(w, set()).add(i)
    items = sorted(w for w, t in tids.items() if len(t) >= m)
    out = {}

    def grow(prefix, tid, start):
        for j in range(start, len(items)):
            t = tid & tids[items[j]]
            if len(t) >= m:
                key = tuple(prefix + [items[j]])
                out[key] = len(t)
                grow(prefix + [items[j]], t, j + 1)

    grow([], set(range(len(baskets))), 0)
    return out


def test_sets_and_rules_match_brute_force(spark):
    # Made-up baskets for the test, with repeats and an empty basket.
    rows = [["a", "b", "c"], ["a", "b"], ["a", "c"], ["a", "b", "c", "d"], ["b", "d"], [], ["a", "b"], ["c"]]
    df = spark.createDataFrame([(i, 1, sorted(r)) for i, r in enumerate(rows)], "id bigint, copy int, items array<string>")
    m = PT.min_count(25, len(rows))
    want = brute_sets(rows, m)
    got = {tuple(r["items"]): r["freq"] for r in PT.frequent_sets(df, m).collect()}
    assert got == want
    sets = PT.frequent_sets(df, m)
    rules = {(tuple(r["antecedent"]), r["consequent"][0]): r for r in PT.rules_from_sets(sets, len(rows)).collect()}
    expected = set()
    for x, fx in want.items():
        if len(x) < 2:
            continue
        for y in x:
            a = tuple(w for w in x if w != y)
            if fx * 5 >= want[a] * 3:
                expected.add((a, y))
                r = rules[(a, y)]
                assert math.isclose(r["confidence"], fx / want[a])
                assert math.isclose(r["lift"], (fx / want[a]) / (want[(y,)] / len(rows)))
    assert set(rules) == expected
    preds = {r["id"]: r["prediction"] for r in PT.rule_predictions(df, PT.rules_from_sets(sets, len(rows))).collect()}
    for i, basket in enumerate(rows):
        fired = sorted({y for (a, y) in expected if set(a) <= set(basket)} - set(basket))
        assert preds[i] == fired


def test_many_rules_predict_as_few_do(spark, monkeypatch):
    # Made-up baskets and rules for the test; one rule has all words of another and predicts the same.
    baskets = spark.createDataFrame([(1, 1, ["a", "b", "d"]), (2, 1, ["b"]), (3, 1, []), (4, 1, ["a", "c"])], "id bigint, copy int, items array<string>")
    rules = [(["a"], ["c"]), (["a", "b"], ["c"]), (["b", "d"], ["é"]), (["b", "d"], ["a"]), (["b"], ["d"])]
    table = spark.createDataFrame(rules, "antecedent array<string>, consequent array<string>")
    want = {1: ["c", "é"], 2: ["d"], 3: [], 4: []}
    assert {r["id"]: r["prediction"] for r in PT.rule_predictions(baskets, table).collect()} == want
    monkeypatch.setattr(PT, "TREE_RULES", 2)
    assert {r["id"]: r["prediction"] for r in PT.rule_predictions(baskets, table).collect()} == want
    assert all(r["prediction"] == [] for r in PT.rule_predictions(baskets, table.limit(0)).collect())


def test_top_sets_keep_ties(spark):
    df = spark.createDataFrame([([str(i)], 5 if i < 12 else 1) for i in range(20)], "items array<string>, freq bigint")
    top = PT.top_sets(df, 10).collect()
    assert len(top) == 12 and {r["rank"] for r in top} == {1}


def test_support_sweep_counts_downwards(spark):
    # Made-up baskets for the test.
    rows = [["a", "b"], ["a"], ["a", "b", "c"], ["b"], ["a", "c"]]
    df = spark.createDataFrame([(i, 1, r) for i, r in enumerate(rows)], "id bigint, copy int, items array<string>")
    sets = PT.frequent_sets(df, PT.min_count(20, len(rows)))
    rules = PT.rules_from_sets(sets, len(rows))
    sweep = {r["p"]: r for r in PT.support_sweep(sets, rules, len(rows), range(20, 100, 20)).collect()}
    for p, r in sweep.items():
        want = brute_sets(rows, PT.min_count(p, len(rows)))
        assert r["itemsets"] == len(want), p
        assert r["min_count"] == PT.min_count(p, len(rows))


def test_rule_count_laws(spark, sf01):
    row = P.rule_count(spark, sf01).first()
    assert row["itemsets"] == P.mine_fake_word_sets(spark, sf01).count()
    assert row["rules"] == P.assoc_rules(spark, sf01).count()
    cons = P.rule_consequent_counts(spark, sf01).collect()
    assert sum(r["rules"] for r in cons) == row["rules"]


def brute_counts(baskets, m):
    """Frequent sets and rules (confidence >= 0.6) by full enumeration."""
    sets = brute_sets(baskets, m)
    rules = 0
    for x, fx in sets.items():
        for y in x if len(x) >= 2 else ():
            if fx * 5 >= sets[tuple(w for w in x if w != y)] * 3:
                rules += 1
    return len(sets), rules


def test_count_sweep_matches_brute_force(spark):
    import random

    from newsmill.operators.set_counts import count_sweep

    rng = random.Random(7)
    for trial in range(6):
        # Made-up baskets for the test: repeats, empty baskets and, in odd
        # trials, a word held by every basket.
        vocab = [chr(97 + i) for i in range(rng.randint(2, 8))]
        rows = [sorted(rng.sample(vocab, rng.randint(0, len(vocab)))) for _ in range(rng.randint(3, 14))]
        rows += [rows[0]] * rng.randint(0, 3)
        if trial % 2:
            rows = [sorted(set(r) | {"z"}) for r in rows]
        df = spark.createDataFrame([(i, 1, r) for i, r in enumerate(rows)], "id bigint, copy int, items array<string>")
        got = {r["p"]: r for r in count_sweep(df, len(rows), range(5, 95, 5)).collect()}
        assert sorted(got) == list(range(5, 95, 5))
        for p, r in got.items():
            m = PT.min_count(p, len(rows))
            assert r["min_count"] == m
            assert (r["itemsets"], r["rules"]) == brute_counts(rows, m), (trial, p)


def test_minsup_sweep_laws(spark, sf01):
    sweep = P.minsup_sweep(spark, sf01).orderBy("p").collect()
    assert [r["p"] for r in sweep] == list(range(5, 95, 5))
    for lo, hi in zip(sweep, sweep[1:]):
        assert lo["itemsets"] >= hi["itemsets"] and lo["rules"] >= hi["rules"]
    at25 = next(r for r in sweep if r["p"] == 25)
    count = P.rule_count(spark, sf01).first()
    assert (at25["itemsets"], at25["rules"]) == (count["itemsets"], count["rules"])
    # Above 25% the sets can still be listed: the counts agree with mining.
    listed = {r["p"]: r for r in P.support_sweep(spark, sf01, lowest=25).collect()}
    for r in sweep:
        if r["p"] >= 25:
            assert (r["itemsets"], r["rules"]) == (listed[r["p"]]["itemsets"], listed[r["p"]]["rules"]), r["p"]

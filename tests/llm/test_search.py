"""Exact top-k search and the fingerprint search against plain brute force."""

import random

from pyspark.sql import functions as F

from newsmill.llm import fingerprints, topk
from tests.llm.odd_rows import odd_documents


def test_top_k_with_ties_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "LEAST_BLOCK", 7)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 3)
    rng = random.Random(1)
    rows = [(i, [rng.choice([0.0, 0.5, -0.25, 0.0039]) for _ in range(4)]) for i in range(60)]
    rows += [(100, None), (101, [1.0, None]), (102, [float("nan")]), (103, [float("inf")]), (104, []), (None, [1.0]), (105, [0.5])]
    table = spark.createDataFrame(rows, "id long, x array<float>").select("id", topk.whole_weights(F.col("x")).alias("vector"))
    whole = {i: [int(v * 256 // 1) for v in x] for i, x in rows if i is not None and i < 100 or i in (104, 105)}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    got = topk.top_k_inner_product(table.where("id % 10 = 0"), table, 5).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert topk.top_k_inner_product(table.limit(0), table, 5).count() == 0
    # A query that stands in the table twice is searched once, and finds repeated candidates as often as they stand there.
    twice = table.where("id = 10")
    again = topk.top_k_inner_product(twice.unionByName(twice), table, 5).collect()
    assert sorted(map(tuple, again)) == sorted(row for row in want if row[0] == 10)


def test_scores_beyond_32_bits(spark):
    rows = [(0, [1 << 20, 3]), (1, [1 << 20, -5]), (2, [-1, 1 << 30])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = topk.top_k_inner_product(table.where("id = 0"), table, 2).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, (1 << 40) - 15), (0, 2, 2, (3 << 30) - (1 << 20))]


def test_fingerprint_search_finds_all_within_radius(spark):
    rng = random.Random(2)
    seeds = [rng.getrandbits(128) for _ in range(20)]
    prints = [s ^ sum(1 << b for b in rng.sample(range(128), rng.randrange(12))) for s in seeds for _ in range(10)] + seeds[:3] * 2
    table = spark.createDataFrame([(f"{p:032x}",) for p in prints] + [(None,)], "fingerprint string")
    got = {r.fingerprint: r.n_near for r in fingerprints.count_within_radius(table, table).collect()}
    assert got == {f"{p:032x}": sum((p ^ q).bit_count() <= 7 for q in prints) for p in prints}


def test_fingerprints_of_odd_rows(spark):
    rows = odd_documents(spark).select("doc_id", fingerprints.document_fingerprint(F.col("text")).alias("f")).collect()
    found = {r.doc_id: r.f for r in rows}
    assert found[1] == found[2] and found[3] == found[4] == found[5] == "0" * 32 and found[6] != found[7]
    near = spark.createDataFrame([(found[1], found[2], found[7])], "a string, b string, c string")
    same, other = near.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert same == 1.0 and other < 0.5

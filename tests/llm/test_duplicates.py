"""Near duplicates and repeated passages against plain brute force."""

import itertools
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from newsmill.llm import near_dedup, substrings, vantage
from newsmill.llm.words import word_hashes
from newsmill.llm.components import connected_components
from tests.llm.odd_rows import ROWS, odd_documents


def plain_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(bits, distance):
    group = list(range(len(bits)))
    for i, j in itertools.combinations(range(len(bits)), 2):
        if (bits[i] ^ bits[j]).bit_count() <= distance and group[i] != group[j]:
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_of_odd_rows(spark):
    got = near_dedup.near_duplicate_groups(odd_documents(spark)).collect()
    bits = [plain_fingerprint(row[1]) for row in ROWS]
    group = plain_groups(bits, 4)
    ids = lambda g: [row[0] for row, own in zip(ROWS, group) if own == g and row[0] is not None]
    want = [(row[0], f"{b:016x}", min(ids(g), default=None)) for row, b, g in zip(ROWS, bits, group)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 3, 6, 7, 8, 2**61]
    assert near_dedup.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_trees_find_every_link(distance):
    rng = np.random.default_rng(distance)
    seeds = rng.integers(0, 2**63, 60, dtype=np.uint64)
    points = [int(p) for p in seeds]
    for p in seeds:  # chains of near fingerprints around every seed
        for _ in range(8):
            for bit in rng.choice(64, rng.integers(0, 6), replace=False):
                p ^= np.uint64(1) << np.uint64(bit)
            points.append(int(p))
    points = np.unique(np.array(points, np.uint64))
    label = np.arange(len(points))
    for part in vantage.part_masks(distance):
        nodes = vantage.build_tree(points, part, distance, 20, 0)
        assert len(nodes) > 1
        for _, index, home in vantage.route(nodes, points):
            group = vantage.link_shard(points[index], home, part, distance)
            label = vantage._join(label, index, index[group])
    assert label.tolist() == plain_groups([int(p) for p in points], distance)


def test_dense_shard_without_a_ball_keeps_every_link(monkeypatch):
    monkeypatch.setattr(vantage, "choose_ball", lambda *_: None)
    rng = np.random.default_rng(1)
    p, points = 0, []
    for _ in range(1200):  # a chain, so that most members are linked only through their neighbours
        for bit in rng.choice(64, 3, replace=False):
            p ^= 1 << int(bit)
        points.append(p)
    points = rng.permutation(np.unique(np.array(points, np.uint64)))
    group = vantage.link_shard(points, np.ones(len(points), bool), vantage.ALL_BITS, 4)
    assert len(points) > 1000 and group.tolist() == plain_groups([int(p) for p in points], 4)


def test_shards_too_large_for_one_task_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(2)
    p, points = 0, []
    for _ in range(400):  # a chain, all of it in one shard
        for bit in rng.choice(63, 3, replace=False):
            p ^= 1 << int(bit)
        points.append(p)
    points = sorted(set(points))
    frame = spark.createDataFrame([(p,) for p in points], "bits bigint")
    links = near_dedup.linked_fingerprints(frame, 4)
    root = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    assert [root.get(p, p) for p in points] == [points[g] for g in plain_groups(points, 4)]


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (-5, 120)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    assert found == {i: 0 for i in range(1, 31)} | {i: -5 for i in range(100, 140)}


def plain_repeats(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").split()
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            if key in seen:
                gone[at : at + window] = [True] * window
            seen.add(key)
        out[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


@pytest.mark.parametrize("window", [7, 20])
def test_repeated_passages(spark, window):
    rows = [row for row in ROWS if row[0] is not None and row[0] < 2**61]
    rows.append((-7, "to be or not " * 9 + ROWS[0][1][60:], "en", "a"))
    got = substrings.remove_repeated_passages(odd_documents(spark, rows), window).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_repeats([r[:2] for r in rows], window)


def test_rows_without_an_id_stay_whole(spark):
    got = substrings.remove_repeated_passages(odd_documents(spark)).where("doc_id is null or doc_id > 8").collect()
    assert sorted((r.n_words, r.n_removed) for r in got) == [(1, 0), (1, 0), (4, 0)]
    assert substrings.remove_repeated_passages(odd_documents(spark).limit(0)).count() == 0


def test_table_of_repeated_hashes_takes_little_more_memory_than_its_bits(spark):
    hashes = spark.range(800_000).select(F.xxhash64("id").alias("h"), (1 + F.col("id") % 2).alias("n"))
    tracemalloc.start()
    table = substrings._repeated_table(hashes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    repeated = np.array([row.h for row in hashes.where("n > 1").collect()], np.int64).view(np.uint64)
    want = np.unique(repeated & np.uint64(len(table) * 64 - 1))
    assert (np.flatnonzero(np.unpackbits(table.view(np.uint8), bitorder="little")) == want).all()
    assert peak < 10 * table.nbytes


def test_word_hashes():
    words = ["a", "é", "x" * 3000, "a"]
    assert word_hashes([w.encode() for w in words]).tolist() == [xxhash.xxh64_intdigest(w) for w in words]
    assert word_hashes([]).tolist() == []

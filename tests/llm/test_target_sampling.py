"""Importance weights and draws against sums over single features."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from newsmill.llm import target_sampling, words
from tests.llm.odd_rows import odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(found), [crc32(f.encode()) % 10_000 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]


def plain_draw(docs, target):
    features = [(doc_id, *plain_features(text)) for doc_id, text in docs]
    corpus = Counter(b for _, _, found in features for b in found)
    wanted = Counter(b for text in target for b in plain_features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (wanted.total() + 10_000))))
    rows = []
    for doc_id, n_words, found in features:
        weight = sum(map(gain, found)) // len(found) if found else 0
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, n_words, len(found), weight, score, None])
    ranked = sorted((r for r in rows if r[1] >= 20 and r[4] is not None), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(ranked[: 25 * len(ranked) // 100], 1):
        row[5] = rank
    return sorted(map(str, map(tuple, rows)))


def test_draw_equals_plain_sums(spark, monkeypatch):
    monkeypatch.setattr(words, "TERM_STRETCH", 60)
    docs = odd_documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(100 + i, f"to be or not {i} " * 7) for i in range(30)]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, rank int, weight int")
    target = ["To be, or not to be", None, "w1 w2 w3 w4"]
    got = target_sampling.draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(str(tuple(r)) for r in got.collect()) == plain_draw(rows, target)
    assert target_sampling.draw_like_target(docs.limit(0), docs).count() == 0


def test_sliced_sums_are_exact():
    rng = np.random.default_rng(3)
    counts, gains = rng.integers(0, 1 << 20, 10_000), rng.integers(0, 1 << 14, 10_000)
    assert target_sampling.sliced_sum(target_sampling.bit_planes(counts), target_sampling.bit_planes(gains)) == int(counts @ gains)

"""Ranked search against scores computed one document at a time."""

import math
import random
import re
from collections import Counter

from newsmill.llm import lexical_search, words
from tests.llm.odd_rows import odd_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs, items, k=10):
    held = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs if doc_id is not None and plain_terms(text)]
    total = sum(c.total() for _, c in held)
    df = Counter(term for _, c in held for term in c)
    for item_id, text in items:
        scores = []
        for doc_id, c in held:
            m = 25 + 75 * c.total() * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in plain_terms(text)
                if t in c
            )
            scores += [(-score, doc_id)] if score > 0 else []
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1))


def test_ranks_equal_plain_scores(spark, monkeypatch):
    # Small shards, blocks and stretches, so that documents are skipped and long texts are read in parts.
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    monkeypatch.setattr(lexical_search, "STRETCH", 16)
    monkeypatch.setattr(words, "TERM_STRETCH", 50)
    rng = random.Random(5)
    vocabulary = ["The", "of", "É", "a1"] + [f"w{i}" for i in range(60)]
    text = lambda n: "-".join(rng.choices(vocabulary, [60, 40, 20, 10] + [1] * 60, k=n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(400)] + [(1000 + i, "the same w1 text") for i in range(15)]
    docs += [(2000, None), (2001, ""), (2002, "!?"), (None, "w1 w2")]
    items = [(i, text(12)) for i in range(20)] + [(50, "the w1"), (51, "nowhere"), (52, None), (53, "the the w3 w3 w3")]
    got = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items + items[:1], "item_id long, text string"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(plain_ranks(docs, items))


def test_items_in_several_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 8)
    docs = odd_documents(spark).where("doc_id < 9 or doc_id is null")
    items = spark.createDataFrame([(1, "alpha w3"), (2, "HEAD of be"), (None, "w1")], "item_id long, text string")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = lexical_search.rank_documents(docs, items, k=3).collect()
    assert sorted(map(tuple, got)) == sorted(plain_ranks(rows, [(1, "alpha w3"), (2, "HEAD of be")], 3))
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0

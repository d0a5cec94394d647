"""Ranked search for the documents that share the most telling words with each of many items.

A document scores the sum, over an item's terms, of the term's weight times its
saturated frequency in the document (BM25 in whole numbers, so that every run
gives the same ranks).

The search is a hybrid of the two classic orders. Posting lists of rare terms
are added up term at a time. Their sums are then one more list with a known
upper bound, which is read document at a time together with the long lists of
frequent terms: documents are visited in order, and those whose bound is below
the worst of the best k so far are skipped without reading the long lists there.

Spark splits the documents into shards of bounded size and merges the best of
each. Items are searched in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.ranking import top_rank
from newsmill.llm.words import checkpointed, read_table, terms_of

# Bytes of item texts that are searched together, and the documents and postings of one shard.
ITEM_BYTES, SHARD_DOCS, SHARD_POSTINGS = 1 << 24, 1 << 16, 1 << 22
# Lists with more than this share of a shard's documents are long. Bounds hold for blocks of documents, visited in stretches.
LONG_SHARE, BLOCK, STRETCH = 1 / 16, 64, 4096


def term_weight(docs: int, docs_with_term: int) -> int:
    """1000 times the logarithm of how rare a term is, rounded down."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * docs_with_term + 1)))


class Shard:
    """Posting lists of some documents, in order of their ids, with the score that each posting adds."""

    def __init__(self, rows: pd.DataFrame, weights: np.ndarray, docs: int, terms: int):
        rows = rows.sort_values("doc_id", kind="stable")
        self.ids = rows["doc_id"].to_numpy()
        length = 25 + 75 * rows["n"].to_numpy(np.int64) * docs // terms
        place = np.repeat(np.arange(len(rows)), rows["codes"].map(len))
        codes, counts = (np.concatenate([*rows[name], np.zeros(0, np.int64)]).astype(np.int64) for name in ("codes", "counts"))
        scores = weights[codes] * (1_000_000_000 * counts // (1000 * counts + 8 * length[place]))
        order = np.argsort(codes, kind="stable")
        self.place, self.scores = place[order], scores[order]
        self.start = np.searchsorted(codes[order], np.arange(len(weights) + 1))
        self.bounds: dict[int, np.ndarray] = {}

    def _list(self, code: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.start[code], self.start[code + 1])
        return self.place[part], self.scores[part]

    def _bound(self, code: int) -> np.ndarray:
        """Highest score in the list of a term within each block of documents."""
        if code not in self.bounds:
            place, scores = self._list(code)
            self.bounds[code] = np.zeros(-(-len(self.ids) // BLOCK), np.int64)
            np.maximum.at(self.bounds[code], place // BLOCK, scores)
        return self.bounds[code]

    def best(self, item: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents, highest first, ties to the smaller id; ``item`` counts term codes."""
        sizes = {code: self.start[code + 1] - self.start[code] for code in item}
        long = [code for code in item if sizes[code] > LONG_SHARE * len(self.ids)]
        sums = np.zeros(len(self.ids), np.int64)
        for code in item.keys() - long:
            place, scores = self._list(code)
            sums[place] += scores * item[code]
        bounds = {code: self._bound(code) * item[code] for code in long}
        long.sort(key=lambda code: -int(bounds[code].max()))
        ceiling = sums + np.repeat(sum(bounds.values(), np.zeros(-(-len(sums) // BLOCK), np.int64)), BLOCK)[: len(sums)]
        # The sums are lower bounds of scores, so the k-th highest is already a limit.
        limit = max(1, int(np.partition(sums, -k)[-k])) if len(sums) >= k else 1

        found, totals = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(sums), STRETCH):
            docs = at + np.flatnonzero(ceiling[at : at + STRETCH] >= limit)
            if not len(docs):
                continue
            score, rest = sums[docs], ceiling[docs] - sums[docs]
            for code in long:
                place, scores = self._list(code)
                spot = np.minimum(np.searchsorted(place, docs), len(place) - 1)
                score = score + np.where(place[spot] == docs, scores[spot] * item[code], 0)
                rest = rest - bounds[code][docs // BLOCK]
                open_ = score + rest >= limit
                docs, score, rest = docs[open_], score[open_], rest[open_]
            found, totals = np.concatenate([found, docs]), np.concatenate([totals, score])
            best = np.lexsort((found, -totals))[:k]
            found, totals = found[best], totals[best]
            if len(found) == k:
                limit = max(limit, int(totals[-1]))
        return self.ids[found], totals


def _count_terms(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, codes, counts``: terms of every document that has any, and how often it holds each coded one."""
    shared = docs.sparkSession.sparkContext.broadcast(codes)

    def count(text: bytes | None) -> tuple[int, np.ndarray, np.ndarray]:
        total, held = 0, []
        for terms in terms_of(text):
            total += len(terms)
            some = np.fromiter(map(shared.value.get, terms, repeat(-1)), np.int64, len(terms))
            held.append(np.unique(some[some >= 0], return_counts=True))
        if len(held) == 1:
            return total, *held[0]
        both = [np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*held)] or [np.zeros(0, np.int64)] * 2
        found, place = np.unique(both[0], return_inverse=True)
        counts = np.zeros(len(found), np.int64)
        np.add.at(counts, place, both[1])
        return total, found, counts

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *count(text)) for doc_id, text in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame([row for row in rows if row[1]], columns=["doc_id", "n", "codes", "counts"])

    return docs.mapInPandas(run, "doc_id bigint, n bigint, codes array<int>, counts array<int>")


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of a task in tables of bounded size."""
    held, docs, postings = [], 0, 0
    for batch in batches:
        for at in range(0, len(batch), 1024):
            some = batch.iloc[at : at + 1024]
            held.append(some)
            docs, postings = docs + len(some), postings + int(some["codes"].map(len).sum())
            if docs >= SHARD_DOCS or postings >= SHARD_POSTINGS:
                yield pd.concat(held)
                held, docs, postings = [], 0, 0
    if held:
        yield pd.concat(held)


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    wanted: dict[int, Counter] = {}
    for row in items.collect():
        wanted.setdefault(row["item_id"], Counter()).update(chain.from_iterable(terms_of(row["text"])))
    codes = {term: code for code, term in enumerate(sorted(set().union(*wanted.values())))}
    index = checkpointed(_count_terms(docs, codes))
    total = index.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held_by = np.zeros(len(codes), np.int64)
    for code, n in index.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1))).collect():
        held_by[code] = n
    weights = np.array([term_weight(total["docs"], int(n)) for n in held_by], np.int64)
    coded = {item: {codes[term]: n for term, n in terms.items()} for item, terms in wanted.items()}
    shared = docs.sparkSession.sparkContext.broadcast((coded, weights))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items_, weights_ = shared.value
        for rows in _shards(batches):
            shard = Shard(rows, weights_, total["docs"], total["terms"])
            for item, terms in items_.items():
                ids, scores = shard.best(terms, k)
                yield pd.DataFrame({"item_id": item, "doc_id": ids, "score": scores})

    return index.mapInPandas(search, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k documents with the highest score above 0 for every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Equal scores rank by ascending ``doc_id``. Rows
    without an id take no part, a null text has no terms. Rows of ``docs`` that
    repeat an id are documents of their own. Equal rows of ``items`` count once;
    different texts of one id are searched as one. Items without a match, and
    empty tables, give no rows.
    """
    binary = lambda table, key: table.select(F.col(key).cast("bigint").alias(key), F.col("text").cast("binary").alias("text")).where(F.col(key).isNotNull())
    docs, items = binary(docs, "doc_id"), binary(items, "item_id").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // ITEM_BYTES) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, [_search_block(docs, items.where(block == b), k) for b in range(blocks)])
    ranked = top_rank(found, [F.desc("score"), F.asc("doc_id")], k, by=["item_id"])
    return ranked.select("item_id", "rank", "doc_id", "score")


def rank_documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)

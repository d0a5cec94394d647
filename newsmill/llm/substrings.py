"""Removing passages that repeat within or across documents.

A word goes if some window of ``window`` consecutive words covers it whose words
also stand earlier: in a document with a smaller id, or before in the same one.

Most windows occur once, and comparing all of them would move many times the
size of the texts. So lengths are doubled level by level (5, 10, 20 words):
only windows whose parts are repeated at one length are looked at with the next.

* Of the parts of a window only the one with the smallest hash is counted. Equal
  windows choose equal parts, so no repeat is lost, and neighbouring windows
  mostly share their choice.
* Hashes that occur twice or more are kept as a bit table of bounded size. A
  chance hit lets a window pass to the next level, where it does no harm.
* At full length the first place of every remaining window is found by an
  aggregation, which copes with a passage that stands in every document. All
  other places are repeats. Texts are moved once, to meet these places.

Windows are compared by 64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.llm.words import checkpointed, read_table, scramble, word_hashes, words_of

SHORTEST = 4
# Words that are worked on together in a task, which bounds its memory; a longer document is a batch of its own.
BATCH_WORDS = 300_000
# Bits of the table for each repeated hash, and the largest table, as powers of two.
BITS_EACH, MOST_BITS = 4, 28
# The table is put together in pieces of so many 64-bit cells, as a power of two.
PIECE_BITS = 16
BASE = 0x9E3779B97F4A7C15


def level_lengths(window: int) -> list[int]:
    """Lengths of the levels before the last: halves, quarters and so on, the shortest first."""
    lengths = []
    while (window := (window + 1) // 2) >= SHORTEST:
        lengths.append(window)
    return lengths[::-1]


def _window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, put together from runs of half the length."""
    if length == 1:
        return words
    half = length // 2
    power = np.uint64(pow(BASE, half, 1 << 64))
    runs = _window_hashes(words, half)
    both = runs[: len(runs) - half] * power + runs[half:]
    if length % 2:
        both = both[: len(words) - length + 1] * np.uint64(BASE) + words[length - 1 :]
    return both


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[: len(values) - step], values[step:])
        done += step
    return values


class Batch:
    """Texts whose words lie one after the other."""

    def __init__(self, texts: list[list[bytes]], window: int):
        self.window = window
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(self.sizes)
        self.words = word_hashes(list(chain.from_iterable(texts)))
        starts = max(0, len(self.words) - window + 1)
        document = np.repeat(np.arange(len(texts)), self.sizes)
        self.inside = document[:starts] == document[window - 1 :] if starts else np.zeros(0, bool)

    def parts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Scrambled hashes of all runs of ``length`` words, and the smallest one within each window."""
        runs = scramble(_window_hashes(self.words, length))
        return runs, _sliding(runs, self.window - length + 1, np.minimum)

    def candidates(self, tables: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """Windows whose chosen parts are repeated at every length that has a table."""
        found = self.inside
        for length, table in tables:
            if not found.any():
                break
            found = found & _listed(table, self.parts(length)[1])
        return found

    def chosen_parts(self, length: int, windows: np.ndarray) -> np.ndarray:
        """Hashes at every place that some of the given windows choose."""
        runs, least = self.parts(length)
        width = self.window - length + 1
        edge = np.zeros(width - 1, np.uint64)
        wanted = _sliding(np.concatenate([edge, np.where(windows, least, np.uint64(0)), edge]), width, np.maximum)
        return runs[wanted == runs]


def _listed(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(len(table) * 64 - 1)
    return (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _batches(texts: pd.Series, window: int) -> Iterator[tuple[slice, list[list[bytes]], Batch]]:
    """Cut a column of texts into batches of about ``BATCH_WORDS`` words."""
    start, words, total = 0, [], 0
    for at, text in enumerate(texts, 1):
        words.append(words_of(text))
        total += len(words[-1])
        if total >= BATCH_WORDS or at == len(texts):
            yield slice(start, at), words, Batch(words, window)
            start, words, total = at, [], 0


def _repeated_table(parts: DataFrame) -> np.ndarray:
    """Bit table of all hashes (column ``h``) whose counts ``n`` add up to two or more.

    Cells collected as rows would take many times the memory of the table, so tasks pack them first.
    """

    def pack(key: tuple[int], cells: pd.DataFrame) -> pd.DataFrame:
        piece = np.zeros(1 << PIECE_BITS, np.int64)
        piece[cells["cell"].to_numpy() & (len(piece) - 1)] = cells["bits"]
        return pd.DataFrame({"piece": key, "cells": [piece.tobytes()]})

    repeated = checkpointed(parts.groupBy("h").agg(F.sum("n").alias("n")).where("n > 1").select("h"))
    bits = min(MOST_BITS, max(10, repeated.count().bit_length() + BITS_EACH))
    at = F.col("h").bitwiseAND(F.lit((1 << bits) - 1))
    bit = F.expr("shiftleft(1L, cast(at & 63 as int))")
    cells = repeated.select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("cell")).agg(F.bit_or(bit).alias("bits"))
    table = np.zeros(1 << (bits - 6), np.uint64)
    for number, raw in cells.groupBy(F.shiftright("cell", PIECE_BITS).alias("piece")).applyInPandas(pack, "piece bigint, cells binary").collect():
        part = table[number << PIECE_BITS : (number + 1) << PIECE_BITS]
        part[:] = np.frombuffer(raw, np.uint64)[: len(part)]
    return table


def _parts_at(texts: DataFrame, window: int, length: int, tables: Broadcast) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, _, batch in _batches(rows["text"], window):
                windows = batch.candidates(tables.value)
                if windows.any():
                    h, n = np.unique(batch.chosen_parts(length, windows), return_counts=True)
                    yield pd.DataFrame({"h": h.view(np.int64), "n": n})

    return texts.select("text").mapInPandas(count, "h bigint, n bigint")


def _window_places(texts: DataFrame, window: int, tables: Broadcast) -> DataFrame:
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for part, _, batch in _batches(rows["text"], window):
                at = np.flatnonzero(batch.candidates(tables.value))
                if len(at):
                    h = _window_hashes(batch.words, window)[at]
                    document = np.searchsorted(batch.ends, at, side="right")
                    start = at - (batch.ends - batch.sizes)[document]
                    ids = rows["doc_id"].to_numpy(np.int64)[part][document]
                    yield pd.DataFrame({"h": h.view(np.int64), "doc_id": ids, "start": start})

    return texts.mapInPandas(places, "h bigint, doc_id bigint, start bigint")


def _first_places(places: DataFrame, texts: DataFrame) -> DataFrame:
    """For every document the starts of the windows that stand nowhere earlier."""
    low, high, longest = texts.agg(F.min("doc_id"), F.max("doc_id"), F.max(F.octet_length("text"))).first()
    bits = int(longest or 0).bit_length()
    # Document and start in one number, so that their minimum needs no sort; wide ids need a wider number.
    wide = (low or 0) < 0 or int(high or 0).bit_length() + bits > 62
    kind, step = ("decimal(38,0)" if wide else "bigint"), F.lit(1 << bits)
    place = F.col("doc_id").cast(kind) * step.cast("decimal(19,0)" if wide else kind) + F.col("start")
    firsts = places.select("h", place.cast(kind).alias("place")).groupBy("h").agg(F.min("place").alias("place"))
    document = F.floor(F.col("place") / step) if wide else F.shiftright("place", bits)
    start = (F.col("place") - document * step) if wide else F.col("place").bitwiseAND(step - 1)
    split = firsts.select(document.cast("bigint").alias("doc_id"), start.cast("int").alias("start"))
    return split.groupBy("doc_id").agg(F.collect_list("start").alias("firsts"))


def _kept(text: Column, firsts: Column, window: int, tables: Broadcast) -> Column:
    """Struct ``n_words, n_removed, kept``; the kept words are joined by single blanks."""

    @F.pandas_udf("n_words bigint, n_removed bigint, kept string")
    def keep(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for part, words, batch in _batches(texts, window):
            repeats = batch.candidates(tables.value).copy()
            for begin, first in zip(batch.ends - batch.sizes, starts.iloc[part]):
                if first is not None and len(first):
                    repeats[begin + np.asarray(first, np.int64)] = False
            change = np.zeros(len(batch.words) + window + 1, np.int32)
            at = np.flatnonzero(repeats)
            change[at] += 1
            change[at + window] -= 1
            gone = np.cumsum(change)[: len(batch.words)] > 0
            for these, begin, size in zip(words, batch.ends - batch.sizes, batch.sizes):
                mask = gone[begin : begin + size]
                removed = int(mask.sum())
                left = these if not removed else [these[i] for i in np.flatnonzero(~mask)]
                out.append((size, removed, b" ".join(left).decode("utf-8", "replace")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return keep(text, firsts)


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_words, n_removed, kept``, ``kept`` being the words that stay.

    A null text has no words. Rows that repeat an id count as one document, so
    they don't make each other's words repeats. Rows without an id take no part
    in the comparison and stay whole. Ids must be whole numbers; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    named = texts.where("doc_id is not null")
    context = docs.sparkSession.sparkContext
    tables: list[tuple[int, np.ndarray]] = []
    for length in level_lengths(window):
        shorter = context.broadcast(list(tables))
        tables.append((length, _repeated_table(_parts_at(named, window, length, shorter))))
        shorter.destroy()
    shared = context.broadcast(tables)
    firsts = _first_places(_window_places(named, window, shared), named)
    joined = named.join(firsts, "doc_id", "left").select("doc_id", _kept(F.col("text"), F.col("firsts"), window, shared).alias("k"))
    rest = texts.where("doc_id is null").select(
        "doc_id", _kept(F.col("text"), F.lit(None).cast("array<int>"), window, context.broadcast([(1, np.zeros(1, np.uint64))])).alias("k")
    )
    return joined.unionByName(rest).select("doc_id", "k.*")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that windows of 20 repeat across all documents, with a digest of what is kept."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

"""Packing documents into training sequences of a fixed number of tokens.

A document is its token ids and an end token. Only documents longer than a
sequence are cut, into full pieces and a shorter first one. The pieces are then
packed by a linear grouping scheme (Fernandez de la Vega and Lueker):

1. Large pieces, in order of length, are split into groups of equal size, and
   each length is rounded up to the longest of its group.
2. With so few lengths, the best mix of sequence fillings is found by column
   generation on the cutting-stock programme.
3. The fillings are given actual pieces, which are no longer than planned.
4. What is left, small pieces above all, goes to the sequence with the least
   room that still suffices, longest pieces first.

All four steps need only the number of pieces of each length, so the plan has
the same small size for any number of documents. It names runs of pieces in order
of length, and Spark looks up the place of each piece by its number in that order.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsmill.functions.ranking import global_rank
from newsmill.llm.words import checkpointed, read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS, END_TOKEN = 2048, 0
# Pieces above a share of a sequence are planned in groups of rounded lengths. Which share packs best depends on the
# documents: many short ones fill the room that rounding leaves, without them a lower share does better.
LARGE_SHARES, GROUPS = (1 / 4, 1 / 3, 1 / 2), 24
# Characters of texts split at once, and words whose ids a worker keeps.
BATCH_CHARS, KEPT_WORDS = 1 << 20, 1_000_000

SPACES = "\t-\r \x85\xa0  -     　"
LETTERS = "A-Za-z0-9À-ÖØ-öø-ɏ"
MARKS = r"!-/:-@\[-`{-~"
# Parts of a text that byte-level BPE encodes alike wherever they stand: its own word limits are limits here as well.
PART = re.compile(rf" ?[{LETTERS}]++(?![^{SPACES}{MARKS}])| ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]")


class TokenEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit numbers; each distinct part is encoded once."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        done = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in done]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        parts = [[text] if any(s in text for s in self.special) else PART.findall(text) for text in texts]
        fresh = list(set(chain.from_iterable(parts)).difference(self.known))
        self.known.update(zip(fresh, self._encode(fresh)))
        return [b"".join(map(self.known.__getitem__, some)) for some in parts]


_encoders: dict[int, TokenEncoder] = {}


def _worker_encoder(tokenizer: str) -> TokenEncoder:
    """The encoder of this worker process, which keeps its words from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = hash(tokenizer)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TokenEncoder(Tokenizer.from_str(tokenizer))
    return _encoders[key]


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    size: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every document's tokens in pieces of at most ``size``.

    ``ids`` holds little-endian unsigned 32-bit numbers, ``start`` is the number of
    the document's ids before the piece. A null or empty text is its end token
    alone. Repeated rows each give their pieces; other columns are ignored. The
    tokenizer file is read by the driver and defaults to one in the folder named
    by TOKENIZER_DIR.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_token], "<u4").tobytes()

    def cut(ids: list[str], texts: list[str]) -> pd.DataFrame:
        rows = []
        for doc_id, raw in zip(ids, _worker_encoder(tokenizer.value).encode(texts)):
            raw += end
            total = len(raw) // 4
            first = total % size or size
            bounds = [0, *range(first, total + 1, size)]
            rows += [(doc_id, i, a, b - a, raw[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
        return pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("")
            stretch = texts.str.len().cumsum() // BATCH_CHARS
            for _, some in texts.groupby(stretch):
                yield cut(batch["doc_id"].loc[some.index].tolist(), some.tolist())

    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = rows.mapInPandas(run, "doc_id string, piece int, start bigint, length bigint, ids binary")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


class Runs(NamedTuple):
    """Runs of consecutive pieces, one sequence each: piece ``first + i`` goes to sequence ``sequence + i`` at ``offset``."""

    sequences: int  # in the whole plan

    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def best_fillings(lengths: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fillings of a sequence (columns, pieces of each length) and how often to use each, as fractions.

    Column generation: a basis of fillings prices the lengths, and the filling of
    the highest total price replaces one of them, until none is worth more than a sequence.
    """
    fillings = np.diag(size // lengths).astype(float)
    uses = counts / np.diag(fillings)
    for _ in range(50 * len(lengths)):
        prices = np.linalg.solve(fillings.T, np.ones(len(lengths)))
        value, last = np.zeros(size + 1), np.full(size + 1, -1)
        for room in range(int(lengths.min()), size + 1):
            options = np.where(lengths <= room, value[room - np.minimum(lengths, room)] + prices, -1.0)
            best = int(np.argmax(options))
            value[room], last[room] = (options[best], best) if options[best] > value[room - 1] + 1e-12 else (value[room - 1], -1)
        if value[size] <= 1 + 1e-7:
            break
        filling, room = np.zeros(len(lengths)), size
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                filling[last[room]] += 1
                room -= int(lengths[last[room]])
        change = np.linalg.solve(fillings, filling)
        limits = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(limits))
        step = limits[out]
        uses = np.maximum(uses - step * change, 0)
        uses[out], fillings[:, out] = step, filling
    return fillings.astype(np.int64), uses


def plan_sequences(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> Runs:
    """Places for ``counts[n]`` pieces of each length n from 1 to ``size``, numbered from the longest to the shortest."""
    return min((_plan(counts, size, int(size * share)) for share in LARGE_SHARES), key=lambda runs: runs.sequences)


def _plan(counts: np.ndarray, size: int, small: int) -> Runs:
    """The plan with all pieces of up to ``small`` tokens left to the last step."""
    lengths = np.arange(size, -1, -1)
    ends = np.cumsum(counts[::-1])  # of the pieces of each length, longest first
    length_of = lambda place: int(lengths[np.searchsorted(ends, place, side="right")])
    runs: list[tuple[int, int, int]] = []
    room: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # (first sequence, how many) with so many tokens left
    has_room = np.zeros(size + 1, bool)
    sequences = 0

    def leave(left: int, first: int, many: int) -> None:
        room[left].append((first, many))
        has_room[left] = True

    # Groups of large pieces: where each begins, its rounded length and how many it has.
    large = int(counts[small + 1 :].sum())
    starts = sorted({large * i // GROUPS for i in range(GROUPS)}) if large else []
    rounded: dict[int, int] = {}
    for start in starts:
        rounded.setdefault(length_of(start), start)
    group_lengths, taken = np.array(list(rounded), np.int64), np.array(list(rounded.values()), np.int64)
    group_ends = np.append(taken[1:], large)
    if large:
        fillings, uses = best_fillings(group_lengths, group_ends - taken, size)
        for filling, use in zip(fillings.T, uses):
            slots = np.repeat(np.arange(len(filling)), filling)
            many = min([int(use + 1e-6), *((group_ends - taken)[filling > 0] // filling[filling > 0]).tolist()])
            if not many:
                continue
            begins = []
            for group in slots:
                begins.append(int(taken[group]))
                taken[group] += many
            # Within a stretch of these sequences, every slot has pieces of one length.
            breaks = {0, many}
            for begin in begins:
                inside = ends[(ends > begin) & (ends < begin + many)]
                breaks.update((inside - begin).tolist())
            breaks = sorted(breaks)
            for a, b in zip(breaks, breaks[1:]):
                offset = 0
                for begin in begins:
                    runs.append((begin + a, sequences + a, offset))
                    offset += length_of(begin + a)
                leave(size - offset, sequences + a, b - a)
            sequences += many

    # The rest, longest first, where the least room is left.
    rest = [(int(a), int(b)) for a, b in zip(taken, group_ends)] + [(large, int(ends[-1]))]
    for at, end in rest:
        while at < end:
            length = length_of(at)
            stop = min(end, int(ends[size - length]))
            while at < stop:
                left = length + int(np.argmax(has_room[length:]))
                if not has_room[left]:
                    left, fresh = size, -(-(stop - at) // (size // length))
                    leave(size, sequences, fresh)
                    sequences += fresh
                first, many = room[left].pop()
                has_room[left] = bool(room[left])
                used = min(many, stop - at)
                if used < many:
                    leave(left, first + used, many - used)
                runs.append((at, first, size - left))
                leave(left - length, first, used)
                at += used
    table = np.array(sorted(runs), np.int64).reshape(-1, 3)
    return Runs(sequences, *table.T)


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with ``doc_id``, ``piece`` and ``length``.

    Every sequence is filled from offset 0 without gaps and has at most ``size``
    tokens. Pieces that repeat a document and number are packed one by one.
    """
    pieces = checkpointed(pieces)
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = pieces.sparkSession.sparkContext.broadcast(tuple(plan_sequences(counts, size)))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(number: pd.Series) -> pd.DataFrame:
        runs = Runs(*plan.value)
        number = number.to_numpy() - 1
        run = np.searchsorted(runs.first, number, side="right") - 1
        return pd.DataFrame({"sequence_id": runs.sequence[run] + number - runs.first[run], "offset": runs.offset[run]})

    ranked = global_rank(pieces, [F.desc("length"), F.asc("doc_id"), F.asc("piece")], "_number")
    return ranked.withColumn("_place", place("_number")).select(*pieces.columns, "_place.*")


def packed_sequences(docs: DataFrame, **options) -> DataFrame:
    """The sequences themselves: ``sequence_id, length, ids`` for the documents of :func:`token_pieces`."""
    placed = place_pieces(token_pieces(docs, **options), options.get("size", SEQUENCE_TOKENS))
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = placed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return whole.select("sequence_id", "length", ids.alias("ids"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"))
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))

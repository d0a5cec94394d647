"""SentencePiece encoding and decoding of whole texts.

The pieces and scores come from a SentencePiece model file. A text is encoded
as the sequence of pieces with the highest total score, the unigram rule, found
by a Viterbi search over many words at once: words of equal length advance
together, hashes of all substrings that end at the current character are looked
up in the sorted piece keys, and a row-wise maximum stores where the best piece
began. Each distinct word of a batch is searched once.

Decoding gives back exactly the encoded text. Characters without a piece are
written as byte pieces, and so is a literal U+2581, which SentencePiece itself
would turn into a blank.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.llm.words import read_table

MODEL_FILE = "piece_bpe_32k.model"
BLANK, LITERAL_BLANK_MARK = 0x2581, 0x110000
BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN_PENALTY = 10.0
# A word is a run of blanks with what follows up to the next blank; no piece crosses such a border.
WORD = re.compile(" *[^ ]+| +")
# Characters encoded together and cells of one search, which bound a worker's memory; words kept between batches.
BATCH_CHARS, SEARCH_CELLS, KEPT_WORDS = 1 << 20, 1 << 19, 250_000
FILTER_SHIFT = np.uint64(42)
# Words up to this length are searched in groups of equal length, longer ones in one group.
EQUAL_LENGTH = 48


class PieceTable(NamedTuple):
    keys: np.ndarray  # sorted hashes of the pieces
    ids: np.ndarray
    scores: np.ndarray
    sizes: np.ndarray
    last: np.ndarray  # last character of each piece, compared beside the hash
    maybe: np.ndarray  # whether a piece has a hash with the given upper bits
    longest: int
    unknown: float
    byte_ids: list[int]
    raw: list[bytes]  # what each piece id stands for in UTF-8


def _hash(codes: np.ndarray) -> np.uint64:
    value = np.uint64(0)
    with np.errstate(over="ignore"):
        for code in codes:
            value = value * BASE + np.uint64(code)
    return value


def load_pieces(model: bytes) -> PieceTable:
    """Read the pieces of a serialised SentencePiece model; inner blanks in a piece are refused."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    raw, byte_ids, rows = [], [0] * 256, []
    for i in range(len(sp)):
        piece = sp.id_to_piece(i)
        if sp.is_byte(i):
            raw.append(bytes([int(piece[3:5], 16)]))
            byte_ids[raw[-1][0]] = i
        elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
            raw.append(b"")
        else:
            if "▁" in piece.lstrip("▁"):
                raise ValueError(f"piece {piece!r} crosses a word border")
            raw.append(piece.replace("▁", " ").encode())
            codes = [ord(c) for c in piece]
            rows.append((_hash(codes), i, sp.get_score(i), len(codes), codes[-1]))
    rows.sort()
    maybe = np.zeros(1 << 22, bool)
    maybe[[int(row[0]) >> int(FILTER_SHIFT) for row in rows]] = True
    keys, ids, scores, sizes, last = zip(*rows)
    return PieceTable(
        np.array(keys, np.uint64), np.array(ids, np.int32), np.array(scores), np.array(sizes), np.array(last, np.uint32),
        maybe, max(sizes), min(scores) - UNKNOWN_PENALTY, byte_ids, raw,
    )


def _best_paths(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words, one word after the other, and the number of pieces of each word.

    The words lie in ``codes`` at ``starts``, longest first. An unknown
    character gives -1 minus its code point in place of a piece id.
    """
    words, longest = len(starts), int(sizes[0])
    active = np.searchsorted(-sizes, -np.arange(longest + 1), side="right")  # words with at least so many characters
    prefix = np.zeros((longest + 1, words), np.uint64)
    best = np.zeros((longest + 1, words))
    back = np.zeros((longest + 1, words), np.int32)
    chosen = np.zeros((longest + 1, words), np.int32)
    powers = np.cumprod(np.full(table.longest + 1, BASE)) * np.uint64(pow(int(BASE), -1, 1 << 64))
    for end in range(1, longest + 1):
        n = active[end]
        here = codes[starts[:n] + end - 1]
        prefix[end, :n] = prefix[end - 1, :n] * BASE + here
        first = max(0, end - table.longest)
        keys = prefix[end, :n] - prefix[first:end, :n] * powers[end - first : 0 : -1, None]
        row, column = np.nonzero(table.maybe[keys >> FILTER_SHIFT])  # few substrings are pieces: only these are looked up
        probe = keys[row, column]
        near = np.minimum(np.searchsorted(table.keys, probe), len(table.keys) - 1)
        hit = (table.keys[near] == probe) & (table.sizes[near] == end - first - row) & (table.last[near] == here[column])
        row, column, near = row[hit], column[hit], near[hit]
        score = np.full(keys.shape, -np.inf)
        score[row, column] = best[first + row, column] + table.scores[near]
        piece = np.empty(keys.shape, np.int32)
        piece[row, column] = table.ids[near]
        unknown = np.isneginf(score[-1])
        score[-1, unknown] = best[end - 1, :n][unknown] + table.unknown
        top = score.argmax(axis=0)
        each = np.arange(n)
        best[end, :n], back[end, :n] = score[top, each], first + top
        lone = unknown & (top == len(score) - 1)
        chosen[end, :n] = np.where(lone, -1 - here.astype(np.int64), piece[top, each])
    found, owner, position, each = [], [], sizes.copy(), np.arange(words)
    while len(each):
        found.append(chosen[position[each], each])
        owner.append(each)
        position[each] = back[position[each], each]
        each = each[position[each] > 0]
    order = np.argsort(np.concatenate(owner[::-1]), kind="stable")
    return np.concatenate(found[::-1])[order], np.bincount(np.concatenate(owner), minlength=words)


def _spell_unknown(ids: np.ndarray, counts: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the pieces of their UTF-8 bytes."""
    lone = np.flatnonzero(ids < 0)
    chars = [BLANK if -1 - i == LITERAL_BLANK_MARK else -1 - i for i in ids[lone].tolist()]
    spelt = [chr(c).encode("utf-8", "replace") for c in chars]
    width = np.ones(len(ids), np.int64)
    width[lone] = list(map(len, spelt))
    owner = np.repeat(np.repeat(np.arange(len(counts)), counts), width)
    out = np.repeat(ids, width)
    out[out < 0] = np.array(table.byte_ids, np.int32)[np.frombuffer(b"".join(spelt), np.uint8)]
    return out, np.bincount(owner, minlength=len(counts))


def _encode_words(words: list[str], table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words, one word after the other, and the number of pieces of each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).copy()
    mark, blank = codes == BLANK, codes == 0x20
    codes[mark], codes[blank] = LITERAL_BLANK_MARK, BLANK
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    group = np.minimum(sizes[order], EQUAL_LENGTH + 1)
    ids, counts = [], []
    for some in np.split(order, np.flatnonzero(np.diff(group)) + 1):
        step = max(1, SEARCH_CELLS // int(sizes[some[0]]))
        for at in range(0, len(some), step):
            block = some[at : at + step]
            found = _best_paths(codes, starts[block], sizes[block], table)
            ids.append(found[0])
            counts.append(found[1])
    flat, each = _spell_unknown(np.concatenate(ids), np.concatenate(counts), table)
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    return _gather(flat, each, place)


def _gather(flat: np.ndarray, counts: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``flat`` with the given lengths, in the order ``pick``, and their lengths."""
    sizes = counts[pick]
    shift = (np.cumsum(counts) - counts)[pick] - (np.cumsum(sizes) - sizes)
    return flat[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))], sizes


class Encoder:
    """Encodes texts and keeps up to ``KEPT_WORDS`` encoded words from one call to the next."""

    def __init__(self, table: PieceTable):
        self.table = table
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one text after the other, and the number of pieces of each text."""
        if len(self.index) > KEPT_WORDS:
            self._forget()
        split = [WORD.findall(" " + text) if text else [] for text in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        words = list(chain.from_iterable(split))
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        if len(missing := np.flatnonzero(at < 0)):
            wanted = [words[i] for i in missing]
            fresh = list(dict.fromkeys(wanted))
            self.index.update(zip(fresh, range(len(self.index), len(self.index) + len(fresh))))
            ids, counts = _encode_words(fresh, self.table)
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
            at[missing] = np.fromiter(map(self.index.__getitem__, wanted), np.int64, len(wanted))
        flat, pieces = _gather(self.ids, self.counts, at)
        ends = np.concatenate([[0], np.cumsum(pieces)])[np.concatenate([[0], np.cumsum(sizes)])]
        return flat, np.diff(ends)


def decode(ids: list[int], table: PieceTable) -> str:
    """The text of piece ids, without the blank that encoding puts first."""
    return b"".join(map(table.raw.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def _model_bytes(model_path: str | None) -> bytes:
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


Batches = Iterator[pa.RecordBatch]


def _shared_pieces(spark: SparkSession, model_path: str | None) -> Broadcast:
    return spark.sparkContext.broadcast(tuple(load_pieces(_model_bytes(model_path))))


def _encode_batches(batches: Batches, table: PieceTable) -> Batches:
    """Batches ``doc_id, pieces`` of batches ``doc_id, text``."""
    encoder = Encoder(table)
    for batch in batches:
        texts = batch.column("text")
        sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
        at = 0
        while at < len(texts):
            end, room = at + 1, BATCH_CHARS - sizes[at]
            while end < len(texts) and (room := room - sizes[end]) >= 0:
                end += 1
            some = texts.slice(at, end - at)
            flat, counts = encoder.encode([t or "" for t in some.to_pylist()])
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat), mask=some.is_null())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, end - at), lists], ["doc_id", "pieces"])
            at = end


def _decode_batches(batches: Batches, table: PieceTable) -> Batches:
    """Add ``text`` to batches ``doc_id, pieces``."""
    for batch in batches:
        lists = batch.column("pieces")
        texts = [None if not row.is_valid else decode(row.values.to_pylist(), table) for row in lists]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(texts, pa.string())], ["doc_id", "pieces", "text"])


def _id_type(rows: DataFrame) -> str:
    return rows.schema["doc_id"].dataType.simpleString()


def encode_texts(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``pieces`` (null for a null text, empty for an empty one).

    ``model_path`` is read by the driver and defaults to a model in the folder
    named by TOKENIZER_DIR. Repeated rows are each encoded; other columns are ignored.
    """
    table = _shared_pieces(docs.sparkSession, model_path)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(lambda batches: _encode_batches(batches, PieceTable(*table.value)), f"doc_id {_id_type(rows)}, pieces array<int>")


def decode_texts(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``text``, the decoded ``pieces`` (null for null), to the rows of :func:`encode_texts`."""
    table = _shared_pieces(encoded.sparkSession, model_path)
    rows = encoded.select("doc_id", "pieces")
    schema = f"doc_id {_id_type(rows)}, pieces array<int>, text string"
    return rows.mapInArrow(lambda batches: _decode_batches(batches, PieceTable(*table.value)), schema)


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Pieces of every text with their number and the SHA-256 of the text that they decode to.

    A task encodes and decodes in the same worker, since a second one would hold the pieces and a batch again.
    """
    table = _shared_pieces(docs.sparkSession, None)

    def run(batches: Batches) -> Batches:
        pieces = PieceTable(*table.value)
        return _decode_batches(_encode_batches(batches, pieces), pieces)

    rows = docs.select("doc_id", "text")
    decoded = rows.mapInArrow(run, f"doc_id {_id_type(rows)}, pieces array<int>, text string")
    size = F.coalesce(F.size("pieces"), F.lit(0)).cast("bigint")
    return decoded.select("doc_id", "pieces", F.greatest(size, F.lit(0)).alias("n_pieces"), F.sha2("text", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return encoded_documents(read_table(spark, tables_dir, "documents"))

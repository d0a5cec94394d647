"""Sequences hold every token once, without gaps, and are nearly full."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from newsmill.llm import packing
from tests.llm.odd_rows import ROWS, odd_documents


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_parts_give_the_ids_of_whole_texts(tokenizer):
    texts = [
        "It's  two blanks,\n\n and lines \n x\t y  ", "a—, “b”,c.d 1,000.50€ ×2÷3 naïve's'S", "  lead", "tail   ",
        "x \x1c y \x85 z   q　   r 漢字，かな \U0001f642\U0001f642!!", "end <|endoftext|> of  <|endoftext|>text", "'sabc ''s (abc) $x_y-z",
    ]
    encoder = packing.TokenEncoder(tokenizer)
    assert [np.frombuffer(raw, "<u4").tolist() for raw in encoder.encode(texts)] == [ids_of(tokenizer, t)[:-1] for t in texts]


def test_sequences_hold_all_pieces_without_gaps(spark, tokenizer):
    rows = packing.place_pieces(packing.token_pieces(odd_documents(spark), size=64), 64).collect()
    sequences, documents = {}, {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        documents.setdefault(row.doc_id, []).append((row.piece, row.start, row.length, bytes(row.ids)))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)]).tolist()
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    texts = {row[0]: row[1] for row in ROWS}
    for doc_id, pieces in documents.items():
        if doc_id != 2**61:  # this id stands in two rows
            pieces = sorted(pieces)
            assert np.frombuffer(b"".join(p[3] for p in pieces), "<u4").tolist() == ids_of(tokenizer, texts[doc_id])
            assert [p[0] for p in pieces] == list(range(len(pieces))) and all(p[2] == 64 for p in pieces[1:])
    assert len(documents[2**61]) == 2 and len(documents[3]) == 1
    whole = packing.packed_sequences(odd_documents(spark), size=64).collect()
    assert sorted(len(row.ids) // 4 for row in whole) == sorted(sum(n for _, n in parts) for parts in sequences.values())
    assert packing.place_pieces(packing.token_pieces(odd_documents(spark).limit(0))).count() == 0


def best_fit_decreasing(lengths, size):
    room = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, left in enumerate(room) if left >= length]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= length
        else:
            room.append(size - length)
    return len(room)


@pytest.mark.parametrize("low, high, count", [(1, 200, 900), (60, 130, 700), (101, 200, 50), (70, 70, 100), (1, 3, 10), (200, 200, 7)])
def test_plan_is_nearly_as_short_as_best_fit(low, high, count):
    lengths = np.random.default_rng(1).integers(low, high + 1, count)
    runs = packing.plan_sequences(np.bincount(lengths, minlength=201), 200)
    ordered = -np.sort(-lengths)
    run = np.searchsorted(runs.first, np.arange(count), side="right") - 1
    sequence, offset = runs.sequence[run] + np.arange(count) - runs.first[run], runs.offset[run]
    filled = np.zeros((runs.sequences, 200), int)
    for s, at, length in zip(sequence, offset, ordered):
        filled[s, at : at + length] += 1
    assert filled.max() == 1 and filled.sum() == lengths.sum() and (np.diff(filled, axis=1) <= 0).all()
    assert runs.sequences <= best_fit_decreasing(lengths.tolist(), 200) * 1.02 + 1


def test_best_fillings_solve_the_cutting_stock_programme():
    lengths, counts = np.array([6, 5, 3]), np.array([10, 10, 10])
    fillings, uses = packing.best_fillings(lengths, counts, 11)
    assert (lengths @ fillings <= 11).all() and np.allclose(fillings @ uses, counts)
    # Ten sequences with 6 and 5 and three pieces of 3 to a sequence are the best.
    assert uses.sum() == pytest.approx(10 + 10 / 3)

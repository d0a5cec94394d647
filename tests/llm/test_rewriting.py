"""Masking personal data, mixing sources and encoding pieces."""

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from newsmill.llm import mixing, personal_data, pieces
from tests.llm.odd_rows import ROWS, odd_documents

# All addresses and numbers here are made up for the tests.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "a@b.c_d@e.f x@y..z q@r.s.",
    "1.2.3.4.5.6.7.8 0001.2.3.255 256.1.1.1 4111 1111 1111 1111 4111 1111 1111 1112 +1 (222) 333-4444.",
    "1" * 4000 + " " + "a." * 4000 + "@b" + ".c" * 4000,
    "é@x.de ü🙂 4111-1111-1111-1111--2 +12 3",
    None,
    "",
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                yield m.start(), list(PLAIN).index(kind), m.end(), m[0]


def test_spans_equal_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string")
    for row in docs.select("text", F.coalesce(personal_data.personal_spans(F.col("text")), F.array()).alias("spans")).collect():
        assert [tuple(s) for s in row.spans] == sorted(plain_spans(row.text)), row.text and row.text[:50]


def test_terms_that_reveal_are_masked_only_in_texts_with_the_value(spark):
    rows = [(i, "Dear Zorblax of the town, write to zed@example.org today.") for i in (1, 2)]
    rows += [(i, "The town is quiet today. Write nothing.") for i in range(3, 40)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1))
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[1] == "<term> <term> <term> the town, write <term> <email> today."
    assert texts[3] == rows[2][1] and texts[None] is None and masked.count() == len(rows)
    assert personal_data.mask_personal_data(docs.limit(0)).count() == 0


def test_long_texts_and_all_column_names_are_masked(spark):
    # Made-up addresses for the test: very many in one text, and columns with names that the operator might use itself.
    text = " ".join(f"é{i} u{i}@example.com" for i in range(8000))
    row = (1, text, "a", "b", "c", "d", "e")
    docs = spark.createDataFrame([row, (2, None, *row[2:])], "doc_id long, text string, _key string, _spans string, key string, spans string, row string")
    masked = personal_data.mask_personal_data(docs)
    want = (1, " ".join(f"é{i} <email>" for i in range(8000)), *row[2:])
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect()), key=lambda r: r[0]) == [want, (2, None, *row[2:])]


def test_short_names_far_from_the_value_are_masked(spark):
    # Letters, names and addresses are made up for this test.
    body = "the town is quiet today and nothing more is to be told of it " * 5
    rows = [(i, f"Dear Li, {body}{i} bye, 李明 l.one@example.org") for i in range(2)]
    rows += [(i, f"Dear all, {body} bye") for i in range(2, 60)]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[1] == f"Dear <term>, {body}1 bye, <term> <email>" and texts[5] == rows[5][1]


def test_targets_are_filled_and_repeatable(spark):
    rows = [(i, "w " * (i % 37 + 1), None, "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    docs = odd_documents(spark, rows)
    got = mixing.mix_copies(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_copies(docs.repartition(5)).collect()))
    total = sum(r.size for r in got)
    targets = {r.source: (r.source_size, r.target) for r in got}
    assert abs(sum(t for _, t in targets.values()) - 1.5 * total) < 1e-6 * total
    weights = dict(zip(["a", "b", "c", None], [3, 1, 2, 3]))
    level = max(t / weights[s] for s, (_, t) in targets.items())
    for source, (size, target) in targets.items():
        assert target == pytest.approx(min(2 * size, level * weights[source]))
        taken = sum(r.taken for r in got if r.source == source)
        assert abs(taken - target) <= 37 and all(r.taken <= 2 * r.size for r in got)


def test_mixed_rows_keep_columns(spark):
    docs = odd_documents(spark)
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns and mixed.count() >= len(ROWS) - 4
    assert mixing.mixed_rows(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, pieces.MODEL_FILE), "rb") as file:
        return file.read()


def test_pieces_round_trip(spark, model):
    done = pieces.decode_texts(pieces.encode_texts(odd_documents(spark))).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in done) == sorted((str(r[0]), str(r[1])) for r in ROWS)
    assert {r.doc_id: r.pieces for r in done}[3] is None and {r.doc_id: r.pieces for r in done}[4] == []


def test_pieces_have_the_highest_score(model):
    table = pieces.load_pieces(model)
    score = {table.raw[i].decode(): s for i, s in zip(table.ids.tolist(), table.scores.tolist())}
    words = ["the", "internationally", "Häuser", "naïve", "abcabcabc", "tokenization", "x"]
    for word in words:
        text = " " + word
        best = [0.0] + [float("-inf")] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = max(best[start] + score.get(text[start:end], float("-inf")) for start in range(end))
        ids, counts = pieces.Encoder(table).encode([word])
        assert counts.tolist() == [len(ids)] and pieces.decode(ids.tolist(), table) == word
        assert sum(score[table.raw[i].decode()] for i in ids.tolist()) == best[-1]


def test_documents_are_encoded_and_decoded_by_one_worker(spark, model, capsys):
    done = pieces.encoded_documents(odd_documents(spark))
    done.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    expected = {str(i): None if text is None else hashlib.sha256(text.encode()).hexdigest() for i, text, *_ in ROWS}
    assert {str(r.doc_id): r.decoded_sha256 for r in done.collect()} == expected

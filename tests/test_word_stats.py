"""Word statistics against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from newsmill.operators import words as W
from newsmill.plans import text_stats as T
from tests.oracle import assert_same

CASES = [
    (T.word_count, T.WORD_COUNT_SQL),
    (T.word_count_by_class, T.WORD_COUNT_BY_CLASS_SQL),
    (T.word_rank, T.WORD_RANK_SQL),
    (T.top_words_all, T.TOP_WORDS_ALL_SQL),
    (T.top_words_by_class, T.TOP_WORDS_BY_CLASS_SQL),
    (T.cloud_weights, T.CLOUD_WEIGHTS_SQL),
    (T.vocab_stats, T.VOCAB_STATS_SQL),
    (T.distinctive_words, T.DISTINCTIVE_WORDS_SQL),
    (T.article_keywords, T.ARTICLE_KEYWORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, duck01, job, sql):
    assert_same(job(spark, sf01), duck01, sql, digits=9)


def test_word_rank_is_dense_and_shares_sum_to_one(spark, sf01):
    rows = T.word_rank(spark, sf01).collect()
    ranks = sorted(r["rank"] for r in rows)
    assert ranks == list(range(1, len(rows) + 1))
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9
    by_rank = sorted(rows, key=lambda r: r["rank"])
    assert all(a["n"] >= b["n"] for a, b in zip(by_rank, by_rank[1:]))


def test_words_lean_to_no_class_without_a_difference(spark):
    schema = "fake int, text_tokens array<string>"
    # Made-up articles for the test: one word in all, one in half of each class, one in fake articles only.
    rows = [(1, ["all", "half", "half"]), (1, ["all", "only"]), (0, ["all", "half"]), (0, ["all"])]
    found = {r["word"]: (r["chi2"], r["leaning"]) for r in W.distinctive_words(spark.createDataFrame(rows, schema)).collect()}
    assert found["all"] == found["half"] == (0.0, None)
    assert found["only"][0] > 1 and found["only"][1] == "fake"
    one_class = W.distinctive_words(spark.createDataFrame(rows[:2], schema)).collect()
    assert {(r["chi2"], r["leaning"]) for r in one_class} == {(0.0, None)}

"""Preparation jobs against their reference SQL at sf0.01, and their laws."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from newsmill.functions.text import split_words
from newsmill.plans import prepare as P
from tests.oracle import assert_same

CASES = [
    (P.ingest_labelled_articles, P.INGEST_LABELLED_ARTICLES_SQL),
    (P.stable_article_id, P.STABLE_ARTICLE_ID_SQL),
    (P.clean_labelled_articles, P.CLEAN_LABELLED_ARTICLES_SQL),
    (P.date_quarantine, P.DATE_QUARANTINE_SQL),
    (P.tokenize_articles, P.TOKENIZE_ARTICLES_SQL),
    (P.strip_digits, P.STRIP_DIGITS_SQL),
    (P.date_normalize, P.DATE_NORMALIZE_SQL),
    (P.subject_recode, P.SUBJECT_RECODE_SQL),
    (P.csv_roundtrip, P.CSV_ROUNDTRIP_SQL),
    (P.sink_roundtrip, P.SINK_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, duck01, job, sql):
    assert_same(job(spark, sf01), duck01, sql)


def test_clean_plus_quarantine_is_input(spark, sf01):
    keyed = P.stable_article_id(spark, sf01)
    kept = P.clean_labelled_articles(spark, sf01)
    rejected = P.date_quarantine(spark, sf01)
    assert kept.count() + rejected.count() == keyed.count()
    assert kept.join(rejected, ["id", "copy"]).count() == 0
    assert keyed.groupBy("id", "copy").count().where("count > 1").count() == 0


def test_words_are_the_runs_between_other_characters(spark):
    # Made-up texts for the test.
    texts = ["", "  ", "A1b2 c_d", "\u00c9t\u00e9 na\u00efve--x", "12 34", "Don't\nstop\tU.S. 9/11 _", "\u212a \u0130x", None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", split_words("t").alias("w")).collect()
    for r in found:
        lowered = re.sub("[0-9]+", "", texts[r["i"]] or "").lower()
        assert r["w"] == [w for w in re.split("[^a-z0-9_]+", lowered) if w]

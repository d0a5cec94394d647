"""Cases that small clean tables never show: large word lists, extra columns, missing classes, other settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsmill.functions.dates import date_pieces, utc_day
from newsmill.functions.ranking import global_rank
from newsmill.operators import metrics, words
from newsmill.operators.features import vocabulary
from newsmill.plans import prepare


def test_ranks_run_through_with_extra_columns(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("n"), "id", F.hex("id").alias("text"))
    ranks = global_rank(rows, [F.desc("n"), F.asc("id")], partitions=7)
    assert ranks.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first() == (1, 200_000, 200_000)
    assert vocabulary(rows.select("n", F.col("text").alias("term"), F.col("id").alias("df"))).count() == 200_000


def test_long_stop_word_list_needs_no_keys(spark, monkeypatch):
    docs = spark.createDataFrame([("The cat and the dog",), ("and",), (None,), ("The cat and the dog",)], "t string")
    stop = spark.createDataFrame([("the",), ("and",)], "word string")
    short = words.add_tokens(docs, {"k": "t"}, stop, keys=()).collect()
    monkeypatch.setattr(words, "small_word_list", lambda _: None)
    for keys in ((), ("id", "copy")):
        assert sorted(map(str, words.add_tokens(docs, {"k": "t"}, stop, keys=keys).collect())) == sorted(map(str, short))


def test_areas_without_positives(spark):
    pred = spark.createDataFrame([(0, 0.2), (0, 0.7)], "label int, score double")
    row = metrics.areas(metrics.threshold_points(pred, "score")).first()
    assert (row["auc"], row["aupr"], row["average_precision"]) == (None, None, None)


def test_vocabulary_of_a_class_without_rows(spark):
    toks = spark.createDataFrame([(1, ["a", "b", "a"])], "fake int, text_tokens array<string>")
    found = {r.scope: (r.articles, r.tokens, r.vocabulary) for r in words.vocab_stats(toks).collect()}
    assert found == {"fake": (1, 3, 2), "true": (0, 0, 0), "all": (1, 3, 2)}


def test_number_with_a_final_line_break_is_no_number(spark):
    dates = spark.createDataFrame([("May 3, 2016",), ("May 3, 2016\n",)], "d string").select(date_pieces(F.col("d"))["date"])
    assert [r[0] for r in dates.collect()] == ["2016-05-3", None]


def test_utc_day_in_another_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        day = spark.sql("select timestamp_micros(86400000000 * 10 + 5) as t").select(utc_day("t").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day == "1970-01-11"


def test_results_of_two_folders_stay_readable(spark, sf001, sf01):
    first = prepare.ingest_labelled_articles(spark, sf01)
    second = prepare.ingest_labelled_articles(spark, sf001)
    assert first.count() > second.count() > 0


@pytest.fixture
def points(spark):
    rows = [(i, 1, i % 2, float(i % 2) + (i * 37 % 11) / 8, i % 5) for i in range(200)]
    from pyspark.ml.feature import VectorAssembler

    table = spark.createDataFrame(rows, "id long, copy int, fake int, x double, fold int")
    return VectorAssembler(inputCols=["x"], outputCol="features").transform(table)

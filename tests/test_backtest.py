"""Models tested over time, and feature vectors over vocabularies that are too long to send to every task."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from newsmill.operators import features as FT
from newsmill.operators.backtest import History
from newsmill.operators.vectors import ArticleVectors
from newsmill.plans import inputs
from newsmill.plans import models as P
from newsmill.session import table_path

SCHEMA = "id bigint, copy int, fake int, subject string, date string, date_value date, title_tokens array<string>"


def _article(number: int, fake: int, day: dt.date, *words: str):
    return (number, 1, fake, "News", f"{day:%Y-%m}-{day.day}", day, list(words))


# Made-up articles for the test: two quarters of both classes, then one with a new word.
EARLY = [
    _article(1, 1, dt.date(2016, 1, 3), "aliens", "aliens", "vote"),
    _article(2, 0, dt.date(2016, 2, 3), "vote", "budget"),
    _article(3, 1, dt.date(2016, 5, 9), "aliens"),
    _article(4, 0, dt.date(2016, 6, 30)),
]


def _rows(frame):
    return {row["id"]: row["features"] for row in frame.collect()}


def test_later_articles_change_no_earlier_features(spark):
    third = dt.date(2016, 7, 1)
    short = History(spark.createDataFrame([*EARLY, _article(5, 1, third, "vote", "comet")], SCHEMA))
    later = [_article(5, 0, third, "aardvark", "vote"), _article(6, 1, dt.date(2017, 1, 1), "budget", "abacus")]
    long = History(spark.createDataFrame([*EARLY, *later], SCHEMA))
    assert short.testable() == [dt.date(2016, 4, 1), third] and short.articles_before(third) == 4
    for quarter in short.testable():
        assert _rows(short.before(quarter)) == _rows(long.before(quarter))
    # Date parts, then the words and the subject that the first quarter brought; the new word has no slot.
    assert _rows(short.before(third))[1].toArray().tolist() == [2016, 1, 3, 1, 2, 0, 1]
    assert _rows(short.of(third))[5].toArray().tolist() == [2016, 7, 1, 1, 0, 0, 1]


def test_backtest_metrics_follow_predictions(spark, sf01):
    rows = P.classifier_backtest(spark, sf01).collect()
    preds = spark.read.parquet(table_path(spark, "classifier_backtest", "predictions", sf01)).collect()
    articles = inputs.cleaned(spark, sf01, with_keys=False).select("date_value", "fake").collect()
    assert rows and {r["quarter"] for r in rows} == {p["quarter"] for p in preds}
    for row in rows:
        tested = [p for p in preds if p["quarter"] == row["quarter"]]
        assert row["train_articles"] == sum(a["date_value"] < row["quarter"] for a in articles)
        assert row["test_articles"] == len(tested)
        assert math.isclose(row["accuracy"], sum(p["label"] == p["prediction"] for p in tested) / len(tested))
        fake, true = ([p["score"] for p in tested if p["label"] == label] for label in (1, 0))
        if not fake or not true:
            assert row["auc"] is None
            continue
        ahead = np.sign(np.subtract.outer(fake, true))
        assert math.isclose(row["auc"], (1 + ahead.mean()) / 2, abs_tol=1e-9)


def test_long_vocabularies_give_the_same_vectors(spark, sf001, monkeypatch):
    tokens = inputs.tokens(spark, sf001)
    sent = ArticleVectors(tokens)
    monkeypatch.setattr(FT, "MAX_VOCAB", 10)
    joined = ArticleVectors(tokens)
    both = sent.table.select("id", "copy", "title_vec", "text_vec").join(
        joined.table.select("id", "copy", F.col("title_vec").alias("title"), F.col("text_vec").alias("text")), ["id", "copy"]
    ).collect()
    assert len(both) == sent.articles
    assert all(row["title_vec"] == row["title"] and row["text_vec"] == row["text"] for row in both)
    slots = sorted(r["slot"] for r in joined.slot_names("full").collect())
    assert slots == list(range(joined.with_features("full").first()["features"].size))


def test_every_slot_has_a_weight(spark, sf001):
    rows = P.model_coefficients(spark, sf001).collect()
    slots = ArticleVectors(inputs.tokens(spark, sf001)).slot_names("title_subject_date")
    names = {r["slot"]: r["name"] for r in slots.collect()}
    for model in ("logistic", "linear_svm"):
        weights = [r for r in rows if r["model"] == model and r["slot"] is not None]
        assert {r["slot"]: r["name"] for r in weights} == names and len(weights) == len(names)
        ordered = sorted(weights, key=lambda r: (r["weight"], r["slot"]))
        assert [r["rank"] for r in ordered] == list(range(1, len(names) + 1))
        assert [r["name"] for r in rows if r["model"] == model and r["slot"] is None] == ["intercept"]

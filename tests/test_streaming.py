"""Feed streaming jobs: final results against SQL over the whole feed, and restart safety."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from newsmill.operators.clean import recode_subject
from newsmill.operators.words import add_tokens
from newsmill.plans import inputs
from newsmill.sources.feed import FEED_SCHEMA, read_feed
from newsmill.streaming import feed_jobs as S
from tests.oracle import assert_same

CASES = [
    (S.feed_dedup_redeliveries, S.FEED_DEDUP_REDELIVERIES_SQL),
    (S.feed_quarantine, S.FEED_QUARANTINE_SQL),
    (S.feed_upsert_latest, S.FEED_UPSERT_LATEST_SQL),
    (S.feed_outlet_daily_counts, S.FEED_OUTLET_DAILY_COUNTS_SQL),
    (S.feed_word_trends, S.FEED_WORD_TRENDS_SQL),
    (S.feed_correction_log, S.FEED_CORRECTION_LOG_SQL),
    (S.feed_late_arrivals, S.FEED_LATE_ARRIVALS_SQL),
    (S.feed_drift_by_month, S.FEED_DRIFT_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, duck01, job, sql):
    assert_same(job(spark, sf01), duck01, sql)


def test_rerun_neither_loses_nor_repeats(spark, sf01):
    first = sorted(map(tuple, S.feed_dedup_redeliveries(spark, sf01).collect()))
    again = sorted(map(tuple, S.feed_dedup_redeliveries(spark, sf01).collect()))
    assert first == again


def test_classifier_scores_every_clean_version(spark, sf01):
    scores = S.feed_classify_stream(spark, sf01)
    rows = scores.collect()
    job = S.job_folder("feed_classify_stream", sf01)
    assert S._saved_classifier(spark, sf01, job) == S._saved_classifier(spark, sf01, job)
    assert len(rows) == len({(r["feed_id"], r["received_at"]) for r in rows})
    assert all(0.0 <= r["score"] <= 1.0 and r["prediction"] == int(r["score"] >= 0.5) for r in rows)
    share = S.feed_fake_share_by_outlet(spark, sf01).collect()
    assert all(0.0 <= r["share"] <= 1.0 and r["flagged"] <= r["articles"] for r in share)


def test_flag_reasons_add_up_to_the_score(spark, sf01):
    reasons = S.feed_flag_reasons(spark, sf01).collect()
    job = S.job_folder("feed_flag_reasons", sf01)
    table = spark.read.parquet(S._saved_classifier(spark, sf01, job) + "/features").collect()
    features = {(r["block"], r["name"]): r for r in table}
    intercept = features["intercept", "intercept"]["weight"]
    stated = defaultdict(dict)
    for r in reasons:
        stated[r["feed_id"], r["received_at"]][r["block"], r["name"]] = (r["rank"], r["contribution"])
    scores = {(r["feed_id"], r["received_at"]): r for r in S._read_batches(spark, job, "scores", S.SCORE_DDL).collect()}
    versions = read_feed(spark, sf01).dropDuplicates(["feed_id", "received_at"])
    tokens = add_tokens(versions, {"words": "title"}, inputs.core_stopwords(spark, sf01)).withColumn("subject", recode_subject("subject"))
    checked = 0
    for r in tokens.select("feed_id", "received_at", "words", "subject", F.to_date("published_at").alias("day")).collect():
        key = r["feed_id"], r["received_at"]
        if key not in scores:
            assert key not in stated
            continue
        day = r["day"]
        values = Counter(("title", word) for word in r["words"]) + Counter([("subject", r["subject"])])
        values |= {("date", "year"): day.year, ("date", "month"): day.month, ("date", "day"): day.day}
        known = {name: value for name, value in values.items() if name in features}
        margin = intercept + sum(features[name]["weight"] * value for name, value in known.items())
        assert math.isclose(scores[key]["score"], 1 / (1 + math.exp(-margin)), abs_tol=1e-6)
        raised = {name: features[name]["weight"] * (value - features[name]["mean"]) for name, value in known.items()}
        raised = {name: c for name, c in raised.items() if c > 0} if scores[key]["prediction"] else {}
        got = stated.get(key, {})
        assert set(got) == set(raised) and all(math.isclose(got[name][1], c, abs_tol=1e-9) for name, c in raised.items())
        by_rank = [c for _, c in sorted(got.values())]
        assert sorted(rank for rank, _ in got.values()) == list(range(1, len(got) + 1)) and by_rank == sorted(by_rank, reverse=True)
        checked += bool(got)
    assert checked


def _day(number: int) -> dt.datetime:
    return dt.datetime(2017, 3, number, 12)


def test_versions_that_arrive_between_runs_take_their_place(spark, tmp_path):
    """Each run goes on where the one before stopped, also with versions that are older than those it knows."""
    # Made-up feed rows for the test: a first delivery, then a version between the two known ones and a repeated delivery.
    first = (7, "Outlet", _day(1), _day(1), "Title", "text", None)
    last = (7, "Outlet", _day(1), _day(9), "New title", "text", "News")
    between = (7, "Other", None, _day(7), "New title", "text", None)

    def deliver(*rows):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/article_feed.parquet")
        log = {r["received_at"].day: (r["previous_at"].day, r["outlet"], r["changed"]) for r in S.feed_correction_log(spark, str(tmp_path)).collect()}
        return log, [tuple(r)[2:] for r in S.feed_late_arrivals(spark, str(tmp_path)).collect()]

    assert deliver(last, first) == ({9: (1, "Outlet", ["title", "subject"])}, [(2, 1)])
    log, late = deliver(between, first)
    assert log == {7: (1, "Other", ["outlet", "published_at", "title"]), 9: (7, "Outlet", ["outlet", "published_at", "subject"])}
    assert late == [(2, 1)]

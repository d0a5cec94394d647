"""Metric jobs on the stand-in predictions against brute-force SQL (pair counts, per-threshold scans)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsmill.operators import metrics as M
from newsmill.plans import evaluation as P
from tests.oracle import assert_same

CASES = [
    (P.confusion_matrix, P.CONFUSION_MATRIX_SQL),
    (P.class_metrics, P.CLASS_METRICS_SQL),
    (P.weighted_metrics, P.WEIGHTED_METRICS_SQL),
    (P.auc_hard, P.AUC_HARD_SQL),
    (P.auc_score, P.AUC_SCORE_SQL),
    (P.aupr_trapezoid, P.AUPR_TRAPEZOID_SQL),
    (P.average_precision, P.AVERAGE_PRECISION_SQL),
    (P.roc_points, P.ROC_POINTS_SQL),
    (P.pr_points, P.PR_POINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, duck01, job, sql):
    assert_same(job(spark, sf01), duck01, sql, digits=9)


def test_running_counts_do_not_depend_on_buckets(spark):
    rows = [(i % 2, float(i % 37), 0) for i in range(500)] + [(1, 5.0, 1)] * 40
    pred = spark.createDataFrame(rows, "label int, score double, prediction int")
    one = M.areas(M.threshold_points(pred, "score")).collect()
    counts = M.score_counts(pred, "score")
    many = M.running_counts(counts, buckets=2).orderBy("score").collect()
    few = M.running_counts(counts, buckets=200).orderBy("score").collect()
    assert [tuple(r) for r in many] == [tuple(r) for r in few]
    assert 0.0 <= one[0]["auc"] <= 1.0


def test_one_class_gives_null_auc(spark):
    pred = spark.createDataFrame([(1, 0.3, 0), (1, 0.7, 1)], "label int, score double, prediction int")
    row = M.areas(M.threshold_points(pred, "score")).first()
    assert row["negatives"] == 0 and row["auc"] is None
    assert row["average_precision"] == pytest.approx(1.0)

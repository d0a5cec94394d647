"""Laws of the model jobs: clustering, nearest centres, topic mixtures, classifier metrics."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from newsmill.operators import cluster as K
from newsmill.plans import features as FP
from newsmill.plans import inputs
from newsmill.plans import models as P
from newsmill.session import table_path


def test_kmeans_members_are_nearest_to_own_centre(spark, sf01):
    assigned = {(r["id"], r["copy"]): r["cluster"] for r in P.cluster_articles_kmeans(spark, sf01).collect()}
    counts = FP.count_vector_full(spark, sf01).where("field = 'text'").collect()
    vec = defaultdict(dict)
    for r in counts:
        vec[(r["id"], r["copy"])][r["term"]] = float(r["count"])
    members = defaultdict(list)
    for key, c in assigned.items():
        members[c].append(key)
    assert set(members) <= {0, 1, 2, 3}
    centres = {}
    for c, keys in members.items():
        acc = defaultdict(float)
        for k in keys:
            for t, v in vec[k].items():
                acc[t] += v / len(keys)
        centres[c] = acc

    def dist(x, c):
        terms = set(x) | set(c)
        return sum((x.get(t, 0.0) - c.get(t, 0.0)) ** 2 for t in terms)

    for key, c in assigned.items():
        own = dist(vec[key], centres[c])
        for other, centre in centres.items():
            assert own <= dist(vec[key], centre) * (1 + 1e-4) + 1e-9


def test_nearest_centre_matches_brute_force(spark):
    # Made-up long-form counts for the test, with a row without terms.
    counts = spark.createDataFrame(
        [(1, 1, "a", 2), (1, 1, "b", 1), (2, 1, "a", 1), (3, 1, "c", 4), (4, 1, "b", 2), (4, 1, "c", 1)],
        "id bigint, copy int, term string, count bigint",
    )
    members = spark.createDataFrame(
        [(1, 1, "x"), (2, 1, "x"), (3, 1, "y"), (4, 1, "y"), (5, 1, "z")], "id bigint, copy int, subject string"
    )
    got = {r["id"]: (r["center"], r["distance"]) for r in K.nearest_centres(counts, members, "subject", ["y", "x", "z"]).collect()}
    vec = {1: {"a": 2, "b": 1}, 2: {"a": 1}, 3: {"c": 4}, 4: {"b": 2, "c": 1}, 5: {}}
    groups = {"x": [1, 2], "y": [3, 4], "z": [5]}
    centre = {g: {t: sum(vec[i].get(t, 0) for i in ids) / len(ids) for t in "abc"} for g, ids in groups.items()}
    for i, x in vec.items():
        d = {g: sum((x.get(t, 0) - c[t]) ** 2 for t in "abc") for g, c in centre.items()}
        best = min(d.values())
        want = [g for g in ["y", "x", "z"] if abs(d[g] - best) <= 1e-9 * max(best, 1e-300)][0]
        assert got[i][0] == want and math.isclose(got[i][1], best, abs_tol=1e-9)


def _mean(points):
    return [sum(values) / len(points) for values in zip(*points)]


def _distance(x, y):
    return sum((a - b) ** 2 for a, b in zip(x, y))


def test_each_split_leaves_members_on_the_nearer_side(spark):
    # Made-up points for the test: three loose groups, and repeated points that no split can part.
    rng = np.random.default_rng(3)
    points = [[float(v) for v in rng.integers(0, 12, 3) + at] for at in (0, 9, 30) for _ in range(40)] + [[50.0, 50.0, 50.0]] * 9
    rows = spark.createDataFrame([(i, 1, 0, Vectors.dense(p)) for i, p in enumerate(points)], ["id", "copy", "fake", "text_vec"])
    rows = rows.coalesce(1)
    tree = K.SplitTree(rows, 6)
    assert len(tree.parents) == 6
    before = dict.fromkeys(range(len(points)), 0)
    for k in range(2, 7):
        after = {r["id"]: r["cluster"] for r in tree.assigned(k).collect()}
        changed = [i for i in before if before[i] != after[i]]
        parent = tree.parents[k - 1]
        assert changed and {(before[i], after[i]) for i in changed} == {(parent, k - 1)}
        sides = {c: _mean([points[i] for i in after if after[i] == c]) for c in (parent, k - 1)}
        for i in (i for i in before if before[i] == parent):
            other = parent if after[i] == k - 1 else k - 1
            assert _distance(points[i], sides[after[i]]) <= _distance(points[i], sides[other]) + 1e-9
        before = after


def test_equal_members_are_not_split(spark):
    rows = [(i, 1, 0, Vectors.dense([float(i % 2), 1.0])) for i in range(10)]
    frame = spark.createDataFrame(rows, ["id", "copy", "fake", "text_vec"])
    assigned = {r["id"]: r["cluster"] for r in K.bisecting_assign(frame, 5).collect()}
    assert len(set(assigned.values())) == 2 and all(assigned[i] == assigned[i % 2] for i in assigned)
    assert K.bisecting_assign(frame.limit(0), 5).collect() == []


def test_bisecting_sweep_reads_one_tree(spark, sf001):
    rows = P.bisecting_kmeans_sweep(spark, sf001).collect()
    assert [r["k"] for r in rows] == list(range(2, 11))
    assert all(-1 <= r["silhouette"] <= 1 and 1 <= r["clusters"] <= r["k"] for r in rows)


def test_topic_trends_are_means_of_the_mixtures(spark, sf001):
    rows = P.topic_trends_by_month(spark, sf001).collect()
    mixtures = defaultdict(list)
    for r in spark.read.parquet(table_path(spark, "topic_trends_by_month", "doc_topics", sf001)).collect():
        mixtures[r["month"], r["fake"]].append(r["topics"])
    dates = inputs.cleaned(spark, sf001).select(F.trunc("date_value", "month").alias("month"), "fake").groupBy("month", "fake").count().collect()
    assert {(r["month"], r["fake"]): r["count"] for r in dates} == {group: len(held) for group, held in mixtures.items()}
    assert len(rows) == 30 * len(mixtures)
    for r in rows:
        held = mixtures[r["month"], r["fake"]]
        assert r["articles"] == len(held) and math.isclose(r["share"], _mean(held)[r["topic"]], abs_tol=1e-9)


def test_sweep_keeps_no_copies_of_the_vectors(spark, sf001, monkeypatch):
    kept = []
    monkeypatch.setattr(K, "silhouette", lambda assigned, features: kept.append(assigned.storageLevel.useMemory) or 0.5)
    assert [r["k"] for r in P.kmeans_sweep(spark, sf001).collect()] == list(range(2, 11))
    assert kept == [False] * 9


def test_topic_mixtures_sum_to_one(spark, sf01):
    rows = P.lda_doc_topics(spark, sf01).collect()
    assert rows
    for r in rows:
        assert len(r["topics"]) == 30 and abs(sum(r["topics"]) - 1.0) < 1e-6
        assert r["topics"][r["top_topic"]] == max(r["topics"])


def test_classifier_metrics_follow_predictions(spark, sf01):
    metrics = {r["model"]: r for r in P.train_evaluate_classifiers(spark, sf01).collect()}
    assert set(metrics) == {"decision_tree", "logistic", "linear_svm", "random_forest"}
    preds = spark.read.parquet(
        table_path(spark, "train_evaluate_classifiers", "predictions", sf01)
    )
    for model, m in metrics.items():
        rows = preds.where(F.col("model") == model).collect()
        acc = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
        assert math.isclose(m["accuracy"], acc)
        assert all(0.0 <= m[c] <= 1.0 for c in ("accuracy", "precision", "recall", "f1", "auc"))

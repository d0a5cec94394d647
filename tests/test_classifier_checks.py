"""Where the article classifiers fail, and what they rest on."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from newsmill.operators.vectors import ArticleVectors, split_columns
from newsmill.plans import inputs
from newsmill.plans import models as P
from newsmill.session import table_path


def _auc(rows):
    """Share of (fake, true) pairs in which the fake article has the higher score, ties counted half."""
    fake, true = ([r["score"] for r in rows if r["label"] == label] for label in (1, 0))
    if not fake or not true:
        return None
    return sum((f > t) + (f == t) / 2 for f in fake for t in true) / (len(fake) * len(true))


def _same(a, b):
    return a is b is None or math.isclose(a, b, abs_tol=1e-9)


def test_error_slices_follow_predictions(spark, sf001):
    got = {(r["source"], r["slice"], r["value"]): r for r in P.classifier_error_slices(spark, sf001).collect()}
    tokens = inputs.tokens(spark, sf001).select("id", "copy", "subject", "date_value", "text", "text_tokens", *split_columns()).collect()
    train_texts = {r["text"] for r in tokens if r["part"] == "train"}
    slices = {}
    for r in (r for r in tokens if r["part"] == "test"):
        day = r["date_value"]
        text = "none" if not r["text_tokens"] else "seen" if r["text"] in train_texts else "new"
        quarter = f"{day.year:04}-{3 * ((day.month - 1) // 3) + 1:02}-01"
        slices[r["id"], r["copy"]] = (("subject", r["subject"]), ("quarter", quarter), ("text", text))
    groups = defaultdict(list)
    preds = spark.read.parquet(table_path(spark, "classifier_error_slices", "predictions", sf001)).collect()
    assert len(preds) == 10 * len(slices)
    for p in preds:
        for name, value in slices[p["id"], p["copy"]]:
            groups[p["source"], name, value].append(p)
    assert set(got) == set(groups)
    for key, rows in groups.items():
        errors = [(p["label"], p["prediction"]) for p in rows]
        assert tuple(got[key])[3:7] == (len(rows), sum(p["label"] for p in rows), errors.count((0, 1)), errors.count((1, 0)))
        assert _same(got[key]["auc"], _auc(rows))


def test_giveaways_come_from_training_articles_alone(spark, sf001):
    rows = {r["removed"]: r for r in P.classifier_without_giveaways(spark, sf001).collect()}
    words = spark.read.parquet(table_path(spark, "classifier_without_giveaways", "ranked_words", sf001)).orderBy("rank").collect()
    assert [r["rank"] for r in words] == list(range(1, len(words) + 1))
    assert [(-r["chi2"], r["word"]) for r in words] == sorted((-r["chi2"], r["word"]) for r in words)
    train = inputs.tokens(spark, sf001).select("text_tokens", *split_columns()).where(F.col("part") == "train").collect()
    assert {r["word"] for r in words} == {word for r in train for word in r["text_tokens"]}
    assert set(rows) == {n for n in (0, 10, 100, 1000) if n < len(words)}
    preds = spark.read.parquet(table_path(spark, "classifier_without_giveaways", "predictions", sf001)).collect()
    for removed, row in rows.items():
        own = [p for p in preds if p["removed"] == removed]
        assert _same(row["auc"], _auc(own)) and _same(row["accuracy"], sum(p["label"] == p["prediction"] for p in own) / len(own))


def test_passes_of_a_linear_fit_take_few_tasks(spark):
    words = F.array(F.concat(F.lit("w"), (F.col("id") % 17).cast("string")), F.concat(F.lit("w"), (F.col("id") % 5).cast("string")))
    articles = spark.range(2000).select(
        "id", F.lit(0).alias("copy"), (F.col("id") % 2).cast("int").alias("fake"), F.lit("news").alias("subject"),
        F.lit("2017-03-01").alias("date"), words.alias("title_tokens"), words.alias("text_tokens"),
    )
    av = ArticleVectors(articles)
    assert av.table.rdd.getNumPartitions() > 1
    context = spark.sparkContext
    context.setJobGroup("few-tasks", "linear fit")
    P._fit_models(av, "title", ("linear_svm",))
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(i) for job in tracker.getJobIdsForGroup("few-tasks") for i in tracker.getJobInfo(job).stageIds]
    passes = [stage.numTasks for stage in stages if stage and stage.name.startswith("treeAggregate at RDDLossFunction")]
    assert passes and set(passes) == {1}
    av.release()

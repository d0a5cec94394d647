"""Evaluation metrics of binary predictions as grouped aggregates.

Inputs are prediction tables with ``label`` (0/1), ``prediction`` (0/1) and
a numeric score, optionally grouped by key columns (``by``, e.g. the model).
Nothing is collected: curves and areas come from running sums over the
distinct scores of each group. Those running sums are computed bucket by
bucket (buckets cut at approximate score quantiles), then shifted by the
totals of all lower buckets, so a group with very many distinct scores is
spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORE_BUCKETS = 64


def _grid_pairs():
    return F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction")) for a in (0, 1) for b in (0, 1)])


def confusion(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts per (label, prediction) in {0,1} x {0,1}, all four cells present per group."""
    counts = pred.groupBy(*by, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    groups = pred.select(*by).distinct() if by else pred.sparkSession.range(1).select()
    grid = groups.select(*by, F.inline(_grid_pairs()))
    return grid.join(counts, [*by, "label", "prediction"], "left").select(
        *by, "label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def confusion_wide(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group with tn, fp, fn, tp."""
    def cnt(label, prediction):
        return F.count_if((F.col("label") == label) & (F.col("prediction") == prediction)).cast("bigint")

    return pred.groupBy(*by).agg(cnt(0, 0).alias("tn"), cnt(0, 1).alias("fp"), cnt(1, 0).alias("fn"), cnt(1, 1).alias("tp"))


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def _class_values(wide: DataFrame):
    """Per-class precision, recall, f1 columns (class 0 and 1) from tn, fp, fn, tp."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    values = {}
    for c, hit, pred_c, label_c in ((0, tn, tn + fn, tn + fp), (1, tp, tp + fp, tp + fn)):
        p = _ratio(hit, pred_c)
        r = _ratio(hit, label_c)
        values[c] = (p, r, F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r)), label_c)
    total = tn + fp + fn + tp
    accuracy = _ratio(tn + tp, total)
    return values, accuracy, total


def class_metrics(wide: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per class: precision, recall, f1, and accuracy (same on both rows)."""
    values, accuracy, _ = _class_values(wide)
    rows = F.array(*[
        F.struct(F.lit(c).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"), accuracy.alias("accuracy"))
        for c, (p, r, f, _) in values.items()
    ])
    return wide.select(*by, F.inline(rows))


def weighted_columns(wide: DataFrame):
    values, accuracy, total = _class_values(wide)
    def weighted(k):
        return _ratio(sum((values[c][k] * values[c][3] for c in (0, 1)), F.lit(0.0)), total)

    return accuracy, weighted(0), weighted(1), weighted(2)


def weighted_metrics(wide: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label-weighted precision, recall and f1 per group."""
    _, p, r, f = weighted_columns(wide)
    return wide.select(*by, p.alias("weighted_precision"), r.alias("weighted_recall"), f.alias("weighted_f1"))


def score_counts(pred: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per group and distinct score (map-side partial counts)."""
    return pred.groupBy(*by, F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col("label") == 1).cast("bigint").alias("pos"),
        F.count_if(F.col("label") == 0).cast("bigint").alias("neg"),
    )


def running_counts(counts: DataFrame, by: Sequence[str] = (), buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Add cum_pos / cum_neg (rows with score <= this score) and P / N of the group."""
    if not by:
        return running_counts(counts.withColumn("_g", F.lit(0)), ["_g"], buckets).drop("_g")
    qs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*by).agg(
        F.array_distinct(F.percentile_approx("score", qs, 10_000)).alias("_bounds"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    joined = counts.join(F.broadcast(bounds), list(by))
    binned = joined.withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("score")))).drop("_bounds")
    within = Window.partitionBy(*by, "_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    local = binned.select(
        "*", F.sum("pos").over(within).alias("_lp"), F.sum("neg").over(within).alias("_ln")
    )
    totals = binned.groupBy(*by, "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    lower = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket",
        F.coalesce(F.sum("_bp").over(lower), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(lower), F.lit(0)).alias("_on"),
    )
    out = local.join(F.broadcast(offsets), [*by, "_bucket"])
    return out.select(
        *by, "score", "pos", "neg", "P", "N",
        (F.col("_lp") + F.col("_op")).cast("bigint").alias("cum_pos"),
        (F.col("_ln") + F.col("_on")).cast("bigint").alias("cum_neg"),
    )


def threshold_points(pred: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct score t: tp, fp (rows with score >= t), pos, neg at t, P, N."""
    run = running_counts(score_counts(pred, score, by), by)
    return run.select(
        *by, F.col("score").alias("threshold"), "pos", "neg", "P", "N",
        (F.col("P") - F.col("cum_pos") + F.col("pos")).alias("tp"),
        (F.col("N") - F.col("cum_neg") + F.col("neg")).alias("fp"),
    )


def _rate(num, den):
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num / den)


def roc_points(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ROC points (threshold, fpr, tpr) plus a start row (null, 0, 0) per group."""
    curve = points.select(*by, "threshold", _rate(F.col("fp"), F.col("N")).alias("fpr"), _rate(F.col("tp"), F.col("P")).alias("tpr"))
    groups = points.select(*by).distinct() if by else points.sparkSession.range(1).select()
    start = groups.select(*by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return curve.unionByName(start)


def pr_points(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Precision-recall points (threshold, tp, fp, precision, recall) per group."""
    return points.select(
        *by, "threshold", "tp", "fp",
        _rate(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _rate(F.col("tp"), F.col("P")).alias("recall"),
    )


def areas(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: positives, negatives, exact AUC (ties half), trapezoid PR area, step AP."""
    tp, fp, pos, neg, P, N = (F.col(c) for c in ("tp", "fp", "pos", "neg", "P", "N"))
    prev_tp, prev_fp = tp - pos, fp - neg
    precision = tp / (tp + fp)
    prev_precision = F.when(prev_tp + prev_fp == 0, precision).otherwise(prev_tp / (prev_tp + prev_fp))
    recall_step = F.when(P > 0, pos / P)
    neg_below = N - fp
    terms = points.select(
        *by, "P", "N",
        (pos * (neg_below + 0.5 * neg)).alias("_auc"),
        (recall_step * (precision + prev_precision) / 2).alias("_trap"),
        (recall_step * precision).alias("_ap"),
    )
    summed = terms.groupBy(*by).agg(
        F.first("P").alias("positives"), F.first("N").alias("negatives"),
        F.sum("_auc").alias("_auc"), F.sum("_trap").alias("_trap"), F.sum("_ap").alias("_ap"),
    )
    none = F.lit(None).cast("double")
    return summed.select(
        *by, F.col("positives").cast("bigint").alias("positives"), F.col("negatives").cast("bigint").alias("negatives"),
        F.when((F.col("positives") == 0) | (F.col("negatives") == 0), none)
        .otherwise(F.col("_auc") / (F.col("positives") * F.col("negatives"))).alias("auc"),
        F.when(F.col("positives") == 0, none).otherwise(F.col("_trap")).alias("aupr"),
        F.when(F.col("positives") == 0, none).otherwise(F.col("_ap")).alias("average_precision"),
    )


def metrics_report(pred: DataFrame, by: Sequence[str]) -> DataFrame:
    """All held-out metrics per group in grouped passes over one prediction table."""
    wide = confusion_wide(pred, by)
    accuracy, wp, wr, wf = weighted_columns(wide)
    base = wide.select(*by, "tn", "fp", "fn", "tp", accuracy.alias("accuracy"), wp.alias("weighted_precision"),
                       wr.alias("weighted_recall"), wf.alias("weighted_f1"))
    hard = areas(threshold_points(pred, "prediction", by), by).select(
        *by, F.col("auc").alias("auc_hard"), F.col("aupr").alias("aupr_hard")
    )
    soft = areas(threshold_points(pred, "score", by), by).select(
        *by, F.col("auc").alias("auc_score"), F.col("average_precision").alias("ap_score")
    )
    return base.join(hard, list(by), "left").join(soft, list(by), "left").select(
        *by, "tn", "fp", "fn", "tp", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
        "auc_hard", "auc_score", "aupr_hard", "ap_score",
    )

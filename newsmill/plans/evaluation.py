"""Metric jobs on a fixed stand-in prediction table built from the labelled articles.

The stand-in makes every metric exactly checkable without a fitted model:
label = fake, score = number of characters of text modulo 50 (null text
counts 0), prediction = 1 when score >= 25.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.operators import metrics as M
from newsmill.plans import inputs
from newsmill.plans.sql_common import LABELLED, with_clauses


def stand_in_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = inputs.labelled(spark, tables_dir)
    score = (F.char_length(F.coalesce("text", F.lit(""))) % 50).cast("double")
    return labelled.select(
        F.col("fake").alias("label"), score.alias("score"), (score >= 25).cast("int").alias("prediction")
    )


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete 2x2 table of label against prediction."""
    return M.confusion(stand_in_predictions(spark, tables_dir))


def class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and per-class precision, recall and F1."""
    return M.class_metrics(M.confusion_wide(stand_in_predictions(spark, tables_dir)))


def weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-weighted precision, recall and F1."""
    return M.weighted_metrics(M.confusion_wide(stand_in_predictions(spark, tables_dir)))


def auc_hard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve with the 0/1 prediction used as the score."""
    return M.areas(M.threshold_points(stand_in_predictions(spark, tables_dir), "prediction")).select("auc")


def aupr_trapezoid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoid area under the precision-recall curve, on hard predictions and on the score."""
    pred = stand_in_predictions(spark, tables_dir)
    hard = M.areas(M.threshold_points(pred, "prediction")).select(F.lit("hard").alias("input"), F.col("aupr").alias("area"))
    soft = M.areas(M.threshold_points(pred, "score")).select(F.lit("score").alias("input"), F.col("aupr").alias("area"))
    return hard.unionByName(soft)


def auc_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the score, ties counted half."""
    return M.areas(M.threshold_points(stand_in_predictions(spark, tables_dir), "score")).select("positives", "negatives", "auc")


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision as the step sum over thresholds, on the score and on hard predictions."""
    pred = stand_in_predictions(spark, tables_dir)
    out = []
    for name, col in (("score", "score"), ("hard", "prediction")):
        out.append(M.areas(M.threshold_points(pred, col)).select(F.lit(name).alias("input"), "average_precision"))
    return out[0].unionByName(out[1])


def roc_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve of the score, one point per distinct score plus the start point."""
    return M.roc_points(M.threshold_points(stand_in_predictions(spark, tables_dir), "score"))


def pr_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall curve of the score, one point per distinct score."""
    return M.pr_points(M.threshold_points(stand_in_predictions(spark, tables_dir), "score"))


# Reference SQL (DuckDB) of the results above, used by the tests.

_PRED = with_clauses(LABELLED) + """,
pred AS (
  SELECT fake AS label, CAST(length(coalesce(text, '')) % 50 AS DOUBLE) AS score,
         CASE WHEN length(coalesce(text, '')) % 50 >= 25 THEN 1 ELSE 0 END AS prediction
  FROM labelled
),
cm AS (
  SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM pred
),
cls AS (
  SELECT 0 AS class, CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r,
         tn + fp AS support, tn + fp + fn + tp AS total, (tn + tp) / (tn + fp + fn + tp) AS accuracy FROM cm
  UNION ALL
  SELECT 1, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END,
         tp + fn, tn + fp + fn + tp, (tn + tp) / (tn + fp + fn + tp) FROM cm
),
cls_f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM cls)"""


def _pairs_auc(col: str) -> str:
    return f"""
SELECT (SELECT count(*) FROM pred WHERE label = 1) AS positives, (SELECT count(*) FROM pred WHERE label = 0) AS negatives,
  (SELECT (count(*) FILTER (WHERE a.{col} > b.{col}) + 0.5 * count(*) FILTER (WHERE a.{col} = b.{col}))
          / nullif(count(*), 0) FROM pred a, pred b WHERE a.label = 1 AND b.label = 0) AS auc
"""


def _points(col: str) -> str:
    return f"""
pts_{col} AS (
  SELECT t.s AS threshold,
    (SELECT count(*) FROM pred WHERE label = 1 AND {col} >= t.s) AS tp,
    (SELECT count(*) FROM pred WHERE label = 0 AND {col} >= t.s) AS fp,
    (SELECT count(*) FROM pred WHERE label = 1) AS P, (SELECT count(*) FROM pred WHERE label = 0) AS N
  FROM (SELECT DISTINCT CAST({col} AS DOUBLE) AS s FROM pred) t
),
seq_{col} AS (
  SELECT *, tp / (tp + fp) AS prec, tp / nullif(P, 0) AS rec,
    lag(tp / nullif(P, 0), 1, 0.0) OVER (ORDER BY threshold DESC) AS prev_rec,
    lag(tp / (tp + fp)) OVER (ORDER BY threshold DESC) AS prev_prec
  FROM pts_{col}
)"""


CONFUSION_MATRIX_SQL = _PRED + """
SELECT g.label, g.prediction, count(p.label) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, prediction)
LEFT JOIN pred p ON p.label = g.label AND p.prediction = g.prediction GROUP BY g.label, g.prediction
"""

CLASS_METRICS_SQL = _PRED + " SELECT class, p AS precision, r AS recall, f1, accuracy FROM cls_f"

WEIGHTED_METRICS_SQL = _PRED + """
SELECT sum(p * support) / max(total) AS weighted_precision, sum(r * support) / max(total) AS weighted_recall,
       sum(f1 * support) / max(total) AS weighted_f1 FROM cls_f
"""

AUC_HARD_SQL = _PRED + " SELECT auc FROM (" + _pairs_auc("prediction") + ")"

AUC_SCORE_SQL = _PRED + _pairs_auc("score")

AUPR_TRAPEZOID_SQL = _PRED + "," + _points("prediction") + "," + _points("score") + """
SELECT 'hard' AS input, sum((rec - prev_rec) * (prec + coalesce(prev_prec, prec)) / 2) AS area FROM seq_prediction
UNION ALL
SELECT 'score', sum((rec - prev_rec) * (prec + coalesce(prev_prec, prec)) / 2) FROM seq_score
"""

AVERAGE_PRECISION_SQL = _PRED + "," + _points("prediction") + "," + _points("score") + """
SELECT 'hard' AS input, sum((rec - prev_rec) * prec) AS average_precision FROM seq_prediction
UNION ALL
SELECT 'score', sum((rec - prev_rec) * prec) FROM seq_score
"""

ROC_POINTS_SQL = _PRED + "," + _points("score") + """
SELECT threshold, fp / nullif(N, 0) AS fpr, tp / nullif(P, 0) AS tpr FROM pts_score
UNION ALL SELECT NULL, 0.0, 0.0
"""

PR_POINTS_SQL = _PRED + "," + _points("score") + """
SELECT threshold, tp, fp, tp / (tp + fp) AS precision, tp / nullif(P, 0) AS recall FROM pts_score
"""

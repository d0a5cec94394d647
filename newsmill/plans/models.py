"""Model jobs: clustering, topic models and classifiers over the prepared article vectors.

Each job builds one ``ArticleVectors`` table (persisted, sorted by key) and
reuses it for all of its fits. Seeds are fixed, so reruns give the same
rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from newsmill.functions.joins import lookup_join
from newsmill.functions.ranking import global_rank, top_rank
from newsmill.functions.text import drop_words
from newsmill.operators import backtest as B
from newsmill.operators import classify as C
from newsmill.operators import cluster as K
from newsmill.operators import features as FT
from newsmill.operators import metrics as M
from newsmill.operators import topics as T
from newsmill.operators.vectors import FOLDS, ArticleVectors, article_slices
from newsmill.operators.words import distinctive_words, word_counts
from newsmill.plans import inputs
from newsmill.plans.sql_common import KEYED, LABELLED, clean, with_clauses
from newsmill.session import table_path
from newsmill.sources.sinks import write_and_read, write_table

KMEANS_K = 4
BISECTING_K = 5
SWEEP_KS = range(2, 11)
LDA_K = 30
LDA_ITERATIONS = 100
LDA_SWEEP_KS = range(2, 6)
LDA_SWEEP_ITERATIONS = 10
# How many of the most separating words are left out of the features.
GIVEAWAYS = (0, 10, 100, 1000)
# Independent fits of one job run as at most this many concurrent Spark jobs.
FIT_PARALLELISM = 8


def _vectors(spark: SparkSession, tables_dir: str) -> ArticleVectors:
    return ArticleVectors(inputs.tokens(spark, tables_dir))


def _text_counts(av: ArticleVectors) -> DataFrame:
    return FT.term_counts(av.table, "text_tokens")


# Clustering ---------------------------------------------------------------


def cluster_articles_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four k-means clusters of the text term-count vectors; writes sizes and top words too."""
    av = _vectors(spark, tables_dir)
    assigned = K.kmeans_assign(av.table, KMEANS_K, seed=1)
    out = write_and_read(assigned.select("id", "copy", "cluster"), table_path(spark, "cluster_articles_kmeans", "assignments", tables_dir))
    write_table(K.sizes(out.join(av.table.select("id", "copy", "fake"), ["id", "copy"]), "kmeans"),
                table_path(spark, "cluster_articles_kmeans", "sizes", tables_dir))
    write_table(_cluster_top_words(av, out), table_path(spark, "cluster_articles_kmeans", "top_words", tables_dir))
    av.release()
    return out


def cluster_articles_bisecting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five bisecting k-means clusters of the text vectors; writes sizes and top words too."""
    av = _vectors(spark, tables_dir)
    assigned = K.bisecting_assign(av.table, BISECTING_K, seed=1)
    out = write_and_read(assigned.select("id", "copy", "cluster"), table_path(spark, "cluster_articles_bisecting", "assignments", tables_dir))
    write_table(K.sizes(out.join(av.table.select("id", "copy", "fake"), ["id", "copy"]), "bisecting"),
                table_path(spark, "cluster_articles_bisecting", "sizes", tables_dir))
    write_table(_cluster_top_words(av, out), table_path(spark, "cluster_articles_bisecting", "top_words", tables_dir))
    av.release()
    return out


def _cluster_top_words(av: ArticleVectors, assigned: DataFrame) -> DataFrame:
    joined = assigned.select("id", "copy", "cluster").join(av.table.select("id", "copy", "text_tokens"), ["id", "copy"])
    counts = word_counts(joined, by=["cluster"])
    ranked = top_rank(counts, [F.desc("n"), F.asc("word")], 10, by=["cluster"])
    return ranked.select("cluster", F.col("rank").cast("int").alias("rank"), "word", "n")


def kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette and largest cluster of k-means for k = 2..10 on one prepared vector table."""
    av = _vectors(spark, tables_dir)

    def score(k):
        # Finding the nearest centre again is cheap; a kept table would hold a copy of all vectors per fit.
        assigned = K.kmeans_assign(av.table, k, seed=1)
        largest = assigned.groupBy("cluster").count().agg(F.max("count")).first()[0]
        return k, K.silhouette(assigned, "text_vec"), largest

    rows = _fit_concurrently(spark, {k: (lambda k=k: score(k)) for k in SWEEP_KS})
    av.release()
    return spark.createDataFrame([rows[k] for k in SWEEP_KS], "k int, silhouette double, largest_cluster bigint")


def bisecting_kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette and cluster count of bisecting k-means for k = 2..10, read off one tree of splits."""
    av = _vectors(spark, tables_dir)
    tree = K.SplitTree(av.table, max(SWEEP_KS), seed=1)
    tree.table = tree.table.persist()
    scores = _fit_concurrently(spark, {k: (lambda k=k: K.silhouette(tree.assigned(k), "text_vec")) for k in SWEEP_KS})
    tree.table.unpersist()
    av.release()
    rows = [(k, scores[k], min(k, len(tree.parents))) for k in SWEEP_KS]
    return spark.createDataFrame(rows, "k int, silhouette double, clusters int")


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of the grouping by recoded subject on pruned text counts."""
    av = _vectors(spark, tables_dir)
    grouped = av.table.select("subject", "pruned_vec")
    groups = grouped.select("subject").distinct().count()
    sil = K.silhouette(grouped, "pruned_vec", "subject")
    out = spark.createDataFrame([(groups, av.articles, sil)], "groups int, articles bigint, silhouette double")
    av.release()
    return out


def nearest_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest subject centre (mean pruned text vector) of every cleaned article."""
    toks = inputs.tokens(spark, tables_dir).select("id", "copy", "subject", "text_tokens").persist(StorageLevel.MEMORY_AND_DISK)
    articles = toks.count()
    pruned = FT.pruned_terms(FT.term_totals(toks, "text_tokens"), articles).select("term")
    counts = lookup_join(FT.term_counts(toks, "text_tokens"), pruned, "term", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    order = FT.vocab_list(FT.subject_index(toks), "subject", "index")
    return K.nearest_centres(counts, toks.select("id", "copy", "subject"), "subject", order)


def _kmeans_assignment(spark: SparkSession, tables_dir: str) -> tuple[ArticleVectors, DataFrame]:
    av = _vectors(spark, tables_dir)
    assigned = K.kmeans_assign(av.table, KMEANS_K, seed=1).select("id", "copy", "fake", "cluster").persist()
    return av, assigned


def kmeans_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten heaviest terms of each centre of the four-cluster k-means fit."""
    av, assigned = _kmeans_assignment(spark, tables_dir)
    return K.centre_terms(assigned, _text_counts(av), 10)


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per cluster and class for the k-means (k=4) and bisecting (k=5) fits."""
    av = _vectors(spark, tables_dir)
    km = K.sizes(K.kmeans_assign(av.table, KMEANS_K, seed=1), "kmeans")
    bk = K.sizes(K.bisecting_assign(av.table, BISECTING_K, seed=1), "bisecting")
    return km.unionByName(bk)


def top_words_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent text words of each k-means cluster."""
    av, assigned = _kmeans_assignment(spark, tables_dir)
    return _cluster_top_words(av, assigned)


def cluster_token_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned article's text tokens with its k-means cluster."""
    av, assigned = _kmeans_assignment(spark, tables_dir)
    return assigned.select("id", "copy", "cluster").join(
        av.table.select("id", "copy", "text_tokens", "fake"), ["id", "copy"]
    ).select("id", "copy", "cluster", "text_tokens", "fake")


# Topic models ---------------------------------------------------------------


def _pruned_tokens(av: ArticleVectors) -> int:
    pruned = av.table.sparkSession.createDataFrame([(t,) for t in av.pruned_terms], "term string")
    counts = lookup_join(_text_counts(av), pruned, "term", "left_semi")
    return int(counts.agg(F.sum("count")).first()[0] or 0)


def topic_model_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-topic model of pruned text counts: ten leading terms per topic; writes mixtures and bounds."""
    av = _vectors(spark, tables_dir)
    model = T.fit_lda(av.table, LDA_K, LDA_ITERATIONS)
    terms = T.topic_terms(model, av.pruned_terms, 10)
    mixtures = write_and_read(T.doc_topics(model, av.table), table_path(spark, "topic_model_articles", "doc_topics", tables_dir))
    ll, lp = T.fit_stats(model, av.table, mixtures)
    stats = spark.createDataFrame([(LDA_K, ll, lp)], "k int, log_likelihood double, log_perplexity double")
    write_table(stats, table_path(spark, "topic_model_articles", "bounds", tables_dir))
    return write_and_read(terms, table_path(spark, "topic_model_articles", "topic_terms", tables_dir))


def lda_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood and log-perplexity of 10-iteration topic models with 2..5 topics."""
    av = _vectors(spark, tables_dir)
    rows = []
    for k in LDA_SWEEP_KS:
        model = T.fit_lda(av.table, k, LDA_SWEEP_ITERATIONS)
        rows.append((k, *T.fit_stats(model, av.table, T.doc_topics(model, av.table))))
    av.release()
    return spark.createDataFrame(rows, "k int, log_likelihood double, log_perplexity double")


def lda_fit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds of the 30-topic model on its training articles."""
    av = _vectors(spark, tables_dir)
    model = T.fit_lda(av.table, LDA_K, LDA_ITERATIONS)
    ll, lp = T.fit_stats(model, av.table, T.doc_topics(model, av.table))
    row = (LDA_K, len(av.pruned_terms), av.articles, _pruned_tokens(av), ll, lp)
    return spark.createDataFrame(
        [row], "k int, vocab_size int, articles bigint, tokens bigint, log_likelihood double, log_perplexity double"
    )


def lda_doc_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic mixture of every cleaned article under the 30-topic model."""
    av = _vectors(spark, tables_dir)
    model = T.fit_lda(av.table, LDA_K, LDA_ITERATIONS)
    return T.doc_topics(model, av.table)


def topic_trends_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean share of every topic per month and class; writes the mixture per article and the leading terms."""
    av = _vectors(spark, tables_dir)
    model = T.fit_lda(av.table, LDA_K, LDA_ITERATIONS)
    write_table(T.topic_terms(model, av.pruned_terms, 10), table_path(spark, "topic_trends_by_month", "topic_terms", tables_dir))
    month = F.make_date(*[F.get(F.split("date", "-"), i).cast("int") for i in range(2)], F.lit(1)).alias("month")
    dated = T.doc_topics(model, av.table).join(av.table.select("id", "copy", "fake", month), ["id", "copy"])
    mixtures = write_and_read(dated, table_path(spark, "topic_trends_by_month", "doc_topics", tables_dir))
    av.release()
    return T.topic_shares(mixtures, LDA_K, ["month", "fake"])


# Classifiers --------------------------------------------------------------------


def split_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable 70/30 train/test part of every cleaned article from a hash of its id."""
    from newsmill.operators.vectors import split_columns

    clean_rows = inputs.cleaned(spark, tables_dir)
    return clean_rows.select("id", "copy", *split_columns()[:2], "fake")


def fold_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and class counts of each of the five folds of the training articles; writes the fold table."""
    from newsmill.operators.vectors import split_columns

    clean_rows = inputs.cleaned(spark, tables_dir)
    train = clean_rows.select("id", "copy", "fake", *split_columns()).where(F.col("part") == "train")
    write_table(train.select("id", "copy", "fold", "fake"), table_path(spark, "fold_assign", "folds", tables_dir))
    counts = train.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("fake") == 1).alias("fake_count"),
        F.count_if(F.col("fake") == 0).alias("true_count"),
    )
    grid = spark.range(FOLDS).select(F.col("id").cast("int").alias("fold"))
    return grid.join(counts, "fold", "left").select(
        "fold", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "fake_count", "true_count")]
    )


def _fit_concurrently(spark: SparkSession, fits: dict) -> dict:
    """Run independent fits (name -> no-argument callable) as concurrent Spark jobs.

    Each fit is a chain of small jobs; running them side by side keeps the
    cluster busy between one fit's stages, as MLlib's own cross-validation
    does. Seeds are fixed, so the results equal those of sequential fits.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(len(fits), FIT_PARALLELISM))) as pool:
        futures = {k: pool.submit(inheritable_thread_target(spark)(f)) for k, f in fits.items()}
        return {k: fut.result() for k, fut in futures.items()}


def _fit_models(av: ArticleVectors, feature_set: str, models=C.MODEL_NAMES):
    data = av.with_features(feature_set)
    train = data.where(F.col("part") == "train")
    test = data.where(F.col("part") == "test")
    fitted = _fit_concurrently(data.sparkSession, {m: (lambda m=m: C.fit(m, train, av.articles)) for m in models})
    return fitted, test


def _model_predictions(av: ArticleVectors) -> tuple[dict, DataFrame]:
    fitted, test = _fit_models(av, "title_subject_date")
    preds = None
    for m, f in fitted.items():
        part = C.predictions(f, m, test).select(F.lit(m).alias("model"), "*")
        preds = part if preds is None else preds.unionByName(part)
    return fitted, preds


def classifier_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row predictions of the four classifiers with the score used for curves."""
    av = _vectors(spark, tables_dir)
    _, preds = _model_predictions(av)
    return preds.select("model", "id", "copy", "label", "prediction", "score")


def _test_metrics(preds: DataFrame, by: str) -> DataFrame:
    wide = M.confusion_wide(preds, [by])
    per_class = M.class_metrics(wide, [by]).where(F.col("class") == 1)
    auc = M.areas(M.threshold_points(preds, "score", [by]), [by]).select(by, "auc", "average_precision")
    return per_class.join(auc, by)


def train_evaluate_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy, class-1 precision/recall/F1 and AUC of the four classifiers; writes predictions."""
    av = _vectors(spark, tables_dir)
    _, preds = _model_predictions(av)
    preds = write_and_read(preds, table_path(spark, "train_evaluate_classifiers", "predictions", tables_dir))
    out = _test_metrics(preds, "model").select("model", "accuracy", "precision", "recall", "f1", "auc")
    return write_and_read(out, table_path(spark, "train_evaluate_classifiers", "metrics", tables_dir))


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the logistic and linear SVM models by feature name, ranked ascending, plus intercepts."""
    av = _vectors(spark, tables_dir)
    fitted, _ = _fit_models(av, "title_subject_date", ("logistic", "linear_svm"))
    rows = []
    for m, f in fitted.items():
        weights = f.coefficients.toArray()
        order = np.argsort(weights, kind="stable")
        rank = np.empty(len(order), int)
        rank[order] = np.arange(1, len(order) + 1)
        rows.append(pd.DataFrame({"model": m, "slot": np.arange(len(order)), "weight": weights, "rank": rank}))
    slots = spark.createDataFrame(pd.concat(rows), "model string, slot int, weight double, rank int")
    named = slots.join(av.slot_names("title_subject_date"), "slot").select("model", "slot", "name", "weight", "rank")
    intercepts = [(m, None, "intercept", float(f.intercept), None) for m, f in fitted.items()]
    return named.unionByName(spark.createDataFrame(intercepts, named.schema))


def _feature_set_predictions(av: ArticleVectors) -> DataFrame:
    sets = ("title_subject_date", "title", "text", "subject", "date", "full")
    fitted = _fit_concurrently(av.table.sparkSession, {fs: (lambda fs=fs: _fit_models(av, fs, ("linear_svm",))) for fs in sets})
    preds = None
    for fs in sets:
        models, test = fitted[fs]
        part = C.predictions(models["linear_svm"], "linear_svm", test).select(F.lit(fs).alias("feature_set"), "*")
        preds = part if preds is None else preds.unionByName(part)
    return preds


def feature_set_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-row margins of one linear SVM per feature set."""
    av = _vectors(spark, tables_dir)
    return _feature_set_predictions(av).select("feature_set", "id", "copy", "label", "prediction", "score")


def compare_feature_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, AUC and average precision of a linear SVM on each of six feature sets; writes predictions."""
    av = _vectors(spark, tables_dir)
    preds = write_and_read(_feature_set_predictions(av), table_path(spark, "compare_feature_sets", "predictions", tables_dir))
    return _test_metrics(preds, "feature_set").select(
        "feature_set", "accuracy", "auc", F.col("average_precision").alias("average_precision")
    )


def _tagged_predictions(av: ArticleVectors) -> DataFrame:
    """Test predictions of the four classifiers and the six feature sets in one table."""
    columns = ("id", "copy", "label", "prediction", "score")
    fits = {"models": lambda: _model_predictions(av)[1], "sets": lambda: _feature_set_predictions(av)}
    found = _fit_concurrently(av.table.sparkSession, fits)
    return found["models"].select(F.col("model").alias("source"), *columns).unionByName(
        found["sets"].select(F.col("feature_set").alias("source"), *columns)
    )


def model_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All held-out metrics of the four classifiers and six feature sets in grouped passes; writes curves."""
    av = _vectors(spark, tables_dir)
    tagged = write_and_read(_tagged_predictions(av), table_path(spark, "model_metrics_report", "predictions", tables_dir))
    points = M.threshold_points(tagged, "score", ["source"])
    write_table(M.roc_points(points, ["source"]), table_path(spark, "model_metrics_report", "roc_points", tables_dir))
    write_table(M.pr_points(points, ["source"]), table_path(spark, "model_metrics_report", "pr_points", tables_dir))
    return M.metrics_report(tagged, ["source"])


def classifier_error_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors and AUC of every classifier by subject, by quarter and by whether the text was in the training articles."""
    av = _vectors(spark, tables_dir)
    preds = write_and_read(_tagged_predictions(av), table_path(spark, "classifier_error_slices", "predictions", tables_dir))
    by = ["source", "slice", "value"]
    sliced = preds.join(article_slices(inputs.tokens(spark, tables_dir)), ["id", "copy"]).persist(StorageLevel.MEMORY_AND_DISK)
    label, prediction = F.col("label"), F.col("prediction")
    counts = sliced.groupBy(*by).agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(label == 1).alias("fakes"),
        F.count_if((label == 0) & (prediction == 1)).alias("false_positives"),
        F.count_if((label == 1) & (prediction == 0)).alias("false_negatives"),
    )
    auc = M.areas(M.threshold_points(sliced, "score", by), by).select(*by, "auc")
    return counts.join(auc, by)


def classifier_without_giveaways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the text classifier without the words that separate the classes most; writes those words and the predictions."""
    av = _vectors(spark, tables_dir)
    articles = av.table.select("id", "copy", "fake", "part", "text_tokens")
    separating = distinctive_words(articles.where(F.col("part") == "train"))
    ranked = global_rank(separating.select("word", "chi2"), [F.desc("chi2"), F.asc("word")])
    ranked = write_and_read(ranked, table_path(spark, "classifier_without_giveaways", "ranked_words", tables_dir))
    leading = [r["word"] for r in ranked.where(F.col("rank") <= max(GIVEAWAYS)).orderBy("rank").collect()]
    words, slots = ranked.count(), av.text_vocab.count()

    def predict(removed: int) -> DataFrame:
        kept = articles.withColumn("text_tokens", drop_words(F.col("text_tokens"), leading[:removed]))
        data = FT.vocabulary_vectors(kept, "text_tokens", av.text_vocab, slots, "features")
        fitted = C.fit("linear_svm", data.where(F.col("part") == "train"), av.articles)
        return C.predictions(fitted, "linear_svm", data.where(F.col("part") == "test")).select(F.lit(removed).alias("removed"), "*")

    parts = _fit_concurrently(spark, {n: (lambda n=n: predict(n)) for n in GIVEAWAYS if n < words})
    empty = spark.createDataFrame([], "removed int, id bigint, copy int, label int, prediction int, score double")
    path = table_path(spark, "classifier_without_giveaways", "predictions", tables_dir)
    preds = write_and_read(reduce(DataFrame.unionByName, parts.values(), empty), path)
    av.release()
    return _test_metrics(preds, "removed").select("removed", "accuracy", "auc", "average_precision")


def classifier_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and AUC per quarter of a logistic model trained on all earlier articles; writes the predictions."""
    history = B.History(inputs.tokens(spark, tables_dir))

    def predict(quarter):
        train, test = history.before(quarter), history.of(quarter)
        fitted = C.fit("logistic", train, history.articles_before(quarter))
        return C.predictions(fitted, "logistic", test).select(F.lit(quarter).alias("quarter"), "*")

    parts = _fit_concurrently(spark, {q: (lambda q=q: predict(q)) for q in history.testable()})
    empty = spark.createDataFrame([], "quarter date, id bigint, copy int, label int, prediction int, score double")
    path = table_path(spark, "classifier_backtest", "predictions", tables_dir)
    preds = write_and_read(reduce(DataFrame.unionByName, parts.values(), empty), path)
    tested = preds.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("test_articles"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")
    )
    auc = M.areas(M.threshold_points(preds, "score", ["quarter"]), ["quarter"]).select("quarter", "auc")
    trained = spark.createDataFrame([(q, history.articles_before(q)) for q in parts], "quarter date, train_articles bigint")
    return trained.join(tested, "quarter").join(auc, "quarter", "left").select(
        "quarter", "train_articles", "test_articles", "accuracy", "auc"
    )


def cv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean five-fold AUC of every grid point of every classifier (169 points)."""
    av = _vectors(spark, tables_dir)
    train = av.with_features("title_subject_date").where(F.col("part") == "train").persist()
    scores = C.fold_scores(train, C.MODEL_NAMES, FOLDS)
    return _cv_table(spark, scores)


def _cv_table(spark: SparkSession, scores) -> DataFrame:
    by_point: dict[tuple[str, int], list] = {}
    for m, i, f, auc in scores:
        by_point.setdefault((m, i), [None] * FOLDS)[f] = auc
    rows = []
    best: dict[str, tuple[float, int]] = {}
    for (m, i), aucs in by_point.items():
        present = [a for a in aucs if a is not None]
        mean = sum(present) / len(present) if present else None
        rows.append([m, i, aucs, mean])
        if mean is not None and (m not in best or mean > best[m][0] or (mean == best[m][0] and i < best[m][1])):
            best[m] = (mean, i)
    for r in rows:
        r.append(r[0] in best and best[r[0]][1] == r[1])
    return spark.createDataFrame(rows, "model string, point int, fold_aucs array<double>, cv_auc double, best boolean")


def tune_classifiers_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best grid point of each classifier by mean fold AUC, refitted on all training rows, with test AUC."""
    av = _vectors(spark, tables_dir)
    data = av.with_features("title_subject_date")
    train = data.where(F.col("part") == "train").persist()
    test = data.where(F.col("part") == "test")
    report = _cv_table(spark, C.fold_scores(train, C.MODEL_NAMES, FOLDS))
    write_table(report, table_path(spark, "tune_classifiers_cv", "grid_scores", tables_dir))
    rows = []
    for r in report.where("best").collect():
        point = C.grid_points(r["model"])[r["point"]]
        fitted = C.fit(r["model"], train, av.articles, **point)
        fitted.write().overwrite().save(table_path(spark, "tune_classifiers_cv", f"model_{r['model']}", tables_dir))
        auc = M.areas(M.threshold_points(C.predictions(fitted, r["model"], test), "score")).first()["auc"]
        rows.append((r["model"], C.params_text(point), r["cv_auc"], auc))
    return spark.createDataFrame(rows, "model string, params string, cv_auc double, test_auc double")


# Reference SQL (DuckDB) of the results above, used by the tests.

_CLEAN_KEYED = with_clauses(LABELLED, KEYED, clean("keyed", keys=True))


def _md5_bucket(salt: str, buckets: int) -> str:
    return f"CAST(('0x' || substr(md5(CAST(id AS VARCHAR) || '{salt}'), 1, 8))::BIGINT % {buckets} AS INTEGER)"


SPLIT_ASSIGN_SQL = _CLEAN_KEYED + f"""
SELECT id, copy, {_md5_bucket(':42', 100)} AS bucket,
       CASE WHEN {_md5_bucket(':42', 100)} < 70 THEN 'train' ELSE 'test' END AS part, fake
FROM clean
"""

FOLD_ASSIGN_SQL = _CLEAN_KEYED + f""",
train AS (SELECT {_md5_bucket(':fold', 5)} AS fold, fake FROM clean WHERE {_md5_bucket(':42', 100)} < 70)
SELECT g.fold, count(t.fold) AS rows, count(t.fold) FILTER (WHERE t.fake = 1) AS fake_count,
       count(t.fold) FILTER (WHERE t.fake = 0) AS true_count
FROM range(5) g(fold) LEFT JOIN train t ON t.fold = g.fold GROUP BY g.fold
"""

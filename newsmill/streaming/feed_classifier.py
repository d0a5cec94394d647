"""The classifier of feed versions: trained on labelled articles, saved with the weight of every feature.

A saved classifier is a folder with the fitted model and a table of its
features (block, name, slot, weight, mean), plus a row for the intercept. The
table gives the vocabulary to score with and says which features raised a
score; no vocabulary is held by the driver beyond the size that
``newsmill.operators.features`` allows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.dates import utc_day
from newsmill.functions.joins import lookup_join
from newsmill.operators import classify as C
from newsmill.operators import features as FT
from newsmill.operators.clean import recode_subject
from newsmill.operators.vectors import split_columns
from newsmill.operators.words import add_tokens
from newsmill.sources.feed import VERSION_KEY

BLOCKS = ("title", "subject", "date")
FLAGGED = 0.5


def _vectors(df: DataFrame, features: DataFrame, keys) -> DataFrame:
    """Add ``features``: title counts, subject and date parts in the slots of the feature table."""
    titles = features.where(F.col("block") == "title").select(F.col("name").alias("term"), "slot")
    subjects = FT.vocab_list(features.where(F.col("block") == "subject"), "name")
    df = FT.vocabulary_vectors(df, "title_tokens", titles, titles.count(), "title_vec", keys)
    return FT.assemble(FT.date_vectors(FT.subject_vectors(df, subjects)), [f"{block}_vec" for block in BLOCKS], "features")


def _feature_means(articles: DataFrame) -> DataFrame:
    """Every feature of the training articles with its slot and its mean over them."""
    rows = articles.count()
    titles = FT.vocabulary(FT.term_totals(articles, "title_tokens")).select(F.col("term").alias("name"), F.col("slot").alias("position"), "n")
    subjects = FT.subject_index(articles).select(F.col("subject").alias("name"), F.col("index").alias("position"), "n")
    sums = articles.agg(*[F.sum(part) for part in FT.DATE_PARTS]).first()
    dates = articles.sparkSession.createDataFrame([*zip(FT.DATE_PARTS, range(len(sums)), sums)], "name string, position int, n bigint")
    named = None
    offset = 0
    for block, part in zip(BLOCKS, (titles, subjects, dates)):
        part = part.select(
            F.lit(block).alias("block"), "name", (F.col("position") + offset).cast("int").alias("slot"), (F.col("n") / F.lit(rows)).alias("mean")
        )
        # A block without names still has one slot, which is never filled.
        offset += max(1, part.count())
        named = part if named is None else named.unionByName(part)
    return named


def train(articles: DataFrame, stopwords: DataFrame, path: str) -> None:
    """Fit the logistic classifier on the training part of the cleaned articles and save it under ``path``."""
    tokens = add_tokens(articles, {"title_tokens": "title"}, stopwords)
    rows = tokens.select("id", "copy", "fake", "subject", "title_tokens", *FT.date_parts(F.col("date")), *split_columns())
    rows = rows.where(F.col("part") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    named = _feature_means(rows).persist(StorageLevel.MEMORY_AND_DISK)
    model = C.estimator("logistic").fit(_vectors(rows, named, FT.KEYS))
    model.write().overwrite().save(f"{path}/model")
    weights = model.coefficients.toArray()
    slots = articles.sparkSession.createDataFrame(pd.DataFrame({"slot": np.arange(len(weights)), "weight": weights}), "slot int, weight double")
    intercept = articles.sparkSession.createDataFrame(
        [("intercept", "intercept", None, float(model.intercept), None)], "block string, name string, slot int, weight double, mean double"
    )
    weighted = lookup_join(named, slots, "slot").select("block", "name", "slot", "weight", "mean")
    weighted.unionByName(intercept).write.mode("overwrite").parquet(f"{path}/features")
    named.unpersist()
    rows.unpersist()


class FeedClassifier:
    """A saved classifier, ready to score feed versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.model = LogisticRegressionModel.load(f"{path}/model")
        self.features = spark.read.parquet(f"{path}/features")

    def scored(self, versions: DataFrame, stopwords: DataFrame) -> DataFrame:
        """Add title tokens, date parts, ``score`` (probability of a fake article) and ``prediction`` to clean versions."""
        tokens = add_tokens(versions, {"title_tokens": "title"}, stopwords, keys=VERSION_KEY)
        day = utc_day("published_at")
        parts = [part(day).alias(name) for part, name in zip((F.year, F.month, F.dayofmonth), FT.DATE_PARTS)]
        rows = tokens.select(*VERSION_KEY, "outlet", "published_at", recode_subject("subject").alias("subject"), "title_tokens", *parts)
        probability = vector_to_array("probability")[1]
        out = self.model.transform(_vectors(rows, self.features, VERSION_KEY)).withColumn("score", probability)
        return out.select(*rows.columns, "score", (F.col("score") >= FLAGGED).cast("int").alias("prediction"))

    def reasons(self, scored: DataFrame) -> DataFrame:
        """Features that raised the score of each version, with how much more than in an average training article."""
        def entry(block: str, name, value):
            return F.struct(F.lit(block).alias("block"), name.alias("name"), value.cast("double").alias("value"))

        words = F.transform("title_tokens", lambda word: entry("title", word, F.lit(1)))
        others = [entry("subject", F.col("subject"), F.lit(1)), *[entry("date", F.lit(part), F.col(part)) for part in FT.DATE_PARTS]]
        filled = scored.select(*VERSION_KEY, F.inline(F.concat(words, F.array(*others))))
        values = filled.groupBy(*VERSION_KEY, "block", "name").agg(F.sum("value").alias("value")).where(F.col("value") != 0)
        contribution = F.col("weight") * (F.col("value") - F.col("mean"))
        weighted = lookup_join(values, self.features, ["block", "name"])
        return weighted.select(*VERSION_KEY, "block", "name", contribution.alias("contribution")).where(F.col("contribution") > 0)

"""Shared inputs of the jobs, built lazily from a table folder.

Each builder returns a DataFrame plan; nothing runs until a job acts on it.
Jobs that need no article key skip the key step, which saves the shuffle
that numbers repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.operators.clean import clean_articles, with_article_ids
from newsmill.operators.words import token_table
from newsmill.sources.articles import read_labelled, read_stopwords, stopword_words


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_labelled(spark, tables_dir)


def keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_article_ids(labelled(spark, tables_dir))


def cleaned(spark: SparkSession, tables_dir: str, with_keys: bool = True) -> DataFrame:
    base = keyed(spark, tables_dir) if with_keys else labelled(spark, tables_dir)
    return clean_articles(base)


def core_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stopword_words(read_stopwords(spark, tables_dir), "core")


def cloud_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stopword_words(read_stopwords(spark, tables_dir), "cloud")


def tokens(spark: SparkSession, tables_dir: str, with_keys: bool = True) -> DataFrame:
    return token_table(cleaned(spark, tables_dir, with_keys), core_stopwords(spark, tables_dir))

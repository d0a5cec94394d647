"""From raw documents to token ids for training.

Five stages, each on all that the one before kept: drop documents without a
clear language, keep one document of each group of near duplicates, mask
personal data, mix the sources to their target weights, and encode the texts
as SentencePiece ids. Each stage is written as a table before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.llm import language, mixing, near_dedup, personal_data, pieces, words
from newsmill.session import new_run_id, table_path


def clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language that has at least half of their words."""
    model = language.train_language_model(docs.where(~words.held_out(F.col("doc_id"))))
    return language.drop_unclear_languages(docs, model)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: four-word shingles, at most four differing bits."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it replaced by their kind."""
    return personal_data.mask_personal_data(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source gives its target number of words."""
    return mixing.mixed_rows(docs)


def encoded_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    return pieces.encoded_documents(docs)


STAGES = [
    ("language", clear_language),
    ("near_duplicates", one_of_near_duplicates),
    ("personal_data", masked_personal_data),
    ("source_mixing", mixed_sources),
    ("sentencepiece", encoded_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; every run writes to a folder of its own."""
    docs, run_id = words.read_table(spark, sf_dir, "documents"), new_run_id()
    for name, stage in STAGES:
        path = table_path(spark, f"corpus_pipeline/{run_id}", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

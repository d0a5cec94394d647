"""Labelled article sources: fixed schema, label by source, stop-word lists.

Two article files arrive, one per class: articles from outlets judged
unreliable (``fake = 1``) and from a wire service judged reliable
(``fake = 0``). Both carry ``title, text, subject, date`` as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

ARTICLE_COLUMNS = ("title", "text", "subject", "date")
ARTICLE_SCHEMA = StructType([StructField(c, StringType(), True) for c in ARTICLE_COLUMNS])
LABELLED_SCHEMA = StructType(list(ARTICLE_SCHEMA.fields) + [StructField("fake", IntegerType(), True)])

FAKE_SOURCE = "fake_articles"
TRUE_SOURCE = "true_articles"
STOPWORD_TABLE = "stopword_list"

# Stop-word lists are small by nature; above this many words the token filter
# switches from an in-memory set to a distributed anti-join.
STOPWORD_SET_LIMIT = 50_000


class SchemaMismatch(ValueError):
    """A source lacks a required column or holds it with another type."""


def table_location(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, required: StructType, where: str) -> None:
    """Fail when a required column is missing or has another type."""
    present = {f.name: f.dataType for f in found.fields}
    for field in required.fields:
        if field.name not in present:
            raise SchemaMismatch(f"{where}: column {field.name!r} is missing")
        if present[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{where}: column {field.name!r} is {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_articles(spark: SparkSession, path: str, schema: StructType = ARTICLE_SCHEMA) -> DataFrame:
    """Read one article source with the declared schema.

    The file's own schema (parquet footers only) is checked first, so a missing
    or mistyped column fails before any job runs; the scan then uses the
    declared schema, with no inference pass.
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def label_articles(fake: DataFrame, true: DataFrame) -> DataFrame:
    """Union of both sources with the class label; repeated rows stay."""
    cols = list(ARTICLE_COLUMNS)
    return fake.select(*cols, F.lit(1).alias("fake")).unionByName(
        true.select(*cols, F.lit(0).alias("fake"))
    )


def read_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both labelled sources of a table folder as one labelled table."""
    return label_articles(
        read_articles(spark, table_location(tables_dir, FAKE_SOURCE)),
        read_articles(spark, table_location(tables_dir, TRUE_SOURCE)),
    )


def read_source(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    return read_articles(spark, table_location(tables_dir, source))


def read_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_location(tables_dir, STOPWORD_TABLE)).select("word", "list_name")


def stopword_words(stopwords: DataFrame, list_name: str = "core") -> DataFrame:
    return stopwords.where(F.col("list_name") == list_name).select(F.col("word"))


def small_word_list(words: DataFrame, limit: int = STOPWORD_SET_LIMIT) -> list[str] | None:
    """The words of a one-column table when it holds at most ``limit`` rows, else None.

    Only a bounded list is ever brought to the driver: the size is checked
    with a ``limit(limit + 1)`` scan before anything is collected.
    """
    probe = words.limit(limit + 1).collect()
    if len(probe) > limit:
        return None
    return sorted({r[0] for r in probe if r[0] is not None})

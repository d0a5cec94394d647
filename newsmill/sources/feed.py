"""The article feed: declared schema, batch and streaming readers, and version rules.

A version of an article is identified by (feed_id, received_at); rows equal
in these are re-deliveries of the same version. A version fails analysis
checks in this order: title null, text null or blank, subject null,
published_at null, late (received more than three days after the end of the
UTC publication day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from newsmill.sources.articles import check_schema, table_location

FEED_TABLE = "article_feed"
FEED_SCHEMA = StructType([
    StructField("feed_id", LongType(), True),
    StructField("outlet", StringType(), True),
    StructField("published_at", TimestampType(), True),
    StructField("received_at", TimestampType(), True),
    StructField("title", StringType(), True),
    StructField("text", StringType(), True),
    StructField("subject", StringType(), True),
])
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
VERSION_KEY = ("feed_id", "received_at")
LATE_AFTER_DAYS = 3
BLANK_ONLY = "^[ \\t\\n\\r\\f\\x0B]*$"


def feed_path(tables_dir: str) -> str:
    return table_location(tables_dir, FEED_TABLE)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = feed_path(tables_dir)
    check_schema(spark.read.parquet(path).schema, FEED_SCHEMA, path)
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    return len(listed) == 1 and listed[0]["path"].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])


def stream_feed(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed as a stream with the declared schema (new files are picked up as they land).

    The feed is normally a folder that outlets' files land in; a single file
    is streamed as the only matching file of its folder.
    """
    path = feed_path(tables_dir)
    check_schema(spark.read.parquet(path).schema, FEED_SCHEMA, path)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def is_late(published_at: Column, received_at: Column) -> Column:
    """True when a version came more than ``LATE_AFTER_DAYS`` days after the end of its UTC publication day."""
    days = F.lit(86_400_000_000)
    closes = (F.floor(F.unix_micros(published_at) / days) + 1 + LATE_AFTER_DAYS) * days
    return F.unix_micros(received_at) > closes


def quarantine_reason(df: DataFrame) -> Column:
    """First failing check of a version, null when it passes all."""
    return (
        F.when(F.col("title").isNull(), F.lit("title"))
        .when(F.col("text").isNull() | F.col("text").rlike(BLANK_ONLY), F.lit("text"))
        .when(F.col("subject").isNull(), F.lit("subject"))
        .when(F.col("published_at").isNull(), F.lit("published_at"))
        .when(is_late(F.col("published_at"), F.col("received_at")), F.lit("late"))
    )

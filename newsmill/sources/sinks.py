"""Writing result tables.

``write_table`` replaces a table in place (Spark's overwrite mode).
``publish_version`` writes each run into a new version folder and only then
appends a row naming it to the table's commit log; ``read_latest`` reads the
newest committed version. A run stopped mid-write leaves no commit row, so
readers keep seeing the previous complete table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.session import new_run_id


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a table (replacing an earlier run) and return a scan of what was written."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _version_name() -> str:
    return f"{time.time_ns():020d}-{new_run_id()[:8]}"


def publish_version(df: DataFrame, base: str) -> str:
    """Write ``df`` as a new version under ``base`` and commit it; returns the version."""
    spark = df.sparkSession
    base = base.rstrip("/")
    version = _version_name()
    df.write.mode("errorifexists").parquet(f"{base}/data/{version}")
    rows = spark.read.parquet(f"{base}/data/{version}").count()
    commit = spark.createDataFrame([(version, rows)], "version string, rows bigint")
    commit.coalesce(1).write.mode("append").parquet(f"{base}/commits")
    return version


def latest_version(spark: SparkSession, base: str) -> str | None:
    base = base.rstrip("/")
    try:
        row = spark.read.parquet(f"{base}/commits").agg(F.max("version").alias("v")).first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return row["v"] if row else None


def read_latest(spark: SparkSession, base: str) -> DataFrame:
    version = latest_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no committed version under {base}")
    return spark.read.parquet(f"{base.rstrip('/')}/data/{version}")

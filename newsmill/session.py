"""Where jobs keep what they write.

Jobs write their result tables and streaming progress under one shared work
folder. It is taken from the session: ``newsmill.work.dir`` when set,
otherwise a ``newsmill`` folder inside ``spark.checkpoint.dir``, the folder
the cluster shares for reliable checkpoints. Nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "newsmill.work.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "no shared folder for checkpoints: set spark.checkpoint.dir "
        f"or {WORK_DIR_CONF} on the session"
    )


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write into the shared checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))


def work_dir(spark: SparkSession) -> str:
    """Root folder of the tables and progress files the jobs write."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/newsmill"


def table_path(spark: SparkSession, job: str, table: str, tables_dir: str | None = None) -> str:
    """Folder of one output table of one job; jobs over different input folders don't share it."""
    if tables_dir is not None:
        name = tables_dir.rstrip("/").rsplit("/", 1)[-1]
        job = f"{job}/{name}-{hashlib.md5(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"
    return f"{work_dir(spark)}/{job}/{table}"


def new_run_id() -> str:
    """A unique id for one run, used to name version folders."""
    return uuid.uuid4().hex

"""Preparation jobs: ingest, keys, cleaning, quarantine, tokens, and the row-level steps.

Jobs that the article workflow depends on write their tables under the
session's work folder (see ``newsmill.session``), replacing an earlier run,
and return a scan of what they wrote.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.text import strip_digits as strip_digit_runs
from newsmill.operators.clean import (
    clean_articles,
    normalize_dates,
    recode_subject,
    rejected_articles,
    with_clean_reason,
)
from newsmill.operators.words import token_table
from newsmill.plans import inputs
from newsmill.plans.sql_common import KEYED, LABELLED, RECODE, clean, dated, token_split, with_clauses
from newsmill.session import table_path
from newsmill.sources.articles import LABELLED_SCHEMA
from newsmill.sources.sinks import write_and_read, write_table


def ingest_labelled_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read both sources with the declared schema, label them and write one labelled table."""
    labelled = inputs.labelled(spark, tables_dir)
    return write_and_read(labelled, table_path(spark, "ingest_labelled_articles", "labelled", tables_dir))


def stable_article_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled articles with a content id and a copy number among identical rows."""
    return inputs.keyed(spark, tables_dir)


def clean_labelled_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned table, the rejected rows with reasons and a row-count report.

    The keyed rows are marked once (kept in memory and on disk while both
    tables are written), so the key shuffle and the date reading run once.
    """
    marked = with_clean_reason(inputs.keyed(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = marked.where(F.col("reason").isNull()).select(
            "id", "copy", "title", "text", F.col("subject_recoded").alias("subject"),
            F.col("date_norm").alias("date"), "date_value", "fake",
        )
        rejected = marked.where(F.col("reason").isNotNull()).select(
            "id", "copy", "title", "text", "subject", "date", "fake", "reason"
        )
        clean_out = write_and_read(kept, table_path(spark, "clean_labelled_articles", "clean", tables_dir))
        rejected_out = write_and_read(rejected, table_path(spark, "clean_labelled_articles", "quarantine", tables_dir))
    finally:
        marked.unpersist()
    kept_rows, rejected_rows = clean_out.count(), rejected_out.count()
    report = spark.createDataFrame(
        [(kept_rows + rejected_rows, kept_rows, rejected_rows)], "rows_in bigint, kept bigint, rejected bigint"
    )
    write_table(report, table_path(spark, "clean_labelled_articles", "report", tables_dir))
    return clean_out


def date_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows that cleaning rejects, as read, with the reason."""
    return rejected_articles(inputs.keyed(spark, tables_dir))


def tokenize_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token table of the cleaned articles: title and text tokens per (id, copy)."""
    toks = token_table(inputs.cleaned(spark, tables_dir), inputs.core_stopwords(spark, tables_dir))
    out = toks.select("id", "copy", "title_tokens", "text_tokens", "subject", "date", "fake")
    return write_and_read(out, table_path(spark, "tokenize_articles", "tokens", tables_dir))


def strip_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and texts of the labelled articles with every run of ASCII digits deleted."""
    keyed = inputs.keyed(spark, tables_dir)
    return keyed.select(
        "id", "copy", strip_digit_runs("title").alias("title"), strip_digit_runs("text").alias("text"), "fake"
    )


def date_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text date of every labelled article read into one form and its parts, or nulls."""
    dated_rows = normalize_dates(inputs.keyed(spark, tables_dir))
    return dated_rows.select(
        "id", "copy", F.col("date").alias("date_raw"), "month_name", "year", "month", "day",
        F.col("date_norm").alias("date"), "date_value",
    )


def subject_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject of every labelled article recoded so both sources share subject names."""
    keyed = inputs.keyed(spark, tables_dir)
    return keyed.select("id", "copy", F.col("subject").alias("subject_raw"), recode_subject("subject").alias("subject"), "fake")


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labelled articles as header CSV and read them back with the fixed schema.

    Fields holding a separator, quote or line break are quoted, inner quotes
    doubled; leading and trailing blanks are kept; the reader parses quoted
    line breaks (``multiLine``).
    """
    labelled = inputs.labelled(spark, tables_dir)
    path = table_path(spark, "csv_roundtrip", "labelled_csv", tables_dir)
    (
        labelled.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return (
        spark.read.schema(LABELLED_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def sink_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cleaned articles as a new committed parquet version and read the newest back."""
    from newsmill.sources.sinks import publish_version, read_latest

    base = table_path(spark, "sink_roundtrip", "clean", tables_dir)
    publish_version(clean_articles(inputs.keyed(spark, tables_dir)), base)
    return read_latest(spark, base)


# Reference SQL (DuckDB) of the results above, used by the tests.

INGEST_LABELLED_ARTICLES_SQL = with_clauses(LABELLED) + " SELECT title, text, subject, date, fake FROM labelled"

STABLE_ARTICLE_ID_SQL = with_clauses(LABELLED, KEYED) + " SELECT id, copy, title, text, subject, date, fake FROM keyed"

CLEAN_LABELLED_ARTICLES_SQL = with_clauses(LABELLED, KEYED, clean("keyed", keys=True)) + " SELECT * FROM clean"

DATE_QUARANTINE_SQL = with_clauses(LABELLED, KEYED, dated("keyed")) + """
SELECT id, copy, title, text, subject, date, fake,
       CASE WHEN date_value IS NULL THEN 'bad_date' ELSE 'missing_field' END AS reason
FROM dated
WHERE date_value IS NULL OR title IS NULL OR text IS NULL OR subject IS NULL
"""

STRIP_DIGITS_SQL = with_clauses(LABELLED, KEYED) + """
SELECT id, copy, regexp_replace(title, '[0-9]+', '', 'g') AS title, regexp_replace(text, '[0-9]+', '', 'g') AS text, fake
FROM keyed
"""

DATE_NORMALIZE_SQL = with_clauses(LABELLED, KEYED, dated("keyed")) + """
SELECT id, copy, date AS date_raw,
  CASE WHEN date_value IS NOT NULL THEN ['January','February','March','April','May','June','July','August',
       'September','October','November','December'][_m] END AS month_name,
  CASE WHEN date_value IS NOT NULL THEN _y END AS year,
  CASE WHEN date_value IS NOT NULL THEN _m END AS month,
  CASE WHEN date_value IS NOT NULL THEN _d END AS day,
  CASE WHEN date_value IS NOT NULL THEN CAST(_y AS VARCHAR) || '-' || lpad(CAST(_m AS VARCHAR), 2, '0') || '-' || _p[2] END AS date,
  date_value
FROM dated
"""

SUBJECT_RECODE_SQL = with_clauses(LABELLED, KEYED) + f"""
SELECT id, copy, subject AS subject_raw, {RECODE} AS subject, fake FROM keyed
"""

CSV_ROUNDTRIP_SQL = INGEST_LABELLED_ARTICLES_SQL

SINK_ROUNDTRIP_SQL = CLEAN_LABELLED_ARTICLES_SQL

TOKENIZE_ARTICLES_SQL = with_clauses(
    LABELLED, KEYED, clean("keyed", keys=True),
    " sw AS (SELECT list(word) AS words FROM stopword_list WHERE list_name = 'core')",
) + f"""
SELECT id, copy,
  list_filter({token_split('title')}, lambda w: length(w) > 0 AND NOT list_contains(sw.words, w)) AS title_tokens,
  list_filter({token_split('text')}, lambda w: length(w) > 0 AND NOT list_contains(sw.words, w)) AS text_tokens,
  subject, date, fake
FROM clean, sw
"""

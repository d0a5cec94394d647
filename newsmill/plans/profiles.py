"""Profiling and group-total jobs over the article sources and labelled articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.ranking import top_rank
from newsmill.operators import profile as prof
from newsmill.operators.clean import recode_subject
from newsmill.operators.words import add_tokens
from newsmill.plans import inputs
from newsmill.plans.sql_common import KEYED, LABELLED, RECODE, clean, token_split, with_clauses
from newsmill.sources.articles import ARTICLE_COLUMNS, FAKE_SOURCE, TRUE_SOURCE, read_source

SOURCES = (FAKE_SOURCE, TRUE_SOURCE)


def _tagged_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    fake = read_source(spark, tables_dir, FAKE_SOURCE).withColumn("source", F.lit(FAKE_SOURCE))
    true = read_source(spark, tables_dir, TRUE_SOURCE).withColumn("source", F.lit(TRUE_SOURCE))
    return fake.unionByName(true)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of each source with position, type, row count and non-null count."""
    parts = [prof.column_profile(read_source(spark, tables_dir, s), s, ARTICLE_COLUMNS) for s in SOURCES]
    return parts[0].unionByName(parts[1])


def head_n(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n labelled articles with the smallest (id, copy), text cut to 200 characters."""
    keyed = inputs.keyed(spark, tables_dir)
    top = top_rank(keyed, [F.asc("id"), F.asc("copy")], n)
    return top.select(
        F.col("rank").cast("int").alias("rank"), "id", "copy", "title",
        F.substring("text", 1, 200).alias("text"), "subject", "date", "fake",
    )


def uniqueness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows against distinct titles, texts and whole rows per source."""
    return prof.uniqueness(_tagged_sources(spark, tables_dir))


def subject_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled articles per subject as written, ranked largest first."""
    ranked = prof.ranked_totals(
        inputs.labelled(spark, tables_dir), ["subject"], [F.desc("total"), F.asc_nulls_last("subject")]
    )
    return ranked.select("rank", "subject", "total")


def label_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled articles per class."""
    return inputs.labelled(spark, tables_dir).groupBy("fake").agg(F.count(F.lit(1)).alias("total"))


def subject_label_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per subject and class with fake and true counts beside the total."""
    grouped = inputs.labelled(spark, tables_dir).groupBy("subject", "fake").agg(
        F.count(F.lit(1)).alias("total"), F.sum("fake").cast("bigint").alias("fake_count")
    )
    return grouped.select("subject", "fake", "total", "fake_count", (F.col("total") - F.col("fake_count")).alias("true_count"))


def subject_label_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per subject with true and fake counts side by side."""
    pivoted = inputs.labelled(spark, tables_dir).groupBy("subject").pivot("fake", [0, 1]).agg(F.count(F.lit(1)))
    t, f = F.coalesce(F.col("0"), F.lit(0)), F.coalesce(F.col("1"), F.lit(0))
    return pivoted.select(
        "subject", t.cast("bigint").alias("true_count"), f.cast("bigint").alias("fake_count"), (t + f).cast("bigint").alias("total")
    )


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and blank strings per column, before and after cleaning."""
    cols = [*ARTICLE_COLUMNS, "fake"]
    raw = prof.null_counts(inputs.labelled(spark, tables_dir), "raw", cols)
    cleaned = prof.null_counts(inputs.cleaned(spark, tables_dir, with_keys=False), "clean", cols)
    return raw.unionByName(cleaned)


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of every labelled-article column."""
    return prof.describe(inputs.labelled(spark, tables_dir), [*ARTICLE_COLUMNS, "fake"])


def distinct_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subjects of each source, as written and after the recode."""
    tagged = _tagged_sources(spark, tables_dir)
    both = tagged.select("source", F.inline(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("subject").alias("subject")),
        F.struct(F.lit("recoded").alias("stage"), recode_subject("subject").alias("subject")),
    )))
    return both.distinct()


def subject_totals_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per recoded subject and class, ranked, the table behind the subject bar chart."""
    recoded = inputs.labelled(spark, tables_dir).withColumn("subject", recode_subject("subject"))
    ranked = prof.ranked_totals(
        recoded, ["subject", "fake"], [F.desc("total"), F.asc_nulls_last("subject"), F.asc("fake")]
    )
    return ranked.select("rank", "subject", "fake", "total")


def approx_distinct_profile(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct titles, texts and text words per source in one pass (HyperLogLog++).

    ``rsd`` is the relative standard error of each estimate. Word estimates
    come from the raw rows' text tokens, with no date cleaning.
    """
    tagged = _tagged_sources(spark, tables_dir)
    rows = tagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("title", rsd).cast("double").alias("titles_est"),
        F.approx_count_distinct("text", rsd).cast("double").alias("texts_est"),
    )
    toks = add_tokens(tagged.select("source", "text"), {"_t": "text"}, inputs.core_stopwords(spark, tables_dir), keys=())
    words = toks.select("source", F.explode("_t").alias("w")).groupBy("source").agg(
        F.approx_count_distinct("w", rsd).cast("double").alias("words_est")
    )
    out = rows.join(words, "source", "left").select(
        "source", "rows", "titles_est", "texts_est", F.coalesce("words_est", F.lit(0.0)).alias("words_est")
    )
    return out


# Reference SQL (DuckDB) of the results above, used by the tests.

_SOURCES = """
sources AS (
  SELECT 'fake_articles' AS source, title, text, subject, date FROM fake_articles
  UNION ALL
  SELECT 'true_articles' AS source, title, text, subject, date FROM true_articles
)"""

TABLE_PROFILE_SQL = with_clauses(_SOURCES) + """
SELECT source, p.position, p.column_name, 'string' AS type, rows_ AS rows,
       CASE p.column_name WHEN 'title' THEN nn_title WHEN 'text' THEN nn_text WHEN 'subject' THEN nn_subject ELSE nn_date END AS non_null
FROM (SELECT source, count(*) AS rows_, count(title) AS nn_title, count(text) AS nn_text, count(subject) AS nn_subject,
             count(date) AS nn_date FROM sources GROUP BY source) s,
     (VALUES (1, 'title'), (2, 'text'), (3, 'subject'), (4, 'date')) p(position, column_name)
"""

HEAD_N_SQL = with_clauses(LABELLED, KEYED) + """
SELECT CAST(row_number() OVER (ORDER BY id, copy) AS INTEGER) AS rank, id, copy, title, substring(text, 1, 200) AS text,
       subject, date, fake
FROM keyed ORDER BY id, copy LIMIT 5
"""

UNIQUENESS_PROFILE_SQL = with_clauses(_SOURCES) + """
SELECT source, count(*) AS rows,
  count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS distinct_titles,
  count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) AS distinct_texts,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM sources s2 WHERE s2.source = s.source)) AS distinct_rows
FROM sources s GROUP BY source
"""

SUBJECT_TOTALS_SQL = with_clauses(LABELLED) + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, subject ASC NULLS LAST) AS INTEGER) AS rank, subject, count(*) AS total
FROM labelled GROUP BY subject
"""

LABEL_TOTALS_SQL = with_clauses(LABELLED) + " SELECT fake, count(*) AS total FROM labelled GROUP BY fake"

SUBJECT_LABEL_TOTALS_SQL = with_clauses(LABELLED) + """
SELECT subject, fake, count(*) AS total, sum(fake) AS fake_count, count(*) - sum(fake) AS true_count
FROM labelled GROUP BY subject, fake
"""

SUBJECT_LABEL_PIVOT_SQL = with_clauses(LABELLED) + """
SELECT subject, count(*) FILTER (WHERE fake = 0) AS true_count, count(*) FILTER (WHERE fake = 1) AS fake_count, count(*) AS total
FROM labelled GROUP BY subject
"""

_NULLS_OF = """
SELECT '{stage}' AS stage, c.column_name, count(*) AS rows,
  count(*) FILTER (WHERE CASE c.column_name WHEN 'title' THEN title IS NULL WHEN 'text' THEN text IS NULL
      WHEN 'subject' THEN subject IS NULL WHEN 'date' THEN date IS NULL ELSE fake IS NULL END) AS nulls,
  count(*) FILTER (WHERE CASE c.column_name WHEN 'title' THEN regexp_full_match(title, '[ \\t\\n\\r\\f\\x0B]*')
      WHEN 'text' THEN regexp_full_match(text, '[ \\t\\n\\r\\f\\x0B]*') WHEN 'subject' THEN regexp_full_match(subject, '[ \\t\\n\\r\\f\\x0B]*')
      WHEN 'date' THEN regexp_full_match(date, '[ \\t\\n\\r\\f\\x0B]*') ELSE false END) AS blanks
FROM {source}, (VALUES ('title'), ('text'), ('subject'), ('date'), ('fake')) c(column_name)
GROUP BY c.column_name
"""

NULL_PROFILE_SQL = (
    with_clauses(LABELLED, clean("labelled", keys=False))
    + _NULLS_OF.format(stage="raw", source="labelled")
    + " UNION ALL "
    + _NULLS_OF.format(stage="clean", source="clean")
)

_DESCRIBE_STRING = """
SELECT '{c}' AS column_name, count({c}) AS count,
  avg(CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim({c}) AS DOUBLE) END) AS mean,
  stddev_samp(CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim({c}) AS DOUBLE) END) AS stddev,
  min({c}) AS min, max({c}) AS max
FROM labelled"""

DESCRIBE_COLUMNS_SQL = with_clauses(LABELLED) + " UNION ALL ".join(
    [_DESCRIBE_STRING.format(c=c) for c in ("title", "text", "subject", "date")]
    + ["""
SELECT 'fake', count(fake), avg(fake), stddev_samp(fake), CAST(min(fake) AS VARCHAR), CAST(max(fake) AS VARCHAR) FROM labelled"""]
)

DISTINCT_SUBJECTS_SQL = with_clauses(_SOURCES) + f"""
SELECT DISTINCT source, 'raw' AS stage, subject FROM sources
UNION
SELECT DISTINCT source, 'recoded' AS stage, {RECODE} AS subject FROM sources
"""

SUBJECT_TOTALS_RECODE_SQL = with_clauses(LABELLED) + f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, s ASC NULLS LAST, fake) AS INTEGER) AS rank, s AS subject, fake,
       count(*) AS total
FROM (SELECT {RECODE} AS s, fake FROM labelled) GROUP BY s, fake
"""

# Exact counts; the estimates must lie within 15 % of these.
APPROX_DISTINCT_EXACT_SQL = with_clauses(
    _SOURCES, " sw AS (SELECT list(word) AS words FROM stopword_list WHERE list_name = 'core')"
) + f""",
w AS (
  SELECT source, unnest(list_filter({token_split('coalesce(text, \'\')')},
         lambda x: length(x) > 0 AND NOT list_contains(sw.words, x))) AS word
  FROM sources, sw
)
SELECT s.source, count(*) AS rows, CAST(count(DISTINCT title) AS DOUBLE) AS titles_est,
       CAST(count(DISTINCT text) AS DOUBLE) AS texts_est,
       CAST((SELECT count(DISTINCT word) FROM w WHERE w.source = s.source) AS DOUBLE) AS words_est
FROM sources s GROUP BY s.source
"""

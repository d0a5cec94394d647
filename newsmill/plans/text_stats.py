"""Word statistics jobs over the text tokens of the cleaned articles.

Repeated articles count each time they occur, so only ``article_keywords``,
which reports single articles, needs the article key: the other jobs tokenise
the cleaned rows and aggregate directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.operators import words as W
from newsmill.plans import inputs
from newsmill.plans.sql_common import CLEAN_TEXT_WORDS, CORE_STOPWORDS, KEYED, LABELLED, clean, token_split, with_clauses


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text word of the cleaned articles with its occurrences n and article count df."""
    return W.word_counts(inputs.tokens(spark, tables_dir, with_keys=False)).select("word", "n", "df")


def word_count_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences and article counts separately for fake and true articles."""
    counts = W.word_counts(inputs.tokens(spark, tables_dir, with_keys=False), by=["fake"])
    return counts.select("fake", "word", "n", "df")


def word_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rank-frequency table: every word ranked by n, with its share of all tokens."""
    return W.word_rank(word_count(spark, tables_dir))


def top_words_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent text words, ties broken by the word."""
    return W.top_words(word_count(spark, tables_dir), 10)


def top_words_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent text words within each class."""
    return W.top_words(word_count_by_class(spark, tables_dir), 10, by=["fake"]).select("fake", "rank", "word", "n")


def cloud_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-cloud weights (top 200 after the cloud stop words) for all, fake and true articles."""
    toks = inputs.tokens(spark, tables_dir, with_keys=False)
    by_class = W.word_counts(toks, by=["fake"])
    overall = by_class.groupBy("word").agg(F.sum("n").alias("n"))
    return W.cloud_weights(overall, by_class, inputs.cloud_stopwords(spark, tables_dir), 200)


def vocab_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles, tokens, vocabulary size and empty articles overall and per class."""
    return W.vocab_stats(inputs.tokens(spark, tables_dir, with_keys=False))


def distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly the presence of each text word separates fake from true articles."""
    return W.distinctive_words(inputs.tokens(spark, tables_dir, with_keys=False).select("fake", "text_tokens"))


def article_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each cleaned article apart from the others."""
    return W.article_keywords(inputs.tokens(spark, tables_dir).select("id", "copy", "text_tokens"), 10)


# Reference SQL (DuckDB) of the results above, used by the tests.

WORD_COUNT_SQL = CLEAN_TEXT_WORDS + """
SELECT word, count(*) AS n, count(DISTINCT _r) AS df FROM words GROUP BY word
"""

WORD_COUNT_BY_CLASS_SQL = CLEAN_TEXT_WORDS + """
SELECT fake, word, count(*) AS n, count(DISTINCT _r) AS df FROM words GROUP BY fake, word
"""

WORD_RANK_SQL = CLEAN_TEXT_WORDS + """,
wc AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n, n / sum(n) OVER () AS share FROM wc
"""

TOP_WORDS_ALL_SQL = CLEAN_TEXT_WORDS + """,
wc AS (SELECT word, count(*) AS n FROM words GROUP BY word),
ranked AS (SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n FROM wc)
SELECT rank, word, n FROM ranked WHERE rank <= 10
"""

TOP_WORDS_BY_CLASS_SQL = CLEAN_TEXT_WORDS + """,
wc AS (SELECT fake, word, count(*) AS n FROM words GROUP BY fake, word),
ranked AS (SELECT fake, row_number() OVER (PARTITION BY fake ORDER BY n DESC, word) AS rank, word, n FROM wc)
SELECT fake, rank, word, n FROM ranked WHERE rank <= 10
"""

CLOUD_WEIGHTS_SQL = CLEAN_TEXT_WORDS + """,
wc AS (
  SELECT 'all' AS scope, word, count(*) AS n FROM words GROUP BY word
  UNION ALL
  SELECT CASE fake WHEN 1 THEN 'fake' ELSE 'true' END AS scope, word, count(*) AS n FROM words GROUP BY fake, word
),
kept AS (SELECT * FROM wc WHERE word NOT IN (SELECT lower(word) FROM stopword_list WHERE list_name = 'cloud')),
ranked AS (SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY n DESC, word) AS rank, word, n FROM kept)
SELECT scope, rank, word, n, n / max(n) OVER (PARTITION BY scope) AS weight FROM ranked WHERE rank <= 200
"""

VOCAB_STATS_SQL = CLEAN_TEXT_WORDS + """,
per_art AS (
  SELECT a._r, a.fake, coalesce(c.k, 0) AS k
  FROM numbered a LEFT JOIN (SELECT _r, count(*) AS k FROM words GROUP BY _r) c USING (_r)
),
scoped AS (
  SELECT 'all' AS scope, k FROM per_art
  UNION ALL SELECT CASE fake WHEN 1 THEN 'fake' ELSE 'true' END, k FROM per_art
),
vocab AS (
  SELECT 'all' AS scope, count(DISTINCT word) AS v FROM words
  UNION ALL SELECT CASE fake WHEN 1 THEN 'fake' ELSE 'true' END, count(DISTINCT word) FROM words GROUP BY fake
)
SELECT s.scope, count(*) AS articles, sum(k) AS tokens, coalesce(max(v.v), 0) AS vocabulary,
       count(*) FILTER (WHERE k = 0) AS empty_articles
FROM scoped s LEFT JOIN vocab v USING (scope) GROUP BY s.scope
"""

DISTINCTIVE_WORDS_SQL = CLEAN_TEXT_WORDS + """,
n AS (SELECT count(*) FILTER (WHERE fake = 1)::DOUBLE AS f_all, count(*) FILTER (WHERE fake = 0)::DOUBLE AS t_all FROM numbered),
held AS (
  SELECT word, count(DISTINCT _r) FILTER (WHERE fake = 1) AS f, count(DISTINCT _r) FILTER (WHERE fake = 0) AS t
  FROM words GROUP BY word
),
spread AS (SELECT *, f_all * t_all * (f + t) * (f_all + t_all - f - t) AS s, f * t_all - t * f_all AS ahead FROM held, n)
SELECT word, f AS fake_articles, t AS true_articles, CASE WHEN s = 0 THEN 0 ELSE (f_all + t_all) * ahead * ahead / s END AS chi2,
       CASE WHEN f_all = 0 OR t_all = 0 THEN NULL WHEN ahead > 0 THEN 'fake' WHEN ahead < 0 THEN 'true' END AS leaning
FROM spread
"""

ARTICLE_KEYWORDS_SQL = with_clauses(LABELLED, KEYED, clean("keyed", keys=True)) + f""",
words AS (
  SELECT id, copy, w AS word FROM (SELECT id, copy, unnest({token_split('text')}) AS w FROM clean)
  WHERE length(w) > 0 AND w NOT IN {CORE_STOPWORDS}
),
counts AS (SELECT id, copy, word, count(*) AS n FROM words GROUP BY id, copy, word),
holders AS (SELECT word, count(*) AS df FROM counts GROUP BY word),
scored AS (
  SELECT id, copy, word, n, round(n * ln(((SELECT count(*) FROM clean) + 1.0::DOUBLE) / (df + 1)), 9) AS score
  FROM counts JOIN holders USING (word)
)
SELECT id, copy, CAST(row_number() OVER (PARTITION BY id, copy ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, score
FROM scored QUALIFY rank <= 10
"""

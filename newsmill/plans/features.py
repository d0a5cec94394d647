"""Feature jobs: subject index and one-hot, vocabularies, term counts, slot names, date parts,
the date histogram and the Spearman matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.joins import lookup_join
from newsmill.functions.ranking import global_rank
from newsmill.operators import features as FT
from newsmill.operators import stats
from newsmill.plans import inputs
from newsmill.plans.sql_common import KEYED, LABELLED, clean, token_split, with_clauses
from newsmill.session import table_path
from newsmill.sources.sinks import write_and_read, write_table


def subject_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recoded subjects of the cleaned articles numbered by frequency."""
    return FT.subject_index(inputs.cleaned(spark, tables_dir, with_keys=False))


def subject_onehot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned article's one-hot slot among all subjects."""
    clean_rows = inputs.cleaned(spark, tables_dir)
    return FT.subject_onehot(clean_rows, FT.subject_index(clean_rows))


def _field_counts(toks: DataFrame, vocab_of: dict[str, DataFrame]) -> DataFrame:
    out = None
    for field, vocab in vocab_of.items():
        counts = FT.term_counts(toks, f"{field}_tokens")
        kept = lookup_join(counts, vocab.select("term"), "term", "left_semi")
        part = kept.select("id", "copy", F.lit(field).alias("field"), "term", "count")
        out = part if out is None else out.unionByName(part)
    return out


def count_vector_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-article term counts of title and text tokens over their full vocabularies, long form."""
    toks = inputs.tokens(spark, tables_dir)
    vocabs = {f: FT.vocabulary(FT.term_totals(toks, f"{f}_tokens"), FT.MAX_VOCAB) for f in ("title", "text")}
    return _field_counts(toks, vocabs)


def _pruned(toks: DataFrame) -> DataFrame:
    articles = toks.count()
    return FT.pruned_terms(FT.term_totals(toks, "text_tokens"), articles)


def vocab_pruned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text terms held by at least 1 % and at most 90 % of the cleaned articles."""
    return _pruned(inputs.tokens(spark, tables_dir, with_keys=False)).select("term", "df", "n")


def count_vector_pruned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-article text term counts restricted to the pruned vocabulary, long form."""
    toks = inputs.tokens(spark, tables_dir)
    counts = FT.term_counts(toks, "text_tokens")
    return lookup_join(counts, _pruned(toks).select("term"), "term", "left_semi").select("id", "copy", "term", "count")


def _blocks(toks: DataFrame, clean_rows: DataFrame):
    title_vocab = FT.vocabulary(FT.term_totals(toks, "title_tokens"))
    text_vocab = FT.vocabulary(FT.term_totals(toks, "text_tokens"))
    index = FT.subject_index(clean_rows)
    return title_vocab, text_vocab, index


def article_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the long-form feature table and the slot-to-name table per block."""
    toks = inputs.tokens(spark, tables_dir)
    title_vocab, text_vocab, index = _blocks(toks, toks)
    slots = (
        title_vocab.select(F.lit("title").alias("block"), F.col("term").alias("name"), "slot")
        .unionByName(text_vocab.select(F.lit("text").alias("block"), F.col("term").alias("name"), "slot"))
        .unionByName(index.select(F.lit("subject").alias("block"), F.col("subject").alias("name"), F.col("index").alias("slot")))
        .unionByName(
            spark.createDataFrame([("date", p, i) for i, p in enumerate(FT.DATE_PARTS)], "block string, name string, slot int")
        )
    )
    write_table(slots, table_path(spark, "article_feature_table", "slots", tables_dir))
    rows = FT.feature_rows(toks, title_vocab, text_vocab, index)
    return write_and_read(rows, table_path(spark, "article_feature_table", "features", tables_dir))


def feature_slot_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name of every slot of the 'full', 'pruned' and 'title_subject_date' feature vectors."""
    toks = inputs.tokens(spark, tables_dir, with_keys=False)
    title_vocab, text_vocab, index = _blocks(toks, toks)
    pruned = global_rank(_pruned(toks), [F.desc("n"), F.asc("term")]).select(
        F.col("term").alias("name"), (F.col("rank") - 1).alias("position")
    )
    title = title_vocab.select(F.col("term").alias("name"), F.col("slot").alias("position"))
    text = text_vocab.select(F.col("term").alias("name"), F.col("slot").alias("position"))
    subject = index.select(F.concat(F.lit("subject="), "subject").alias("name"), F.col("index").alias("position"))
    date = spark.createDataFrame([(p, i) for i, p in enumerate(FT.DATE_PARTS)], "name string, position int")
    sets = {
        "full": [("title", title), ("text", text), ("subject", subject), ("date", date)],
        "pruned": [("title", title), ("text", pruned), ("subject", subject), ("date", date)],
        "title_subject_date": [("title", title), ("subject", subject), ("date", date)],
    }
    out = None
    for name, blocks in sets.items():
        part = FT.slot_names(blocks).select(F.lit(name).alias("feature_set"), "slot", "block", "name")
        out = part if out is None else out.unionByName(part)
    return out


def date_parts_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month and day of each cleaned article as a list of doubles."""
    clean_rows = inputs.cleaned(spark, tables_dir)
    parts = F.split("date", "-")
    vec = F.array(*[F.get(parts, i).cast("double") for i in range(3)])
    return clean_rows.select("id", "copy", vec.alias("date_vec"), "subject", "fake")


def date_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned articles per class in 150 equal-width date bins."""
    return stats.date_histogram(inputs.cleaned(spark, tables_dir, with_keys=False), 150)


def spearman_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman correlations between subject indicators, year, month, day and the label."""
    clean_rows = inputs.cleaned(spark, tables_dir, with_keys=False)
    subjects = FT.vocab_list(FT.subject_index(clean_rows), "subject", "index")
    year, month, day = FT.date_parts(F.col("date"))
    variables = [(f"subject={s}", (F.col("subject") == F.lit(s)).cast("double")) for s in subjects]
    variables += [("year", year), ("month", month), ("day", day), ("fake", F.col("fake"))]
    return stats.spearman(clean_rows, variables)


# Reference SQL (DuckDB) of the results above, used by the tests.

_CLEAN_KEYED = with_clauses(LABELLED, KEYED, clean("keyed", keys=True))
_CLEAN_FREE = with_clauses(LABELLED, clean("labelled", keys=False))
_STOP = " sw AS (SELECT list(word) AS words FROM stopword_list WHERE list_name = 'core')"

_TOKENS = with_clauses(LABELLED, KEYED, clean("keyed", keys=True), _STOP) + f""",
toks AS (
  SELECT id, copy, subject, date, fake,
    list_filter({token_split('title')}, lambda w: length(w) > 0 AND NOT list_contains(sw.words, w)) AS title_tokens,
    list_filter({token_split('text')}, lambda w: length(w) > 0 AND NOT list_contains(sw.words, w)) AS text_tokens
  FROM clean, sw
),
title_terms AS (SELECT id, copy, unnest(title_tokens) AS term FROM toks),
text_terms AS (SELECT id, copy, unnest(text_tokens) AS term FROM toks),
n_articles AS (SELECT count(*) AS total FROM toks),
text_df AS (SELECT term, count(DISTINCT (id, copy)) AS df, count(*) AS n FROM text_terms GROUP BY term),
pruned AS (SELECT term, df, n FROM text_df, n_articles a WHERE df * 100 >= a.total AND df * 10 <= a.total * 9)"""

SUBJECT_INDEX_SQL = _CLEAN_FREE + """
SELECT subject, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, subject) - 1 AS INTEGER) AS index
FROM clean GROUP BY subject
"""

SUBJECT_ONEHOT_SQL = _CLEAN_KEYED + """,
idx AS (SELECT subject, CAST(row_number() OVER (ORDER BY count(*) DESC, subject) - 1 AS INTEGER) AS index FROM clean GROUP BY subject)
SELECT id, copy, subject, index AS slot, CAST((SELECT count(*) FROM idx) AS INTEGER) AS size FROM clean JOIN idx USING (subject)
"""

COUNT_VECTOR_FULL_SQL = _TOKENS + """
SELECT id, copy, 'title' AS field, term, count(*) AS count FROM title_terms GROUP BY id, copy, term
UNION ALL
SELECT id, copy, 'text' AS field, term, count(*) AS count FROM text_terms GROUP BY id, copy, term
"""

VOCAB_PRUNED_SQL = _TOKENS + " SELECT term, df, n FROM pruned"

COUNT_VECTOR_PRUNED_SQL = _TOKENS + """
SELECT id, copy, term, count(*) AS count FROM text_terms WHERE term IN (SELECT term FROM pruned) GROUP BY id, copy, term
"""

DATE_PARTS_VECTOR_SQL = _CLEAN_KEYED + """
SELECT id, copy, [CAST(split_part(date, '-', 1) AS DOUBLE), CAST(split_part(date, '-', 2) AS DOUBLE),
                  CAST(split_part(date, '-', 3) AS DOUBLE)] AS date_vec, subject, fake
FROM clean
"""

DATE_HISTOGRAM_SQL = _CLEAN_FREE + """,
d AS (SELECT fake, date_value - DATE '1970-01-01' AS d FROM clean),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM d),
binned AS (
  SELECT fake, CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor(150 * (d - lo) / (hi - lo)) AS INTEGER), 149) END AS bin
  FROM d, b
),
grid AS (SELECT fake, CAST(g.bin AS INTEGER) AS bin FROM (SELECT DISTINCT fake FROM d), range(150) g(bin))
SELECT grid.bin, grid.fake, DATE '1970-01-01' + CAST(lo + floor(grid.bin * (hi - lo) / 150) AS INTEGER) AS bin_start,
       count(binned.bin) AS n
FROM grid CROSS JOIN b LEFT JOIN binned ON binned.bin = grid.bin AND binned.fake = grid.fake
GROUP BY grid.bin, grid.fake, lo, hi
"""

SPEARMAN_MATRIX_SQL = _CLEAN_FREE + """,
r AS (SELECT row_number() OVER () AS _r, * FROM clean),
subj AS (SELECT DISTINCT subject FROM clean),
vars AS (
  SELECT _r, 'subject=' || s.subject AS var, CASE WHEN r.subject = s.subject THEN 1.0 ELSE 0.0 END AS value FROM r, subj s
  UNION ALL SELECT _r, 'year', CAST(split_part(date, '-', 1) AS DOUBLE) FROM r
  UNION ALL SELECT _r, 'month', CAST(split_part(date, '-', 2) AS DOUBLE) FROM r
  UNION ALL SELECT _r, 'day', CAST(split_part(date, '-', 3) AS DOUBLE) FROM r
  UNION ALL SELECT _r, 'fake', CAST(fake AS DOUBLE) FROM r
),
ranked AS (
  SELECT _r, var, (rank() OVER (PARTITION BY var ORDER BY value) * 2 + count(*) OVER (PARTITION BY var, value) - 1) / 2.0 AS k
  FROM vars
),
pairs AS (
  SELECT x.var AS a, y.var AS b, corr(x.k, y.k) AS c, (min(x.k) = max(x.k)) OR (min(y.k) = max(y.k)) AS const
  FROM ranked x JOIN ranked y USING (_r) GROUP BY x.var, y.var
)
SELECT a, b, CASE WHEN const THEN 'NaN'::DOUBLE WHEN a = b THEN 1.0 ELSE c END AS rho FROM pairs
"""

"""Frequent word-set mining over fake articles: baskets, sets, rules and their summaries.

One basket per fake_articles row (repeats kept): the distinct text tokens,
sorted. Sets are frequent at support 0.25 (freq >= ceil(n / 4)); rules have
one-word consequents and confidence >= 0.6.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.operators import patterns as PT
from newsmill.operators.clean import with_article_ids
from newsmill.operators.closed_sets import closed_frequent_sets
from newsmill.operators.set_counts import count_sweep
from newsmill.operators.words import add_tokens
from newsmill.plans import inputs
from newsmill.session import table_path
from newsmill.sources.articles import ARTICLE_COLUMNS, FAKE_SOURCE, read_source
from newsmill.sources.sinks import write_and_read, write_table

SUPPORT_PERCENT = 25
CLOSED_PERCENT = 5
MIN_CONFIDENCE = 0.6


def basket_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    fake = read_source(spark, tables_dir, FAKE_SOURCE).select(*ARTICLE_COLUMNS, F.lit(1).alias("fake"))
    keyed = with_article_ids(fake)
    toks = add_tokens(keyed, {"_t": "text"}, inputs.core_stopwords(spark, tables_dir))
    items = F.array_sort(F.array_distinct("_t"))
    return toks.select("id", "copy", items.alias("items"), F.size(items).cast("int").alias("size"))


class Mining:
    """Baskets, frequent sets and rules at one support, computed once and reused."""

    def __init__(self, spark: SparkSession, tables_dir: str, percent: int = SUPPORT_PERCENT):
        self.baskets = basket_table(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
        self.n = self.baskets.count()
        self.sets = PT.frequent_sets(self.baskets, PT.min_count(percent, self.n)).persist(StorageLevel.MEMORY_AND_DISK)
        self.rules = PT.rules_from_sets(self.sets, self.n, MIN_CONFIDENCE)


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket of distinct sorted text words per fake article."""
    return basket_table(spark, tables_dir)


def mine_fake_word_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the frequent word sets, the rules and the rule predictions; return the sets."""
    m = Mining(spark, tables_dir)
    sets = write_and_read(m.sets, table_path(spark, "mine_fake_word_sets", "itemsets", tables_dir))
    rules = write_and_read(m.rules.drop("freq"), table_path(spark, "mine_fake_word_sets", "rules", tables_dir))
    write_table(PT.rule_predictions(m.baskets, rules), table_path(spark, "mine_fake_word_sets", "rule_predictions", tables_dir))
    return sets


def freq_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent single words and word pairs at support 0.25."""
    return Mining(spark, tables_dir).sets.where(F.col("size") <= 2)


def assoc_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules with one-word consequents and confidence >= 0.6."""
    return Mining(spark, tables_dir).rules.drop("freq")


def rule_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the rules predict for each basket that it does not hold yet."""
    m = Mining(spark, tables_dir)
    return PT.rule_predictions(m.baskets, m.rules)


def rule_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets, frequent sets, largest set size and rules at support 0.25, confidence 0.6."""
    m = Mining(spark, tables_dir)
    sets = m.sets.agg(F.count(F.lit(1)).alias("itemsets"), F.coalesce(F.max("size"), F.lit(0)).cast("int").alias("max_size"))
    rules = m.rules.agg(F.count(F.lit(1)).alias("rules")).first()[0]
    itemsets, max_size = sets.first()
    return spark.createDataFrame(
        [(m.n, itemsets, max_size, rules)], "baskets bigint, itemsets bigint, max_size int, rules bigint"
    )


def rule_consequent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules per consequent word, ranked."""
    return PT.ranked_rule_counts(Mining(spark, tables_dir).rules, "consequent")


def rule_antecedent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules per antecedent word set, ranked."""
    return PT.ranked_rule_counts(Mining(spark, tables_dir).rules, "antecedent")


def top_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent sets whose freq is among the ten largest, ties kept."""
    return PT.top_sets(Mining(spark, tables_dir).sets.select("items", "freq"), 10)


def closed_word_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word sets of at least 5 % of the fake articles that have no superset of equal frequency."""
    table = basket_table(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return closed_frequent_sets(table, PT.min_count(CLOSED_PERCENT, table.count()))


def support_sweep(spark: SparkSession, tables_dir: str, lowest: int = 5, highest: int = 90, step: int = 5) -> DataFrame:
    """Frequent sets and rules at supports lowest%, ..., highest% from one mining pass at the lowest.

    Mining enumerates every frequent set, so the lowest support must be one
    at which the sets can be listed; on article text the count grows
    combinatorially as the support falls.
    """
    m = Mining(spark, tables_dir, percent=lowest)
    return PT.support_sweep(m.sets, m.rules, m.n, range(lowest, highest + 1, step))


def minsup_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact numbers of frequent word sets and rules at supports 5%, 10%, ..., 90%.

    At the lowest supports the sets run into billions, so they are counted
    without being listed (see ``operators.set_counts``); the row at 25%
    agrees with ``rule_count``.
    """
    baskets = basket_table(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    n = baskets.count()
    return count_sweep(baskets, n, range(5, 95, 5), MIN_CONFIDENCE)


# Reference SQL (DuckDB) of the results above, used by the tests.

_BASKETS = """
WITH fk AS (
  SELECT ('0x' || substr(md5(concat_ws(chr(31), '1', coalesce(title, chr(0)), coalesce(text, chr(0)),
           coalesce(subject, chr(0)), coalesce(date, chr(0)))), 1, 15))::BIGINT AS id, text FROM fake_articles
),
keyed AS (SELECT id, row_number() OVER (PARTITION BY id) AS copy, text FROM fk),
sw AS (SELECT list(word) AS words FROM stopword_list WHERE list_name = 'core'),
b AS (
  SELECT id, copy, list_sort(list_distinct(list_filter(
    regexp_split_to_array(lower(regexp_replace(coalesce(text, ''), '[0-9]+', '', 'g')), '[^a-z0-9_]+'),
    lambda w: length(w) > 0 AND NOT list_contains(sw.words, w)))) AS items
  FROM keyed, sw
)"""

BASKETS_SQL = _BASKETS + " SELECT id, copy, items, CAST(len(items) AS INTEGER) AS size FROM b"

FREQ_PAIRS_SQL = _BASKETS + """,
n AS (SELECT count(*) AS n FROM b),
w AS (SELECT id, copy, unnest(items) AS word FROM b),
singles AS (SELECT [word] AS items, 1 AS size, count(*) AS freq FROM w GROUP BY word),
pairs AS (
  SELECT [x.word, y.word] AS items, 2 AS size, count(*) AS freq
  FROM w x JOIN w y ON x.id = y.id AND x.copy = y.copy AND x.word < y.word
  WHERE x.word IN (SELECT items[1] FROM singles, n WHERE freq * 4 >= n.n)
    AND y.word IN (SELECT items[1] FROM singles, n WHERE freq * 4 >= n.n)
  GROUP BY x.word, y.word
)
SELECT items, CAST(size AS INTEGER) AS size, freq FROM (SELECT * FROM singles UNION ALL SELECT * FROM pairs), n
WHERE freq * 4 >= n.n
"""

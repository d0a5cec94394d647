"""Structured Streaming jobs over the article feed.

Every job reads the feed as a stream with the declared schema, drops
re-deliveries with a streaming ``dropDuplicates`` on (feed_id, received_at)
(its state lives in the checkpoint), and hands each micro-batch to a
``foreachBatch`` step that is safe to replay:

* per-row outputs are written to a folder named after the batch id, which a
  replay of the same batch overwrites with the same rows;
* aggregate outputs recompute only the groups the batch touches, from all
  versions seen so far, and publish the merged table as a new committed
  version, so readers always see a complete table.

The checkpoint records which input files and batches are done, so a restart
neither loses nor repeats rows. Jobs run with the ``availableNow`` trigger
(process what has arrived, then stop) and return the final table; run them
again when new feed files land.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsmill.functions.dates import utc_day
from newsmill.functions.ranking import top_rank
from newsmill.operators.words import add_tokens, word_counts, word_drift
from newsmill.plans import inputs
from newsmill.plans.sql_common import CORE_STOPWORDS, LABELLED, clean, token_split, with_clauses
from newsmill.session import new_run_id, table_path
from newsmill.sources.feed import FEED_COLUMNS, VERSION_KEY, is_late, quarantine_reason, stream_feed
from newsmill.sources.sinks import latest_version, publish_version, read_latest
from newsmill.streaming.corrections import CORRECTIONS, corrections
from newsmill.streaming.feed_classifier import FeedClassifier, train

BatchStep = Callable[[DataFrame, int], None]


def job_folder(job: str, tables_dir: str) -> str:
    """Work sub-folder of a streaming job for one input folder, so progress of different feeds never mixes."""
    import hashlib

    return f"{job}/{hashlib.md5(tables_dir.rstrip('/').encode('utf-8')).hexdigest()[:12]}"


def run_feed_stream(spark: SparkSession, tables_dir: str, job: str, step: BatchStep, files_per_batch: int | None = None) -> None:
    """Stream the de-duplicated feed versions through ``step`` until all arrived files are done."""
    _run_stream(spark, stream_feed(spark, tables_dir, files_per_batch).dropDuplicates(list(VERSION_KEY)), job, step)


def _run_stream(spark: SparkSession, rows: DataFrame, job: str, step: BatchStep, mode: str = "append") -> None:
    query = (
        rows.writeStream.outputMode(mode).foreachBatch(step)
        .option("checkpointLocation", table_path(spark, job, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_folder(spark: SparkSession, job: str, table: str, batch_id: int) -> str:
    return f"{table_path(spark, job, table)}/batch={batch_id}"


def _write_batch(df: DataFrame, spark: SparkSession, job: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_folder(spark, job, table, batch_id))


def _read_batches(spark: SparkSession, job: str, table: str, schema: str) -> DataFrame:
    path = table_path(spark, job, table)
    try:
        return spark.read.parquet(path).drop("batch")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


FEED_DDL = (
    "feed_id bigint, outlet string, published_at timestamp, received_at timestamp, "
    "title string, text string, subject string"
)


def _merge_groups(
    spark: SparkSession, job: str, table: str, touched: DataFrame, recomputed: DataFrame, keys: Sequence[str]
) -> None:
    """Replace the rows of the touched groups in the published table and publish the result."""
    base = table_path(spark, job, table)
    if latest_version(spark, base) is None:
        merged = recomputed
    else:
        previous = read_latest(spark, base)
        merged = previous.join(touched, list(keys), "left_anti").unionByName(recomputed)
    publish_version(merged, base)


def _result(spark: SparkSession, job: str, table: str, ddl: str) -> DataFrame:
    base = table_path(spark, job, table)
    if latest_version(spark, base) is None:
        return spark.createDataFrame([], ddl)
    return read_latest(spark, base)


# Per-row jobs ----------------------------------------------------------------


def feed_dedup_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered article version once, re-deliveries dropped."""
    job = job_folder("feed_dedup_redeliveries", tables_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(*FEED_COLUMNS), spark, job, "versions", batch_id)

    run_feed_stream(spark, tables_dir, job, step)
    return _read_batches(spark, job, "versions", FEED_DDL).select(*FEED_COLUMNS)


def _with_reason(batch: DataFrame) -> DataFrame:
    return batch.withColumn("reason", quarantine_reason(batch))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions failing a check, with the first failing check; clean versions go to their own table."""
    job = job_folder("feed_quarantine", tables_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        marked = _with_reason(batch).persist()
        _write_batch(marked.where(F.col("reason").isNull()).drop("reason"), spark, job, "clean", batch_id)
        _write_batch(marked.where(F.col("reason").isNotNull()).select("feed_id", "received_at", "outlet", "reason"),
                     spark, job, "quarantine", batch_id)
        marked.unpersist()

    run_feed_stream(spark, tables_dir, job, step)
    return _read_batches(spark, job, "quarantine", "feed_id bigint, received_at timestamp, outlet string, reason string")


def feed_correction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corrected version of a feed article with the columns that differ from the version before it."""
    job = job_folder("feed_correction_log", tables_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.withColumn("found_in", F.lit(batch_id)), spark, job, "corrections", batch_id)

    _run_stream(spark, corrections(stream_feed(spark, tables_dir)), job, step, "update")
    found = _read_batches(spark, job, "corrections", CORRECTIONS + ", found_in bigint")
    last = found.groupBy("feed_id", "received").agg(F.max_by(F.struct("outlet", "previous", "changed"), "found_in").alias("c"))
    return last.select(
        "feed_id", F.timestamp_micros("received").alias("received_at"), "c.outlet", F.timestamp_micros("c.previous").alias("previous_at"), "c.changed"
    )


def feed_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions per outlet and UTC publication month, and how many of them came too late for the daily counts.

    Every batch writes its own counts, which a replay of the batch replaces; the result is their sum.
    """
    job = job_folder("feed_late_arrivals", tables_dir)
    keys = ("outlet", "month")

    def step(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(F.col("published_at").isNotNull()).withColumn("month", F.trunc(utc_day("published_at"), "month"))
        late = F.count_if(is_late(F.col("published_at"), F.col("received_at")))
        _write_batch(dated.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"), late.alias("late")), spark, job, "counts", batch_id)

    run_feed_stream(spark, tables_dir, job, step)
    counts = _read_batches(spark, job, "counts", "outlet string, month date, versions bigint, late bigint")
    return counts.groupBy(*keys).agg(F.sum("versions").alias("versions"), F.sum("late").alias("late"))


def feed_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's headlines have moved from those of the labelled articles.

    Every batch writes its own counts, which a replay of the batch replaces; the result is made of their sums.
    """
    job = job_folder("feed_drift_by_month", tables_dir)
    stopwords = inputs.core_stopwords(spark, tables_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        clean_versions = _with_reason(batch).where(F.col("reason").isNull())
        month = F.trunc(utc_day("published_at"), "month").alias("month")
        toks = add_tokens(clean_versions, {"tokens": "title"}, stopwords, keys=VERSION_KEY).select(month, "tokens").persist()
        _write_batch(toks.groupBy("month").agg(F.count(F.lit(1)).alias("versions")), spark, job, "versions", batch_id)
        _write_batch(word_counts(toks, "tokens", ["month"]).select("month", "word", "n"), spark, job, "words", batch_id)
        toks.unpersist()

    run_feed_stream(spark, tables_dir, job, step)
    versions = _read_batches(spark, job, "versions", "month date, versions bigint").groupBy("month").agg(F.sum("versions").alias("versions"))
    words = _read_batches(spark, job, "words", "month date, word string, n bigint").groupBy("month", "word").agg(F.sum("n").alias("n"))
    known = word_counts(inputs.tokens(spark, tables_dir, with_keys=False), "title_tokens")
    return versions.join(word_drift(words, known, ["month"]), "month", "left").select(
        "month", "versions", F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"), "unknown_share", "divergence"
    )


# Classifier of feed versions ------------------------------------------------------


def _saved_classifier(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Folder of the job's classifier, trained on the first run only, so that a restart goes on with the same scores."""
    log = table_path(spark, job, "classifiers")
    if latest_version(spark, log) is None:
        path = table_path(spark, job, f"classifier-{new_run_id()}")
        train(inputs.cleaned(spark, tables_dir), inputs.core_stopwords(spark, tables_dir), path)
        publish_version(spark.createDataFrame([(path,)], "path string"), log)
    return read_latest(spark, log).first()["path"]


def _classify(
    spark: SparkSession, tables_dir: str, job: str, extra: Callable[[FeedClassifier, DataFrame, int], None] | None = None
) -> None:
    """Write the scores of all clean versions; ``extra`` also gets the scored versions of each batch."""
    classifier = FeedClassifier(spark, _saved_classifier(spark, tables_dir, job))
    stopwords = inputs.core_stopwords(spark, tables_dir)

    def step(batch: DataFrame, batch_id: int) -> None:
        clean_versions = _with_reason(batch).where(F.col("reason").isNull()).drop("reason")
        scored = classifier.scored(clean_versions, stopwords).persist()
        columns = ("feed_id", "received_at", "outlet", "published_at", "score", "prediction")
        _write_batch(scored.select(*columns), spark, job, "scores", batch_id)
        if extra is not None:
            extra(classifier, scored, batch_id)
        scored.unpersist()

    run_feed_stream(spark, tables_dir, job, step)


SCORE_DDL = "feed_id bigint, received_at timestamp, outlet string, published_at timestamp, score double, prediction int"


def feed_classify_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every clean feed version under the classifier trained on the labelled articles."""
    job = job_folder("feed_classify_stream", tables_dir)
    _classify(spark, tables_dir, job)
    return _read_batches(spark, job, "scores", SCORE_DDL).select("feed_id", "received_at", "score", "prediction")


def feed_fake_share_by_outlet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet and publication month: articles, flagged as fake, share and mean score (latest versions)."""
    job = job_folder("feed_fake_share_by_outlet", tables_dir)
    keys = ("outlet", "month")

    def merge(classifier: FeedClassifier, scored: DataFrame, batch_id: int) -> None:
        scores = _read_batches(spark, job, "scores", SCORE_DDL).withColumn(
            "month", F.trunc(utc_day("published_at"), "month")
        )
        touched_ids = scored.select("feed_id").distinct()
        touched = scores.join(touched_ids, "feed_id", "left_semi").select(*keys).distinct()
        latest = scores.groupBy("feed_id").agg(F.max_by(F.struct("outlet", "month", "score", "prediction"), "received_at").alias("v"))
        rows = latest.select("feed_id", "v.*").join(touched, list(keys), "left_semi")
        recomputed = rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("articles"),
            F.sum("prediction").cast("bigint").alias("flagged"),
            F.avg("score").alias("mean_score"),
        ).select(*keys, "articles", "flagged", (F.col("flagged") / F.col("articles")).alias("share"), "mean_score")
        _merge_groups(spark, job, "shares", touched, recomputed, keys)

    _classify(spark, tables_dir, job, extra=merge)
    return _result(
        spark, job, "shares", "outlet string, month date, articles bigint, flagged bigint, share double, mean_score double"
    ).select("outlet", "month", "articles", "flagged", "share", "mean_score")


def feed_flag_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each version flagged as fake, the features that raised its score, strongest first."""
    job = job_folder("feed_flag_reasons", tables_dir)

    def explain(classifier: FeedClassifier, scored: DataFrame, batch_id: int) -> None:
        found = classifier.reasons(scored.where(F.col("prediction") == 1))
        order = Window.partitionBy(*VERSION_KEY).orderBy(F.desc("contribution"), "block", "name")
        ranked = found.select(*VERSION_KEY, F.row_number().over(order).alias("rank"), "block", "name", "contribution")
        _write_batch(ranked, spark, job, "reasons", batch_id)

    _classify(spark, tables_dir, job, extra=explain)
    return _read_batches(
        spark, job, "reasons", "feed_id bigint, received_at timestamp, rank int, block string, name string, contribution double"
    )


# Aggregate jobs ------------------------------------------------------------------


def _versions_job(spark: SparkSession, tables_dir: str, job: str, merge: BatchStep) -> None:
    def step(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(*FEED_COLUMNS), spark, job, "versions", batch_id)
        merge(batch, batch_id)

    run_feed_stream(spark, tables_dir, job, step)


def feed_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of every feed article with the number of distinct versions seen."""
    job = job_folder("feed_upsert_latest", tables_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        versions = _read_batches(spark, job, "versions", FEED_DDL)
        touched = batch.select("feed_id").distinct()
        recomputed = versions.join(touched, "feed_id", "left_semi").groupBy("feed_id").agg(
            F.max_by(F.struct(*FEED_COLUMNS), "received_at").alias("v"),
            F.count(F.lit(1)).cast("int").alias("versions"),
        ).select("v.*", "versions")
        _merge_groups(spark, job, "latest", touched, recomputed, ["feed_id"])

    _versions_job(spark, tables_dir, job, merge)
    return _result(spark, job, "latest", FEED_DDL + ", versions int")


def feed_outlet_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct articles and versions per outlet and UTC publication day, late rows left out."""
    job = job_folder("feed_outlet_daily_counts", tables_dir)
    keys = ("outlet", "day")

    def counted(df: DataFrame) -> DataFrame:
        ok = df.where(F.col("published_at").isNotNull() & ~is_late(F.col("published_at"), F.col("received_at")))
        return ok.withColumn("day", utc_day("published_at"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        versions = counted(_read_batches(spark, job, "versions", FEED_DDL))
        touched = counted(batch).select(*keys).distinct()
        recomputed = versions.join(touched, list(keys), "left_semi").groupBy(*keys).agg(
            F.count_distinct("feed_id").alias("articles"), F.count(F.lit(1)).alias("versions")
        )
        _merge_groups(spark, job, "daily", touched, recomputed, keys)

    _versions_job(spark, tables_dir, job, merge)
    return _result(spark, job, "daily", "outlet string, day date, articles bigint, versions bigint")


def feed_word_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent title and text words per UTC receive day."""
    job = job_folder("feed_word_trends", tables_dir)
    stopwords = inputs.core_stopwords(spark, tables_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        versions = _read_batches(spark, job, "versions", FEED_DDL).withColumn("day", utc_day("received_at"))
        touched = batch.select(utc_day("received_at").alias("day")).distinct()
        rows = versions.join(touched, "day", "left_semi")
        toks = add_tokens(rows, {"_tt": "title", "_xt": "text"}, stopwords, keys=VERSION_KEY)
        both = toks.select("day", F.concat("_tt", "_xt").alias("tokens"))
        counts = word_counts(both, "tokens", by=["day"])
        ranked = top_rank(counts, [F.desc("n"), F.asc("word")], 10, by=["day"])
        recomputed = ranked.select("day", F.col("rank").cast("int").alias("rank"), "word", "n")
        _merge_groups(spark, job, "trends", touched, recomputed, ["day"])

    _versions_job(spark, tables_dir, job, merge)
    return _result(spark, job, "trends", "day date, rank int, word string, n bigint")


# Reference SQL (DuckDB) of the final results, used by the tests.

_UTC = "timezone('UTC', {c})"
_VERSIONS = """
WITH v AS (
  SELECT DISTINCT ON (feed_id, received_at) feed_id, outlet, timezone('UTC', published_at) AS published_at,
         timezone('UTC', received_at) AS received_at, title, text, subject
  FROM article_feed
)"""
_LATE = "received_at > date_trunc('day', published_at) + INTERVAL 4 DAY"

FEED_DEDUP_REDELIVERIES_SQL = _VERSIONS + " SELECT * FROM v"

FEED_QUARANTINE_SQL = _VERSIONS + f"""
SELECT feed_id, received_at, outlet, reason FROM (
  SELECT *, CASE WHEN title IS NULL THEN 'title'
                 WHEN text IS NULL OR regexp_full_match(text, '[ \\t\\n\\r\\f\\x0B]*') THEN 'text'
                 WHEN subject IS NULL THEN 'subject' WHEN published_at IS NULL THEN 'published_at'
                 WHEN {_LATE} THEN 'late' END AS reason
  FROM v
) WHERE reason IS NOT NULL
"""

FEED_UPSERT_LATEST_SQL = _VERSIONS + """
SELECT feed_id, outlet, published_at, received_at, title, text, subject,
       CAST(count(*) OVER (PARTITION BY feed_id) AS INTEGER) AS versions
FROM v QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY received_at DESC) = 1
"""

FEED_OUTLET_DAILY_COUNTS_SQL = _VERSIONS + f"""
SELECT outlet, CAST(published_at AS DATE) AS day, count(DISTINCT feed_id) AS articles, count(*) AS versions
FROM v WHERE published_at IS NOT NULL AND NOT ({_LATE}) GROUP BY outlet, CAST(published_at AS DATE)
"""

FEED_WORD_TRENDS_SQL = _VERSIONS + """,
sw AS (SELECT list(word) AS words FROM stopword_list WHERE list_name = 'core'),
w AS (
  SELECT CAST(received_at AS DATE) AS day, unnest(list_concat(
    list_filter(regexp_split_to_array(lower(regexp_replace(coalesce(title, ''), '[0-9]+', '', 'g')), '[^a-z0-9_]+'),
                lambda x: length(x) > 0 AND NOT list_contains(sw.words, x)),
    list_filter(regexp_split_to_array(lower(regexp_replace(coalesce(text, ''), '[0-9]+', '', 'g')), '[^a-z0-9_]+'),
                lambda x: length(x) > 0 AND NOT list_contains(sw.words, x)))) AS word
  FROM v, sw
),
c AS (SELECT day, word, count(*) AS n FROM w GROUP BY day, word)
SELECT day, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, word) AS rank FROM c
) WHERE rank <= 10
"""

FEED_CORRECTION_LOG_SQL = _VERSIONS + """,
w AS (
  SELECT *, lag(received_at) OVER o AS previous_at, lag(outlet) OVER o AS _outlet, lag(published_at) OVER o AS _published_at,
         lag(title) OVER o AS _title, lag(text) OVER o AS _text, lag(subject) OVER o AS _subject
  FROM v WINDOW o AS (PARTITION BY feed_id ORDER BY received_at)
)
SELECT feed_id, received_at, outlet, previous_at, list_filter([
  CASE WHEN outlet IS DISTINCT FROM _outlet THEN 'outlet' END,
  CASE WHEN published_at IS DISTINCT FROM _published_at THEN 'published_at' END,
  CASE WHEN title IS DISTINCT FROM _title THEN 'title' END,
  CASE WHEN text IS DISTINCT FROM _text THEN 'text' END,
  CASE WHEN subject IS DISTINCT FROM _subject THEN 'subject' END], lambda c: c IS NOT NULL) AS changed
FROM w WHERE previous_at IS NOT NULL
"""

FEED_LATE_ARRIVALS_SQL = _VERSIONS + f"""
SELECT outlet, CAST(date_trunc('month', published_at) AS DATE) AS month, count(*) AS versions, count(*) FILTER (WHERE {_LATE}) AS late
FROM v WHERE published_at IS NOT NULL GROUP BY ALL
"""

FEED_DRIFT_BY_MONTH_SQL = with_clauses(LABELLED, clean("labelled", keys=False)) + f""",
v AS (
  SELECT DISTINCT ON (feed_id, received_at) timezone('UTC', published_at) AS published_at, timezone('UTC', received_at) AS received_at,
         title, text, subject
  FROM article_feed
),
months AS (
  SELECT CAST(date_trunc('month', published_at) AS DATE) AS month, title FROM v
  WHERE title IS NOT NULL AND text IS NOT NULL AND NOT regexp_full_match(text, '[ \\t\\n\\r\\f\\x0B]*')
    AND subject IS NOT NULL AND published_at IS NOT NULL AND NOT ({_LATE})
),
w AS (
  SELECT month, word, count(*) AS n FROM (SELECT month, unnest({token_split('title')}) AS word FROM months)
  WHERE length(word) > 0 AND word NOT IN {CORE_STOPWORDS} GROUP BY ALL
),
k AS (
  SELECT word, count(*) AS n FROM (SELECT unnest({token_split('title')}) AS word FROM clean)
  WHERE length(word) > 0 AND word NOT IN {CORE_STOPWORDS} GROUP BY ALL
),
shares AS (
  SELECT m.month, coalesce(w.n, 0) / m.tokens AS p, coalesce(k.n, 0) / (SELECT sum(n) FROM k) AS q
  FROM (SELECT month, sum(n) AS tokens FROM w GROUP BY month) m
  CROSS JOIN (SELECT word FROM w UNION SELECT word FROM k) a
  LEFT JOIN w ON w.month = m.month AND w.word = a.word LEFT JOIN k ON k.word = a.word
),
drift AS (
  SELECT month, sum(p) FILTER (WHERE q = 0) AS unknown_share,
         sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2 AS divergence
  FROM shares GROUP BY month
)
SELECT month, versions, coalesce(tokens, 0) AS tokens, CASE WHEN tokens > 0 THEN coalesce(unknown_share, 0) END AS unknown_share, divergence
FROM (SELECT month, count(*) AS versions FROM months GROUP BY month)
LEFT JOIN (SELECT month, CAST(sum(n) AS BIGINT) AS tokens FROM w GROUP BY month) USING (month) LEFT JOIN drift USING (month)
"""

"""Token tables and word statistics: counts, ranks, top words, cloud weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.functions.joins import lookup_join
from newsmill.functions.ranking import global_rank, top_rank
from newsmill.functions.text import drop_words, empty_tokens, split_words
from newsmill.sources.articles import small_word_list


def scope_of_label(col: str = "fake") -> Column:
    """'fake' for label 1, 'true' for label 0."""
    return F.when(F.col(col) == 1, F.lit("fake")).when(F.col(col) == 0, F.lit("true"))


def _remove_by_join(df: DataFrame, keys: Sequence[str], token_cols: Sequence[str], words: DataFrame) -> DataFrame:
    """Stop-word removal for a word list too large to hold in memory.

    Tokens are exploded with their position, anti-joined with the list and
    gathered back per row in their original order.
    """
    out = df
    stop = words.select(F.col("word").alias("_w")).distinct()
    for col in token_cols:
        exploded = df.select(*keys, F.posexplode(col).alias("_pos", "_w"))
        kept = exploded.join(stop, "_w", "left_anti")
        gathered = kept.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_pos", "_w"))).alias("_pw"))
        out = (
            out.join(gathered, list(keys), "left")
            .withColumn(col, F.coalesce(F.transform("_pw", lambda x: x["_w"]), empty_tokens()))
            .drop("_pw")
        )
    return out


def add_tokens(
    df: DataFrame,
    columns: dict[str, str],
    stopwords: DataFrame,
    keys: Sequence[str] = ("id", "copy"),
) -> DataFrame:
    """Add token-list columns (``{new: source}``) with the given stop words removed.

    A bounded stop-word list is applied as an in-memory set inside the
    projection; a larger one is an anti-join by ``keys``, or by row numbers
    where the table has no keys.
    """
    words = small_word_list(stopwords)
    if words is not None:
        return df.select("*", *[drop_words(split_words(src), words).alias(new) for new, src in columns.items()])
    raw = df.select("*", *[split_words(src).alias(new) for new, src in columns.items()])
    if keys and set(keys) <= set(df.columns):
        return _remove_by_join(raw, keys, list(columns), stopwords)
    # Row numbers are persisted, as a second run of the same plan could number the rows differently.
    numbered = raw.withColumn("_row", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    return _remove_by_join(numbered, ["_row"], list(columns), stopwords).drop("_row")


def token_table(clean: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Cleaned articles with ``title_tokens`` and ``text_tokens``."""
    return add_tokens(clean, {"title_tokens": "title", "text_tokens": "text"}, stopwords)


def _occurrences(tokens: Column) -> Column:
    """One struct per token (o=1) and one per distinct token (d=1)."""
    every = F.transform(tokens, lambda w: F.struct(w.alias("word"), F.lit(1).alias("o"), F.lit(0).alias("d")))
    distinct = F.transform(
        F.array_distinct(tokens), lambda w: F.struct(w.alias("word"), F.lit(0).alias("o"), F.lit(1).alias("d"))
    )
    return F.concat(every, distinct)


def word_counts(tokens: DataFrame, col: str = "text_tokens", by: Sequence[str] = ()) -> DataFrame:
    """Per word (and group): n = occurrences, df = rows holding the word.

    One pass over the token lists: each row emits its tokens and its distinct
    tokens, and a single aggregation with map-side partial sums counts both.
    """
    exploded = tokens.select(*by, F.inline(_occurrences(F.col(col))))
    return exploded.groupBy(*by, "word").agg(
        F.sum("o").cast("bigint").alias("n"), F.sum("d").cast("bigint").alias("df")
    )


def word_rank(counts: DataFrame) -> DataFrame:
    """All words by n descending, then word ascending; rank and share of all tokens."""
    total = counts.agg(F.sum("n").alias("_total"))
    ranked = global_rank(counts.select("word", "n"), [F.desc("n"), F.asc("word")])
    return ranked.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("bigint").alias("rank"), "word", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def top_words(counts: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Ranks 1..k by n descending, then word ascending, per group of ``by``."""
    ranked = top_rank(counts, [F.desc("n"), F.asc("word")], k, by)
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), "word", "n")


def cloud_weights(
    all_counts: DataFrame, class_counts: DataFrame, cloud_words: DataFrame, k: int = 200
) -> DataFrame:
    """Word-cloud weights per scope ('all', 'fake', 'true'): top k words, n / n of rank 1.

    Words of the cloud list (compared case-insensitively) are dropped first.
    """
    drop = cloud_words.select(F.lower("word").alias("word")).distinct()
    scoped = all_counts.select(F.lit("all").alias("scope"), "word", "n").unionByName(
        class_counts.select(scope_of_label().alias("scope"), "word", "n")
    )
    kept = scoped.join(F.broadcast(drop) if small_word_list(drop) is not None else drop, "word", "left_anti")
    top = top_words(kept, k, by=["scope"])
    first = top.where(F.col("rank") == 1).select("scope", F.col("n").alias("_top"))
    return top.join(first, "scope").select(
        "scope", "rank", "word", "n", (F.col("n") / F.col("_top")).alias("weight")
    )


def vocab_stats(tokens: DataFrame, col: str = "text_tokens") -> DataFrame:
    """Per scope ('all', 'fake', 'true'): articles, tokens, vocabulary, empty articles."""
    per_class = tokens.groupBy("fake").agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum(F.size(col)).cast("bigint").alias("tokens"),
        F.count_if(F.size(col) == 0).alias("empty_articles"),
    )
    scopes = tokens.sparkSession.range(2).select(F.col("id").cast("int").alias("fake"))
    words = tokens.select("fake", F.explode(F.array_distinct(col)).alias("word")).distinct()
    vocab_class = words.groupBy("fake").agg(F.count(F.lit(1)).alias("vocabulary"))
    vocab_all = words.select("word").distinct().agg(F.count(F.lit(1)).alias("vocabulary"))
    classes = scopes.join(per_class, "fake", "left").join(vocab_class, "fake", "left").select(
        scope_of_label().alias("scope"),
        F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("vocabulary", F.lit(0)).cast("bigint").alias("vocabulary"),
        F.coalesce("empty_articles", F.lit(0)).cast("bigint").alias("empty_articles"),
    )
    overall = per_class.agg(
        F.sum("articles").alias("articles"), F.sum("tokens").alias("tokens"), F.sum("empty_articles").alias("empty_articles")
    ).crossJoin(vocab_all)
    return classes.unionByName(
        overall.select(
            F.lit("all").alias("scope"),
            F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"),
            F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
            F.col("vocabulary").cast("bigint").alias("vocabulary"),
            F.coalesce("empty_articles", F.lit(0)).cast("bigint").alias("empty_articles"),
        )
    )


def distinctive_words(tokens: DataFrame, col: str = "text_tokens") -> DataFrame:
    """How strongly the presence of each word separates fake from true articles.

    chi2 is the chi-squared statistic of the word's presence against the class,
    without correction; ``leaning`` names the class with the larger share of
    articles that hold the word.
    """
    classes = tokens.agg(F.count_if(F.col("fake") == 1).alias("_f"), F.count_if(F.col("fake") == 0).alias("_t"))
    held = tokens.select("fake", F.explode(F.array_distinct(col)).alias("word")).groupBy("word").agg(
        F.count_if(F.col("fake") == 1).alias("fake_articles"), F.count_if(F.col("fake") == 0).alias("true_articles")
    )
    f, t, fakes, trues = (F.col(c).cast("double") for c in ("fake_articles", "true_articles", "_f", "_t"))
    # Whole numbers tell exactly whether the shares are equal.
    ahead = F.col("fake_articles").cast("decimal(19,0)") * F.col("_t") - F.col("true_articles").cast("decimal(19,0)") * F.col("_f")
    spread = fakes * trues * (f + t) * (fakes + trues - f - t)
    chi2 = F.when(spread > 0, (fakes + trues) * F.pow(ahead.cast("double"), F.lit(2.0)) / spread).otherwise(F.lit(0.0))
    leaning = F.when((fakes == 0) | (trues == 0), None).when(ahead > 0, "fake").when(ahead < 0, "true")
    return held.crossJoin(F.broadcast(classes)).select("word", "fake_articles", "true_articles", chi2.alias("chi2"), leaning.alias("leaning"))


def word_drift(counts: DataFrame, known: DataFrame, by: Sequence[str]) -> DataFrame:
    """How far the words of each group are from a known collection: tokens, unknown_share and divergence.

    ``counts`` has the group, word and n; ``known`` has word and n.
    ``unknown_share`` is the share of the group's tokens that the collection
    lacks. ``divergence`` is the Jensen-Shannon divergence in bits, from 0 (same
    shares) to 1 (no common word), null for an empty collection. A word that
    only the collection has adds its whole share, so the sum needs no rows for
    such words.
    """
    total = known.agg(F.sum("n").alias("_known_total"))
    tokens = counts.groupBy(*by).agg(F.sum("n").alias("tokens"))
    paired = lookup_join(counts, known.select("word", F.col("n").alias("_known")), "word", "left")
    shares = lookup_join(paired, tokens, list(by)).crossJoin(F.broadcast(total)).select(
        *by, "tokens", (F.col("n") / F.col("tokens")).alias("_p"),
        F.when(F.col("_known_total") > 0, F.coalesce("_known", F.lit(0)) / F.col("_known_total")).alias("_q"),
    )
    p, q = F.col("_p"), F.col("_q")
    common = p * F.log2(2 * p / (p + q)) + F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0)
    divergence = (F.sum(common) + 1 - F.sum("_q")) / 2
    bounded = F.when(divergence > 1, 1.0).when(divergence < 0, 0.0).otherwise(divergence)
    return shares.groupBy(*by, "tokens").agg(
        F.sum(F.when(q > 0, 0.0).otherwise(p)).alias("unknown_share"), bounded.alias("divergence")
    )


def article_keywords(tokens: DataFrame, k: int = 10, col: str = "text_tokens", keys: Sequence[str] = ("id", "copy")) -> DataFrame:
    """The k words that set each article apart: frequent in it and held by few other articles.

    score = n ln((N + 1) / (df + 1)), to nine decimals, for a word with n
    occurrences in the article and held by df of N articles; equal scores go by word.
    """
    articles = tokens.count()
    counts = tokens.select(*keys, F.explode(col).alias("word")).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))
    holders = tokens.select(F.explode(F.array_distinct(col)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = holders.select("word", F.log(F.lit(articles + 1.0) / (F.col("df") + 1)).alias("_rarity"))
    scored = lookup_join(counts, rarity, "word").select(*keys, "word", "n", F.round(F.col("n") * F.col("_rarity"), 9).alias("score"))
    ranked = top_rank(scored, [F.desc("score"), F.asc("word")], k, by=keys)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "word", "n", "score")

"""The prepared article vector table that clustering, topic models and classifiers share.

Built once per job from the token table: sparse term-count vectors of title
and text over their whole vocabularies, text counts over the pruned vocabulary, the subject one-hot vector
(unknown subjects give all zeros), the ``[year, month, day]`` vector, and the
stable train/test split and cross-validation fold of each article. The table
is split by a hash of (id, copy) and sorted by it before it is persisted, so a
seeded fit sees the same rows in the same order on every run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.functions.joins import lookup_join
from newsmill.functions.keys import hash_bucket
from newsmill.functions.ranking import global_rank
from newsmill.operators import features as FT

SPLIT_SALT = ":42"
FOLD_SALT = ":fold"
TRAIN_BUCKETS = 70
FOLDS = 5
# Articles in one part of the vector table: few while the parts are few, so that small tables keep several cores busy.
PART_ROWS, SMALL_PART_ROWS, SMALL_PARTS = 5000, 250, 32

# Blocks of each named feature set, in slot order.
FEATURE_SETS = {
    "title_subject_date": ("title_vec", "subject_vec", "date_vec"),
    "title": ("title_vec",),
    "text": ("text_vec",),
    "subject": ("subject_vec",),
    "date": ("date_vec",),
    "full": ("title_vec", "text_vec", "subject_vec", "date_vec"),
}


def split_columns(id_col: str = "id"):
    bucket = hash_bucket(id_col, SPLIT_SALT, 100)
    return [
        bucket.alias("bucket"),
        F.when(bucket < TRAIN_BUCKETS, F.lit("train")).otherwise(F.lit("test")).alias("part"),
        hash_bucket(id_col, FOLD_SALT, FOLDS).alias("fold"),
    ]


def article_slices(tokens: DataFrame) -> DataFrame:
    """Slices (id, copy, slice, value) that each test article belongs to.

    'subject'; 'quarter', named by its first day; and 'text': 'seen' when a
    training article has the same text, else 'new', or 'none' for an article
    without text tokens.
    """
    rows = tokens.select(
        "id", "copy", "subject", F.trunc("date_value", "quarter").cast("string").alias("quarter"),
        (F.size("text_tokens") == 0).alias("empty"), F.sha2("text", 256).alias("digest"), *split_columns(),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    seen = rows.where(F.col("part") == "train").select("digest", F.lit("seen").alias("met")).distinct()
    test = lookup_join(rows.where(F.col("part") == "test"), seen, "digest", "left")
    text = F.when(F.col("empty"), F.lit("none")).otherwise(F.coalesce("met", F.lit("new")))
    values = {"subject": F.col("subject"), "quarter": F.col("quarter"), "text": text}
    return test.select("id", "copy", F.inline(F.array(*[F.struct(F.lit(k).alias("slice"), v.alias("value")) for k, v in values.items()])))


class ArticleVectors:
    """Vocabularies and the persisted per-article vector table of one token table."""

    def __init__(self, tokens: DataFrame, pruned: bool = True, min_df: float = 0.01, max_df: float = 0.9):
        self.tokens = tokens.persist(StorageLevel.MEMORY_AND_DISK)
        self.articles = self.tokens.count()
        self.title_vocab = FT.vocabulary(FT.term_totals(self.tokens, "title_tokens"))
        self.text_vocab = FT.vocabulary(FT.term_totals(self.tokens, "text_tokens"))
        index = FT.subject_index(self.tokens)
        self.subjects = FT.vocab_list(index, "subject", "index")
        self.pruned_terms: list[str] = []
        if pruned:
            kept = FT.pruned_terms(self.text_vocab, self.articles, min_df, max_df)
            ranked = global_rank(kept, [F.desc("n"), F.asc("term")])
            self.pruned_terms = FT.vocab_list(ranked, "term", "rank")
        table = self.tokens.select(
            "id", "copy", "fake", "subject", "date", "title_tokens", "text_tokens",
            *FT.date_parts(F.col("date")), *split_columns(),
        )
        table = FT.vocabulary_vectors(table, "title_tokens", self.title_vocab, self.title_vocab.count(), "title_vec")
        table = FT.vocabulary_vectors(table, "text_tokens", self.text_vocab, self.text_vocab.count(), "text_vec")
        if pruned:
            table = FT.count_vectors(table, "text_tokens", self.pruned_terms or ["\u0000"], "pruned_vec")
        table = FT.subject_vectors(table, self.subjects)
        table = FT.date_vectors(table)
        # Parts depend on the number of articles alone, so that a seeded fit repeats under any session settings.
        parts = max(1 + self.articles // PART_ROWS, min(SMALL_PARTS, self.articles // SMALL_PART_ROWS))
        ordered = table.drop("title_tokens").repartition(parts, "id", "copy").sortWithinPartitions("id", "copy")
        self.table = ordered.persist(StorageLevel.MEMORY_AND_DISK)
        self.table.count()
        self.tokens.unpersist()

    def with_features(self, feature_set: str, df: DataFrame | None = None, out: str = "features") -> DataFrame:
        return FT.assemble(self.table if df is None else df, FEATURE_SETS[feature_set], out)

    def slot_names(self, feature_set: str) -> DataFrame:
        """Table (block, name, slot) of the slots of a feature set."""
        def listed(names: list[str]) -> DataFrame:
            return self.table.sparkSession.createDataFrame([*zip(names, range(len(names)))], "name string, position int")

        names = {
            "title_vec": ("title", self.title_vocab.select(F.col("term").alias("name"), F.col("slot").alias("position"))),
            "text_vec": ("text", self.text_vocab.select(F.col("term").alias("name"), F.col("slot").alias("position"))),
            "subject_vec": ("subject", listed(["subject=" + s for s in self.subjects])),
            "date_vec": ("date", listed(list(FT.DATE_PARTS))),
        }
        return FT.slot_names([names[block] for block in FEATURE_SETS[feature_set]])

    def release(self) -> None:
        self.table.unpersist()

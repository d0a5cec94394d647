"""Keys, subject recode, date reading and the split into clean and rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.functions.dates import date_pieces
from newsmill.functions.keys import content_id

# Subject names of the wire source and the names they take so that both
# sources share them; applied as substring replacements in this order.
SUBJECT_RECODE = (("worldnews", "News"), ("politicsNews", "politics"))

# Above this many identical rows, copy numbers are generated in chunks spread
# over many tasks, so one heavily repeated article cannot stall one task.
COPY_CHUNK = 100_000


def number_copies(df: DataFrame, id_col: str = "id", copy_col: str = "copy", chunk: int = COPY_CHUNK) -> DataFrame:
    """Number identical rows 1, 2, ... within each id.

    Rows with the same id are identical, so which one gets which number does
    not matter. The rows are first collapsed to one row per distinct content
    with its multiplicity (a partial aggregation before the shuffle, so a hot
    group sends one row per map task), then expanded again. Groups larger
    than ``chunk`` are expanded in chunks hashed to different tasks.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    small = counted.where(F.col("_n") <= chunk).select(
        *cols, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias(copy_col)
    )
    big = (
        counted.where(F.col("_n") > chunk)
        .select(*cols, "_n", F.explode(F.sequence(F.lit(0), ((F.col("_n") - 1) / chunk).cast("int"))).alias("_chunk"))
        .repartition(id_col, "_chunk")
        .select(
            *cols,
            F.explode(
                F.sequence(
                    F.col("_chunk") * chunk + 1,
                    F.least(F.col("_n"), (F.col("_chunk") + 1) * chunk).cast("int"),
                )
            ).alias(copy_col),
        )
    )
    return small.unionByName(big)


def with_article_ids(labelled: DataFrame) -> DataFrame:
    """Labelled articles with ``id`` from their content and a ``copy`` number."""
    keyed = labelled.select(
        content_id("fake", "title", "text", "subject", "date").alias("id"),
        "title", "text", "subject", "date", "fake",
    )
    return number_copies(keyed).select("id", "copy", "title", "text", "subject", "date", "fake")


def recode_subject(subject: Column | str) -> Column:
    """Substring recode of subject names, case-sensitive; null stays null."""
    out = F.col(subject) if isinstance(subject, str) else subject
    for old, new in SUBJECT_RECODE:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def normalize_dates(df: DataFrame, raw_col: str = "date") -> DataFrame:
    """Add month_name, year, month, day, date_norm and date_value read from ``raw_col``."""
    p = date_pieces(F.col(raw_col))
    return df.select(
        "*",
        p["month_name"].alias("month_name"),
        p["year"].alias("year"),
        p["month"].alias("month"),
        p["day"].alias("day"),
        p["date"].alias("date_norm"),
        p["date_value"].alias("date_value"),
    )


def _reason(title: Column, text: Column, subject: Column, date_value: Column) -> Column:
    return (
        F.when(date_value.isNull(), F.lit("bad_date"))
        .when(title.isNull() | text.isNull() | subject.isNull(), F.lit("missing_field"))
    )


def with_clean_reason(df: DataFrame) -> DataFrame:
    """Labelled rows with recoded subject, read date and ``reason`` (null when the row is kept).

    A row is rejected with 'bad_date' when its date cannot be read, else with
    'missing_field' when title, text or subject is null. Empty and blank
    strings are not null.
    """
    dated = normalize_dates(df)
    return dated.withColumn(
        "reason", _reason(F.col("title"), F.col("text"), F.col("subject"), F.col("date_value"))
    ).withColumn("subject_recoded", recode_subject("subject"))


def clean_articles(df: DataFrame) -> DataFrame:
    """Kept rows: subject recoded, ``date`` in ``yyyy-MM-d`` form, ``date_value`` added.

    Extra columns of the input (such as id and copy) pass through in front.
    """
    extra = [c for c in df.columns if c not in ("title", "text", "subject", "date", "fake")]
    marked = with_clean_reason(df)
    return marked.where(F.col("reason").isNull()).select(
        *extra,
        "title",
        "text",
        F.col("subject_recoded").alias("subject"),
        F.col("date_norm").alias("date"),
        "date_value",
        "fake",
    )


def rejected_articles(df: DataFrame) -> DataFrame:
    """Rows that cleaning drops, as read, with the reason."""
    extra = [c for c in df.columns if c not in ("title", "text", "subject", "date", "fake")]
    marked = with_clean_reason(df)
    return marked.where(F.col("reason").isNotNull()).select(
        *extra, "title", "text", "subject", "date", "fake", "reason"
    )

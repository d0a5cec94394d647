"""Table profiles: column types and counts, distinct values, nulls, summaries, group totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmill.functions.ranking import global_rank

# ASCII white space: blank, tab, line feed, carriage return, form feed, vertical tab.
BLANK_ONLY = "^[ \\t\\n\\r\\f\\x0B]*$"
PLAIN_DECIMAL = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def column_profile(df: DataFrame, source: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: position, name, Spark SQL type, rows and non-null count (one scan)."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(columns)])
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(c).alias("column_name"),
                    F.lit(types[c]).alias("type"),
                    F.col(f"_nn{i}").alias("non_null"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(F.lit(source).alias("source"), "_rows", stacked).select(
        "source", "position", "column_name", "type", F.col("_rows").alias("rows"), "non_null"
    )


def distinct_with_null(col: str) -> Column:
    """Distinct values of a column where null counts as one value of its own."""
    return (F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("int"))).cast("bigint")


def uniqueness(df: DataFrame, by: str = "source") -> DataFrame:
    """Rows, distinct titles, distinct texts and distinct whole rows per group."""
    cols = [c for c in df.columns if c != by]
    per_value = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_with_null("title").alias("distinct_titles"),
        distinct_with_null("text").alias("distinct_texts"),
    )
    whole = df.groupBy(by, *cols).agg(F.lit(1).alias("_one")).groupBy(by).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return per_value.join(whole, by).select(by, "rows", "distinct_titles", "distinct_texts", "distinct_rows")


def ranked_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Row count per key with a 1-based rank in the given total order."""
    totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))
    return global_rank(totals, order).withColumn("rank", F.col("rank").cast("int"))


def null_counts(df: DataFrame, stage: str, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, nulls and blank strings (empty or white space only; 0 for numbers)."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_nulls{i}"))
        blank = F.count_if(F.col(c).rlike(BLANK_ONLY)) if types[c] == "string" else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"_blanks{i}"))
    wide = df.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_nulls{i}").alias("nulls"), F.col(f"_blanks{i}").alias("blanks"))
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(F.lit(stage).alias("stage"), "_rows", stacked).select(
        "stage", "column_name", F.col("_rows").alias("rows"), "nulls", "blanks"
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, stddev (sample), min and max per column in one scan.

    Strings: mean and stddev over values that are a plain decimal number after
    trimming blanks; min and max compare strings by code point. Numbers:
    statistics of the values; min and max given as text.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c)
        if types[c] == "string":
            trimmed = F.trim(col)
            num = F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("double"))
            lo, hi = F.min(col), F.max(col)
        else:
            num = col.cast("double")
            lo, hi = F.min(col).cast("string"), F.max(col).cast("string")
        aggs += [
            F.count(col).alias(f"_c{i}"),
            F.avg(num).alias(f"_m{i}"),
            F.stddev_samp(num).alias(f"_s{i}"),
            lo.alias(f"_lo{i}"),
            hi.alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_c{i}").alias("count"),
                    F.col(f"_m{i}").alias("mean"),
                    F.col(f"_s{i}").alias("stddev"),
                    F.col(f"_lo{i}").alias("min"),
                    F.col(f"_hi{i}").alias("max"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(stacked)

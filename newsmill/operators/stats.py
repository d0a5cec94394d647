"""Exploratory statistics: the stacked date histogram and Spearman rank correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_histogram(clean: DataFrame, bins: int = 150) -> DataFrame:
    """Rows per class in ``bins`` equal-width bins of date_value spanning all rows.

    bin = floor(bins * (d - lo) / (hi - lo)) in exact integer arithmetic, the
    maximum put in the last bin; every (bin, class present) pair appears,
    with n = 0 where empty. lo and hi are two scalars brought to the driver.
    """
    days = clean.select("fake", F.datediff("date_value", F.lit("1970-01-01")).alias("d"))
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    classes = days.select("fake").distinct()
    if bounds["lo"] is None:
        return clean.sparkSession.createDataFrame([], "bin int, fake int, bin_start date, n bigint")
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    span = hi - lo
    if span == 0:
        binned = days.select("fake", F.lit(0).alias("bin"))
    else:
        raw = F.floor(F.lit(bins) * (F.col("d") - F.lit(lo)) / F.lit(span)).cast("int")
        binned = days.select("fake", F.least(raw, F.lit(bins - 1)).alias("bin"))
    counts = binned.groupBy("bin", "fake").agg(F.count(F.lit(1)).alias("n"))
    grid = classes.select("fake", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    start = F.date_add(F.lit("1970-01-01").cast("date"), (F.lit(lo) + F.floor(F.col("bin") * F.lit(span) / F.lit(bins))).cast("int"))
    return grid.join(counts, ["bin", "fake"], "left").select(
        F.col("bin").cast("int").alias("bin"), "fake", start.alias("bin_start"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def spearman(df: DataFrame, variables: Sequence[tuple[str, Column]]) -> DataFrame:
    """Spearman correlation of every ordered pair of variables, diagonal included.

    ``variables`` are (name, Column) pairs; rows with a null in one of them are
    left out. The rows are read once, to count those that agree in all
    variables; for indicators and date parts that table stays small. Ranks,
    with the average rank for equal values, and correlations come from it alone.
    rho is the Pearson correlation of the ranks, all pairs in one aggregation
    pass; NaN when either variable is constant.
    """
    names = [n for n, _ in variables]
    values = F.array(*[c.cast("double") for _, c in variables])
    alike = df.select(values.alias("values")).where(~F.exists("values", F.isnull)).groupBy("values").agg(F.count(F.lit(1)).alias("n"))
    stacked = alike.select("values", "n", F.posexplode("values").alias("var", "value"))
    counts = stacked.groupBy("var", "value").agg(F.sum("n").alias("cnt"))
    upto = F.sum("cnt").over(Window.partitionBy("var").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("cnt").over(Window.partitionBy("var"))
    # Ranks less their mean, which is the same for every variable.
    ranks = counts.select("var", "value", (upto - (F.col("cnt") - 1) / 2.0 - (total + 1) / 2.0).alias("rank"))
    ranked = stacked.join(ranks, ["var", "value"]).groupBy("values", "n").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("var", "rank"))), lambda k: k["rank"]).alias("k")
    )
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    summary = ranked.agg(*[F.sum(F.col("n") * F.get("k", F.lit(i)) * F.get("k", F.lit(j))).alias(f"_s{i}_{j}") for i, j in pairs])
    cells = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            spread = F.col(f"_s{i}_{i}") * F.col(f"_s{j}_{j}")
            value = F.lit(1.0) if i == j else F.col(f"_s{min(i, j)}_{max(i, j)}") / F.sqrt(spread)
            rho = F.when(spread > 0, value).otherwise(F.lit(float("nan")))
            cells.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), rho.alias("rho")))
    return summary.select(F.inline(F.array(*cells)))

"""Ranks over a whole table without moving it into one task.

``Window.orderBy`` with no partition key sends every row to a single task.
``global_rank`` instead range-partitions the table on the order keys, sorts
inside each range, numbers rows locally and adds the row count of all earlier
ranges, which comes from a table with one row per range and is broadcast.
The ranged data is persisted, so that both uses see the same ranges: Spark
finds range limits by sampling and would choose others for a second plan.

``top_rank`` is the cheap form for a small k: a row-number filter, which
Spark plans as a per-partition top-k before a single small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based row number in the given total order.

    ``order`` must be a total order (add a tie key), so that the number of a
    row does not depend on how the data was split.
    """
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = ranged.withColumn("_range", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")).alias(
            "_offset"
        ),
    )
    ranked = tagged.join(F.broadcast(offsets), "_range")
    return ranked.withColumn(rank_col, F.col("_offset") + F.col("_local") + F.lit(1)).drop(
        "_range", "_local", "_offset"
    )


def top_rank(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Rows with row number 1..k in the given order, per group of ``by``."""
    window = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)

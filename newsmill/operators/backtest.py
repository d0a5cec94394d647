"""Article features for models that must not see later articles.

A model for one quarter may use nothing that later articles brought. So title
words and subjects get their slots in the order of the quarter in which they
first occur: the features known before a quarter are then the first slots of
every vector, and no later article moves them. One table of features serves
all quarters.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.functions.joins import lookup_join
from newsmill.functions.ranking import global_rank
from newsmill.operators.features import DATE_PARTS, KEYS, date_parts
from newsmill.operators.packed_rows import sparse_vector

# Articles in one part of a training table.
PART_ROWS = 2000
ENTRIES = "array<struct<slot:int,value:double>>"


class History:
    """Articles by quarter, with features numbered by first use.

    ``tokens`` has id, copy, fake, subject, date, date_value and title_tokens.
    Slots 0 to 2 hold year, month and day.
    """

    def __init__(self, tokens: DataFrame):
        quarter = F.trunc("date_value", "quarter").alias("quarter")
        articles = tokens.select(*KEYS, "fake", "subject", quarter, *date_parts(F.col("date")), "title_tokens")
        articles = articles.persist(StorageLevel.MEMORY_AND_DISK)
        titles = F.transform("title_tokens", lambda word: F.concat(F.lit("title="), word))
        names = F.when(F.col("subject").isNull(), titles).otherwise(F.concat(titles, F.array(F.concat(F.lit("subject="), "subject"))))
        counts = articles.select(*KEYS, "quarter", F.explode(names).alias("name"))
        counts = counts.groupBy(*KEYS, "quarter", "name").agg(F.count(F.lit(1)).alias("count"))
        first_use = counts.groupBy("name").agg(F.min("quarter").alias("since"))
        ranked = global_rank(first_use, [F.asc("since"), F.asc("name")])
        slots = ranked.select("name", (F.col("rank") + len(DATE_PARTS) - 1).cast("int").alias("slot"))
        entry = F.struct("slot", F.col("count").cast("double").alias("value"))
        entries = lookup_join(counts, slots, "name").groupBy(*KEYS).agg(F.array_sort(F.collect_list(entry)).alias("entries"))
        dates = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(part).cast("double").alias("value")) for i, part in enumerate(DATE_PARTS)])
        every = F.concat(dates, F.coalesce("entries", F.array().cast(ENTRIES)))
        self.table = articles.join(entries, list(KEYS), "left").select(*KEYS, "fake", "quarter", every.alias("entries"))
        self.table = self.table.persist(StorageLevel.MEMORY_AND_DISK)
        by_class = F.count_if(F.col("fake") == 1).alias("fake"), F.count_if(F.col("fake") == 0).alias("true")
        self.articles = {row["quarter"]: row for row in self.table.groupBy("quarter").agg(*by_class).collect()}
        self.new_names = dict(ranked.groupBy("since").count().collect())
        articles.unpersist()

    def _earlier(self, quarter: dt.date, name: str) -> int:
        return sum(row[name] for start, row in self.articles.items() if start < quarter)

    def articles_before(self, quarter: dt.date) -> int:
        return self._earlier(quarter, "fake") + self._earlier(quarter, "true")

    def testable(self) -> list[dt.date]:
        """Quarters with articles, and with earlier ones of both classes."""
        return sorted(q for q in self.articles if self._earlier(q, "fake") and self._earlier(q, "true"))

    def _vectors(self, rows: DataFrame, quarter: dt.date) -> DataFrame:
        size = len(DATE_PARTS) + sum(n for since, n in self.new_names.items() if since < quarter)
        known = F.filter("entries", lambda entry: entry["slot"] < size)
        return rows.select(*KEYS, "fake", sparse_vector(size, known["slot"], known["value"]).alias("features"))

    def before(self, quarter: dt.date) -> DataFrame:
        """Labelled vectors of all earlier articles, split and ordered by key, so that a fit can be repeated."""
        parts = 1 + self.articles_before(quarter) // PART_ROWS
        rows = self.table.where(F.col("quarter") < F.lit(quarter))
        return self._vectors(rows.repartition(parts, *KEYS).sortWithinPartitions(*KEYS), quarter)

    def of(self, quarter: dt.date) -> DataFrame:
        """Labelled vectors of the quarter's articles, without features that are new in it."""
        return self._vectors(self.table.where(F.col("quarter") == F.lit(quarter)), quarter)

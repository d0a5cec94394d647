"""newsmill: labelled news-article analytics on Spark.

The library loads labelled article tables and an article feed, cleans them,
turns text into tokens and term vectors, and runs word statistics, clustering,
topic models, classifiers with evaluation and tuning, and frequent word-set
mining. Every operator takes and returns DataFrames; the jobs in
``newsmill.plans`` and ``newsmill.streaming`` read tables from a folder and
return their result DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

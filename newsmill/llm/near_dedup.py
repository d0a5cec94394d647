"""Near-duplicate documents by SimHash, searched with vantage-point trees.

A fingerprint bit is the majority vote of the hashes of a document's word
shingles. Documents belong together when a chain of fingerprints leads from
one to the other, each at most ``max_distance`` bits from the next.

1. Fingerprints are computed in place; equal ones are merged before anything
   else, so thousands of copies of one text cost one search.
2. Vantage-point trees, grown from a bounded sample, cut the distinct
   fingerprints into shards of similar size. The sample affects only how even
   the shards are. A fingerprint visits every shard that can hold a partner.
3. Each shard is searched exactly and returns one link per linked fingerprint,
   never all pairs of a group. A shard that no tree could cut small enough is
   searched as pairs of blocks, so that no task holds all of it.
4. Linked fingerprints are joined into components with Spark joins.

Work beyond the fingerprints grows with about the 1.4th power of the number of
distinct texts, since each doubling adds a tree level whose boundary region is
visited twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.llm.components import connected_components
from newsmill.llm.vantage import build_tree, link_shard, part_masks, route
from newsmill.llm.words import checkpointed, hash_sample, read_table

HASH_SEED = 42
# Distinct fingerprints a shard should hold, fingerprints sampled for each shard, and the most that are sampled.
SHARD_SIZE, SHARD_SAMPLE, MAX_SAMPLE = 4096, 64, 1 << 18
# Shingles whose bits are unpacked at once, so that memory does not follow the length of a text.
VOTE_BLOCK = 1 << 16
# A shard with more rows is searched in pairs of blocks of about this size, each pair in a task of its own.
BLOCK_ROWS = 8 * SHARD_SIZE


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    ASCII letters are lower-cased; a text shorter than one shingle is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    bounds = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in bounds], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), VOTE_BLOCK):
        block = np.ascontiguousarray(hashes[at : at + VOTE_BLOCK]).view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Fingerprint column; the 64 bits are stored as a signed bigint."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        bits = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(bits.view(np.int64))

    return of(text)


def in_blocks(routed: DataFrame) -> DataFrame:
    """Add ``visitors`` and ``residents``, the pair of blocks in which a row is searched, to the rows of every shard.

    Small shards are one block. In a larger one every row visits each block of
    residents, and every resident is met by each block of visitors.
    """
    def blocks(rows: Column) -> Column:
        return F.ceil(rows / F.lit(BLOCK_ROWS)).cast("int")

    sizes = routed.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"), F.greatest(F.count_if("home"), F.lit(1)).alias("homes"))
    large = sizes.where(F.col("rows") > BLOCK_ROWS).select("shard", blocks(F.col("rows")).alias("v"), blocks(F.col("homes")).alias("r"))

    def place(visitors: Column, residents: Column, home: Column) -> Column:
        return F.struct(visitors.cast("int").alias("visitors"), residents.cast("int").alias("residents"), home.alias("home"))

    own_v, own_r = F.pmod(F.xxhash64("bits"), F.col("v")), F.pmod(F.xxhash64("bits", F.lit("home")), F.col("r"))
    visit = F.transform(F.sequence(F.lit(0), F.col("r") - 1), lambda r: place(own_v, r, F.lit(False)))
    live = F.transform(F.sequence(F.lit(0), F.col("v") - 1), lambda v: place(v, own_r, F.lit(True)))
    places = F.when(F.col("v").isNull(), F.array(place(F.lit(0), F.lit(0), F.col("home")))).when(F.col("home"), F.concat(visit, live)).otherwise(visit)
    # At most one row per shard, and the number of shards follows the bounded sample.
    return routed.join(F.broadcast(large), "shard", "left").select("shard", "bits", F.inline(places))


def linked_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints (column ``bits``) within ``max_distance`` bits of each other."""
    count = fingerprints.count()
    shards = max(1, min(MAX_SAMPLE // SHARD_SAMPLE, count // SHARD_SIZE))
    sample = hash_sample(fingerprints, F.col("bits"), count, shards * SHARD_SAMPLE).toPandas()["bits"]
    sample = np.sort(sample.to_numpy(np.int64)).view(np.uint64)
    parts, trees, first = part_masks(max_distance), [], [0]
    for part in parts:
        trees.append(build_tree(sample, part, max_distance, SHARD_SAMPLE * 3 // 2, first[-1]))
        first.append(first[-1] + (len(trees[-1]) + 1) // 2)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = batch["bits"].to_numpy(np.int64)
            for tree in trees:
                for shard, index, home in route(tree, bits.view(np.uint64)):
                    yield pd.DataFrame({"shard": np.int32(shard), "bits": bits[index], "home": home})

    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = rows["bits"].to_numpy(np.int64)
        part = parts[int(np.searchsorted(first, key[0], side="right")) - 1]
        group = link_shard(bits.view(np.uint64), rows["home"].to_numpy(bool), part, max_distance)
        linked = group != np.arange(len(group))
        return pd.DataFrame({"a": bits[linked], "b": bits[group[linked]]})

    routed = fingerprints.select("bits").mapInPandas(visits, "shard int, bits bigint, home boolean")
    return in_blocks(routed).groupBy("shard", "visitors", "residents").applyInPandas(links, "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_distance`` differing bits. Null and empty texts have fingerprint
    zero and are linked like any other. Repeated rows are returned as often as
    they occur. A row without an id takes part in the search; its component has
    a null id if no member has one. Other columns are ignored; an empty table
    gives an empty result.
    """
    rows = checkpointed(docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle_words).alias("bits")))
    distinct = checkpointed(rows.groupBy("bits").agg(F.min("doc_id").alias("least")))
    roots = connected_components(linked_fingerprints(distinct, max_distance), "a", "b")
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root")
    )
    rooted = checkpointed(rooted)
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = checkpointed(rooted.join(components, "root").select("bits", "component_id"))
    return rows.join(members, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """The input table with one document of each group: the one with the smallest id.

    Of rows that repeat an id one stays. Rows without an id can't be named and all stay.
    ``limits`` are ``shingle_words`` and ``max_distance`` of :func:`near_duplicate_groups`.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **limits).select(F.col("doc_id").alias(id_col), "component_id")
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    kept = docs.join(dropped, id_col, "left_anti").select(docs.columns)
    repeated = checkpointed(groups.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col])
    return kept.join(repeated, id_col, "left_anti").select(docs.columns).unionByName(once)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))

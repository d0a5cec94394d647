"""Labelled sparse rows packed into blocks that numpy can multiply with many models at once.

A block holds up to ``BLOCK_ROWS`` rows in compressed form: the filled slots of
all rows one after the other, with their values, and where each row starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

BLOCK_ROWS, PART_ROWS = 1024, 20_000
# A slot that more rows of a block fill is common.
COMMON_SLOT = 16
# Sums of so many tasks or more are added up on the cluster before they reach the driver.
MANY_TASKS = 32
KINDS = {"fold": np.int32, "label": np.int8, "start": np.int64, "slot": np.int32, "value": np.float64}
ENTRIES = "v struct<type tinyint, size int, indices array<int>, `values` array<double>>"


def vector_entries(vector: Column) -> Column:
    """Struct ``size, indices, values`` of an MLlib vector, read by Spark's own JSON functions."""
    return F.from_json(F.to_json(F.struct(vector.alias("v"))), ENTRIES)["v"]


def sparse_vector(size: Column | int, slots: Column, values: Column) -> Column:
    """The MLlib vector with the given ascending slots and values."""
    size = F.lit(size) if isinstance(size, int) else size
    parts = F.struct(F.lit(0).cast("tinyint").alias("type"), size.alias("size"), slots.alias("indices"), values.alias("values"))
    return F.from_json(F.to_json(F.struct(parts.alias("v"))), StructType([StructField("v", VectorUDT())]))["v"]


class Block(NamedTuple):
    fold: np.ndarray
    label: np.ndarray
    start: np.ndarray  # one more than rows
    slot: np.ndarray
    value: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of every filled slot."""
        return np.repeat(np.arange(len(self.label)), np.diff(self.start))

    def take(self, rows: np.ndarray) -> Block:
        """The block with only the given rows."""
        sizes = np.diff(self.start)
        held = np.isin(self.rows(), rows)
        return Block(self.fold[rows], self.label[rows], np.concatenate([[0], np.cumsum(sizes[rows])]), self.slot[held], self.value[held])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Rows times a matrix with one row per slot."""
        out = np.zeros((len(self.label), weights.shape[1]))
        filled = np.flatnonzero(np.diff(self.start))
        if len(filled):
            out[filled] = np.add.reduceat(self.value[:, None] * weights[self.slot], self.start[filled])
        return out

    def add_transposed(self, factors: np.ndarray, out: np.ndarray) -> None:
        """Add to ``out``, one row per slot, the transposed rows times a matrix with one row per row.

        Slots that many rows fill are added up one by one. Of the others the
        first entries are added together, then the second ones, and so on.
        """
        order, rows = np.argsort(self.slot, kind="stable"), self.rows()
        slots, first, counts = np.unique(self.slot[order], return_index=True, return_counts=True)
        for i in np.flatnonzero(counts > COMMON_SLOT):
            some = order[first[i] : first[i] + counts[i]]
            out[slots[i]] += self.value[some] @ factors[rows[some]]
        left, nth = np.flatnonzero(counts <= COMMON_SLOT), 0
        while len(left):
            some = order[first[left] + nth]
            out[slots[left]] += self.value[some, None] * factors[rows[some]]
            nth += 1
            left = left[counts[left] > nth]


class PackedRows(NamedTuple):
    """A persisted table of blocks, one binary column per field of :class:`Block`, and in how many parts it is."""

    table: DataFrame
    parts: int


def pack_rows(rows: DataFrame, features: str, label: str, fold: str) -> PackedRows:
    """Blocks of the rows of a table with an MLlib vector column."""
    schema = ", ".join(f"{name} binary" for name in KINDS)
    entries = rows.select(F.col(label).cast("int").alias("label"), F.col(fold).cast("int").alias("fold"), vector_entries(F.col(features)).alias("v"))
    # A dense vector has no indices: its slots are all there are.
    indices = F.coalesce("v.indices", F.sequence(F.lit(0), F.size("v.values") - 1), F.array().cast("array<int>"))
    entries = entries.select("label", "fold", indices.alias("slot"), F.col("v.values").alias("value"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                some = batch.iloc[at : at + BLOCK_ROWS]
                sizes = some["slot"].map(len)
                flat = {name: np.concatenate([*some[name], []]) for name in ("slot", "value")}
                flat |= {"label": some["label"], "fold": some["fold"], "start": np.concatenate([[0], np.cumsum(sizes)])}
                yield pd.DataFrame({name: [np.asarray(flat[name]).astype(kind).tobytes()] for name, kind in KINDS.items()})

    # Packed rows are small, so they go into fewer parts than the articles they come from.
    parts = 1 + rows.count() // PART_ROWS
    table = entries.coalesce(parts).mapInPandas(run, schema).persist()
    return PackedRows(table, table.rdd.getNumPartitions())


def blocks_of(batch: pd.DataFrame) -> Iterator[Block]:
    for row in batch.itertuples(index=False):
        yield Block(*[np.frombuffer(getattr(row, name), kind) for name, kind in KINDS.items()])


def sum_over_blocks(packed: PackedRows, shape: tuple[int, int], add: Callable[[Iterator[Block], np.ndarray], None]) -> np.ndarray:
    """The sum over all tasks of the matrix that ``add`` makes of a task's blocks, given a matrix of zeros."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        add(chain.from_iterable(map(blocks_of, batches)), total)
        for at in range(0, shape[0], part):
            yield pd.DataFrame({"at": [at], "total": [total[at : at + part].tobytes()]})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        whole = np.sum([np.frombuffer(raw) for raw in parts["total"]], axis=0)
        return pd.DataFrame({"at": parts["at"].iloc[:1], "total": [whole.tobytes()]})

    part = max(1, (1 << 22) // max(1, 8 * shape[1]))
    sums = packed.table.mapInPandas(run, "at int, total binary")
    if packed.parts >= MANY_TASKS:
        sums = sums.groupBy("at").applyInPandas(merge, "at int, total binary")
    whole = np.zeros(shape)
    for at, raw in sums.collect():
        rows = np.frombuffer(raw).reshape(-1, shape[1])
        whole[at : at + len(rows)] += rows
    return whole

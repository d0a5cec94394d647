"""Grids fitted together give what single fits give."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from newsmill.operators import  packed_rows
from newsmill.operators.packed_rows import sparse_vector, vector_entries

SLOTS = 30


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up sparse rows whose first slots tell the class, with a large and a constant feature and an empty row."""
    rng = np.random.default_rng(4)
    table = []
    for i in range(300):
        label = int(rng.random() < 0.5)
        slots = sorted({int(s) for s in rng.integers(2, SLOTS, 6)} | ({2 + label} if rng.random() < 0.7 else set()))
        values = [(s, float(rng.integers(1, 4))) for s in slots] + [(0, 2016.0 + i % 3), (1, 1.0)]
        table.append((i, 1, label, i % 3, Vectors.sparse(SLOTS, values if i else [])))
    return spark.createDataFrame(table, ["id", "copy", "fake", "fold", "features"]).coalesce(1).persist()


def test_vectors_survive_the_way_through_entries(rows):
    v = vector_entries(F.col("features"))
    again = rows.select("features", sparse_vector(v["size"], v["indices"], v["values"]).alias("again"))
    assert all(r.features == r.again for r in again.collect())


def test_transposed_blocks_equal_dense_products():
    rng = np.random.default_rng(5)
    dense = rng.random((100, SLOTS)) * (rng.random((100, SLOTS)) < np.linspace(0, 1, SLOTS))
    dense[7] = 0
    row, slot = np.nonzero(dense)
    start = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=100))])
    block = packed_rows.Block(np.zeros(100, int), np.zeros(100, int), start, slot, dense[row, slot])
    factors, out = rng.random((100, 3)), np.ones((SLOTS, 3))
    block.add_transposed(factors, out)
    assert np.allclose(out, 1 + dense.T @ factors, rtol=1e-12)

"""Joins whose small side is broadcast only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are shipped to every task; larger ones
# are joined by shuffle (with AQE splitting skewed partitions).
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (checked by a bounded scan)."""
    return df.limit(limit + 1).count() <= limit


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "inner", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join with ``small`` broadcast when its row count is within ``limit``, else a shuffle join."""
    side = F.broadcast(small) if fits_broadcast(small, limit) else small
    return big.join(side, on, how)

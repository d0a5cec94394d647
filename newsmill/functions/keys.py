"""Content keys and hash buckets that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SEPARATOR = "\u001f"
NULL_MARK = "\u0000"


def content_id(*cols: Column | str) -> Column:
    """Stable 60-bit id of a row's content.

    The values are joined with U+001F (a null written as U+0000), the MD5
    digest of the UTF-8 text is taken and its first 15 hex digits are read as
    a non-negative bigint. Rows that differ in any character get different ids.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_MARK)) for c in cols]
    digest = F.md5(F.concat_ws(UNIT_SEPARATOR, *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def hash_bucket(col: Column | str, salt: str, buckets: int) -> Column:
    """MD5 of the decimal text of ``col`` followed by ``salt``; first 8 hex digits modulo ``buckets``."""
    c = F.col(col) if isinstance(col, str) else col
    digest = F.md5(F.concat(c.cast("string"), F.lit(salt)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")

"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.session import ensure_checkpointing

# Words are runs of anything but blank, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words_of(text: str | None) -> list[bytes]:
    """UTF-8 words of a text; a null text has none. ``bytes.split`` cuts at exactly the six ASCII blanks."""
    return text.encode("utf-8", "replace").split() if text else []


# Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z is lower-cased. Other bytes become blanks.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
TERM_STRETCH = 1 << 20


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """Terms of a UTF-8 text in order, in lists of about ``TERM_STRETCH`` bytes, so that long texts need little memory."""
    text = (text or b"").translate(TERM_BYTES)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + TERM_STRETCH)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def word_hashes(words: list[bytes]) -> np.ndarray:
    """XXH64 of every word. Hashing a word takes less time than looking it up among those hashed before."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written to the shared checkpoint folder so that later steps survive lost executors."""
    ensure_checkpointing(df.sparkSession)
    return df.checkpoint()


def hash_sample(df: DataFrame, key: Column, rows: int, limit: int) -> DataFrame:
    """About ``limit`` of the ``rows`` rows of ``df``, chosen by a hash of ``key`` so that reruns choose alike."""
    step = max(1, -(-rows // limit))
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(step)) == 0)

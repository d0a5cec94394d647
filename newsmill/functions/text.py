"""Text expressions: digit removal and the word tokeniser.

Tokens of a string: delete every run of ASCII digits, lower-case, split at
every character that is not an ASCII letter, ASCII digit or underscore, and
drop empty pieces. Stop words are removed afterwards, keeping order and
repeats of the remaining tokens. All of it is built from native Spark
expressions, so no Python runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGIT_RUNS = "[0-9]+"
WORDS = "[a-z0-9_]+"


def empty_tokens() -> Column:
    return F.array().cast("array<string>")


def strip_digits(col: Column | str) -> Column:
    """Delete every maximal run of ASCII digits; null stays null."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, DIGIT_RUNS, "")


def split_words(col: Column | str) -> Column:
    """Tokens of a string before stop-word removal; null gives an empty list."""
    c = F.col(col) if isinstance(col, str) else col
    # Finding the words takes a fraction of the time of splitting at what stands between them.
    return F.coalesce(F.regexp_extract_all(F.lower(strip_digits(c)), F.lit(WORDS), F.lit(0)), empty_tokens())


def drop_words(tokens: Column, words: Sequence[str]) -> Column:
    """Remove every token equal to one of ``words`` (a bounded list)."""
    if not words:
        return tokens
    listed = [F.lit(w) for w in words]
    return F.filter(tokens, lambda w: ~w.isin(*listed))


def tokenize(col: Column | str, stopwords: Sequence[str]) -> Column:
    """Tokens of a string with the given stop words removed."""
    return drop_words(split_words(col), stopwords)

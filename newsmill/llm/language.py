"""Language identification for documents that may mix languages.

Training counts letter trigrams per language. For a document, every word gets
its likelihood under each learned language, and expectation-maximisation
estimates the language proportions that best explain all words together. The
set of languages is chosen by penalised likelihood: a language stays only if
it explains the document better than its extra parameter costs.

The model is fitted on all labelled rows of a language, or on a sample of them,
chosen by a hash of the id, where there are more than ``MAX_TRAINING_ROWS``;
prediction reads whole texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.llm.words import held_out, read_table

MAX_TRAINING_ROWS = 20_000
GRAM_BITS = 16
SMOOTHING = 0.5
# Characters of a text that are looked at together; longer texts are read in pieces of this size.
PIECE = 1 << 20
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    log_likelihood: np.ndarray  # of each language (row) for each trigram bucket
    prior: np.ndarray


class Mixture(NamedTuple):
    languages: list[str]  # largest share first; empty if the text has no letter
    shares: list[float]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-cased code point for letters, 0 for all other code points."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(low) if len(low := char.lower()) == 1 else code
    return table


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Trigram bucket at every letter and word end, and where each word starts among them."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    c = np.concatenate([np.zeros(2, np.uint32), _letters()[codes], np.zeros(1, np.uint32)])
    held = (c[2:] > 0) | (c[1:-1] > 0)
    mixed = c[:-2] * np.uint32(0x9E3779B1) ^ c[1:-1] * np.uint32(0x85EBCA77) ^ c[2:] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    first = (c[2:] > 0) & (c[1:-1] == 0)
    return (mixed >> np.uint32(32 - GRAM_BITS))[held], np.flatnonzero(first[held])


def _pieces(text: str) -> Iterator[str]:
    for at in range(0, len(text), PIECE):
        yield text[at : at + PIECE]


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Trigram model of every value of ``lang_col``; rows with a null text or language are left out."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    step = F.lit(1)
    for lang, size in sizes.items():
        if size > MAX_TRAINING_ROWS:
            step = F.when(F.col("lang") == lang, -(-size // MAX_TRAINING_ROWS)).otherwise(step)
    rows = rows.where(F.pmod(F.xxhash64("id", F.lit("sample")), step) == 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams = np.zeros(1 << GRAM_BITS, np.int64)
                for text in texts:
                    for piece in _pieces(text):
                        grams += np.bincount(_trigrams(piece)[0], minlength=len(grams))
                seen = np.flatnonzero(grams)
                yield pd.DataFrame({"lang": lang, "gram": seen, "n": grams[seen]})

    counted = rows.select("lang", "text").mapInPandas(count, "lang string, gram int, n bigint")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    counts = np.full((len(languages), 1 << GRAM_BITS), SMOOTHING)
    column = table["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
    counts[column, table["gram"].to_numpy(np.int64)] += table["n"].to_numpy(np.float64)
    docs_of = np.array([sizes[lang] for lang in languages], np.float64)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32), docs_of / max(1.0, docs_of.sum()))


def _fit(likelihood: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages that best explain the words, and the log-likelihood; the prior weighs as one word."""
    prior = prior / prior.sum()
    shares = prior
    for _ in range(50):
        before = shares
        shares = (shares * (likelihood @ (1 / (shares @ likelihood))) + prior) / (likelihood.shape[1] + 1)
        if np.abs(shares - before).max() < 2e-3:
            break
    return shares, float(np.log(shares @ likelihood).sum())


def language_mixture(text: str | None, model: LanguageModel) -> Mixture:
    """The languages of a text with their shares of its words."""
    words = []
    for piece in _pieces(text or ""):
        grams, starts = _trigrams(piece)
        if len(starts) and model.languages:
            words.append(np.add.reduceat(model.log_likelihood.take(grams, axis=1), starts, axis=1))
    if not words:
        return Mixture([], [])
    logs = np.concatenate(words, axis=1)
    likelihood = np.exp(logs - logs.max(axis=0)) + np.float32(1e-9)
    prior = model.prior.astype(np.float32)
    penalty = 0.5 * np.log(likelihood.shape[1]) + 1
    chosen = np.arange(len(model.languages))
    shares, fit = _fit(likelihood, prior)
    top = int(np.argmax(shares))
    # If all languages together gain less than one more must, no second one can stay.
    if fit - float(np.log(likelihood[top]).sum()) <= penalty:
        return Mixture([model.languages[top]], [1.0])
    while len(chosen) > 1:
        rest = np.delete(np.arange(len(chosen)), np.argmin(shares))
        fewer, fit_fewer = _fit(likelihood[chosen[rest]], prior[chosen[rest]])
        if fit - fit_fewer > penalty:
            break
        chosen, shares, fit = chosen[rest], fewer, fit_fewer
    order = np.argsort(-shares, kind="stable")
    return Mixture([model.languages[chosen[i]] for i in order], shares[order].tolist())


def language_of(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Struct column ``lang_pred, score, languages, shares``.

    ``lang_pred`` is the language with the largest share, ``score`` that share.
    A null text or one without a letter is ``und`` with score 0, as is every
    text if the model has learned no language.
    """
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("lang_pred string, score double, languages array<string>, shares array<double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        fitted = LanguageModel(*shared.value)
        found = [language_mixture(text, fitted) for text in texts]
        return pd.DataFrame(
            {
                "lang_pred": [m.languages[0] if m.languages else UNKNOWN for m in found],
                "score": [min(1.0, m.shares[0]) if m.shares else 0.0 for m in found],
                "languages": [m.languages for m in found],
                "shares": [m.shares for m in found],
            }
        )

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and the fields of :func:`language_of`.

    Repeated rows are each predicted; other columns are ignored.
    """
    found = language_of(F.col(text_col), model, docs.sparkSession)
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")


def drop_unclear_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The input table without texts that have no letter or in which no language has the share ``least``."""
    found = language_of(F.col(text_col), model, docs.sparkSession)
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= least))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages", "shares")

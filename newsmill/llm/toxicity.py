"""Toxicity by compression distance.

A zstandard dictionary is trained on toxic texts and another on ordinary ones.
A window of ``PHRASE_WORDS`` words that comes out shorter with the toxic
dictionary resembles toxic text, also where each of its words is ordinary.

A single toxic word hardly shows in such a window. So each word is compared by
itself too, with two further dictionaries: one of all words that are typical of
toxic texts and one of ordinary words, both with the same common words. A word
that shares only the stem of a known one still gets shorter.

How many bytes the windows and words of a text save gives its score, through a
logistic fit on labelled texts that the dictionaries were not made from.

The model is fitted on at most about ``MAX_LABELLED`` rows per label, chosen by
a hash of the id; it reads them whole, as it does every text that it scores.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.llm.words import checkpointed, held_out, hash_sample, read_table

MAX_LABELLED = 3000
COMMON_WORDS = 1500
# Least log-likelihood ratio for a word to count as typical: by chance, one word in ten thousand has it.
SIGNIFICANT = 15.0
SAVINGS = (3, 4, 5, 6)
WORD = re.compile(rb"[a-z\x80-\xff]+")
# A word is repeated so often that the compressor finds even short ones worth compressing.
REPEATS = 3
KEPT_WORDS = 300_000
# Windows of many words start every half window. Their dictionaries are trained on passages of labelled text.
PHRASE_WORDS = 8
PHRASE_SAVINGS = (4, 8, 12, 16)
DICTIONARY_BYTES, SEGMENT_BYTES, MATCH_BYTES = 112_640, 200, 8
PASSAGE_CHARS, MAX_PASSAGES = 4000, 20_000
FEATURES = 1 + len(SAVINGS) + len(PHRASE_SAVINGS) + 2


class ToxicityModel(NamedTuple):
    toxic: bytes  # dictionary contents, the most useful words last
    ordinary: bytes
    toxic_phrases: bytes  # trained dictionaries
    ordinary_phrases: bytes
    weights: np.ndarray


def _words(text: str | None) -> list[bytes]:
    return WORD.findall(text.encode("utf-8", "replace").lower()) if text else []


def _content(words: list[str]) -> bytes:
    return " ".join(["", *reversed(words), ""]).encode()


def _trained(passages: list[str]) -> bytes:
    """A dictionary of what the passages have in common; passages too few to train on are the dictionary themselves."""
    samples = [b" ".join([b"", *_words(passage), b""]) for passage in passages]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=SEGMENT_BYTES, d=MATCH_BYTES).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _packer(dictionary: bytes):
    """Compression to bytes with a dictionary, which may be trained or plain text."""
    plain = {"write_content_size": False, "write_dict_id": False, "format": zstandard.FORMAT_ZSTD1_MAGICLESS}
    parameters = zstandard.ZstdCompressionParameters.from_level(3, **plain)
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), compression_params=parameters).compress


class _Savings:
    """Bytes that words and windows save with the toxic dictionaries, remembered for frequent words."""

    def __init__(self, toxic: bytes, ordinary: bytes, toxic_phrases: bytes, ordinary_phrases: bytes):
        self.pack = _packer(toxic), _packer(ordinary)
        self.pack_phrase = _packer(toxic_phrases), _packer(ordinary_phrases)
        self.known: dict[bytes, int] = {}

    def __missing(self, word: bytes) -> int:
        if len(self.known) >= KEPT_WORDS:
            self.known.clear()
        data = b" %b " % word * REPEATS
        toxic, ordinary = (len(pack(data)) for pack in self.pack)
        self.known[word] = ordinary - toxic
        return ordinary - toxic

    def __phrases(self, words: list[bytes]) -> np.ndarray:
        toxic, ordinary = self.pack_phrase
        half = PHRASE_WORDS // 2
        windows = (b" %b " % b" ".join(words[at : at + PHRASE_WORDS]) for at in range(0, max(1, len(words) - half), half))
        return np.array([len(ordinary(window)) - len(toxic(window)) for window in windows], np.int64)

    def features(self, text: str | None) -> np.ndarray:
        """A constant; the shares of words and of windows that save as much as each bound, on a log scale; mean and most saved by a window."""
        words = _words(text)
        if not words:
            return np.eye(1, FEATURES)[0]
        known, missing = self.known, self.__missing
        saved = np.array([s if (s := known.get(w)) is not None else missing(w) for w in words], np.int64)
        phrases = self.__phrases(words)
        share = [np.mean(saved >= least) for least in SAVINGS] + [np.mean(phrases >= least) for least in PHRASE_SAVINGS]
        return np.concatenate([[1.0], np.log1p(1000 * np.array(share)), [phrases.mean(), phrases.max()]])


def _typical_and_common(texts: DataFrame) -> tuple[list[str], list[str]]:
    """All typical words of toxic texts, and the most common other words: ``COMMON_WORDS`` and as many as are typical."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = texts.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(lower, F.lit(r"[a-z\x{80}-\x{10FFFF}]+"), F.lit(0)))).alias("word"))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    totals = {row["toxic"]: float(row["count"]) for row in texts.groupBy("toxic").count().collect()}
    na, nb = totals.get(1, 0.0) + 1, totals.get(0, 0.0) + 1
    mean = (F.col("a") + F.col("b")) / (na + nb)
    part = lambda n, total: F.when(n > 0, n * F.log(n / total / mean)).otherwise(0.0)
    ratio = 2 * (part(F.col("a"), na) + part(F.col("b"), nb))
    rated = counts.withColumn("ratio", F.when(F.col("a") / na > 2 * (F.col("b") + 1) / nb, ratio).otherwise(0.0))
    rated = checkpointed(rated.where("ratio > 0 or b > 0"))
    typical = rated.where(F.col("ratio") > SIGNIFICANT).orderBy(F.desc("ratio"), "word").toPandas()["word"].tolist()
    common = rated.where("ratio = 0").orderBy(F.desc("b"), "word").limit(COMMON_WORDS + len(typical)).toPandas()["word"].tolist()
    return typical, common


def _phrase_dictionaries(texts: DataFrame) -> list[bytes]:
    """Dictionaries trained on the toxic and on the ordinary texts, of at most about ``MAX_PASSAGES`` passages."""
    cut = F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{PASSAGE_CHARS}}}"), F.lit(0))
    passages = texts.select("toxic", "id", F.posexplode(cut).alias("at", "passage"))
    count = texts.agg(F.sum(F.ceil(F.length("text") / PASSAGE_CHARS))).first()[0] or 0
    # Training depends on the order of the passages.
    chosen = hash_sample(passages, F.struct("id", "at"), count, MAX_PASSAGES).toPandas().sort_values(["id", "at", "passage"])
    return [_trained(chosen.loc[chosen["toxic"] == label, "passage"].tolist()) for label in (1, 0)]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic fit by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(hessian, x.T @ (y - p) - ridge * weights)
    return weights


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Fit the model on documents that have a label of 0 or 1; other labels and null texts are left out."""
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    sizes = {row["toxic"]: row["count"] for row in chosen.groupBy("toxic").count().collect()}
    parts = [hash_sample(chosen.where(F.col("toxic") == k), F.col("id"), sizes.get(k, 0), MAX_LABELLED) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    texts = checkpointed(texts.join(F.broadcast(parts[0].unionByName(parts[1])), "id"))
    for_dictionaries = F.pmod(F.xxhash64("id", F.lit("words")), F.lit(2)) == 0
    typical, common = _typical_and_common(texts.where(for_dictionaries))
    shared, other = common[:COMMON_WORDS], common[COMMON_WORDS:]
    dictionaries = [_content(typical + shared), _content(other + shared), *_phrase_dictionaries(texts.where(for_dictionaries))]

    @F.pandas_udf("array<double>")
    def features(column: pd.Series) -> pd.Series:
        savings = _Savings(*dictionaries)
        return pd.Series([savings.features(text) for text in column])

    fit = texts.where(~for_dictionaries).select("toxic", features("text").alias("x")).toPandas()
    x = np.array(fit["x"].tolist()).reshape(-1, FEATURES)
    y = fit["toxic"].to_numpy(np.float64)
    weights = _logistic(x, y)
    # The intercept goes back from the sample's share of toxic texts to that of all labels.
    drawn = (max(1, np.count_nonzero(y == 1)) / max(1, np.count_nonzero(y == 0))) if len(y) else 1.0
    weights[0] += np.log(max(1, sizes.get(1, 0)) / max(1, sizes.get(0, 0)) / drawn)
    return ToxicityModel(*dictionaries, weights)


def toxicity_of(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """Score from 0 to 1, higher for texts more likely toxic; null and empty texts get the score of a text without savings."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        fitted = ToxicityModel(*shared.value)
        savings = _Savings(*fitted[:-1])
        logits = np.array([savings.features(value) @ fitted.weights for value in column])
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out; toxic from 0.3 on."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    score = toxicity_of(F.col("text"), train_toxicity_model(docs, labels), spark)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))

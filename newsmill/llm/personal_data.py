"""Finding and masking personal data, with terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Masking these alone can leave words that identify the same person. So the
corpus is asked which terms reveal a protected value: a term reveals it when
their pointwise mutual information reaches ``DISCLOSURE`` of the value's own
information content, that is, when the term occurs almost only with the value.
Terms are words of any length, counted in whole documents, and need
``MIN_SUPPORT`` documents in common with a value. A revealing term is masked
wherever it stands in a document with the value; texts without personal data
stay as they are. Copies count as documents: the rare words of a text that was
copied together with a value reveal it, so near duplicates are best removed first.

Everything runs as DataFrame expressions. Only texts with personal data are kept
for the search of terms, and few documents have any.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.functions.joins import lookup_join
from newsmill.llm.words import checkpointed, read_table

MIN_SUPPORT, DISCLOSURE = 2, 0.9

# Kinds in the order in which matches that start together are listed. The patterns are possessive and refuse to
# start inside a run that was already tried, which changes no match but keeps long runs linear.
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
KINDS = [*PATTERNS, "term"]
TERM = r"\p{L}++"
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        short = lambda part: F.ltrim(part, F.lit("0"))
        return F.forall(F.split(value, r"\."), lambda p: (F.length(short(p)) <= 3) & (F.lpad(short(p), 3, "0") <= "255"))
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, size: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each element joined with all before it. Every pass doubles how many are joined, so n elements take about log n passes."""
    distances = F.filter(F.array(*[F.lit(1 << bit) for bit in range(31)]), lambda distance: distance < size)
    one_pass = lambda done, distance: F.transform(done, lambda value, at: join(value, F.coalesce(F.get(done, at - distance), F.lit(0))))
    return F.aggregate(distances, values, one_pass)


def _located(text: Column, pattern: str, kind: int, wanted: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """All wanted matches of a pattern with their places: lengths of the matches and of what lies between them, summed up."""
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    lengths = lambda pairs: F.transform(pairs, lambda pair: F.length(pair["gap"]) + F.length(pair["match"]))
    span = lambda value, end: F.struct(
        (end - F.length(value)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value")
    )
    spans = lambda pairs, ends: F.transform(pairs, lambda pair, at: span(pair["match"], F.get(ends, at)))
    found = _let(
        F.filter(zipped, lambda pair: pair["match"].isNotNull()),
        lambda pairs: _let(_running(lengths(pairs), F.size(pairs), operator.add), lambda ends: spans(pairs, ends)),
    )
    return F.filter(found, lambda span: wanted(span["value"]))


def personal_spans(text: Column) -> Column:
    """Matches of all patterns in a text, by start and then kind; an empty list for a null text."""

    def of(number: int, kind: str) -> Column:
        spans = F.filter(_located(text, PATTERNS[kind], number), lambda span: _valid(kind, span["value"]))
        return F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast(SPAN))

    return F.array_sort(F.concat(*[of(number, kind) for number, kind in enumerate(PATTERNS)]))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def revealing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """For every ``key`` the ``terms`` of its text that disclose a protected value in it.

    ``found`` has ``key``, ``text`` and ``spans`` of the documents with
    protected values; ``texts`` has the column ``text`` of all documents.
    """
    documents = float(texts.count())
    held = found.select("key", F.explode(F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))).alias("entity"))
    held = checkpointed(held.groupBy("key", "entity").agg(F.count(F.lit(1)).alias("copies")))
    entities = held.groupBy("entity").agg(F.sum("copies").alias("with_entity")).where(F.col("with_entity") >= MIN_SUPPORT)
    held = checkpointed(lookup_join(held.select("key", "entity"), entities, "entity"))
    words = lookup_join(found, held.select("key").distinct(), "key", "left_semi").select("key", F.explode(_terms(F.col("text"))).alias("term"))
    words = checkpointed(words.groupBy("key", "term").agg(F.count(F.lit(1)).alias("copies")))
    # A term in more documents than this can't disclose the entity, even if it stands in all documents with it.
    most = 1.001 * documents ** (1 - DISCLOSURE) * F.pow("with_entity", F.lit(DISCLOSURE))
    seen = words.groupBy("term").agg(F.sum("copies").alias("seen")).where(F.col("seen") >= MIN_SUPPORT)
    seen = seen.join(F.broadcast(held.agg(F.max(most).alias("most"))), F.col("seen") <= F.col("most")).select("term", "seen")
    pairs = lookup_join(words, checkpointed(seen), "term").join(held, "key").where(F.col("seen") <= most)
    both = pairs.groupBy("entity", "term", "with_entity").agg(F.sum("copies").alias("together")).where(F.col("together") >= MIN_SUPPORT)
    both = checkpointed(both)
    counts = lookup_join(texts.select(F.explode(_terms(F.col("text"))).alias("term")), both.select("term").distinct(), "term")
    counts = counts.groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    disclosed = F.log2(documents * F.col("together") / (F.col("with_term") * F.col("with_entity")))
    content = F.log2(documents / F.col("with_entity"))
    revealing = both.join(counts, "term").where(disclosed >= DISCLOSURE * content).select("entity", "term")
    return pairs.join(revealing, ["entity", "term"]).groupBy("key").agg(F.collect_set("term").alias("terms"))


def _text_key(text: Column) -> Column:
    return F.md5(text)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``key`` (digest of the text) and ``spans`` (start, kind, end, value).

    Kinds are numbers in ``KINDS``; the last one marks revealing terms. A null
    text counts as empty. Repeated rows are each returned, other columns are
    ignored, an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = texts.select("doc_id", "text", personal_spans(F.col("text")).alias("spans"))
    some = F.size("spans") > 0
    found = spans.select("doc_id", F.when(some, _text_key(F.col("text"))).alias("key"), "spans", F.when(some, F.col("text")).alias("text"))
    found = checkpointed(found)
    some = found.where("key is not null")
    revealing = checkpointed(revealing_terms(some, texts))
    places = _located(F.col("text"), TERM, len(PATTERNS), lambda value: F.array_contains("terms", F.lower(value)))
    free = F.filter(places, lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (s["end"] > t["start"])))
    nameless = F.transform(free, lambda t: t.withField("value", F.lit(None).cast("string")))
    merged = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", nameless)))
    with_terms = lookup_join(some, revealing, "key", "left").select("doc_id", "key", merged.alias("spans"))
    return with_terms.unionByName(found.where("key is null").select("doc_id", "key", "spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The input table with every span of personal data replaced by its kind, as in ``<email>``.

    Spans that overlap give one mark. Rows, columns of any name and all other text stay as they are.
    """
    found = find_personal_data(docs, id_col, text_col).where("key is not null")
    spans = found.groupBy("key").agg(F.first("spans").alias("spans"))
    any_hint = reduce(lambda a, b: a | b, (F.col(text_col).rlike(hint) for hint in HINTS.values()))
    hinted = F.coalesce(any_hint, F.lit(False))
    # The input row is kept as one value, so that its columns can have any names.
    rows = docs.where(hinted).select(F.struct(*docs.columns).alias("row"), _text_key(F.col(text_col)).alias("key"))
    text = F.col("row")[text_col]
    kinds = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])
    # A mark goes where a span starts after all earlier ones have ended.
    ended = lambda ends, at: F.coalesce(F.get(ends, at - 1), F.lit(0))
    piece = lambda span, before: F.when(
        span["start"] >= before, F.concat(F.substring(text, before + 1, span["start"] - before), F.get(kinds, span["kind"]))
    )
    pieces = lambda ends: F.concat(
        F.transform("spans", lambda span, at: piece(span, ended(ends, at))),
        F.array(F.substring(text, ended(ends, F.size(ends)) + 1, F.length(text))),
    )
    last_ends = _running(F.col("spans")["end"], F.size("spans"), F.greatest)
    masked = F.when(F.col("spans").isNull(), text).otherwise(F.array_join(_let(last_ends, pieces), ""))
    columns = [(masked if name == text_col else F.col("row")[name]).alias(name) for name in docs.columns]
    return lookup_join(rows, spans, "key", "left").select(columns).unionByName(docs.where(~hinted))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the pattern matches and the list of all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    counts = [count(number).alias(f"n_{kind}") for number, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))

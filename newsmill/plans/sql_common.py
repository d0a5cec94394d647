"""Reference SQL (DuckDB dialect) shared by the jobs' SQL statements of their results.

Each job module holds, as a top-level constant, one SQL statement that states
its result over views named like the input tables. These fragments are the
common ``WITH`` steps: labelled rows, keyed rows, the date rule, cleaned rows
and text tokens. They are used only to check the Spark jobs.
"""

LABELLED = """
labelled AS (
  SELECT title, text, subject, date, 1 AS fake FROM fake_articles
  UNION ALL
  SELECT title, text, subject, date, 0 AS fake FROM true_articles
)"""

KEYED = """
keyed AS (
  SELECT *, row_number() OVER (PARTITION BY id) AS copy
  FROM (
    SELECT ('0x' || substr(md5(concat_ws(chr(31), CAST(fake AS VARCHAR), coalesce(title, chr(0)),
             coalesce(text, chr(0)), coalesce(subject, chr(0)), coalesce(date, chr(0)))), 1, 15))::BIGINT AS id,
           title, text, subject, date, fake
    FROM labelled
  )
)"""

_MONTH_CASE = " ".join(
    f"WHEN '{name.lower()}' THEN {i} " + (f"WHEN '{name[:3].lower()}' THEN {i}" if len(name) > 3 else "")
    for i, name in enumerate(
        ["January", "February", "March", "April", "May", "June", "July", "August",
         "September", "October", "November", "December"],
        start=1,
    )
)


def dated(source: str) -> str:
    """Date rule over ``source``: adds _m, _d, _y, _p (pieces) and date_value."""
    return f"""
parsed AS (SELECT *, string_split(replace(date, ',', ''), ' ') AS _p FROM {source}),
pieces AS (
  SELECT *,
    CASE lower(_p[1]) {_MONTH_CASE} END AS _m,
    CASE WHEN regexp_full_match(_p[2], '[0-9]+') THEN TRY_CAST(_p[2] AS INTEGER) END AS _d,
    CASE WHEN regexp_full_match(_p[3], '[0-9]+') THEN TRY_CAST(_p[3] AS INTEGER) END AS _y
  FROM parsed
),
dated AS (
  SELECT *,
    CASE WHEN _m IS NOT NULL AND _d BETWEEN 1 AND 31 AND _y BETWEEN 1 AND 9999
         THEN TRY_CAST(printf('%04d-%02d-%02d', _y, _m, _d) AS DATE) END AS date_value
  FROM pieces
)"""


RECODE = "replace(replace(subject, 'worldnews', 'News'), 'politicsNews', 'politics')"

CLEAN_COLUMNS = (
    f"title, text, {RECODE} AS subject, "
    "CAST(_y AS VARCHAR) || '-' || lpad(CAST(_m AS VARCHAR), 2, '0') || '-' || _p[2] AS date, date_value, fake"
)

CLEAN_FILTER = "date_value IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL AND subject IS NOT NULL"


def clean(source: str, keys: bool) -> str:
    key_cols = "id, copy, " if keys else ""
    return dated(source) + f""",
clean AS (SELECT {key_cols}{CLEAN_COLUMNS} FROM dated WHERE {CLEAN_FILTER})"""


def token_split(col: str) -> str:
    return f"regexp_split_to_array(lower(regexp_replace({col}, '[0-9]+', '', 'g')), '[^a-z0-9_]+')"


CORE_STOPWORDS = "(SELECT word FROM stopword_list WHERE list_name = 'core')"


def with_clauses(*parts: str) -> str:
    return "WITH " + ",".join(parts)


# Cleaned articles (no key) and their text words, one row per token occurrence,
# with _r a row number identifying the article.
CLEAN_TEXT_WORDS = with_clauses(
    LABELLED,
    clean("labelled", keys=False),
    f"""
numbered AS (SELECT row_number() OVER () AS _r, * FROM clean),
words AS (
  SELECT _r, fake, w AS word FROM (SELECT _r, fake, unnest({token_split('text')}) AS w FROM numbered)
  WHERE length(w) > 0 AND w NOT IN {CORE_STOPWORDS}
)""",
)

"""Small made-up documents with the cases that every text operator must take: nulls, no words, repeats, long words."""

PASSAGE = " ".join(f"w{i}" for i in range(40))
ROWS = [
    (1, PASSAGE + " Alpha beta gamma", "en", "a"),
    (2, PASSAGE + " alpha beta gamma", "en", None),
    (3, None, None, "a"),
    (4, "", "en", "b"),
    (5, " \t\n ", "en", "b"),
    (6, "x" * 3000 + " é▁🙂 1 2 3", "fr", "b"),
    (7, "to be or not " * 30, "en", "c"),
    (8, "head " + PASSAGE[40:] + " tail", None, "c"),
    (2**61, "one", "en", "a"),
    (2**61, "one", "en", "a"),
    (None, "nobody owns this text", "en", "a"),
]


def odd_documents(spark, rows=ROWS):
    """The rows with further columns, named like columns that the operators make."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    return docs.selectExpr("*", "1 as score", "2 as bits", "3 as size", "4 as copies", "5 as spans", "6 as start", "7 as root")

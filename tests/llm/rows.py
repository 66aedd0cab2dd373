"""Small documents, all made up for the tests, with the odd rows that real tables have."""

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, keep_id string, _text string, score double"
PASSAGE = "a passage of more than fifty bytes that several documents have in common, word for word"

TEXTS = [
    (1, "same text"),
    (2, "same text"),
    (5, "same text"),
    (5, "same text"),  # a repeated row
    (3, ""),
    (4, None),
    (None, "a row without an id"),
    (6, "same length"),
    (7, "same lengtH"),
    (8, f"begins alone; {PASSAGE}"),
    (9, f"{PASSAGE} and ends alone"),
    (10, f"é{PASSAGE}é"),
    (11, "long " * 40_000 + "end"),
    (12, "long " * 40_000 + "enD"),
    (13, " \n\t"),
    (14, "zero\x00byte and 😀 ünïcode"),
]


def documents(spark, texts=TEXTS):
    """Documents whose other columns are null or carry names that operators use for themselves."""
    return spark.createDataFrame([(i, t, None, None, None, "k", "t", None) for i, t in texts], SCHEMA)


def nothing(spark):
    return documents(spark, [])

"""Word jobs over text lines and the member lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions.text import TAB
from keyflux.operators import parsing, text
from keyflux.sources.tables import member_lines, text_lines


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.tokenize(text_lines(spark, base_dir).select("line_id", "line"))


def word_count_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts in one total order by (count, word), with each word's 1-based place."""
    words = text.tokenize(text_lines(spark, base_dir).select("line_id", "line"))
    return text.rank_by_count(text.word_count(words))


WORD_COUNT_SORTED_SQL = """
WITH t AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '[ \t]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '[ \t]+$', ''), '[ \t]') END AS toks
  FROM text_lines),
w AS (SELECT unnest(toks) AS word FROM t),
c AS (SELECT word, count(*) AS cnt FROM w GROUP BY word)
SELECT word, cnt, row_number() OVER (ORDER BY cnt, word COLLATE "C") AS pos FROM c
"""


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    words = text.tokenize(text_lines(spark, base_dir).select("line_id", "line"))
    return text.running_word_count(words).select("line_id", "pos", "word", "cnt")


def tumble_word_count(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    words = text.tokenize(text_lines(spark, base_dir).select("line_id", "line", "arrived_at"),
                          keep=("line_id", "arrived_at"))
    return text.tumbling_word_count(words, "arrived_at", size)


def slide_word_count(spark: SparkSession, base_dir: str, size_s: int = 60, slide_s: int = 3) -> DataFrame:
    """Counts of tab-separated words over the last minute, every 3 seconds."""
    words = text.tokenize(text_lines(spark, base_dir).select("line_id", "line", "arrived_at"),
                          delimiter=TAB, keep=("line_id", "arrived_at"))
    return text.sliding_word_count(words, "arrived_at", size_s, slide_s)


def approx_heavy_words(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    words = text.tokenize(text_lines(spark, base_dir).select("line_id", "line", "arrived_at"),
                          keep=("line_id", "arrived_at"))
    return text.heavy_words(words, "arrived_at", share)


def member_sql_lookup(spark: SparkSession, base_dir: str, target: str = "103") -> DataFrame:
    """Parse member lines and look one id up with SQL over a named view.

    Rejected lines (fewer than three tokens) are available from
    ``member_quarantine``.
    """
    parsed = parsing.parse_members(member_lines(spark, base_dir).select("line_no", "line"))
    parsed.where(F.col("reason").isNull()).select("line_no", "id", "name", "dept").createOrReplaceTempView("members")
    return spark.sql("SELECT line_no, id, name, dept FROM members WHERE id = :target", args={"target": target})


def member_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = parsing.parse_members(member_lines(spark, base_dir).select("line_no", "line"))
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")

_TOKENS = """
WITH t AS (
  SELECT line_id, arrived_at,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '[ \t]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '[ \t]+$', ''), '[ \t]') END AS toks
  FROM text_lines),
w AS (SELECT line_id, arrived_at, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word
      FROM (SELECT *, unnest(range(1, len(toks) + 1)) AS i FROM t WHERE len(toks) > 0))
"""

TOKENIZE_SQL = _TOKENS + "SELECT line_id, pos, word FROM w"

RUNNING_WORD_COUNT_SQL = _TOKENS + """
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt FROM w
"""

TUMBLE_WORD_COUNT_SQL = _TOKENS + """
SELECT word, time_bucket(INTERVAL 5 SECOND, arrived_at) AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrived_at) + INTERVAL 5 SECOND AS window_end, count(*) AS cnt
FROM w GROUP BY 1, 2, 3
"""

SLIDE_WORD_COUNT_SQL = """
WITH t AS (
  SELECT arrived_at,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS toks
  FROM text_lines),
w AS (SELECT arrived_at, unnest(toks) AS word FROM t),
s AS (SELECT word, time_bucket(INTERVAL 3 SECOND, arrived_at) - INTERVAL 3 SECOND * k AS window_start
      FROM (SELECT *, unnest(range(0, 20)) AS k FROM w))
SELECT word, window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS cnt FROM s GROUP BY 1, 2
"""

MEMBER_SQL_LOOKUP_SQL = """
WITH t AS (
  SELECT line_no, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM member_lines)
SELECT line_no, toks[1] AS id, toks[2] AS name, toks[3] AS dept FROM t WHERE len(toks) >= 3 AND toks[1] = '103'
"""


def trending_words_daily(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten words of each day whose use grew most since the day before."""
    return text.trending_words(text.daily_word_count(text_lines(spark, base_dir).select("line", "arrived_at")), n)


TRENDING_WORDS_DAILY_SQL = _TOKENS + """,
c AS (SELECT CAST(arrived_at AS DATE) AS day, word, count(*) AS cnt FROM w GROUP BY 1, 2),
g AS (SELECT c.day, c.word, c.cnt, coalesce(p.cnt, 0) AS prev_cnt FROM c LEFT JOIN c p ON p.word = c.word AND p.day = c.day - 1),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt - prev_cnt DESC, word) AS pos FROM g WHERE cnt > prev_cnt)
SELECT day, pos, word, cnt, prev_cnt FROM r WHERE pos <= 10
"""

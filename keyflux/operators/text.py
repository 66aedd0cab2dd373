"""Word streams: tokenising lines and counting words.

Counting pre-aggregates per partition before the shuffle.  Sliding windows
first count per (word, slide slot) and only then fan each slot count out to
the windows that cover it, so the fan-out is over distinct slots, not over
every occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.functions.text import SPACE_OR_TAB, tokens
from keyflux.operators import scan


def tokenize(lines: DataFrame, line_col: str = "line", delimiter: str = SPACE_OR_TAB,
             keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(tokens(F.col(line_col), delimiter)).alias("pos", "word"))


def word_count(words: DataFrame, word_col: str = "word") -> DataFrame:
    return words.groupBy(word_col).agg(F.count(F.lit(1)).alias("cnt"))


def rank_by_count(counts: DataFrame, word_col: str = "word", cnt_col: str = "cnt") -> DataFrame:
    """``pos`` = 1-based place in the total order by (count, word).

    The position is a running count along that order, bucketed by count and
    a short word prefix, so no task has to see every distinct word.  The
    result is returned in that order (a range-partitioned sort).
    """
    bucket = F.struct(F.col(cnt_col), F.substring(F.col(word_col), 1, 3))
    ranked = scan.running(counts, [], [cnt_col, word_col], {"pos": scan.count()}, bucket=bucket)
    return ranked.select(word_col, cnt_col, F.col("pos").cast("bigint").alias("pos")).orderBy(cnt_col, word_col)


def running_word_count(words: DataFrame, word_col: str = "word", order: tuple[str, str] = ("line_id", "pos"),
                       bucket_width: int | None = None) -> DataFrame:
    """For every occurrence, the word's count so far in ``order`` (one row per occurrence)."""
    bucket = scan.order_bucket(order[0], bucket_width) if bucket_width else None
    return scan.running(words, [word_col], list(order), {"cnt": scan.count()}, bucket=bucket)


def tumbling_word_count(words: DataFrame, time_col: str, size: str = "5 seconds", word_col: str = "word") -> DataFrame:
    g = words.groupBy(word_col, F.window(time_col, size).alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return g.select(word_col, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")


def sliding_word_count(words: DataFrame, time_col: str, size_s: int = 60, slide_s: int = 3,
                       word_col: str = "word") -> DataFrame:
    """Counts per word over ``size_s``-second windows starting every ``slide_s`` seconds (epoch-aligned)."""
    if size_s % slide_s:
        g = words.groupBy(word_col, F.window(time_col, f"{size_s} seconds", f"{slide_s} seconds").alias("w")).agg(
            F.count(F.lit(1)).alias("cnt"))
        return g.select(word_col, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")
    micros = F.unix_micros(F.col(time_col))
    slot_us = slide_s * 1_000_000
    slots = words.groupBy(word_col, F.floor(micros / slot_us).cast("bigint").alias("__slot")).agg(
        F.count(F.lit(1)).alias("__c"))
    k = size_s // slide_s
    fanned = slots.select(word_col, "__c", F.explode(F.sequence(F.col("__slot") - (k - 1), F.col("__slot"))).alias("__start"))
    g = fanned.groupBy(word_col, "__start").agg(F.sum("__c").alias("cnt"))
    start = F.timestamp_micros(F.col("__start") * slot_us)
    return g.select(word_col, start.alias("window_start"),
                    (start + F.make_interval(secs=F.lit(size_s))).alias("window_end"), F.col("cnt").cast("bigint"))


def heavy_words(words: DataFrame, time_col: str, share: float = 0.01, window: str = "1 hour",
                word_col: str = "word") -> DataFrame:
    """Words holding at least ``share`` of their window's tokens, with their counts.

    Counts are combined per partition before the shuffle, so the work is
    proportional to the distinct (window, word) pairs; the counts returned
    are exact, which is within any approximation bound.
    """
    w = words.withColumn("__w", F.window(time_col, window).start)
    per_word = w.groupBy("__w", word_col).agg(F.count(F.lit(1)).alias("est_cnt"))
    totals = per_word.groupBy("__w").agg(F.sum("est_cnt").alias("__total"))
    joined = per_word.join(totals, on="__w")
    return joined.where(F.col("est_cnt") >= F.col("__total") * F.lit(share)).select(
        F.col("__w").alias("window_start"), word_col, "est_cnt")


def daily_word_count(lines: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """``cnt`` per UTC day and word; on a stream in update mode, the words that a batch changed."""
    day = F.floor(F.unix_seconds(time_col) / 86_400).cast("int")
    words = tokenize(lines.withColumn("day", day), keep=("day",))
    return words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("cnt"))


def trending_words(daily: DataFrame, n: int = 10) -> DataFrame:
    """Per day the ``n`` words whose count grew most since the day before, from ``daily_word_count``.

    Each count is sent to its own day and the next one, so neighbouring days meet
    in one aggregation.  Equal growth is ranked by the word.
    """
    own = daily.select("day", "word", "cnt", F.lit(0).cast("bigint").alias("prev_cnt"))
    next_day = daily.select(F.col("day") + 1, "word", F.lit(0).cast("bigint"), "cnt")
    both = own.union(next_day).groupBy("day", "word").agg(F.sum("cnt").alias("cnt"), F.sum("prev_cnt").alias("prev_cnt"))
    growth = Window.partitionBy("day").orderBy(F.desc(F.col("cnt") - F.col("prev_cnt")), "word")
    ranked = both.where(F.col("cnt") > F.col("prev_cnt")).withColumn("pos", F.row_number().over(growth))
    return ranked.where(F.col("pos") <= n).select(F.date_from_unix_date("day").alias("day"), "pos", "word", "cnt", "prev_cnt")

"""Accept or reject pages by their URL.

Explicit rules decide first.  URLs that no rule fits are judged by two
character language models, one of URLs that the rules allow and one of those
they block.  Both are variable-order Markov models: a character is predicted
from the longest context, up to three characters, that training has seen.  The
score is the difference of the two log-likelihoods divided by the length, and
the threshold is the one that keeps 95% of the accepted URLs among those that
the models were not trained on.

The model is a table of n-grams.  Each n-gram holds what it adds to the ratio of
its own suffix, so that adding up all n-grams found at a position leaves the
ratio of the longest one.  Scoring broadcasts the most frequent n-grams, up to a
fixed number, and joins all others on the n-gram itself, so the model may grow
with the pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from keyflux.llm.checkpoints import checkpointed
from keyflux.sources.tables import read_table

# (verdict, host and start of the path)
PAGE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ORDER = 4  # characters in the longest n-gram: three of context and the one predicted
COMMON = 1 << 18  # largest number of n-grams that scoring broadcasts
SMOOTHING = 0.5
ALPHABET = 64.0
ACCEPTED_LOST = 0.05  # share of accepted held-out URLs that the threshold may reject
PIECE = 256  # characters of a text that are cut into n-grams at once
HELD_OUT = 4  # one accepted URL in so many calibrates the threshold


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path; both empty for a null or a text without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, UPPER.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct (rule, verdict), or null.

    A rule fits its host and all subdomains where the path starts with the
    rule's path.  Rules of one length keep their order.
    """
    found = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.insert(-1, F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def _grams(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per n-gram of 1 to ORDER characters of ``_text``, ends marked.

    Texts are cut into overlapping pieces first, so that the work grows with their
    length and not with its square.
    """
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), "_text", F.lit("\x03"))
    starts = F.sequence(F.lit(1), F.length("_text") + 1, F.lit(PIECE))
    pieces = F.transform(starts, lambda s: F.substring(padded, s, F.lit(PIECE + ORDER - 1)))
    ends = F.explode(F.sequence(F.lit(ORDER), F.length("_piece"))).alias("_end")
    grams = F.array(*[F.substring("_piece", F.col("_end") - (n - 1), F.lit(n)) for n in range(1, ORDER + 1)])
    return rows.select(*keep, F.explode(pieces).alias("_piece")).select(*keep, "_piece", ends).select(*keep, F.explode(grams).alias("_gram"))


def train_ratios(labelled: DataFrame, common: int = COMMON) -> DataFrame:
    """What each n-gram adds to the log-likelihood ratio, from ``_text`` and ``_accepted``.

    One row per n-gram: ``_gram``, ``_adds`` and ``_common``, which marks the most
    frequent ones, ``common`` at most.  Texts whose ``_accepted`` is null teach
    nothing but count for how frequent an n-gram is, so that one which only they
    have is not looked up for each of them in a single task.
    """
    counts = _grams(labelled, "_accepted").groupBy("_gram").agg(
        F.count_if("_accepted").alias("_good"), F.count_if(~F.col("_accepted")).alias("_bad"), F.count("*").alias("_seen")
    )
    context = Window.partitionBy(F.length("_gram"), F.expr("substring(_gram, 1, length(_gram) - 1)"))

    def likelihood(seen: str) -> Column:
        return F.log((F.col(seen) + SMOOTHING) / (F.sum(seen).over(context) + SMOOTHING * ALPHABET))

    ratio = F.when(F.col("_good") + F.col("_bad") > 0, likelihood("_good") - likelihood("_bad"))
    ratios = counts.select("_gram", F.length(F.bin("_seen")).alias("_bits"), ratio.alias("_ratio"))
    shorter = ratios.select(F.col("_gram").alias("_suffix"), F.col("_ratio").alias("_less"))
    table = checkpointed(
        ratios.join(shorter, F.expr("substring(_gram, 2)") == F.col("_suffix"), "left").select(
            "_gram", "_bits", (F.col("_ratio") - F.coalesce("_less", F.lit(0.0))).alias("_adds")
        )
    )
    sizes = sorted(map(tuple, table.groupBy("_bits").count().collect()), reverse=True)
    rare = max((bits for (bits, _), total in zip(sizes, accumulate(n for _, n in sizes)) if total > common), default=0)
    return table.select("_gram", "_adds", (F.lit(rare == 0) | (F.col("_bits") > rare)).alias("_common")).filter(
        "_common OR _adds IS NOT NULL"
    )


def score_texts(texts: DataFrame, ratios: DataFrame) -> DataFrame:
    """``_text`` and ``_score`` for each distinct ``_text``: log-likelihood difference per character."""
    rows = texts.select("_text").distinct().withColumn("_digest", F.sha2("_text", 256))
    known = F.broadcast(ratios.filter("_common").select(F.col("_gram").alias("_known"), "_adds"))
    is_known = F.col("_gram") == F.col("_known")
    found = _grams(rows, "_digest").join(known, is_known).select("_digest", "_adds")
    frequent = found.unionByName(rows, allowMissingColumns=True).groupBy("_digest").agg(  # each text itself comes once, not with every n-gram
        F.max("_text").alias("_text"), F.sum("_adds").alias("_adds")
    )
    others = (
        _grams(rows, "_digest")
        .join(known, is_known, "left_anti")
        .join(ratios.filter("NOT _common"), "_gram")
        .groupBy(F.col("_digest").alias("_of"))
        .agg(F.sum("_adds").alias("_more"))
    )
    total = F.coalesce("_adds", F.lit(0.0)) + F.coalesce("_more", F.lit(0.0))
    return frequent.join(others, F.col("_digest") == F.col("_of"), "left").select(
        "_text", (total / (F.length("_text") + 1)).alias("_score")
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = PAGE_RULES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` (null where none fits), ``verdict``, ``score``.

    ``score`` is null where a rule decides.  Rules see host and path, the models the
    whole URL.  A page with a null or empty URL, and every page when the rules allow
    or block no URL at all, is allowed: nothing speaks against it.  Repeated rows get the same verdict; other columns of the
    input may have any name and are not returned.
    """
    host, path = url_parts(F.col("_url"))
    start = F.locate("://", F.col("_url")) + 3
    rest = F.substring("_url", start + F.length("_host"), F.length("_url"))
    whole = F.when(start > 3, F.concat(F.substring("_url", F.lit(1), start - 1), "_host", rest)).otherwise(F.col("_url"))
    judged = (
        pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"))
        .select("_id", "_url", host.alias("_host"), path.alias("_path"))
        .withColumn("_rule", longest_rule(F.col("_host"), F.col("_path"), rules))
        .withColumn("_text", whole)
    )
    labelled = judged.filter("_rule IS NOT NULL").select("_text", (F.col("_rule.verdict") == "allow").alias("_accepted"))
    blocked = labelled.agg(F.count_if(~F.col("_accepted")) > 0).scalar()
    held_out = F.pmod(F.xxhash64(F.lit("calibrate"), "_text"), F.lit(HELD_OUT)) == 0
    ratios = train_ratios(judged.select("_text", F.when(~held_out | (F.col("_rule.verdict") == "block"), F.col("_rule.verdict") == "allow").alias("_accepted")))
    by_label = labelled.filter(held_out & F.col("_accepted")).distinct()
    known = score_texts(by_label, ratios).withColumnRenamed("_text", "_known")
    threshold = (
        by_label.join(known, F.col("_text") == F.col("_known"))
        .agg(F.percentile_approx("_score", ACCEPTED_LOST).alias("_threshold"))
        .scalar()
    )
    scores = score_texts(judged.filter("_rule IS NULL AND _text <> ''"), ratios).select(
        F.concat(F.lit("url "), "_text").alias("_scored"), "_score"
    )
    own = F.when(F.expr("_rule IS NULL AND _text <> ''"), F.concat(F.lit("url "), "_text")).otherwise(
        F.concat(F.lit("row "), F.coalesce(F.col("_id").cast("string"), F.lit("")))
    )
    below = F.coalesce(blocked & (F.col("_score") < threshold), F.lit(False))
    return (
        judged.withColumn("_own", own)
        .join(scores, F.col("_own") == F.col("_scored"), "left")
        .select(
            F.col("_id").alias(id_col),
            F.col("_host").alias("host"),
            F.col("_path").alias("path"),
            F.col("_rule.rule").alias("rule"),
            F.coalesce("_rule.verdict", F.when(below, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
            F.col("_score").alias("score"),
        )
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page with its host, path, the rule that fits and the verdict."""
    return filter_urls(read_table(spark, base_dir, "pages"))

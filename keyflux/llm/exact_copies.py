"""Find and drop documents whose whole text is equal.

Candidates are refined in three steps, each cheaper than the next: rows that
share their length with another row, then those that also share the start of
the text, and only for these the digest of the full text.  The first two steps
need no exact groups, only the knowledge that a row may have a partner, so they
count rows in a fixed number of hash slots.  The table of shared slots is never
larger than that number and can be broadcast; two texts that meet in a slot by
chance cost one digest and change no result.  No text is shuffled to find
copies.

Everything is DataFrame functions; groups are combined before the shuffle, and
the join that gives rows their group can be split by Spark where one group
holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.sources.tables import read_table

SLOTS = 1 << 20
PREFIX_CHARS = 64

DOCUMENT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _may_repeat(rows: DataFrame, key: Column, slots: int, flag: str) -> DataFrame:
    """Add ``flag``: false where no other row can have the same ``key`` (null keys: false)."""
    slot = F.pmod(key, F.lit(slots))
    shared = rows.groupBy(slot.alias("_slot")).count().filter("_slot IS NOT NULL AND count > 1").select("_slot")
    return (
        rows.withColumn("_own_slot", slot)
        .join(F.broadcast(shared), F.col("_own_slot") == F.col("_slot"), "left")
        .withColumn(flag, F.col("_slot").isNotNull())
        .drop("_slot", "_own_slot")
    )


def _with_digest(rows: DataFrame, prefix_chars: int, slots: int) -> DataFrame:
    """Rows with ``_digest``: the SHA-256 of ``_text`` where a copy is possible, else null."""
    size = F.octet_length("_text")
    rows = _may_repeat(rows, F.xxhash64(size), slots, "_same_length")
    start = F.when(F.col("_same_length"), F.xxhash64(size, F.substring("_text", 1, prefix_chars)))
    rows = _may_repeat(rows, start, slots, "_same_start")
    return rows.withColumn("_digest", F.when(F.col("_same_start"), F.sha2("_text", 256)))


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
    prefix_chars: int = PREFIX_CHARS,
    slots: int = SLOTS,
) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Of rows with equal text the one with the largest id is kept.  A null text
    counts as empty.  A null id is smaller than any other; rows that repeat the
    kept id are one document and are all marked as kept (``drop_copies`` leaves
    one of them).  Columns that are not carried may have any name.  An empty
    table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
        F.struct(F.lit(0), *carry).alias("_carried"),
    )
    marked = _with_digest(rows, prefix_chars, slots).select("_id", "_carried", "_digest")
    groups = (
        marked.filter("_digest IS NOT NULL")
        .groupBy("_digest")
        .agg(F.max("_id").alias("_keep"), F.count("*").alias("_size"))
        .filter("_size > 1")
        .select(F.concat(F.lit("text "), "_digest").alias("_group"), "_keep", "_size")
    )
    alone = F.concat(F.lit("row "), F.coalesce(F.col("_id").cast("string"), F.lit("")))
    joined = marked.withColumn("_own", F.coalesce(F.concat(F.lit("text "), "_digest"), alone)).join(
        groups, F.col("_own") == F.col("_group"), "left"
    )
    keep = F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep"))
    return joined.select(
        F.col("_id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("_id")).alias("kept"),
        *[F.col("_carried")[c].alias(c) for c in carry],
    )


def drop_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = PREFIX_CHARS,
    slots: int = SLOTS,
) -> DataFrame:
    """The input rows with one row per distinct text, the one with the largest id; columns as given.

    Rows without a possible copy pass without a shuffle.  Rows that repeat an id
    and a text leave one row, the largest by its other columns.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    order = F.struct(id_col, *[f"`{c}`" for c, kind in docs.dtypes if c not in (id_col, text_col) and "map<" not in kind])
    rows = docs.select(whole.alias("_row"), order.alias("_order"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    marked = _with_digest(rows, prefix_chars, slots)
    alone = marked.filter("_digest IS NULL").select("_row")
    first = marked.filter("_digest IS NOT NULL").groupBy("_digest").agg(F.max_by("_row", "_order").alias("_row"))
    return alone.unionByName(first.select("_row")).select("_row.*")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of equal texts, the document that stays and its text's digest."""
    docs = read_table(spark, base_dir, "documents")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return mark_copies(docs.select("doc_id", "text", digest.alias("text_sha256")), carry=["text_sha256"])

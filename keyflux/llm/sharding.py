"""Deal rows into shards of exact size, in a uniformly random order.

The rows of each input partition go to the bins of the output in numbers drawn
from the multivariate hypergeometric distribution: the numbers that a uniform
shuffle of all rows would give.  Each partition then permutes its own rows to
decide which of them go where, the rows are exchanged, and each bin permutes
what it has received.  A shard is one or more bins, so no task holds a whole
shard, and all sizes are known before any row moves.

The input is written to the checkpoint folder first.  Every later step, also one
repeated after an executor is lost, then sees the same rows in the same
partitions, and all random choices depend only on the seed, partition and row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from keyflux.llm.checkpoints import checkpointed
from keyflux.sources.tables import read_table

BIN_ROWS = 1 << 18


def even_sizes(total: int, parts: int) -> list[int]:
    """``total`` split into ``parts`` whole numbers that differ by one at most."""
    return [total // parts + (i < total % parts) for i in range(parts)]


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows drawn without replacement are among the ``good`` ones; for totals of any size."""
    low, high = max(0, taken - bad), min(good, taken)
    total = good + bad
    if low == high:
        return low
    mean = taken * good / total
    spread = np.sqrt(mean * (bad / total) * (1 + (total - taken) / total)) + 1
    first, last = max(low, int(mean - 40 * spread)), min(high, int(mean + 40 * spread) + 1)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log(good - k) + np.log(taken - k) - np.log(k + 1) - np.log(bad - taken + k + 1)
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return first + int(np.searchsorted(chance, rng.random() * chance[-1], side="right"))


def communication_matrix(sources: list[int], bins: list[int], seed: int) -> np.ndarray:
    """Rows from each source partition to each bin; the sums are exactly ``sources`` and ``bins``."""
    rng = np.random.default_rng(seed)
    room, out = list(bins), np.zeros((len(sources), len(bins)), dtype=np.int64)
    for p, count in enumerate(sources):
        left, rest = count, sum(room)
        for b in range(len(bins)):
            rest -= room[b]
            taken = draw_hypergeometric(rng, room[b], rest, left)
            out[p, b], left, room[b] = taken, left - taken, room[b] - taken
    return out


def deal_into_shards(rows: DataFrame, shards: int, seed: int = 0, bin_rows: int = BIN_ROWS) -> DataFrame:
    """All rows and columns with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Shard sizes differ by one row at most, whatever the rows hold: nulls,
    repeated rows and long texts count as one row each.  Every order of the rows
    is equally likely and a seed always gives the same one for the same input
    partitions.  Input columns named ``shard`` or ``slot`` are replaced.  An
    empty table gives an empty result.  The driver holds one number for each
    pair of input partition and bin.
    """
    rows = checkpointed(rows.drop("shard", "slot"))
    counted = rows.groupBy(F.spark_partition_id().alias("part")).count().collect()
    parts = rows.rdd.getNumPartitions()
    sources = [0] * parts
    for row in counted:
        sources[row["part"]] = row["count"]
    sizes = even_sizes(sum(sources), shards)
    bins = [(shard, size) for shard, total in enumerate(sizes) for size in even_sizes(total, max(1, -(-total // bin_rows)))]
    matrix = communication_matrix(sources, [size for _, size in bins], seed)

    spare = "_" * (1 + max(map(len, rows.columns), default=0))  # longer than any name of the input
    bin_col, draw_col = f"{spare}bin", f"{spare}draw"

    names = [*rows.columns, bin_col, draw_col]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, part])
        order = rng.permutation(np.repeat(np.arange(len(bins), dtype=np.int32), matrix[part]))
        at = 0
        for batch in batches:
            n = batch.num_rows
            own = [pa.array(order[at : at + n]), pa.array(rng.integers(0, 1 << 62, n))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *own], names=names)
            at += n

    added = [T.StructField(bin_col, T.IntegerType()), T.StructField(draw_col, T.LongType())]
    numbered = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])  # mapInArrow takes no input column with a dot in its name
    dealt = numbered.mapInArrow(deal, T.StructType([*rows.schema.fields, *added]))
    before, firsts = 0, []
    for i, (shard, size) in enumerate(bins):
        before = before if i and bins[i - 1][0] == shard else 0
        firsts.append(before)
        before += size
    place = F.row_number().over(Window.partitionBy(bin_col).orderBy(draw_col))
    return dealt.select(
        *[F.col(f"`{c}`") for c in rows.columns],
        F.get(F.lit([shard for shard, _ in bins]), F.col(bin_col)).alias("shard"),
        (F.get(F.lit(firsts), F.col(bin_col)) + place - 1).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in eight shards whose row counts differ by one at most.

    ``size`` is the text's UTF-8 length plus one, ``text_crc32`` its checksum;
    a null text counts as empty.  ``grown_shard`` is null: shards follow row
    counts, not keys, so growing their number deals all rows anew.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return deal_into_shards(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

"""Exact search for the highest inner products of whole-number vectors.

Every query meets every candidate, in cells of a grid: a block of queries and a
block of candidates of limited size, so no task holds all of either.  What leaves
a cell is small.  First come histograms of its scores; added up over all cells
they show in which interval each query's k-th highest score lies, and further
passes divide that interval until it is a single value.  The last pass lets
through only scores from that value upwards and, per cell, no more than k of
them for a query, so a vector repeated any number of times cannot flood the
result.  Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from keyflux.llm.checkpoints import checkpointed
from keyflux.sources.tables import read_table

CANDIDATES, QUERIES, AT_ONCE = 16384, 1024, 128  # largest mean size of a block; queries multiplied at once
BINS = 128
EXACT_IN_DOUBLE = 1 << 53


def _matrix(column: pa.ChunkedArray, dims: int, kind: type) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]).reshape(-1, dims).astype(kind)


def _scores(candidates: pa.Table, queries: pa.Table, dims: int, kind: type):
    """(query rows, whole-number scores, own-row mask) for a few queries at a time."""
    ids = candidates["id"].to_numpy()
    vectors, sought = _matrix(candidates["vector"], dims, kind).T, _matrix(queries["vector"], dims, kind)
    query_ids = queries["id"].to_numpy()
    for at in range(0, len(sought), AT_ONCE):
        rows = slice(at, at + AT_ONCE)
        yield rows, (sought[rows] @ vectors).astype(np.int64), query_ids[rows, None] == ids[None, :]


def _on_grid(vectors: DataFrame, queries: DataFrame, work, schema: str, count: int, query_count: int) -> DataFrame:
    across, down = -(-count // CANDIDATES), -(-query_count // QUERIES)

    def block(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def all_of(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    left = vectors.select("*", block(across).alias("column")).select("*", all_of(down).alias("row"))
    right = queries.select("*", block(down).alias("row")).select("*", all_of(across).alias("column"))
    return left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInArrow(work, schema)


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` (long) of each query's ``k`` highest inner products.

    ``vector_col`` holds arrays of whole numbers; a shorter one counts as filled
    up with zeros.  Null vectors and vectors with a null take no part, nor do
    rows with a null id.  A query is a row of ``vectors`` for which ``is_query``
    holds; rows with its own id are not its candidates, all others are, equal
    vectors included.  With fewer than ``k`` candidates all are returned.
    """
    usable = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull()) & F.col(id_col).isNotNull()
    rows = vectors.filter(usable).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, query_count, dims, square_norm = rows.agg(
        F.count("*"), F.count_if("is_query"), F.max(F.size("vector")), F.max(square)
    ).first()
    if not query_count or not dims:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id", F.lit(0).cast("long").alias("score")).limit(0)
    kind = np.float64 if square_norm < EXACT_IN_DOUBLE else np.int64
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vector")))
    rows = rows.withColumn("vector", filled)
    vectors = rows.select("id", "vector")
    bound = int(square_norm) + 1
    queries = rows.filter("is_query").select("id", "vector", F.lit(-bound).cast("long").alias("low"))
    def count_scores(width: int):
        """Scores per query and interval of ``width`` from its lower edge up; one more interval for all above."""

        def count(candidates: pa.Table, sought: pa.Table) -> pa.Table:
            low, ids, found = sought["low"].to_numpy(), sought["id"].to_numpy(), []
            for at, scores, own in _scores(candidates, sought, dims, kind):
                bins = np.minimum((scores - low[at, None]) // width, BINS)
                bins[own] = -1
                query, _ = np.nonzero(bins >= 0)
                counts = np.bincount(query * (BINS + 1) + bins[bins >= 0], minlength=len(bins) * (BINS + 1))
                query, step = np.divmod(np.flatnonzero(counts), BINS + 1)
                found.append((ids[at][query], low[at][query] + step * width, counts[counts > 0]))
            return pa.table([np.concatenate(x) for x in zip(*found)], names=["query_id", "edge", "scores"])

        return count

    width = 2 * bound + 1
    while width > 1:
        width = -(-width // BINS)
        counted = _on_grid(vectors, queries, count_scores(width), "query_id long, edge long, scores long", count, query_count)
        above = F.sum("scores").over(Window.partitionBy("query_id").orderBy(F.desc("edge")))
        lows = (
            counted.groupBy("query_id", "edge").agg(F.sum("scores").alias("scores"))
            .select("query_id", "edge", above.alias("above"))
            .groupBy("query_id")
            .agg(F.coalesce(F.max(F.when(F.col("above") >= k, F.col("edge"))), F.min("edge")).alias("low"))
        )
        queries = checkpointed(queries.drop("low").join(lows, F.col("id") == F.col("query_id")).select("id", "vector", "low"))

    def pick(candidates: pa.Table, sought: pa.Table) -> pa.Table:
        low, ids, query_ids, found = sought["low"].to_numpy(), candidates["id"].to_numpy(), sought["id"].to_numpy(), []
        for at, scores, own in _scores(candidates, sought, dims, kind):
            query, place = np.nonzero((scores >= low[at, None]) & ~own)
            order = np.lexsort((ids[place], -scores[query, place], query))
            query, place = query[order], place[order]
            first = np.searchsorted(query, query)
            kept = np.arange(len(query)) - first < k
            query, place = query[kept], place[kept]
            found.append((query_ids[at][query], ids[place], scores[query, place]))
        return pa.table([np.concatenate(x) for x in zip(*found)], names=["query_id", "id", "score"])

    picked = _on_grid(vectors, queries, pick, "query_id long, id long, score long", count, query_count)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return picked.select("query_id", place.alias("rank"), "id", "score").filter(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, with components rounded down to 64ths."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = read_table(spark, base_dir, "embeddings").filter(finite)
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    found = top_k(rows.select("vec_id", steps.alias("steps")), F.col("vec_id") % 20 == 0, 20, "vec_id", "steps")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")

"""Explicit redistribution of rows over tasks, and per-task setup and teardown."""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition into ``n`` partitions so equal keys share one; adds ``part``."""
    return df.repartition(n, *[F.col(k) for k in keys]).withColumn("part", F.spark_partition_id())


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions regardless of key; adds ``part``.

    Spark sorts rows before a round-robin exchange, so a retried task
    reproduces the same assignment.
    """
    return df.repartition(n).withColumn("part", F.spark_partition_id())


def single(df: DataFrame) -> DataFrame:
    """Every row in one partition (for small results only); adds ``part``."""
    return df.repartition(1).withColumn("part", F.spark_partition_id())


def map_with_task(df: DataFrame, fn: Callable[[pd.DataFrame, int, object], pd.DataFrame], schema: str,
                  setup: Callable[[int], object] | None = None,
                  teardown: Callable[[int, object], None] | None = None) -> DataFrame:
    """Map Arrow batches with per-task setup and teardown.

    ``setup(task)`` runs once before a task's first batch and its result is
    passed to ``fn(batch, task, resource)``; ``teardown(task, resource)`` runs
    once after the last batch, also when the task fails.
    """

    def run(batches: Iterator[pd.DataFrame]):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        resource = setup(task) if setup else None
        try:
            for pdf in batches:
                yield fn(pdf, task, resource)
        finally:
            if teardown:
                teardown(task, resource)

    return df.mapInPandas(run, schema)


def tag_task(df: DataFrame, cols: list[str], setup=None, teardown=None) -> DataFrame:
    """Each row's ``cols`` plus ``task``, the index of the task that handled it."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*cols).schema.fields)

    def fn(pdf: pd.DataFrame, task: int, _resource) -> pd.DataFrame:
        out = pdf[cols].copy()
        out["task"] = task
        return out

    return map_with_task(df.select(*cols), fn, f"{fields}, task int", setup, teardown)

"""Cut a plan's lineage in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame


def _checkpoint_folder(frame: DataFrame) -> str:
    """The session's ``spark.checkpoint.dir``; only where that is unset, as in local runs, a new temporary folder."""
    spark = frame.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="keyflux-")
        spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` written once to the checkpoint folder and read from there, in the same partitions."""
    _checkpoint_folder(frame)
    return frame.checkpoint()


def rewritten(frame: DataFrame) -> DataFrame:
    """``frame`` written once to the checkpoint folder as Parquet and read from there, for steps that are repeated.

    A checkpoint keeps the size that Spark estimated for its plan.  A join's estimate
    is the product of its sides', so over repeated joins it would grow to a number
    that fills the driver's memory.  Parquet files have the size that they have.
    """
    path = f"{_checkpoint_folder(frame).rstrip('/')}/rows-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

"""Labelled debug output to standard output or standard error."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame

from keyflux.operators.routing import labelled


def print_rows(df: DataFrame, label: str | None = None, stream: str = "stdout", schema: bool = False) -> None:
    """Print every row (``label> row``) or only the schema, to stdout or stderr.

    Rows are streamed to the driver one partition at a time; this is a
    debugging sink for small results.
    """
    out = sys.stderr if stream == "stderr" else sys.stdout
    if schema:
        print(df._jdf.schema().treeString(), file=out)
        return
    rows = labelled(df, label) if label is not None else df
    for row in rows.toLocalIterator():
        values = list(row)
        head = f"{values[0]}> " if label is not None else ""
        print(head + ", ".join("null" if v is None else str(v) for v in (values[1:] if label is not None else values)),
              file=out)


def console_stream(df: DataFrame, label: str | None = None, checkpoint: str | None = None):
    """A streaming console writer (rows go to the driver's standard output)."""
    rows = labelled(df, label) if label is not None else df
    w = rows.writeStream.format("console").option("truncate", "false")
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w

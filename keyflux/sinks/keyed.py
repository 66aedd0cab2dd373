"""Keyed external stores: key-value hashes and search indexes.

Rows are reduced to one per key before they leave Spark, then written from
the executors, one client per partition, in pipelined or bulk calls.  The
client comes from a caller-supplied factory (connection settings stay with
the caller); it must be importable on the executors.

Hash clients need ``hset(name, mapping=dict)``; index clients need
``bulk(index, actions)`` where every action is ``(doc_id, json_text)``
meaning "put this document under this id".  Both may offer ``close()``.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = 500


def write_hash(df: DataFrame, name: str, field_col: str, value_col: str, client_factory: Callable[[], object]) -> None:
    """Set ``field -> value`` in hash ``name``; one write per field."""
    rows = df.select(F.col(field_col).alias("f"), F.col(value_col).cast("string").alias("v"))

    def send(it):
        client = client_factory()
        try:
            chunk = {}
            for r in it:
                chunk[r["f"]] = r["v"]
                if len(chunk) >= BATCH:
                    client.hset(name, mapping=chunk)
                    chunk = {}
            if chunk:
                client.hset(name, mapping=chunk)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    rows.foreachPartition(send)


def write_documents(df: DataFrame, index: str, id_col: str, client_factory: Callable[[], object],
                    doc_cols: list[str] | None = None) -> None:
    """Put one JSON document per row under ``id_col``; a replay overwrites, never duplicates."""
    cols = doc_cols or [c for c in df.columns if c != id_col]
    docs = df.select(F.col(id_col).cast("string").alias("_id"), F.to_json(F.struct(*cols)).alias("_doc"))

    def send(it):
        client = client_factory()
        try:
            actions = []
            for r in it:
                actions.append((r["_id"], r["_doc"]))
                if len(actions) >= BATCH:
                    client.bulk(index, actions)
                    actions = []
            if actions:
                client.bulk(index, actions)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    docs.foreachPartition(send)

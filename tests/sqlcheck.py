"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["readings", "sensor_messages", "sensor_controls", "kv_pairs", "text_lines", "member_lines", "order_msgs",
          "alert_rules"]


def connect(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    return v


def _sortable(x):
    if x is None:
        return (0, "")
    if isinstance(x, float):
        return (1, f"{x:.4f}")
    if isinstance(x, tuple):
        return (2, tuple(_sortable(y) for y in x))
    return (3, repr(x))


def same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(same(a, b) for a, b in zip(x, y))
    return x == y


def assert_same(df, con, sql: str):
    srows = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=lambda r: tuple(map(_sortable, r)))
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    drows = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=lambda r: tuple(map(_sortable, r)))
    assert len(srows) == len(drows), f"spark {len(srows)} rows, duckdb {len(drows)} rows"
    for a, b in zip(srows, drows):
        assert same(a, b), f"spark {a} != duckdb {b}"

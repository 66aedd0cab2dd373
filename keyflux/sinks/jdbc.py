"""Relational upserts through JDBC.

A batch is reduced to one row per key, written to a staging table with
Spark's JDBC writer (in parallel, from the executors), and merged into the
target with one ``MERGE`` statement.  Replaying a batch merges the same
rows again and leaves the table unchanged; there is no update-then-insert
race between writers.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame


def _connection(spark, url: str, props: dict):
    jvm = spark._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    return jvm.java.sql.DriverManager.getConnection(url, jprops)


def execute(spark, url: str, statements: Sequence[str], props: dict | None = None) -> None:
    conn = _connection(spark, url, props or {})
    try:
        st = conn.createStatement()
        for s in statements:
            st.execute(s)
        st.close()
    finally:
        conn.close()


def upsert(df: DataFrame, url: str, table: str, key_cols: Sequence[str], props: dict | None = None,
           staging: str | None = None, column_types: str | None = None) -> None:
    """Update-or-insert ``df`` (one row per key) into ``table`` keyed by ``key_cols``."""
    props = dict(props or {})
    staging = staging or f"{table}_STAGE"
    w = df.write.mode("overwrite").option("truncate", "true")
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, staging, properties=props)
    cols = df.columns
    # Spark creates the staging table with quoted (case-kept) column names.  String keys
    # are compared with a sentinel appended, because many databases ignore trailing
    # spaces in VARCHAR comparisons and 'a' and 'a ' are different keys here.
    strings = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    on = " AND ".join(f"t.{c} || '|' = s.\"{c}\" || '|'" if c in strings else f't.{c} = s."{c}"'
                      for c in key_cols)
    upd = ", ".join(f'{c} = s."{c}"' for c in cols if c not in key_cols)
    ins_cols = ", ".join(cols)
    ins_vals = ", ".join(f's."{c}"' for c in cols)
    merge = (f"MERGE INTO {table} t USING {staging} s ON {on} "
             + (f"WHEN MATCHED THEN UPDATE SET {upd} " if upd else "")
             + f"WHEN NOT MATCHED THEN INSERT ({ins_cols}) VALUES ({ins_vals})")
    execute(df.sparkSession, url, [merge], props)


def read_table(spark, url: str, table: str, props: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(props or {}))

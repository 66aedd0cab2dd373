"""Session helpers.

Jobs never build their own cluster configuration; they take the caller's
``SparkSession``.  ``local_session`` exists for tests and small local runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "keyflux") -> SparkSession:
    """A local session with the settings the library assumes.

    UTC session time, adaptive execution, Arrow transfer for pandas code,
    RocksDB state for stateful streams, and no web UI.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings the stateful operators need, set only where unset."""
    conf = spark.conf
    if conf.get("spark.sql.streaming.stateStore.providerClass", None) != STATE_STORE_PROVIDER:
        try:
            conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
        except Exception:
            pass
    return spark

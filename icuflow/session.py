"""Session settings the jobs are designed for.

The jobs never depend on the session time zone (clinical times are
wall-clock ``timestamp_ntz``), but they rely on adaptive query execution:
runtime coalescing of small shuffle partitions, broadcast of join sides that
turn out small, and splitting of skewed join partitions (one patient or
admission may hold a large share of all labs). Streaming state lives in the
RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming state (per-admission maxima, per-stay sums) grows with the
    # number of admissions; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "icuflow", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

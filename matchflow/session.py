"""Session settings suited to the loader's jobs at scale.

`tuned` applies them to a session builder; every value is a plain Spark setting and can be
overridden by the caller.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS: dict[str, str] = {
    # Re-plan at runtime: merge small shuffle partitions, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Landing listings carry whole file texts: keep scan splits moderate so a task's parsed
    # documents fit in memory.
    "spark.sql.files.maxPartitionBytes": "128m",
    # Landing days and hourly windows are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Load partitions are overwritten one at a time.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    # Streaming deduplication keeps one key per landing: hold that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def tuned(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply `SETTINGS` (and a shuffle partition count, if given) to a session builder."""
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder

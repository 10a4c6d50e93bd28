"""Spark settings these jobs are written for, applied only where the environment is silent.

The library never changes a session it is given. The command line builds its session with
these defaults for keys that spark-submit or spark-defaults did not set:

- adaptive execution with partition coalescing and skew-join splitting, so shuffles size
  themselves to the data and a hot key is split at run time;
- a broadcast threshold, so small sides (per-department statistics) are broadcast when their
  run-time size is known to be small;
- shuffle partitions sized from the cluster's cores; adaptive execution coalesces them when a
  stage is small;
- 128 MiB file splits and UTC session time, as the landing times are UTC;
- the RocksDB state store for the streaming aggregations.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming state (running totals per year and agency) kept in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shuffle_partitions(total_cores: int) -> int:
    """Three waves of tasks over the cluster's cores; adaptive execution coalesces small stages."""
    return max(8, 3 * total_cores)


def build_session(app_name: str = "civicpay") -> SparkSession:
    """A session with the recommended settings for every key not already configured."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    if spark.conf.get("spark.sql.shuffle.partitions", "200") == "200":
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions(spark.sparkContext.defaultParallelism)))
    return spark

"""Session settings for large runs.

The jobs leave physical planning to Spark; these settings let adaptive
execution size shuffles to the data, split skewed join keys (one customer can
hold a tenth of all transactions) and coalesce small partitions. They are
sensible defaults for a cluster reading tens of terabytes; each can be
overridden by the caller.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Column pruning and partial aggregation leave shuffles a fraction of the
# input; the initial partition count assumes a quarter and adaptive execution
# coalesces from there. The cap keeps map-output tracking manageable.
SHUFFLE_SHARE = 4
MAX_SHUFFLE_PARTITIONS = 100_000


def large_run_settings(input_bytes: int, executors_cores: int) -> dict[str, str]:
    """Spark settings for a job reading about ``input_bytes`` of Parquet on a
    cluster with ``executors_cores`` task slots in total."""
    wanted = input_bytes // (SHUFFLE_SHARE * TARGET_PARTITION_BYTES)
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(executors_cores * 2, wanted))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        # the streams' state outgrows the executors' heap
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Set runtime SQL settings on a running session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark

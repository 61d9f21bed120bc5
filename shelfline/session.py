"""Session settings sized for the data, for users who build their own Spark session.

The jobs never change the session they are given; these settings are what a
cluster session for them should carry. Scan partitions are sized so a task
reads a bounded slice of Parquet; shuffle partitions start high enough that
the largest full-data shuffle (the history de-duplication, for one) keeps
each reduce task near ``target_partition_bytes``, and adaptive execution then
coalesces the many small shuffles (daily or per-product partial sums) and
splits any partition a hot key inflates.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1024 * 1024
GIB = 1024 * MIB


def cluster_settings(
    input_bytes: int,
    total_cores: int,
    *,
    target_partition_bytes: int = 256 * MIB,
    broadcast_limit_bytes: int = 128 * MIB,
    salt_buckets: int | None = None,
) -> dict[str, str]:
    """Settings for a session that runs the jobs over ``input_bytes`` of raw Parquet.

    ``total_cores`` is executors × cores per executor. Shuffle partitions are
    the input divided by the target size, and at least two waves of tasks; salt buckets default to a quarter of the
    cores (at least 16), so a hot key's rows fill a good share of the cluster.
    """
    shuffle_partitions = math.ceil(input_bytes / target_partition_bytes)
    shuffle_partitions = max(2 * total_cores, shuffle_partitions)
    buckets = salt_buckets if salt_buckets is not None else max(16, total_cores // 4)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "shelfline.join.broadcastLimitBytes": str(broadcast_limit_bytes),
        "shelfline.join.saltBuckets": str(buckets),
    }


def build_session(app_name: str, settings: dict[str, str], master: str | None = None) -> SparkSession:
    """A session with ``settings`` applied (``master`` only for local runs; clusters set their own)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

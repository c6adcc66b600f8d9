"""Session settings sized for the data a job reads.

Jobs never change partitioning settings themselves; a deployment builds
its session from ``recommended_conf`` so shuffles and scans fit executor
memory at the scale it runs at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Target bytes per shuffle partition and per scan split.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def recommended_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Spark settings for a job reading about ``input_bytes`` on ``cores`` cores.

    Shuffle partitions start at one per 256 MiB of input (at least two
    waves of tasks) and adaptive execution coalesces or splits them at run
    time; skewed join keys are split, and broadcasts stay capped so that
    only checked, small sides are broadcast.
    """
    partitions = max(2 * cores, -(-int(input_bytes) // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def builder(input_bytes: int, cores: int, app_name: str = "stratus") -> SparkSession.Builder:
    """A session builder carrying ``recommended_conf``."""
    b = SparkSession.builder.appName(app_name)
    for k, v in recommended_conf(input_bytes, cores).items():
        b = b.config(k, v)
    return b


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` together, over all of the session's shuffle partitions.

    Adaptive execution joins partitions by their compressed bytes.  Readings shrink to a
    few bytes each, so that a task would then hold many millions; a stated number is left as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)

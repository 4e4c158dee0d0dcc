"""Partition sizing that keeps per-task memory usage independent of table size.

Spark sizes partitions by compressed bytes. A quote takes about 8 bytes on disk and 150 in a sort, so
with Spark's default of 128 MB a task would sort over 2 GB and spill most of it.
"""

import math
import re

from pyspark.sql import SparkSession, is_remote

from riskframes.sources import storage

TASK_BYTES_SETTING = "spark.riskframes.taskBytes"

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def configure_task_sizes(spark: SparkSession, input_path: str) -> None:
    """Cap the session's partition sizes at `spark.riskframes.taskBytes` and scale shuffle partitions to the input.

    The settings remain in the session because plans are evaluated lazily. Smaller existing sizes and higher
    partition counts are preserved, and a task size of 0 disables tuning.
    """
    if not (task_bytes := _get_task_bytes(spark)):
        return
    size_limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
    }
    for setting, max_bytes in size_limits.items():
        if _parse_byte_size(spark.conf.get(setting)) > max_bytes:
            spark.conf.set(setting, str(max_bytes))
    # Spark Connect cannot list files, and a glob pattern has no size.
    if not is_remote() and storage.exists(spark, input_path):
        configure_shuffle_partitions(spark, storage.size(spark, input_path))


def configure_shuffle_partitions(spark: SparkSession, compressed_bytes: int) -> None:
    """Increase the shuffle partition count as needed for the given data size, e.g. when a small input fans out."""
    if task_bytes := _get_task_bytes(spark):
        num_partitions = math.ceil(2 * compressed_bytes / task_bytes)
        if num_partitions > int(spark.conf.get(_PARTITIONS_SETTING)):
            spark.conf.set(_PARTITIONS_SETTING, str(num_partitions))


def _get_task_bytes(spark: SparkSession) -> int:
    return _parse_byte_size(spark.conf.get(TASK_BYTES_SETTING, "16m"))


def _parse_byte_size(size: str) -> int:
    if not (match := re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower())):
        raise ValueError(f"Not a number of bytes: {size!r}")
    return int(match[1]) * 1024 ** ["", *"kmgtp"].index(match[2])

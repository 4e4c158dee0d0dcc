import pytest
from riskframes.sources import storage
from riskframes.sources.inputs import get_input_path
from riskframes.sources.sizing import TASK_BYTES_SETTING, configure_task_sizes

PARTITION_SIZE_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def test_task_sizing_scales_with_input_and_preserves_smaller_limits(spark, awkward_dir):
    session = spark.newSession()
    feed_path = get_input_path(awkward_dir, "commodity_prices")
    session.conf.set(TASK_BYTES_SETTING, str(storage.size(spark, feed_path) // 20))
    session.conf.set(PARTITION_SIZE_CONF_KEYS[1], "10b")
    configure_task_sizes(session, feed_path)
    assert session.read.parquet(feed_path).rdd.getNumPartitions() >= 20
    assert int(session.conf.get("spark.sql.shuffle.partitions")) >= 40
    assert session.conf.get(PARTITION_SIZE_CONF_KEYS[1]) == "10b"

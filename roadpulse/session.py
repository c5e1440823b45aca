"""Spark session settings for running the jobs at scale.

Shuffles are sized by adaptive query execution: it coalesces small shuffle
partitions after each stage and splits skewed ones, so one weather condition or
one busy station holding a large share of the rows does not stall a stage.
Streaming state keeps the shuffle partition count it was started with, so
``streaming_state_partitions`` should be chosen for the largest expected feed
before the first run of a stateful job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
}

# Window and tick state of the monitor lives in RocksDB on local disk rather than
# on the executor heap, with changelog checkpoints so each micro-batch uploads
# only what changed.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def settings(shuffle_partitions: int | None = None, streaming: bool = True) -> dict[str, str]:
    """Session settings; ``shuffle_partitions`` is the upper bound AQE coalesces from."""
    conf = dict(BATCH_SETTINGS)
    if streaming:
        conf.update(STREAMING_SETTINGS)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def get_session(app_name: str = "roadpulse", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings above; master and checkpoint folder come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in settings(shuffle_partitions).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

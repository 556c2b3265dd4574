"""Default Spark settings for streaming queries. Values set on the session take precedence."""

from __future__ import annotations

from pyspark.sql import SparkSession

from millrace.session import SHUFFLE_PARTITIONS_KEY, is_local
from millrace.storage import StoragePath

NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

_DEFAULTS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A query runs in a cloned session. Isolation would make it recompile all code and start new workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # With a single stateful operator, late rows are filtered by the current watermark, not the previous one.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Let either the data or the heartbeat after a rate-limited backlog advance the watermark.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise even an empty state partition preallocates megabytes of executor disk space.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Hadoop's local file system already writes checksums, and its default rename spawns several processes.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def stream_settings(spark: SparkSession, checkpoint: StoragePath) -> dict[str, str]:
    """Return defaults for unset keys. State uses RocksDB and all shuffle partitions at any input size."""
    defaults = _DEFAULTS | (_LOCAL_CHECKPOINT_SETTINGS if checkpoint.is_local() else {})
    if is_local(spark):
        # AQE does not coalesce stateful partitions, and Spark's default is sized for a cluster.
        defaults[SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }

"""Configure Spark's state store and start stateful streaming queries."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardwatch.functions.times import SECOND
from wardwatch.sources.messages import MAX_DELAY

WATERMARK_DELAY = f"{MAX_DELAY // SECOND} seconds"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_IN_MEMORY_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    ),
    # A task loads its state partition by replaying every delta since the last snapshot.
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": 3,
    # Compressed state already has checksums; separate ones would double the number of small files.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": False,
}
_FILE_MANAGER_CONFIG_KEY = "spark.sql.streaming.checkpointFileManagerClass"
# On a mounted file system, the default manager spawns several processes per file rename.
_FILESYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def start_stateful_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    num_partitions: int,
    keep_state_loaded: bool = True,
    in_memory: bool = False,
) -> StreamingQuery:
    """Start a query with RocksDB state in `num_partitions` partitions, fixed on the first run.

    Each partition of each operator is a separate database with its own open files. Unlike shuffle
    partitions, Spark does not coalesce them, so the session's shuffle partition count is not a safe
    default. Use `in_memory` for partitions known to be small; their state is still checkpointed.
    """
    settings = {
        "spark.sql.shuffle.partitions": max(num_partitions, 1),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.unloadOnCommit": not keep_state_loaded,
    }
    if in_memory:
        settings |= {
            **_IN_MEMORY_STATE_SETTINGS,
            _FILE_MANAGER_CONFIG_KEY: spark.conf.get(
                _FILE_MANAGER_CONFIG_KEY, _FILESYSTEM_CHECKPOINT_MANAGER
            ),
        }
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

"""Session settings the jobs are designed for.

``settings_for`` sizes shuffles from the total number of cores and the expected input,
so that each shuffle partition stays around ``target_partition_bytes`` and spills
rarely; adaptive execution then coalesces small partitions and splits skewed ones at run
time.
"""

from pyspark.sql import SparkSession

#: Settings every deployment should carry.
BASE_SETTINGS = {
    # All times are UTC; event-time windows and epoch milliseconds assume it.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: runtime join choice, partition coalescing, skew splitting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Large streaming state (one row per tag, or per window and tag) lives in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.showConsoleProgress": "false",
}


def settings_for(total_cores: int, input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Shuffle and scan sizing for a cluster with ``total_cores`` reading ``input_bytes``."""
    partitions = max(total_cores * 2, -(-input_bytes // target_partition_bytes))
    return {
        **BASE_SETTINGS,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 << 20)),
        "spark.default.parallelism": str(total_cores * 2),
    }


def build_session(app: str, checkpoint_dir: str, settings=None, master=None) -> SparkSession:
    """A session with the given settings and a shared checkpoint folder."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark

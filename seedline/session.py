"""Build a Spark session tuned for the jobs. They also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE chooses join strategies from runtime statistics and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs rerun the same wide plans; the default caches only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # State without a watermark outgrows the heap. RocksDB keeps it on disk and checkpoints deltas.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` when it is set by ``spark-submit``."""
    builder = SparkSession.builder.appName("seedline").config(
        map={**_SPARK_CONF, **(extra_conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()

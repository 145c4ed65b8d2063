"""Spark session settings that the jobs rely on."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A results payload can be several hundred kilobytes, so the default of 4,096 rows could use gigabytes per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Results compress tenfold, so even a fraction of a megabyte justifies its own task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let identical stages share generated code regardless of plan position, e.g. when iterating over a growing union.
    "spark.sql.codegen.useIdInClassName": "false",
    # Accept documents with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A field that is all null in a batch may have Parquet's UNKNOWN type, which Spark would otherwise read as an int.
    "spark.sql.parquet.reader.respectUnknownTypeAnnotation.enabled": "true",
    # Streaming state holds every request seen so far, which outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only the state changes made by each micro-batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterative jobs repeat the same plans. These settings let them reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. Master, memory and ``spark.checkpoint.dir`` come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("pistelake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` to an existing session without overriding values that are already set."""
    # Cap listing parallelism: the lake has one directory per batch, and Spark would launch a task to list each one.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        )
    }
    for key, value in (JOB_SETTINGS | listing_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used to stop AQE from coalescing small but expensive partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently and return their results in order. Raises if any step fails."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]

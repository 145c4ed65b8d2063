"""Streaming file sources and jobs that update stored tables with exactly-once semantics."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pistelake.session import configure_session
from pistelake.sources.files import AnyPath, Location, escape_glob
from pistelake.sources.layouts import Buckets, Layout
from pistelake.sources.scratch import ScratchSpace
from pistelake.sources.tables import StoredTable


def read_parquet_stream(
    spark: SparkSession,
    path: AnyPath,
    schema: StructType,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream Parquet data from ``path``, which may be a directory or a single file."""
    location = Location(spark, path)
    parent, _, name = escape_glob(location).rpartition("/")
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    source = f"{parent}/{{{name}}}" if location.is_file() else f"{parent}/{name}"
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    # By default, files more than a week older than the newest one would be skipped.
    return reader.option("maxFileAge", "36500d").parquet(source)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send every duplicate of a row to one task; partial aggregation merges them before the shuffle.
    In a stream, ``current_timestamp`` is the micro-batch timestamp, which Spark preserves on replay.
    """
    timestamped = df.withColumn("_batch_time", F.current_timestamp())
    flagged = timestamped.groupBy(*df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")


def idempotent_sum(column: str, batch_id: str) -> Column:
    """Sum ``column`` over a key's stored row and its micro-batch rows, which have a null ``last_batch``.

    The stored row records the last micro-batch applied to it, so replaying that batch does not double count.
    """
    last_batch = F.col("last_batch")
    return (
        F.when(F.max(last_batch) == batch_id, F.max_by(column, last_batch))
        .otherwise(F.sum(column))
        .alias(column)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one directory.

    On restart, Spark replays the unfinished micro-batch. ``apply`` must therefore be idempotent, even
    after a partially completed attempt.
    """

    source_schema: StructType
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: AnyPath):
        self.spark = configure_session(spark)
        self.folder = folder

    def changes(self, df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return df

    def condense(self, changes: DataFrame) -> DataFrame:
        """Reduce a micro-batch before it is materialized, using operations that streaming does not support."""
        return changes

    @abstractmethod
    def apply(self, changes: DataFrame, batch_id: str, scratch: ScratchSpace) -> None:
        """Apply the micro-batch identified by ``batch_id`` to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last micro-batch."""

    def start(
        self, df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running at a ``trigger_interval`` such as '1 minute'."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes(df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(df).awaitTermination()
        return self.result()

    def table(
        self, name: str, buckets: Buckets, *secondary_sort_keys: str
    ) -> StoredTable:
        """Return one of the job's tables. A micro-batch reads and rewrites only the ``buckets`` containing its keys."""
        layout = Layout(
            buckets=buckets, cluster_by=(buckets.column, *secondary_sort_keys)
        )
        return StoredTable(self.spark, f"{self.folder}/{name}", layout)

    def _process(self, changes: DataFrame, batch_id: int) -> None:
        # Read the micro-batch back through the job's session, because the stream's own session disables
        # adaptive query execution and therefore skew handling.
        with ScratchSpace(self.spark) as scratch:
            self.apply(
                scratch.write(self.condense(changes)), f"{batch_id:08d}", scratch
            )

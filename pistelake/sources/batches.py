"""Write many small document batches, each to its own partition directory."""

import logging

from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.sources.files import Location, TemporaryFolder

logger = logging.getLogger(__name__)

_LOCAL_FILE_SCHEME = "file:"
# Spark's naming rules for partition directories, and the Parquet metadata key under which it stores the schema.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPES = {code: f"%{code:02X}" for code in [*range(32), *b"\"#%'*/:=?\\\x7f{[]^"]}
_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


def write_batches(documents: DataFrame, output_dir: Location) -> None:
    """Write Snappy Parquet files to a new directory under ``batch=<batch_file>``. Large batches span multiple tasks.

    On a local or mounted file system, tasks write with Arrow. Without its native library, Hadoop spawns three
    processes per batch there to set permissions, which takes several times as long as writing the documents.
    If the Arrow write fails, this falls back to Spark's writer, so the outcome is the same on every storage backend.
    """
    partitioned = documents.withColumn("batch", F.col("batch_file")).hint(
        "rebalance", "batch"
    )
    if str(output_dir).startswith(_LOCAL_FILE_SCHEME):
        with TemporaryFolder(
            output_dir.spark, str(output_dir).rpartition("/")[0], "_draft"
        ) as staging_dir:
            try:
                _write_with_arrow(
                    partitioned, str(staging_dir).removeprefix(_LOCAL_FILE_SCHEME)
                )
            except PythonException as error:
                logger.warning(
                    "Arrow could not write %s, so Spark's writer takes over: %s",
                    output_dir,
                    error,
                )
            else:
                staging_dir.move_to(output_dir)
                return
    partitioned.write.parquet(
        str(output_dir), partitionBy="batch", compression="snappy"
    )


def _write_with_arrow(df: DataFrame, root: str) -> None:
    metadata = {_SCHEMA_KEY: df.drop("batch").schema.json()}

    # Self-contained, so that executors need only pyarrow and not this package.
    def write_partition(record_batches):
        from itertools import chain, groupby
        from pathlib import Path

        import pyarrow.compute
        import pyarrow.parquet
        from pyspark import TaskContext

        def split_by_batch_name():
            for record_batch in record_batches:
                names = pyarrow.compute.run_end_encode(record_batch["batch"])
                rows = record_batch.drop_columns("batch")
                run_ends = names.run_ends.to_pylist()
                for name, start, end in zip(
                    names.values.to_pylist(), [0, *run_ends], run_ends, strict=False
                ):
                    yield name, rows.slice(start, end - start)

        task_context = TaskContext.get()
        for name, group in groupby(split_by_batch_name(), key=lambda pair: pair[0]):
            slices = (rows for _, rows in group)
            first_slice = next(slices)
            # Readers ignore the hidden temp file, and a retried task overwrites the files of its earlier attempt.
            tmp_path = Path(
                root,
                f"batch={name.translate(_ESCAPES)}",
                f".attempt-{task_context.taskAttemptId()}",
            )
            tmp_path.parent.mkdir(exist_ok=True)
            opts = {"compression": "snappy", "write_page_checksum": True}
            with pyarrow.parquet.ParquetWriter(
                tmp_path, first_slice.schema.with_metadata(metadata), **opts
            ) as writer:
                for rows in chain([first_slice], slices):
                    writer.write_batch(rows)
            tmp_path.replace(
                tmp_path.with_name(
                    f"part-{task_context.partitionId():05d}.snappy.parquet"
                )
            )
        pyarrow.default_memory_pool().release_unused()
        return iter(())

    output_df = df.withColumn(
        "batch",
        F.when(F.col("batch") != "", F.col("batch")).otherwise(_DEFAULT_PARTITION),
    )
    output_df.sortWithinPartitions("batch").mapInArrow(
        write_partition, "batch string"
    ).collect()

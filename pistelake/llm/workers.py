"""Helpers for running this package's Arrow kernels on the executors."""

import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pistelake.session import configure_session
from pistelake.sources.scratch import create_scratch_folder

# Kernels allocate tens of bytes per byte of input text, so limit the batch size to bound worker memory.
BATCH_BYTES = 3 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_DIR = Path(__file__).parents[1]
_prepared = WeakSet()


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batch size and ship this package so Python workers can import it without installing it."""
    if configure_session(spark).conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    # If the package was imported from an archive, it was already submitted with the application.
    if spark.sparkContext not in _prepared and _PACKAGE_DIR.is_dir():
        archive = create_scratch_folder(spark, "code") / f"{_PACKAGE_DIR.name}.zip"
        archive.write_bytes(_zip_package())
        spark.sparkContext.addPyFile(str(archive))
        _prepared.add(spark.sparkContext)
    return spark


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``kernel``, which returns a dict of output columns, to each non-empty Arrow batch of ``df``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(kernel(batch)) for batch in batches if batch.num_rows
        )
        # Workers are reused across tasks, and any memory they retain counts against the executor's limit.
        pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``. Intended for file I/O rather than CPU-bound work."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            if (
                buffer_bytes := buffer_bytes + sum(map(sys.getsizeof, row.values()))
            ) >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def array_function(
    spark: SparkSession, kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``kernel``, which takes one Arrow array per argument, as an Arrow UDF."""

    def compute(*arrays: pa.Array) -> pa.Array:
        return kernel(*arrays)

    prepare_workers(spark)
    return F.arrow_udf(compute, return_type)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this context instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
            )
    return buffer.getvalue()

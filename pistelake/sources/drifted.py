"""Read Parquet files with schema drift."""

from collections import defaultdict
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pistelake.session import get_shuffle_partitions
from pistelake.sources.files import Location, arrow_uri, escape_glob


def scan_by_schema(folder: Location) -> list[DataFrame]:
    """Return DataFrames that together cover every field of every file under ``folder``.

    If the files differ only in which fields they have, their schemas are merged into a single scan. If types
    conflict, e.g. a field is numeric in some files and a string in others, each distinct schema gets its own scan.
    """
    try:
        return [
            folder.spark.read.options(
                recursiveFileLookup=True, mergeSchema=True
            ).parquet(escape_glob(folder))
        ]
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return []
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    # Only paths and digests are collected, one partition at a time. The driver needs the paths for the scans anyway.
    # The rebalance shuffle ensures that all footers are read in parallel before iteration starts.
    paths_by_digest = defaultdict(list)
    for path, digest in (
        _read_schema_digests(listing(folder)).hint("rebalance").toLocalIterator()
    ):
        paths_by_digest[digest].append(escape_glob(path))
    return [
        folder.spark.read.parquet(*paths_by_digest[digest])
        for digest in sorted(paths_by_digest)
    ]


def listing(folder: Location) -> DataFrame:
    """Recursively list each data file's ``path``, ``modificationTime`` and ``length`` without reading its content."""
    paths = [escape_glob(folder)] if folder.exists() else []
    return (
        folder.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
        .drop("content")
    )


def fingerprint(*folders: Location) -> str:
    """Return a fingerprint that changes whenever a data file under ``folders`` is added, removed or rewritten."""
    files = reduce(DataFrame.union, map(listing, folders))
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files.columns))
    ).first()
    return f"{count} files, digest {digest}"


def find_distinct_schemas(files: DataFrame) -> list[StructType]:
    """Return the distinct schemas of the files in the ``path`` column. Footers are read on the executors."""
    sample_files = (
        _read_schema_digests(files).groupBy("digest").agg(F.min("path")).collect()
    )
    return [
        files.sparkSession.read.parquet(escape_glob(path)).schema
        for _, path in sample_files
    ]


def _read_schema_digests(files: DataFrame) -> DataFrame:
    # Self-contained, so that executors need only pyarrow and not this package.
    def read_footers(batches):
        import hashlib

        import pyarrow.parquet
        from pyarrow.fs import FileSystem

        def hash_schema(uri):
            file_system, path = FileSystem.from_uri(uri)
            schema = pyarrow.parquet.read_schema(path, filesystem=file_system)
            return hashlib.sha256(schema.remove_metadata().serialize()).hexdigest()

        for batch in batches:
            digests = pyarrow.array(
                map(hash_schema, batch["uri"].to_pylist()), pyarrow.string()
            )
            yield pyarrow.record_batch({"path": batch["path"], "digest": digests})

    # Repartition explicitly: footer reads are slow but paths are tiny, so even a million would get only a few tasks.
    paths = files.select("path").repartition(
        get_shuffle_partitions(files.sparkSession), "path"
    )
    return paths.withColumn("uri", arrow_uri(F.col("path"))).mapInArrow(
        read_footers, "path string, digest string"
    )

"""The bronze lake: a directory of named Parquet batches.

A batch is either a top-level file or directory, or a nested Spark partition directory named ``batch=<name>``.
"""

import re
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from pistelake import schemas
from pistelake.operators.ordered import with_row_index
from pistelake.operators.schema_union import common_type, align_to_schema, leaf_types
from pistelake.session import configure_session
from pistelake.sources import drifted
from pistelake.sources.batches import write_batches
from pistelake.sources.copying import copy_files
from pistelake.sources.files import (
    AnyPath,
    Location,
    TemporaryFolder,
    for_each_concurrently,
    percent_decode,
)
from pistelake.sources.journals import Journal, write_once
from pistelake.sources.scratch import ScratchSpace

BRONZE_TABLE = "results_bronze"

# Each imported file is logged twice: with its load order before the copy, and as finished afterwards.
_IMPORTS_SCHEMA = schemas.record(
    relative_path=schemas.TEXT,
    batch_file=schemas.TEXT,
    load_order=schemas.ID,
    finished=BooleanType(),
)
# About 100 MB. Larger import journals use a shuffle join instead of a broadcast.
_MAX_BROADCAST_IMPORTS = 2_000_000
_SCHEME_AND_HOST_PATTERN = r"\A[\w+.-]+:(?://[^/]*)?"


class Lake:
    """Bronze storage in which batches become visible atomically and may have different schemas."""

    def __init__(self, spark: SparkSession, path: AnyPath):
        self.spark = configure_session(spark)
        self.root = Location(spark, path)
        self._imports = Journal(spark, self.root / "_imports/files", _IMPORTS_SCHEMA)

    def read(self, schema: StructType = schemas.BRONZE) -> DataFrame:
        """Return a snapshot of all documents, projected to ``schema``."""
        return align_to_schema(self.read_every_field(schema), schema)

    def read_every_field(
        self, declared_schema: StructType = schemas.BRONZE
    ) -> DataFrame:
        """Return a snapshot of all documents, merging ``declared_schema`` with every batch's schema."""
        scans = [self._with_lineage(scan) for scan in drifted.scan_by_schema(self.root)]
        schema = _merge_schemas(declared_schema, (scan.schema for scan in scans))
        if not scans:
            return self.spark.read.schema(schema).parquet()
        return reduce(
            DataFrame.union, (align_to_schema(scan, schema) for scan in scans)
        )

    def register(self, view_name: str = BRONZE_TABLE) -> DataFrame:
        """Register ``read_every_field`` as a temporary view. Call again to pick up new batches."""
        catalog = self.spark.catalog
        if (
            catalog.tableExists(view_name)
            and not catalog.getTable(view_name).isTemporary
        ):
            raise ValueError(f"the name {view_name} is taken by a table of the catalog")
        self.read_every_field().createOrReplaceTempView(view_name)
        return self.spark.table(view_name)

    def files(self) -> DataFrame:
        """List the data files with their ``path``, ``relative_path``, ``batch_path`` and batch name (``batch_file``)."""
        relative_path = self._relative(F.col("path"))
        path_columns = {
            "relative_path": relative_path,
            "batch_path": _batch_path(relative_path),
        }
        return drifted.listing(self.root).withColumns(
            path_columns | {"batch_file": _batch_name(relative_path)}
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that changes whenever a file is added, removed or rewritten, or an import finishes.

        Raises if the directory is missing, so that a mistyped path cannot rebuild tables from empty input.
        """
        if not self.root.exists():
            raise FileNotFoundError(f"there is no lake at {self.root}")
        return drifted.fingerprint(self.root, self._imports.root)

    def add_batch(self, name: str, documents: DataFrame) -> None:
        """Write ``documents`` as one Snappy-compressed batch without a shuffle, unless the batch already exists."""
        escaped_name = re.sub(r"\A[_.]", lambda match: f"%{ord(match[0]):02X}", name)
        write_once(documents, self.root, escaped_name)

    def land(self, documents: DataFrame, replacing: DataFrame | None = None) -> None:
        """Write one Snappy-compressed batch per ``batch_file`` and commit them all with a single rename.

        Large batches span several files. Once the new batches are written, existing batches whose ``batch_file``
        is in ``replacing`` are moved to ``_superseded``.
        """
        landing_id = uuid.uuid4().hex
        with TemporaryFolder(self.spark, self.root, "_incoming") as staging_dir:
            write_batches(documents, staging_dir / "batches")
            if replacing is not None:
                replaced = (
                    self.files()
                    .join(replacing, "batch_file", "left_semi")
                    .select("batch_path")
                    .distinct()
                )
                paths = (row.batch_path for row in replaced.toLocalIterator())
                for_each_concurrently(
                    lambda path: (self.root / path).move_to(
                        self.root / f"_superseded/{landing_id}/{path}"
                    ),
                    paths,
                )
            (staging_dir / "batches").move_to(self.root / f"landed-{landing_id}")

    def copy_in(self, files: DataFrame, order_by: Sequence[str]) -> None:
        """Import another lake's ``files`` to the same ``relative_path``, assigning load order by ``order_by``.

        Executors write directly to the final paths. The load order is logged before the copy and completion after
        it, so readers can skip in-progress files. Already imported files and batches added by other means are skipped.
        """
        self.root.make_folder()
        with ScratchSpace(self.spark) as scratch:
            imports = self._imported()
            pending = files.join(
                imports.filter("finished"), "relative_path", "left_anti"
            )
            existing_batches = (
                self.files()
                .join(imports, "relative_path", "left_anti")
                .select("batch_file")
                .distinct()
            )
            pending = scratch.write(
                pending.join(existing_batches, "batch_file", "left_anti")
            )
            if not (file_schemas := drifted.find_distinct_schemas(pending)):
                return
            _merge_schemas(schemas.BRONZE, file_schemas)

            indexed = with_row_index(
                pending.join(imports, "relative_path", "left_anti"),
                order_by,
                "load_order",
            )
            load_order = (
                F.col("load_order")
                + imports.agg(F.zeroifnull(F.max("load_order"))).scalar()
            )
            self._imports.add_batch(
                uuid.uuid4().hex, indexed.withColumn("load_order", load_order)
            )
            target = F.concat(F.lit(f"{self.root}/"), "relative_path")
            copy_files(
                pending.select(F.col("path").alias("source"), target.alias("target"))
            )
            self._imports.add_batch(
                uuid.uuid4().hex, pending.withColumn("finished", F.lit(True))
            )

    def _imported(self) -> DataFrame:
        entries = self._imports.read().fillna(False).groupBy("relative_path")
        return entries.agg(
            *(F.max(name).alias(name) for name in _IMPORTS_SCHEMA.names[1:])
        )

    def _with_lineage(self, scan: DataFrame) -> DataFrame:
        """Fill in ``batch_file``, ``loaded_at`` and ``doc_id`` for files that contain only the service's fields.

        The fetch time of an imported file is unknown, so ``loaded_at`` defaults to the Unix epoch and document ids
        follow load order. Files placed directly in the lake fall back to their modification time.
        """
        path = self._relative(percent_decode(F.col("_metadata.file_path")))
        row_index = F.col("_metadata.row_index")
        modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
        lineage = {
            "batch_file": _batch_name(path),
            "loaded_at": F.convert_timezone(None, F.lit("UTC"), modified_at),
            "doc_id": F.shiftleft(F.crc32(path), 31) + row_index,
        }
        df = scan.select("*", "_metadata")
        if self._imports.root.exists():
            imports = self._imported().select(F.struct("*").alias("_import"))
            import_entry = F.col("_import")
            if self._imports.read().count() <= _MAX_BROADCAST_IMPORTS:
                imports = F.broadcast(imports)
            df = df.join(imports, path == import_entry.relative_path, "left")
            df = df.filter(import_entry.isNull() | import_entry.finished)
            import_lineage = {
                "batch_file": import_entry.batch_file,
                "loaded_at": F.when(
                    import_entry.isNotNull(), F.lit("1970-01-01").cast("timestamp_ntz")
                ),
                "doc_id": F.shiftleft(import_entry.load_order, 32) + row_index,
            }
            lineage = {
                name: F.coalesce(import_lineage[name], value)
                for name, value in lineage.items()
            }
        stored_lineage = {
            name: F.coalesce(name, value)
            for name, value in lineage.items()
            if name in scan.columns
        }
        return df.withColumns(lineage | stored_lineage).drop("_metadata", "_import")

    def _relative(self, path: Column) -> Column:
        """Return the path relative to the lake root, or the file name if the lake is a single file."""
        root = re.sub(_SCHEME_AND_HOST_PATTERN, "", str(self.root))
        relative_path = F.substr(
            F.regexp_replace(path, _SCHEME_AND_HOST_PATTERN, ""),
            F.lit(len(root.rstrip("/")) + 2),
        )
        return F.when(relative_path != "", relative_path).otherwise(
            root.rpartition("/")[2]
        )


def _batch_path(relative_path: Column) -> Column:
    return F.regexp_extract(relative_path, r"\A(?:(?:[^/]*/)*?batch=)?[^/]*", 0)


def _batch_name(relative_path: Column) -> Column:
    prefix_pattern = r"\A(?:[^/]*/)*batch=(?:__HIVE_DEFAULT_PARTITION__\z)?"
    return percent_decode(
        F.regexp_replace(_batch_path(relative_path), prefix_pattern, "")
    )


def _merge_schemas(
    declared_schema: StructType, file_schemas: Iterable[StructType]
) -> StructType:
    """Merge the file schemas into the declared schema, raising if a declared field has an incompatible structure."""
    schema = reduce(common_type, file_schemas, declared_schema)
    if incompatible_fields := sorted(
        set(leaf_types(declared_schema)) - set(leaf_types(schema))
    ):
        raise ValueError(
            f"some batches cannot be given the bronze fields {incompatible_fields}"
        )
    return schema

"""Parquet tables that support full overwrites and partition-level merges.

Spark's overwrite modes delete old files before the new ones are in place, so a crash may lose rows. Here, a full
overwrite writes a new directory under ``data`` and then points ``current.json`` to it. A merge stages the affected
partitions and swaps them in, moving the old ones to ``superseded``. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pistelake.operators.constraints import validate_primary_key
from pistelake.operators.joins import lookup_join
from pistelake.sources.files import (
    AnyPath,
    Location,
    TemporaryFolder,
    for_each_concurrently,
)
from pistelake.sources.layouts import UNORDERED, Buckets, Layout
from pistelake.sources.scratch import ScratchSpace, create_scratch_folder

_STAGING_DIR = "_staged"


class MergeCounts(NamedTuple):
    """The number of rows deleted and inserted by a merge."""

    removed: int
    inserted: int


class _TablePointer(NamedTuple):
    """Table metadata stored in the ``current.json`` pointer file."""

    folder: Location
    schema: StructType
    layout: Layout
    tag: str | None

    def read(self) -> DataFrame:
        if staged := self.partitions(self.folder / _STAGING_DIR):
            return self.read_partitions({*staged, *self.partitions(self.folder)})
        return self.layout.read(self.folder, self.schema)

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read partitions, preferring staged versions. A fully staged merge is committed even if its swap is incomplete."""
        staged = set(self.partitions(self.folder / _STAGING_DIR))
        paths = (
            f"{_STAGING_DIR}/{path}" if path in staged else path for path in partitions
        )
        return self.layout.read_partitions(
            self.folder, [p for p in paths if (self.folder / p).exists()], self.schema
        )

    def partitions(self, folder: Location) -> list[str]:
        partition_columns = self.layout.folders(self.schema)
        return (
            folder.glob("/".join(f"{name}=*" for name in partition_columns))
            if partition_columns
            else []
        )


class StoredTable:
    """A directory-backed table. Its ``tag`` identifies the input it was last built from, so a restart can skip it.

    ``layout`` applies to full overwrites. Reads and merges use the layout that the table was written with.
    """

    def __init__(self, spark: SparkSession, path: AnyPath, layout: Layout = UNORDERED):
        self.spark = spark
        self.root = Location(spark, path)
        self.layout = layout
        self._pointer = self.root / "current.json"

    def exists(self) -> bool:
        """Return whether the table has been published."""
        return self._pointer.exists()

    def tag(self) -> str | None:
        """Return the tag of the last write."""
        return self._current().tag if self.exists() else None

    def read(self) -> DataFrame:
        """Read the current table. The result stays valid after ``replace``, but must be consumed before the next ``merge``."""
        return self._current().read()

    def matching(self, keys: DataFrame, on: Sequence[str]) -> DataFrame:
        """Semi-join the table with ``keys`` using the join columns ``on``, pruning buckets where possible."""
        current = self._current()
        layout = current.layout
        keys = keys.select(*on).distinct()
        if layout.buckets and layout.buckets.column in on and not layout.partition_by:
            buckets = keys.select(layout.partition(current.schema)).distinct().collect()
            return lookup_join(
                current.read_partitions(row.partition for row in buckets),
                keys,
                on,
                "left_semi",
            )
        return lookup_join(current.read(), keys, on, "left_semi")

    def with_stored(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Union ``df`` with the stored rows that share its key ``on``, for merges that combine the two."""
        return df.unionByName(self.matching(df, on)) if self.exists() else df

    def replace(
        self, df: DataFrame, tag: str | None = None, *, distributed: bool = False
    ) -> DataFrame:
        """Overwrite the table and read it back. Set ``distributed`` to skip the shuffle if ``df`` is already partitioned."""
        pointer = _TablePointer(
            self.root / f"data/{uuid.uuid4().hex}", df.schema, self.layout, tag
        )
        self.layout.write(
            df if distributed else self.layout.distributed(df), pointer.folder
        )
        table = pointer.read()
        if self.layout.primary_key:
            validate_primary_key(table, self.layout.primary_key)
        self._publish(pointer)
        return table

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` unless it already exists. Rows with the same key may span several files."""
        if not self.exists():
            salted = df.withColumn("_salt", F.monotonically_increasing_id())
            self.replace(
                self.layout.distributed(salted, "_salt").drop("_salt"), distributed=True
            )

    def merge(
        self,
        df: DataFrame,
        on: Sequence[str],
        keys: DataFrame | None = None,
        tag: str | None = None,
    ) -> MergeCounts:
        """Upsert by deleting the stored rows that match ``keys`` in the columns ``on`` and inserting ``df``.

        ``keys`` defaults to the keys of ``df``. Only partitions with deleted or inserted rows are rewritten.
        """
        if not self.exists():
            return MergeCounts(0, self.replace(df, tag).count())
        current = self._current()
        if not current.layout.folders(current.schema):
            raise ValueError(f"{self.root} has no partitions to merge into")
        with ScratchSpace(self.spark) as scratch:
            # Materialize both inputs, since they may read from this table, whose files are about to move.
            df = scratch.write(df.select(*current.schema.names))
            keys = (
                df.select(*on).distinct()
                if keys is None
                else scratch.write(keys.select(*on).distinct())
            )
            self._swap_in(current)

            partition = current.layout.partition(current.schema)
            changes = df.select(partition, F.lit(True).alias("is_new"))
            changes = changes.union(
                self.matching(keys, on).select(partition, F.lit(False))
            ).groupBy("partition")
            counts = F.count_if(~F.col("is_new")).alias("old"), F.count_if(
                "is_new"
            ).alias("new")
            affected_partitions = changes.agg(*counts).collect()
            if affected_partitions:
                if key := current.layout.primary_key:
                    validate_primary_key(
                        lookup_join(current.read(), keys, on, "left_anti").union(df),
                        key,
                    )
                existing = current.read_partitions(
                    row.partition for row in affected_partitions
                )
                merged = lookup_join(_with_salt(existing), keys, on, "left_anti").union(
                    _with_salt(df)
                )
                self._stage(
                    current,
                    merged,
                    [row.partition for row in affected_partitions if not row.new],
                )
                self._swap_in(current)
        if tag != current.tag:
            self._publish(current._replace(tag=tag))
        return MergeCounts(
            sum(row.old for row in affected_partitions),
            sum(row.new for row in affected_partitions),
        )

    def _stage(
        self,
        current: _TablePointer,
        df: DataFrame,
        delete_only_partitions: Sequence[str],
    ) -> None:
        with TemporaryFolder(self.spark, self.root, "_draft") as temp_dir:
            output_dir = temp_dir / "partitions"
            current.layout.write(
                current.layout.distributed(df, "_salt").drop("_salt"), output_dir
            )
            for partition in delete_only_partitions:
                (output_dir / partition).make_folder()
            output_dir.move_to(current.folder / _STAGING_DIR)

    def _swap_in(self, current: _TablePointer) -> None:
        """Move the staged partitions into place. If interrupted, the next merge resumes the swap."""
        staging_dir = current.folder / _STAGING_DIR
        superseded_dir = self.root / f"superseded/{uuid.uuid4().hex}"

        def swap_partition(partition: str) -> None:
            if (target := current.folder / partition).exists():
                target.move_to(superseded_dir / partition)
            (staging_dir / partition).move_to(target)

        if staging_dir.exists():
            for_each_concurrently(swap_partition, current.partitions(staging_dir))
            staging_dir.move_to(superseded_dir / _STAGING_DIR)

    def _current(self) -> _TablePointer:
        if not self.exists():
            raise FileNotFoundError(f"no table has been published at {self.root}")
        metadata = json.loads(self._pointer.read_text())
        layout = Layout(**metadata["layout"])
        layout = layout._replace(buckets=layout.buckets and Buckets(*layout.buckets))
        return _TablePointer(
            self.root / metadata["folder"],
            StructType.fromJson(metadata["schema"]),
            layout,
            metadata["tag"],
        )

    def _publish(self, current: _TablePointer) -> None:
        metadata = {
            "folder": str(current.folder).removeprefix(f"{self.root}/"),
            "tag": current.tag,
            "layout": current.layout._asdict(),
            "schema": current.schema.jsonValue(),
        }
        self._pointer.replace_text(json.dumps(metadata))


def create_scratch_table(
    spark: SparkSession, name: str, layout: Layout = UNORDERED
) -> StoredTable:
    """Create a temporary table that is deleted when the application exits."""
    return StoredTable(spark, create_scratch_folder(spark, name), layout)


def _with_salt(scan: DataFrame) -> DataFrame:
    """Add a salt so range partitioning can split skewed keys. Hashing the file position keeps it stable on task retries."""
    return scan.withColumn(
        "_salt", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )

"""Append-only Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pistelake.operators.joins import lookup_join
from pistelake.sources.files import AnyPath, Location, TemporaryFolder, escape_glob


class Journal:
    """An append-only table. A journal that does not exist yet reads as empty."""

    def __init__(self, spark: SparkSession, path: AnyPath, schema: StructType):
        self.root = Location(spark, path)
        self._schema = schema

    def read(self) -> DataFrame:
        """Return a snapshot of the journal that excludes later appends."""
        paths = [escape_glob(self.root)] if self.root.exists() else []
        return (
            self.root.spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the journal."""
        df.to(self._schema).write.mode("append").parquet(str(self.root))

    def insert_missing(self, df: DataFrame, on: Sequence[str]) -> None:
        """Idempotently insert the rows whose key ``on`` is not already in the journal."""
        self.append(
            lookup_join(df, self.read().select(*on), on, "left_anti")
            if self.root.exists()
            else df
        )

    def add_batch(self, name: str, df: DataFrame) -> None:
        """Write ``df`` to its own batch directory, unless it is empty or the batch already exists."""
        if not df.isEmpty():
            write_once(df.to(self._schema), self.root, name)


def write_once(df: DataFrame, parent: Location, name: str) -> None:
    """Atomically write a Snappy-compressed Parquet directory, unless it already exists."""
    if not (parent / name).exists():
        with TemporaryFolder(parent.spark, parent, "_incoming") as staging_dir:
            df.write.parquet(str(staging_dir / "rows"), compression="snappy")
            (staging_dir / "rows").move_to(parent / name)

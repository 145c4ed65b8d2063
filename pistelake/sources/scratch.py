"""Intermediate data, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pistelake.sources.files import TemporaryFolder, escape_glob


def create_scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir``."""
    return TemporaryFolder(spark, _get_checkpoint_dir(spark), prefix)


class ScratchSpace:
    """Materialized intermediate tables that are deleted together on ``discard`` or application exit."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark, "scratch")

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` and read them back to truncate lineage and get accurate size statistics.

        Spark needs the actual size to decide whether to broadcast the table. ``DataFrame.checkpoint``
        would keep the estimated size, which multiplies with every join in an iterative algorithm.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path, partitionBy=partition_by)
        return self._folder.spark.read.schema(rows.schema).parquet(escape_glob(path))

    def discard(self) -> None:
        """Delete all tables in this scratch space."""
        self._folder.discard()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()


class IterationState:
    """State carried between iterations. Only the latest table and one snapshot, ``kept``, stay on disk."""

    def __init__(self, rows: DataFrame):
        self.rows = self.kept = rows
        self._scratch = self._kept_scratch = None

    def keep(self) -> None:
        """Retain the latest table as a snapshot for later iterations, replacing the previous snapshot."""
        if self._kept_scratch:
            self._kept_scratch.discard()
        self.kept, self._kept_scratch, self._scratch = self.rows, self._scratch, None

    def advance(self, rows: DataFrame, **metrics: Column) -> dict:
        """Materialize the next iteration's table and return the ``metrics`` observed during the write."""
        observation = Observation()
        scratch = ScratchSpace(rows.sparkSession)
        aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
        self.rows = scratch.write(rows.observe(observation, *aliased_metrics))
        if self._scratch:
            self._scratch.discard()
        self._scratch = scratch
        return observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in scratch space until the application exits, for reuse across steps."""
    return ScratchSpace(rows.sparkSession).write(rows)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="pistelake-"))
    return context.getCheckpointDir()

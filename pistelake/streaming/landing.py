"""Streaming ingestion of service responses into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pistelake import schemas
from pistelake.functions.triage import succeeded
from pistelake.operators.joins import lookup_join
from pistelake.plans.ingest.loader import to_landed_schema
from pistelake.plans.ingest.responses import prepare_for_landing, deduplicate_requests
from pistelake.session import run_concurrently
from pistelake.sources.files import AnyPath
from pistelake.sources.journals import Journal
from pistelake.sources.lake import Lake
from pistelake.sources.layouts import Buckets
from pistelake.sources.scratch import ScratchSpace
from pistelake.streaming.jobs import StreamJob


class ResponseIngestion(StreamJob):
    """Ingests each successful response exactly once, skipping ``bad_ids`` and quarantining unparseable responses.

    Each micro-batch is written as one lake batch. Streams that share a lake need different prefixes.
    Processed request ids are tracked in a table. They increase over time, so a micro-batch
    reads only a few of its buckets.
    """

    source_schema = schemas.FETCH_LOG

    def __init__(
        self,
        spark: SparkSession,
        folder: AnyPath,
        bad_ids: DataFrame,
        lake: Lake | None = None,
        prefix: str = "stream",
    ):
        super().__init__(spark, folder)
        self.bad_ids = bad_ids
        self.lake = lake or Lake(spark, f"{folder}/bronze")
        self.prefix = prefix
        self.quarantine = Journal(spark, f"{folder}/quarantine", schemas.FETCH_LOG)
        self.seen = self.table(
            "seen_requests", Buckets("request_id", neighbours=1 << 20)
        )

    def changes(self, df: DataFrame) -> DataFrame:
        return df.filter(succeeded())

    def condense(self, changes: DataFrame) -> DataFrame:
        return prepare_for_landing(deduplicate_requests(changes))

    def apply(self, changes: DataFrame, batch_id: str, scratch: ScratchSpace) -> None:
        # Compute the small set of excluded request ids first to avoid shuffling the documents.
        excluded_ids = lookup_join(
            changes, self.bad_ids, ["cmp_id"], "left_semi"
        ).select("request_id")
        if self.seen.exists():
            excluded_ids = excluded_ids.union(
                self.seen.matching(changes, ["request_id"])
            )
        responses = changes.join(scratch.write(excluded_ids), "request_id", "left_anti")
        run_concurrently(
            self.spark,
            lambda: self._land(
                responses.filter("readable"), f"{self.prefix}-{batch_id}.parquet"
            ),
            lambda: self.quarantine.add_batch(
                batch_id, responses.filter("NOT readable")
            ),
        )
        self.seen.merge(changes.select("request_id"), ["request_id"])

    def result(self) -> DataFrame:
        """Return all landed and quarantined requests, read back from both destinations."""
        landed = self.lake.read(schemas.LANDED).filter(
            F.col("batch_file").startswith(f"{self.prefix}-")
        )
        landed = landed.select(
            F.col("doc_id").alias("request_id"),
            F.lit("bronze").alias("destination"),
            "requested_id",
            F.col("loaded_at").alias("requested_at"),
            "cmp.cmp_id",
            "delivered_events",
        )
        quarantined = self.quarantine.read().select(
            "request_id",
            F.lit("quarantine").alias("destination"),
            F.col("cmp_id").alias("requested_id"),
            "requested_at",
        )
        return landed.unionByName(quarantined, allowMissingColumns=True)

    def _land(self, responses: DataFrame, name: str) -> None:
        self.lake.add_batch(
            name,
            to_landed_schema(
                responses.withColumn("batch_file", F.lit(name)), F.col("requested_at")
            ),
        )

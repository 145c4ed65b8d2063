"""Incrementally maintain the competitions table and the list of unrecorded events from bronze batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pistelake import schemas
from pistelake.functions.arrays import deduplicate_by_field
from pistelake.functions.documents import (
    competition_id,
    numbered_entries,
    placing_count,
    recency,
    result_entries,
)
from pistelake.operators.joins import lookup_join
from pistelake.plans.bronze.quality import find_unidentified_documents
from pistelake.plans.silver import models
from pistelake.sources.files import AnyPath
from pistelake.sources.journals import Journal
from pistelake.sources.layouts import Buckets
from pistelake.sources.scratch import ScratchSpace
from pistelake.streaming.jobs import StreamJob, idempotent_sum

_EVENT_KEY = ["comp_id", "event_number"]


class CompetitionsUpsert(StreamJob):
    """Upsert the competitions table. A late-arriving batch counts as a delivery but never overwrites newer data."""

    source_schema = schemas.BRONZE

    def __init__(self, spark: SparkSession, folder: AnyPath):
        super().__init__(spark, folder)
        self.competitions = self.table("competitions", Buckets("comp_id"))
        self.quarantine = Journal(spark, f"{folder}/quarantine", schemas.QUARANTINED)

    def changes(self, df: DataFrame) -> DataFrame:
        # The large columns are only needed for quarantined documents.
        is_missing_id = competition_id().isNull()
        return df.withColumns(
            {
                name: F.when(is_missing_id, F.col(name))
                for name in ("availevents", "events")
            }
        )

    def apply(self, changes: DataFrame, batch_id: str, scratch: ScratchSpace) -> None:
        self.quarantine.add_batch(batch_id, find_unidentified_documents(changes))
        incoming = models.filter_identified_documents(changes).select(
            *models.competition_columns(), "doc_id", "loaded_at"
        )
        with_counts = incoming.withColumns(
            {"deliveries": F.lit(1), "last_batch": F.lit(None).cast("string")}
        )
        versions = self.competitions.with_stored(with_counts, ["comp_id"]).groupBy(
            "comp_id"
        )
        latest_record = F.max_by(F.struct(*incoming.columns), recency()).alias("newest")
        merged = versions.agg(latest_record, idempotent_sum("deliveries", batch_id))
        self.competitions.merge(
            merged.select(
                "newest.*", "deliveries", F.lit(batch_id).alias("last_batch")
            ),
            ["comp_id"],
        )

    def result(self) -> DataFrame:
        return self.competitions.read().drop("last_batch")


class UnrecordedEventsMonitor(StreamJob):
    """Track events delivered with an empty list of placings, and when a later delivery populated it.

    A late batch can move an event's first empty observation before any stored non-empty one, so all
    observations are retained, as one narrow row each.
    """

    source_schema = schemas.BRONZE

    def __init__(self, spark: SparkSession, folder: AnyPath):
        super().__init__(spark, folder)
        self.sightings = self.table("sightings", Buckets("comp_id"), "event_number")
        self.watch_list = self.table("watch_list", Buckets("comp_id"), "event_number")

    def changes(self, df: DataFrame) -> DataFrame:
        def to_observation(entry: Column) -> Column:
            is_empty = placing_count(entry["entry"]) == 0
            return F.struct(
                entry["event_number"].alias("event_number"), is_empty.alias("empty")
            )

        entries = F.transform(numbered_entries(result_entries()), to_observation)
        observations = deduplicate_by_field(
            F.filter(entries, lambda entry: entry["empty"].isNotNull()), "event_number"
        )
        return models.filter_identified_documents(df).select(
            "comp_id", "loaded_at", "doc_id", F.inline(observations)
        )

    def apply(self, changes: DataFrame, batch_id: str, scratch: ScratchSpace) -> None:
        self.sightings.merge(changes, [*_EVENT_KEY, "loaded_at", "doc_id"])
        observations = self.sightings.matching(changes, _EVENT_KEY)
        first_empty = (
            observations.filter("empty")
            .groupBy(*_EVENT_KEY)
            .agg(F.min("loaded_at").alias("first_empty_at"))
        )
        is_filled_later = ~F.col("empty") & (
            F.col("loaded_at") > F.col("first_empty_at")
        )
        updates = (
            lookup_join(observations, first_empty, _EVENT_KEY)
            .groupBy(*_EVENT_KEY)
            .agg(
                F.count_if("empty").alias("empty_sightings"),
                F.min("first_empty_at").alias("first_empty_at"),
                F.min(F.when(is_filled_later, F.col("loaded_at"))).alias("filled_at"),
                F.max_by("empty", recency()).alias("still_empty"),
            )
        )
        self.watch_list.merge(updates, _EVENT_KEY)

    def result(self) -> DataFrame:
        return self.watch_list.read()

"""Incrementally maintain the most-wins report from new and corrected documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pistelake import schemas
from pistelake.functions.arrays import prebuilt
from pistelake.functions.documents import (
    delivered_events,
    final_placings,
    newest_first,
    result_entries,
)
from pistelake.operators.groups import first_per_group
from pistelake.plans.reports import wins
from pistelake.plans.silver import models
from pistelake.session import run_concurrently
from pistelake.sources.files import AnyPath
from pistelake.sources.layouts import Buckets
from pistelake.sources.scratch import ScratchSpace
from pistelake.streaming.jobs import StreamJob

_COMPETITION_KEY = ["comp_id"]
# The numeric id is not needed for uniqueness, but it determines the event's bucket.
_EVENT_KEY = ("event_id", *models.EVENT_IDENTITY)
_LISTING_KEY = (*_EVENT_KEY, "comp_id")
_REPORT_KEY = ["name", "event"]
_ENTRY_KEY = [*_REPORT_KEY, "comp_id"]


class WinsLeaderboard(StreamJob):
    """Maintain the most-wins report, retracting results that a corrected document no longer contains.

    Three state tables avoid rereading earlier batch files: ``documents`` holds each competition's latest
    placings, ``claims`` its latest listing of every event it has listed, and ``appearances`` is derived from both.
    Each micro-batch recomputes the appearances of the affected competitions and the report rows for their names.
    Claims are bucketed by event and appearances by name; two narrow tables index them by competition.

    Names have no key locality, so a micro-batch can touch as many of the ``name_buckets`` as it has names.
    A large history needs many more buckets than that. The bucket count is fixed when the stream first runs.
    """

    source_schema = schemas.BRONZE

    def __init__(self, spark: SparkSession, folder: AnyPath, name_buckets: int = 16):
        super().__init__(spark, folder)
        by_competition = Buckets("comp_id")
        by_name = Buckets("name", name_buckets)
        self.documents = self.table("documents", by_competition)
        self.claims = self.table(
            "claims", Buckets("event_id", neighbours=16_384), "comp_id"
        )
        self.claimed = self.table("claimed", by_competition)
        self.appearances = self.table("appearances", by_name, "event", "comp_id")
        self.entered = self.table("entered", by_competition)
        self.report = self.table("report", by_name, "event")

    def changes(self, df: DataFrame) -> DataFrame:
        required_columns = ["loaded_at", "doc_id", "cmp", "availevents"]
        typed = models.filter_identified_documents(df).select(
            *models.competition_columns(), *required_columns, "events"
        )
        # A non-qualifying competition's document still supersedes older ones, but its events text is never parsed.
        return typed.select(
            "comp_id",
            "start_date",
            *required_columns,
            F.when(wins.is_qualifying_competition(), F.col("events")).alias("events"),
        )

    def apply(self, changes: DataFrame, batch_id: str, scratch: ScratchSpace) -> None:
        listings = models.listed_events(changes).select(
            *_LISTING_KEY, "event_num", "loaded_at", "doc_id", "list_pos"
        )
        run_concurrently(
            self.spark,
            lambda: self._merge_documents(changes, scratch),
            lambda: self._merge_claims(listings),
            lambda: self.claimed.merge(
                listings.select(*_LISTING_KEY).distinct(), _LISTING_KEY
            ),
        )

        # A competition is also affected if an incoming document reassigns one of its events.
        matching_claims = self.claims.matching(listings, _EVENT_KEY)
        affected_ids = scratch.write(
            changes.select("comp_id")
            .union(matching_claims.select("comp_id"))
            .distinct()
        )
        updated_appearances = scratch.write(self._appearances_in(affected_ids))
        changed_keys = entry_keys = updated_appearances.select(*_ENTRY_KEY).distinct()
        if self.entered.exists():
            changed_keys = scratch.write(
                entry_keys.union(self.entered.matching(affected_ids, _COMPETITION_KEY))
            )

        self.appearances.merge(updated_appearances, _ENTRY_KEY, keys=changed_keys)
        win_counts = wins.count_wins(
            self.appearances.matching(changed_keys, _REPORT_KEY), _REPORT_KEY
        )
        self.report.merge(win_counts, _REPORT_KEY, keys=changed_keys)
        # Merge this last: a retried batch needs the old entries to determine which wins to retract.
        self.entered.merge(entry_keys, _COMPETITION_KEY, keys=affected_ids)

    def result(self) -> DataFrame:
        return wins.sort_by_wins(self.report.read())

    def _merge_documents(self, changes: DataFrame, scratch: ScratchSpace) -> None:
        results = _placings_by_event().alias("results")
        incoming = scratch.write(
            _get_latest_documents(changes).select(
                "comp_id", "loaded_at", "doc_id", "start_date", results
            )
        )
        self.documents.merge(
            _get_latest_documents(
                self.documents.with_stored(incoming, _COMPETITION_KEY)
            ),
            _COMPETITION_KEY,
        )

    def _merge_claims(self, listings: DataFrame) -> None:
        self.claims.merge(
            models.get_latest_listings(
                self.claims.with_stored(listings, _LISTING_KEY), _LISTING_KEY
            ),
            _LISTING_KEY,
        )

    def _appearances_in(self, competitions: DataFrame) -> DataFrame:
        listing_keys = self.claimed.matching(competitions, _COMPETITION_KEY)
        events = models.get_latest_listings(
            self.claims.matching(listing_keys, _EVENT_KEY)
        )
        events = events.select(
            "comp_id",
            F.col("event_num").alias("event_number"),
            F.col("short_desc").alias("event"),
        )
        documents = self.documents.matching(competitions, _COMPETITION_KEY)
        exploded_results = documents.select(
            "comp_id", "start_date", F.inline("results")
        )
        results = events.join(exploded_results, ["comp_id", "event_number"])
        return results.select("comp_id", "start_date", "event", F.inline("placings"))


@prebuilt
def _placings_by_event() -> Column:
    def extract_placings(entry: Column) -> Column:
        placings = final_placings(entry["entry"], "name", "place")
        return F.struct(
            entry["event_number"].alias("event_number"), placings.alias("placings")
        )

    return F.transform(delivered_events(result_entries()), extract_placings)


def _get_latest_documents(documents: DataFrame) -> DataFrame:
    return first_per_group(documents, _COMPETITION_KEY, newest_first())

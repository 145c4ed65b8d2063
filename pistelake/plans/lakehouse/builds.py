"""Build and update all tables in a lakehouse folder.

Each table is tagged with the fingerprint of the bronze files it was last built from. A run skips tables
whose tag already matches, so resumed and repeated runs do not redo completed work.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pistelake import schemas
from pistelake.operators.schema_union import align_to_schema
from pistelake.plans.bronze.quality import parse_bronze
from pistelake.plans.ingest.staging import import_batches
from pistelake.plans.lakehouse.audits import build_competition_overview
from pistelake.plans.reports.recording import unrecorded_results
from pistelake.plans.reports.wins import most_wins
from pistelake.plans.silver import integrity, maintenance, merges, models
from pistelake.session import configure_session, run_concurrently
from pistelake.sources.files import AnyPath
from pistelake.sources.inputs import SilverTables
from pistelake.sources.lake import Lake
from pistelake.sources.layouts import Buckets, Layout
from pistelake.sources.scratch import ScratchSpace
from pistelake.sources.tables import MergeCounts, StoredTable

logger = logging.getLogger(__name__)

_QUARANTINE_KEY = ["batch_file", "loaded_at", "doc_id", "reason"]


class Lakehouse:
    """The silver, quarantine and report tables stored under one folder."""

    def __init__(self, spark: SparkSession, folder: AnyPath):
        self.spark = configure_session(spark)
        self.competitions = StoredTable(
            spark, f"{folder}/competitions", models.COMPETITIONS_LAYOUT
        )
        self.events = StoredTable(spark, f"{folder}/events", models.EVENTS_LAYOUT)
        self.results = StoredTable(
            spark, f"{folder}/results", models.RESULT_HISTORY_LAYOUT
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", Layout(buckets=Buckets("doc_id"))
        )
        self.key_report = StoredTable(spark, f"{folder}/key_report")
        self.most_wins = StoredTable(spark, f"{folder}/most_wins")
        self.unrecorded_results = StoredTable(spark, f"{folder}/unrecorded_results")

    def silver(self) -> SilverTables:
        """Read the current state of the three silver tables."""
        return SilverTables(
            self.competitions.read(), self.events.read(), self.results.read()
        )

    def refresh(self, lake: Lake) -> None:
        """Run a full refresh from the lake. Each table's key is validated before the table is published."""
        tag = f"refresh from {lake.fingerprint()}"
        bronze = _read_bronze(lake)
        if any(
            table.tag() != tag
            for table in (self.quarantine, self.competitions, self.events, self.results)
        ):
            self._rebuild_silver(bronze, tag)
        self._write_reports(tag, audit_keys=False)

    def adopt(self, history: SilverTables) -> None:
        """Initialize from copies of existing silver tables. Tables already in the folder are left unchanged."""
        run_concurrently(
            self.spark,
            lambda: self.competitions.start_from(
                models.nullify_empty_category(history.competitions)
            ),
            lambda: self.events.start_from(
                models.nullify_empty_category(history.events)
            ),
            lambda: self.results.start_from(history.results),
        )

    def update(self, lake: Lake) -> None:
        """Merge a folder of newly landed batches into the stored tables and rewrite the reports.

        Competitions and events are upserted by key. Incoming results for a competition replace all of
        its stored results. Key violations in the merged tables are recorded in ``key_report``.
        """
        tag = f"update from {lake.fingerprint()}"
        bronze = _read_bronze(lake)
        competitions = models.competitions(bronze)
        events = models.events(bronze)

        def merge_results() -> MergeCounts:
            with ScratchSpace(self.spark) as scratch:
                parsed = parse_bronze(bronze, scratch)
                # Merge the quarantine first, so the tag on the results table marks both as complete.
                self.quarantine.merge(parsed.quarantine, _QUARANTINE_KEY)
                results = models.build_clustered_results(parsed.documents, events)
                return merges.replace_competitions(self.results, results, tag)

        steps = {
            self.results: merge_results,
            self.competitions: lambda: merges.upsert(
                self.competitions, competitions, "comp_id", tag
            ),
            self.events: lambda: merges.upsert(self.events, events, "event_key", tag),
        }
        self._unless_done(_merge, tag, steps)
        self._write_reports(tag, audit_keys=True)

    def compact(self) -> None:
        """Remove exact duplicates from the results table and rewrite the reports."""
        self.results.replace(
            maintenance.deduplicate_results(self.results.read()).drop("copies"),
            self.results.tag(),
        )
        self._write_reports(f"compaction after {self.most_wins.tag()}", audit_keys=True)

    def _rebuild_silver(self, bronze: DataFrame, tag: str) -> None:
        """Rebuild the silver and quarantine tables from a single lake scan, since each scan opens a file per batch."""
        keyed_table = StoredTable(
            self.spark,
            self.results.root,
            self.results.layout._replace(primary_key="event_key"),
        )
        with ScratchSpace(self.spark) as scratch:
            parsed = parse_bronze(bronze, scratch)
            independent_steps = {
                self.quarantine: lambda: parsed.quarantine,
                self.competitions: lambda: models.competitions(parsed.documents),
                self.events: lambda: models.events(parsed.documents),
            }
            self._unless_done(_rebuild, tag, independent_steps)
            results_step = {
                keyed_table: lambda: models.build_clustered_results(
                    parsed.documents, self.events.read(), keyed_table.layout
                )
            }
            self._unless_done(partial(_rebuild, distributed=True), tag, results_step)

    def _write_reports(self, tag: str, *, audit_keys: bool) -> None:
        """Write the reports. Rebuilt tables need no key audit, but an existing key report must not be left stale."""
        silver = self.silver()
        reports = {
            self.most_wins: lambda: most_wins(silver),
            self.unrecorded_results: lambda: unrecorded_results(silver),
        }
        if audit_keys or self.key_report.exists():
            reports[self.key_report] = lambda: integrity.audit_keys(silver).report
        self._unless_done(_rebuild, tag, reports)

    def _unless_done(
        self, action: Callable, tag: str, steps: Mapping[StoredTable, Callable]
    ) -> None:
        """Run the steps concurrently, skipping those whose table already has ``tag``."""
        pending = [
            partial(action, table, tag, step)
            for table, step in steps.items()
            if table.tag() != tag
        ]
        if pending:
            run_concurrently(self.spark, *pending)


def import_and_refresh(
    spark: SparkSession, staging_lakes: Mapping[str, Lake], folder: AnyPath
) -> DataFrame:
    """Import all batches from ``staging_lakes`` (given oldest first), rebuild, and return the competition overview."""
    lake = Lake(spark, f"{folder}/bronze")
    lakehouse = Lakehouse(spark, folder)
    for name, staging in staging_lakes.items():
        import_batches(staging, lake, others=True, into=name)
    lakehouse.refresh(lake)
    return build_competition_overview(_read_bronze(lake), lakehouse.silver())


def _read_bronze(lake: Lake) -> DataFrame:
    """Register the bronze table and read it with the declared schema. Undeclared fields remain in the lake."""
    return align_to_schema(lake.register(), schemas.BRONZE)


def _rebuild(
    table: StoredTable,
    tag: str,
    build: Callable[[], DataFrame],
    *,
    distributed: bool = False,
) -> None:
    table.replace(build(), tag, distributed=distributed)
    logger.info("rebuilt %s (%s)", table.root, tag)


def _merge(table: StoredTable, tag: str, merge: Callable[[], MergeCounts]) -> None:
    counts = merge()
    logger.info(
        "merged into %s (%s): %d rows removed, %d inserted", table.root, tag, *counts
    )

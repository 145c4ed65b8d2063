"""Load API responses for id ranges into the lake and append failed ids to the bad-id ledger.

A separate HTTP client fetches the data and appends every request to the request log. This job processes
that log for any number of runs at once.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pistelake import schemas
from pistelake.functions.batch_names import format_batch_name
from pistelake.functions.triage import succeeded
from pistelake.operators import ranges
from pistelake.operators.groups import first_per_group
from pistelake.operators.joins import lookup_join
from pistelake.plans.ingest.outcomes import (
    summarize_runs,
    get_failed_ids,
    filter_to_run_ranges,
    build_worklist,
)
from pistelake.plans.ingest.responses import prepare_for_landing, deduplicate_requests
from pistelake.session import run_concurrently
from pistelake.sources.files import AnyPath
from pistelake.sources.journals import Journal
from pistelake.sources.lake import Lake
from pistelake.sources.ledger import Ledger
from pistelake.sources.scratch import ScratchSpace


@dataclass(frozen=True)
class Loader:
    """Loads runs into ``lake``, writing unparseable responses to ``unreadable`` and per-run counts to ``summaries``.

    ``landed_runs`` records the run loaded for each batch name, even if that run produced no documents.
    """

    lake: Lake
    ledger: Ledger
    unreadable: Journal
    summaries: Journal
    landed_runs: Journal

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: AnyPath) -> Self:
        """Create a loader that stores all its data under ``folder``."""
        return cls(
            Lake(spark, f"{folder}/bronze"),
            Ledger(spark, f"{folder}/bad_ids"),
            Journal(spark, f"{folder}/unreadable_answers", schemas.FETCH_LOG),
            Journal(spark, f"{folder}/run_summaries", schemas.RUN_SUMMARIES),
            Journal(spark, f"{folder}/landed_runs", schemas.LANDED_RUNS),
        )

    def plan_range(self, id_lo: int, id_hi: int) -> DataFrame:
        """Return the ids from ``id_lo`` up to ``id_hi`` that the HTTP client should request, as ``cmp_id``."""
        run = self.lake.spark.createDataFrame(
            [(None, id_lo, id_hi)], "load_id bigint, id_lo bigint, id_hi bigint"
        )
        return build_worklist(run, self.ledger.ids()).select("cmp_id")

    def load_range(
        self, log: DataFrame, id_lo: int, id_hi: int, prefix: str
    ) -> DataFrame:
        """Load the ids from ``id_lo`` up to ``id_hi`` as one batch, using the latest run that requested any of them."""
        batch_columns = {
            "prefix": F.lit(prefix),
            "id_lo": F.lit(id_lo).cast("bigint"),
            "id_hi": F.lit(id_hi).cast("bigint"),
        }
        requests = log.withColumns(batch_columns).filter(ranges.contains_id("cmp_id"))
        runs = requests.groupBy("load_id", *batch_columns).agg(
            F.min("requested_at").alias("started_at")
        )
        return self.load_runs(runs.orderBy(_run_order().desc()).limit(1), log)

    def load_runs(self, runs: DataFrame, log: DataFrame) -> DataFrame:
        """Load each run's documents as a batch and return the run summaries.

        When runs share a batch name, the latest fully overwrites the others. A retry skips batches
        already landed by an interrupted call. The ledger is updated last so that the retry plans
        against the same bad ids.
        """
        spark = log.sparkSession
        runs = runs.withColumn(
            "batch_file",
            format_batch_name(F.col("prefix"), F.col("id_lo"), F.col("id_hi")),
        )
        batches = runs.select("load_id", "batch_file")
        with ScratchSpace(spark) as scratch:
            bad_ids = self.ledger.ids()
            summaries = batches.join(summarize_runs(runs, log, bad_ids), "load_id")
            run_concurrently(
                spark,
                lambda: self._land(runs, log, bad_ids, scratch),
                lambda: self.summaries.insert_missing(summaries, batches.columns),
            )
            self.ledger.append(get_failed_ids(filter_to_run_ranges(log, runs)))
        return self.summaries.read().join(batches, batches.columns, "left_semi")

    def _land(
        self, runs: DataFrame, log: DataFrame, bad_ids: DataFrame, scratch: ScratchSpace
    ) -> None:
        existing_documents = self.lake.read(schemas.LANDED)
        pending_runs = scratch.write(
            _get_pending_runs(runs, existing_documents, self.landed_runs.read())
        )
        responses = scratch.write(
            prepare_for_landing(get_first_responses(log, pending_runs, bad_ids))
        )

        self.unreadable.insert_missing(responses.filter("NOT readable"), ["request_id"])
        self.lake.land(
            to_landed_schema(
                responses.filter("readable"), _landing_time(runs, existing_documents)
            ),
            replacing=pending_runs,
        )
        self.landed_runs.append(pending_runs)


def get_first_responses(
    log: DataFrame, runs: DataFrame, bad_ids: DataFrame
) -> DataFrame:
    """Return the first successful request per run and in-range id, with the run's columns. Bad ids are excluded.

    Requests are ranked without their bodies, so the bodies are shuffled only once, by ``request_id``.
    """
    successful_requests = log.filter(succeeded())
    eligible_requests = filter_to_run_ranges(
        lookup_join(successful_requests.drop("body"), bad_ids, ["cmp_id"], "left_anti"),
        runs,
    )
    first_requests = first_per_group(
        eligible_requests, ["load_id", "cmp_id"], ["request_id"]
    )
    return deduplicate_requests(
        successful_requests.select("request_id", "body").join(
            first_requests, "request_id"
        )
    )


def to_landed_schema(responses: DataFrame, loaded_at: Column) -> DataFrame:
    """Conform parsed responses to the lake schema, using ``request_id`` as ``doc_id``."""
    lineage = {
        "doc_id": F.col("request_id"),
        "loaded_at": loaded_at,
        "requested_id": F.col("cmp_id"),
    }
    return responses.withColumns(lineage).to(schemas.LANDED)


def _run_order() -> Column:
    return F.struct("started_at", "load_id")


def _get_pending_runs(
    runs: DataFrame, existing_documents: DataFrame, recorded_runs: DataFrame
) -> DataFrame:
    """Return the latest run per batch name, unless that run or a later one has already landed.

    Existing documents are also checked, to detect runs that were interrupted after landing but before being recorded.
    """
    latest_runs = first_per_group(runs, ["batch_file"], [_run_order().desc()])
    landed_by_batch = recorded_runs.union(
        existing_documents.select(*recorded_runs.columns)
    ).groupBy("batch_file")
    joined = latest_runs.join(
        landed_by_batch.agg(F.max(_run_order()).alias("landed_run")),
        "batch_file",
        "left",
    )
    return joined.filter(
        F.col("landed_run").isNull() | (_run_order() > F.col("landed_run"))
    ).drop("landed_run")


def _landing_time(runs: DataFrame, existing_documents: DataFrame) -> Column:
    """Return one ``loaded_at`` for all runs, later than that of any imported document (one without a ``load_id``).

    With a shared timestamp, request order determines document recency even when runs overlap. The value is
    independent of wall-clock time, so a restart assigns the same timestamp to the remaining batches.
    """
    post_import_times = existing_documents.filter(F.col("load_id").isNull()).select(
        F.col("loaded_at") + F.expr("INTERVAL 1 SECOND")
    )
    return (
        runs.select("started_at")
        .union(post_import_times)
        .agg(F.max("started_at"))
        .scalar()
    )

"""Streaming jobs that monitor the results service and active load runs from the request log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pistelake import schemas
from pistelake.functions import triage
from pistelake.functions.triage import Outcome
from pistelake.operators import ranges
from pistelake.operators.joins import lookup_join
from pistelake.plans.ingest.outcomes import filter_to_run_ranges
from pistelake.sources.files import AnyPath
from pistelake.sources.layouts import Buckets
from pistelake.sources.scratch import ScratchSpace
from pistelake.streaming.jobs import StreamJob, deduplicate_stream, idempotent_sum

_MAX_WAIT = f"{triage.MAX_BACKOFF_SECONDS} seconds"
_RUN_BUCKETS = Buckets("load_id", neighbours=16)
_PROGRESS_COLUMNS = {
    outcome: "retrying" if outcome is Outcome.RETRY else outcome.name.lower()
    for outcome in Outcome
}


class FetchHealth(StreamJob):
    """Aggregate hourly successes, throttling, errors and response time. Each micro-batch adds to the stored totals."""

    source_schema = schemas.FETCH_LOG
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: AnyPath):
        super().__init__(spark, folder)
        self.hours = self.table("hours", Buckets("hour_start"))

    def changes(self, df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            df.select(
                "request_id", "requested_at", "status_code", "attempt", "elapsed_ms"
            )
        )

    def condense(self, changes: DataFrame) -> DataFrame:
        status = F.col("status_code")
        is_retryable = status.isin(*triage.RETRYABLE_STATUSES)
        is_throttled = status == triage.STATUS_THROTTLED
        return changes.groupBy(
            F.window("requested_at", "1 hour")["start"].alias("hour_start")
        ).agg(
            F.count("*").alias("requests"),
            F.count_if(triage.succeeded()).alias("succeeded"),
            F.count_if(is_throttled).alias("throttled"),
            F.count_if(is_retryable & ~is_throttled).alias("server_errors"),
            F.count_if(status.isNull()).alias("unanswered"),
            F.count_if(~is_retryable & ~triage.succeeded()).alias("rejected"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count("elapsed_ms").alias("timed"),
            F.sum("elapsed_ms").alias("total_ms"),
        )

    def apply(self, changes: DataFrame, batch_id: str, scratch: ScratchSpace) -> None:
        sums = (
            idempotent_sum(name, batch_id)
            for name in changes.drop("hour_start").columns
        )
        hourly_metrics = self.hours.with_stored(
            changes.withColumn("last_batch", F.lit(None).cast("string")), ["hour_start"]
        )
        self.hours.merge(
            hourly_metrics.groupBy("hour_start")
            .agg(*sums)
            .withColumn("last_batch", F.lit(batch_id)),
            ["hour_start"],
        )

    def result(self) -> DataFrame:
        hourly_metrics = self.hours.read().withColumn(
            "mean_elapsed_ms", F.try_divide("total_ms", "timed")
        )
        return hourly_metrics.drop("total_ms", "timed", "last_batch")


class ThrottleEpisodes(StreamJob):
    """Sessionize each run's throttled requests into episodes.

    A late request may merge two episodes, and distinct id counts are not additive. The throttled requests are
    therefore stored, and a run's episodes are recomputed from the earliest one that a micro-batch can affect.
    """

    source_schema = schemas.FETCH_LOG
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: AnyPath):
        super().__init__(spark, folder)
        self.requests = self.table("throttled_requests", _RUN_BUCKETS, "requested_at")
        self.episodes = self.table("episodes", _RUN_BUCKETS, "first_at")

    def changes(self, df: DataFrame) -> DataFrame:
        throttled = df.filter(F.col("status_code") == triage.STATUS_THROTTLED)
        return deduplicate_stream(
            throttled.select("request_id", "load_id", "cmp_id", "requested_at")
        )

    def apply(self, changes: DataFrame, batch_id: str, scratch: ScratchSpace) -> None:
        self.requests.merge(changes, ["load_id", "request_id"])
        if not self.episodes.exists():
            self.episodes.replace(episodes(changes))
            return
        request_times = changes.select("load_id", "requested_at")
        is_affected = F.col("last_at") + _max_wait_interval() >= F.col("since")
        stored_episodes, requests = (
            table.matching(changes, ["load_id"])
            for table in (self.episodes, self.requests)
        )
        affected_episodes = scratch.write(
            lookup_join(
                stored_episodes, _get_earliest_request_times(request_times), ["load_id"]
            ).filter(is_affected)
        )
        start_times = scratch.write(
            _get_earliest_request_times(
                request_times.union(affected_episodes.select("load_id", "first_at"))
            )
        )
        recent_requests = lookup_join(requests, start_times, ["load_id"]).filter(
            F.col("requested_at") >= F.col("since")
        )
        self.episodes.merge(
            episodes(scratch.write(recent_requests)),
            ["load_id", "first_at"],
            keys=affected_episodes,
        )

    def result(self) -> DataFrame:
        return self.episodes.read()


class LoadProgress(StreamJob):
    """Count the ids in each run's range that are fetched, failed, awaiting a retry or not yet requested."""

    source_schema = schemas.FETCH_LOG
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: AnyPath, runs: DataFrame):
        super().__init__(spark, folder)
        self.runs = runs.select("load_id", "id_lo", "id_hi")
        self.ids = self.table("ids", _RUN_BUCKETS, "cmp_id")
        self.progress = self.table("progress", _RUN_BUCKETS)
        self._lists_every_run = False

    def changes(self, df: DataFrame) -> DataFrame:
        return df.groupBy("load_id", "cmp_id").agg(
            F.min(triage.request_outcome()).alias("outcome"),
            F.max("requested_at").alias("last_request_at"),
        )

    def apply(self, changes: DataFrame, batch_id: str, scratch: ScratchSpace) -> None:
        self.ids.merge(changes, ["load_id", "cmp_id"])
        stale_runs = scratch.write(
            self._stale_runs(changes.select("load_id").distinct())
        )
        counts = (
            filter_to_run_ranges(self.ids.matching(stale_runs, ["load_id"]), stale_runs)
            .groupBy("load_id")
            .agg(
                *(
                    F.count_if(F.col("outcome") == outcome).alias(name)
                    for outcome, name in _PROGRESS_COLUMNS.items()
                ),
                F.count("*").alias("asked"),
                F.max("last_request_at").alias("last_request_at"),
            )
        )
        unrequested_count = (ranges.width() - F.col("asked")).alias("not_asked")
        progress = stale_runs.join(counts, "load_id", "left").fillna(0)
        progress = progress.select(
            "load_id", *_PROGRESS_COLUMNS.values(), unrequested_count, "last_request_at"
        )
        self.progress.merge(progress, ["load_id"])
        self._lists_every_run = True

    def result(self) -> DataFrame:
        return self.progress.read()

    def _stale_runs(self, changed_ids: DataFrame) -> DataFrame:
        """Return runs with new requests and, on the first micro-batch after startup, runs with no progress row."""
        if self._lists_every_run:
            return self.runs.join(changed_ids, "load_id", "left_semi")
        if not self.progress.exists():
            return self.runs
        return self.runs.join(
            self.progress.read().select("load_id").subtract(changed_ids),
            "load_id",
            "left_anti",
        )


def episodes(throttled: DataFrame) -> DataFrame:
    """Sessionize each run's requests into episodes, splitting on gaps longer than the loader's maximum backoff.

    Requests in the same time slot of that length always share an episode. Only the slots are sorted, so
    a run's window partition holds one row per slot, regardless of request volume.
    """
    time_bounds = [
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    ]
    slotted_requests = throttled.withColumn(
        "slot", F.window("requested_at", _MAX_WAIT)["start"]
    )
    slots = slotted_requests.groupBy("load_id", "slot").agg(*time_bounds)
    run_window = Window.partitionBy("load_id").orderBy("slot")
    flagged_slots = slots.withColumn(
        "paused",
        F.col("first_at") > F.lag("last_at").over(run_window) + _max_wait_interval(),
    )
    episode_ids = flagged_slots.select(
        "load_id", "slot", F.count_if("paused").over(run_window).alias("episode")
    )
    return (
        lookup_join(slotted_requests, episode_ids, ["load_id", "slot"])
        .groupBy("load_id", "episode")
        .agg(
            *time_bounds,
            F.count("*").alias("requests"),
            F.count_distinct("cmp_id").alias("ids_affected"),
        )
        .drop("episode")
    )


def _max_wait_interval() -> Column:
    return F.expr(f"INTERVAL {_MAX_WAIT}")


def _get_earliest_request_times(requests: DataFrame) -> DataFrame:
    return requests.groupBy("load_id").agg(F.min("requested_at").alias("since"))

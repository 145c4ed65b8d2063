"""Request log metrics for the service: loader concurrency, throttling and retry success rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pistelake.functions import triage
from pistelake.operators.groups import first_per_group
from pistelake.operators.ordered import materialise_range_slices, with_running_sums


def compute_concurrency(fetch_log: DataFrame) -> DataFrame:
    """Compute the peak and mean number of in-flight requests per run. The mean excludes idle time.

    Uses a sweep line: each request adds 1 at its start and subtracts 1 at its end. Requests without a duration
    are excluded. Every run ends at zero, so one global running sum covers all runs, and even a single large
    run can be range-partitioned.
    """
    timed_requests = _get_distinct_requests(fetch_log).filter(F.col("elapsed_ms") > 0)
    start = F.col("start_ms")
    end = F.col("start_ms") + F.col("elapsed_ms")
    deltas = (
        timed_requests.select(
            "load_id",
            F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias("moment", "step"),
        )
        .groupBy("load_id", "moment")
        .agg(
            F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("started")
        )
    )
    sort_cols = ["load_id", "moment"]
    in_flight = with_running_sums(
        materialise_range_slices(deltas, sort_cols),
        sort_cols,
        {"in_flight": F.col("step")},
    )

    # The total duration of a set of intervals is the sum of their end times minus the sum of their start times.
    timestamp_ms = F.col("moment").cast("decimal(18, 0)")
    busy_ms = F.sum(
        timestamp_ms
        * (F.sign(F.col("in_flight") - F.col("step")) - F.sign("in_flight")).cast("int")
    )
    total_elapsed_ms = -F.sum(timestamp_ms * F.col("step"))
    return in_flight.groupBy("load_id").agg(
        F.sum("started").alias("requests"),
        F.max("in_flight").alias("peak_in_flight"),
        busy_ms.cast("bigint").alias("busy_ms"),
        (total_elapsed_ms.cast("double") / busy_ms).alias("mean_in_flight"),
    )


def compute_throttling_by_rate(
    fetch_log: DataFrame, window_seconds: int = triage.MAX_BACKOFF_SECONDS
) -> DataFrame:
    """Compute the share of throttled requests at each request rate.

    The rate is the number of requests sent by all runs in the preceding ``window_seconds`` clock seconds.
    A jump in the share marks the service's rate limit. Each second's count is exploded onto the following
    seconds to avoid an unpartitioned window over the whole log.
    """
    is_throttled = F.col("status_code") == triage.STATUS_THROTTLED
    counts_per_second = (
        _get_distinct_requests(fetch_log)
        .groupBy(F.floor(F.col("start_ms") / 1000).alias("second"))
        .agg(
            F.count("*").alias("requests"), F.count_if(is_throttled).alias("throttled")
        )
    )
    is_current_second = F.col("delay") == 0
    rolling_counts = (
        counts_per_second.withColumn(
            "delay", F.explode(F.sequence(F.lit(0), F.lit(window_seconds)))
        )
        .groupBy(F.col("second") + F.col("delay"))
        .agg(
            F.sum(F.when(is_current_second, 0).otherwise(F.col("requests"))).alias(
                "recent_requests"
            ),
            *(
                F.sum(F.when(is_current_second, F.col(name))).alias(name)
                for name in ("requests", "throttled")
            ),
        )
    )
    return (
        rolling_counts.dropna(subset="requests")
        .groupBy("recent_requests")
        .agg(F.sum("requests").alias("requests"), F.sum("throttled").alias("throttled"))
        .withColumn("throttled_share", F.col("throttled") / F.col("requests"))
    )


def retry_payoff(fetch_log: DataFrame) -> DataFrame:
    """Compute the retry success rate by attempt number and outcome of the previous attempt.

    Requests are deduplicated to the earliest per run, competition id and attempt number, so each window
    partition has one row per attempt, even for an id that is polled repeatedly.
    """
    attempts = first_per_group(
        _get_distinct_requests(fetch_log),
        ["load_id", "cmp_id", "attempt"],
        ["start_ms", "request_id"],
    )
    outcome = F.struct(
        "attempt",
        F.coalesce(F.col("status_code").cast("string"), "failure").alias("answer"),
        (F.col("start_ms") + F.col("elapsed_ms")).alias("end_ms"),
    )
    attempt_window = Window.partitionBy("load_id", "cmp_id").orderBy("attempt")
    return (
        attempts.withColumn("before", F.lag(outcome).over(attempt_window))
        .filter(F.col("before.attempt") + 1 == F.col("attempt"))
        .groupBy("attempt", F.col("before.answer").alias("previous_answer"))
        .agg(
            F.count("*").alias("retries"),
            F.count_if(triage.succeeded()).alias("succeeded"),
            (F.count_if(triage.succeeded()) / F.count("*")).alias("success_rate"),
            F.avg(F.col("start_ms") - F.col("before.end_ms")).alias("mean_wait_ms"),
        )
    )


def _get_distinct_requests(fetch_log: DataFrame) -> DataFrame:
    """Drop the body and deduplicate requests. ``start_ms`` is epoch time, independent of the session time zone."""
    epoch_seconds = (F.col("requested_at") - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "decimal(20, 6)"
    )
    start_ms = F.floor(epoch_seconds * 1000).cast("bigint")
    return (
        fetch_log.withColumn("start_ms", start_ms)
        .drop("requested_at", "body")
        .distinct()
    )

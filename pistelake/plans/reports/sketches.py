"""Approximate aggregations using bounded-size sketches, where an exact result would shuffle every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.functions.athletes import is_known_uid
from pistelake.functions.casts import empty_to_null
from pistelake.operators.groups import with_subtotals
from pistelake.plans.facts.flatten import placings
from pistelake.sources.inputs import SilverTables

# 2**14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A percentile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2_000
# With this many counters, a frequent-items sketch has a count error below 0.04% of the input size.
_TRACKED_VALUES = 10_000
# Per-partition sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256

_ENTRANT_FIELDS = ["uid", "name", "club", "region", "country"]


def athlete_sketches(silver: SilverTables) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of registered athletes per region and year."""
    results = silver.results.join(
        silver.competitions.select("comp_id", "comp_year"), "comp_id"
    )
    return (
        placings(results, ["uid", "region"], keep=["comp_year"])
        .filter(is_known_uid(F.col("uid")))
        .groupBy(empty_to_null(F.col("region")).alias("region"), "comp_year")
        .agg(F.hll_sketch_agg("uid", _HLL_LOG_REGISTERS).alias("sketch"))
    )


def estimate_active_athletes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct athletes per region and year, with subtotals. Pre-filter ``sketches`` to select a period."""
    athlete_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("athletes")
    return with_subtotals(
        sketches, {"region": "region", "comp_year": "year"}, athlete_count
    )


def estimate_latency_percentiles(
    log: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate the service's latency at the given percentiles for each status code."""
    requests = (
        log.filter(F.col("elapsed_ms").isNotNull())
        .select("request_id", "status_code", "elapsed_ms")
        .distinct()
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("elapsed_ms", quantiles, _PERCENTILE_ACCURACY)
    latency_stats = requests.groupBy("status_code").agg(
        F.count("*").alias("requests"), estimates.alias("estimates")
    )
    latency_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    exploded = latency_stats.select(
        "*", F.explode(latency_by_percentile).alias("percentile", "elapsed_ms")
    )
    return exploded.select("status_code", "percentile", "requests", "elapsed_ms")


def estimate_frequent_values(
    results: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find values whose estimated share of all placings is at least ``min_share``.

    These are typically placeholders and dominant clubs or regions.
    """
    entrants = placings(results, _ENTRANT_FIELDS, keep=[]).withColumn(
        "group", F.spark_partition_id() % _MERGE_GROUPS
    )
    max_items_tracked = F.lit(_TRACKED_VALUES)
    sketches = entrants.groupBy("group").agg(
        F.count("*").alias("total"),
        *(
            F.call_function("approx_top_k_accumulate", field, max_items_tracked).alias(
                field
            )
            for field in _ENTRANT_FIELDS
        ),
    )
    merged = (
        sketches.unpivot("total", _ENTRANT_FIELDS, "field", "sketch")
        .groupBy("field")
        .agg(
            F.sum("total").alias("total"),
            F.call_function("approx_top_k_combine", "sketch").alias("sketch"),
        )
    )
    estimates = F.call_function("approx_top_k_estimate", "sketch", max_items_tracked)
    return (
        merged.select(
            "field", F.inline(estimates).alias("value", "occurrences"), "total"
        )
        .filter(F.col("value").isNotNull())
        .filter(F.col("occurrences") >= F.col("total") * min_share)
    )

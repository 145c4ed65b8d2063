"""Deterministic sampling for model fitting and profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.sources.scratch import ScratchSpace


def bounded_sample(df: DataFrame, limit: int, scratch: ScratchSpace) -> DataFrame:
    """Sample roughly ``limit`` distinct rows, never more. If ``df`` is within the limit, return all distinct rows.

    Sampling is hash-based, so the result does not depend on partitioning or task retries.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / 2**53
    sample = scratch.write(
        df.filter(sample_key < limit / max(df.count(), 1)).distinct()
    )
    cutoff = (
        sample.select(sample_key.alias("draw"))
        .orderBy("draw")
        .limit(limit)
        .agg(F.max("draw"))
        .first()[0]
    )
    return sample.filter(sample_key <= F.lit(cutoff))

"""Operators on half-open id ranges: rows with the columns ``id_lo`` (inclusive) and ``id_hi`` (exclusive).

Only ``explode_ranges`` enumerates the ids in a range. The others use a sweep line over the endpoints, so their
cost does not depend on range width or overlap. Empty and reversed ranges contain no ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake.operators.joins import lookup_join
from pistelake.operators.ordered import materialise_range_slices, with_running_sums
from pistelake.session import get_shuffle_partitions

_IDS_PER_BLOCK = 65_536
_PIECES_PER_RANGE = 65_536


def contains_id(id_col: str) -> Column:
    """Return whether the row's range contains the id in ``id_col``."""
    return (F.col(id_col) >= F.col("id_lo")) & (F.col(id_col) < F.col("id_hi"))


def width() -> Column:
    """Return the number of ids in the row's range."""
    return F.when(_is_non_empty(), F.col("id_hi") - F.col("id_lo")).otherwise(0)


def explode_ranges(ranges: DataFrame, id_col: str) -> DataFrame:
    """Explode each range into one row per id. Wide ranges are split across tasks to avoid building one large array."""
    chunk_size = F.greatest(F.lit(_IDS_PER_BLOCK), F.ceil(width() / _PIECES_PER_RANGE))
    chunks = _split_ranges(ranges.filter(_is_non_empty()), chunk_size)
    shuffled = chunks.repartition(
        get_shuffle_partitions(ranges.sparkSession), *ranges.columns
    )
    ids = F.explode(F.sequence("id_lo", F.col("id_hi") - 1))
    return (
        _split_ranges(shuffled, F.lit(_IDS_PER_BLOCK).cast("bigint"))
        .withColumn(id_col, ids)
        .drop("id_lo", "id_hi")
    )


def with_count_in_range(
    ranges: DataFrame, ids: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of rows of the single-column DataFrame ``ids`` that fall within each range."""
    endpoints = _explode_endpoints(
        ranges.select("id_lo", "id_hi").distinct()
    ).withColumn("is_id", F.lit(0))
    points = (
        ids.toDF("point")
        .withColumn("is_id", F.lit(1))
        .unionByName(endpoints, allowMissingColumns=True)
    )
    order_by = ["point", "is_id", "id_lo", "id_hi"]
    cumulative = with_running_sums(
        materialise_range_slices(points, order_by),
        order_by,
        {"ids_below": F.col("is_id")},
    )
    id_count = F.sum(-F.col("opens") * F.col("ids_below")).alias(output_col)
    counts = (
        cumulative.filter(F.col("is_id") == 0).groupBy("id_lo", "id_hi").agg(id_count)
    )
    return lookup_join(ranges, counts, ["id_lo", "id_hi"], "left").fillna(
        0, [output_col]
    )


def compute_coverage(ranges: DataFrame, output_col: str) -> DataFrame:
    """Split overlapping ranges into disjoint segments, with the number of ranges covering each as ``output_col``."""
    points = materialise_range_slices(
        _explode_endpoints(ranges).groupBy("point").agg(F.sum("opens").alias("opens")),
        ["point"],
    )
    cumulative = with_running_sums(
        points, ["point"], {output_col: F.col("opens"), "number": F.lit(1)}
    )
    # Each endpoint ends one segment and starts the next.
    segments = cumulative.withColumn(
        "segment", F.explode(F.array(F.col("number") - 1, "number"))
    ).groupBy("segment")
    coverage = segments.agg(
        F.min("point").alias("id_lo"),
        F.max("point").alias("id_hi"),
        F.min_by(output_col, "point").alias(output_col),
    )
    return coverage.filter(F.col(output_col) > 0).drop("segment")


def find_gaps(ranges: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the maximal id ranges covered by ``ranges`` but missing from the single-column DataFrame ``ids``."""
    id_ranges = ids.toDF("id_lo").withColumn("id_hi", F.try_add("id_lo", F.lit(1)))
    expected = _explode_endpoints(ranges).select(
        "point", F.col("opens").alias("claims"), F.lit(0).alias("fills")
    )
    actual = _explode_endpoints(id_ranges).select(
        "point", F.lit(0).alias("claims"), F.col("opens").alias("fills")
    )
    points = (
        expected.union(actual)
        .groupBy("point")
        .agg(F.sum("claims").alias("claims"), F.sum("fills").alias("fills"))
    )
    changes = materialise_range_slices(
        points.filter("claims != 0 OR fills != 0"), ["point"]
    )
    cumulative = with_running_sums(
        changes, ["point"], {"claimed": F.col("claims"), "filled": F.col("fills")}
    )
    missing_after = (F.col("claimed") > 0) & (F.col("filled") == 0)
    missing_before = (F.col("claimed") > F.col("claims")) & (
        F.col("filled") == F.col("fills")
    )
    # Gap starts and ends alternate, so boundaries 2k-1 and 2k delimit the same gap.
    boundaries = with_running_sums(
        cumulative.filter(missing_before != missing_after),
        ["point"],
        {"border": F.lit(1)},
    )
    boundary_pairs = boundaries.groupBy(F.expr("(border + 1) div 2").alias("gap"))
    return boundary_pairs.agg(
        F.min("point").alias("id_lo"), F.max("point").alias("id_hi")
    ).drop("gap")


def _is_non_empty() -> Column:
    return F.col("id_lo") < F.col("id_hi")


def _explode_endpoints(ranges: DataFrame) -> DataFrame:
    """Return a row for each endpoint (``point``) of a non-empty range; ``opens`` is +1 at the start, -1 at the end."""
    endpoints = F.stack(F.lit(2), "id_lo", F.lit(1), "id_hi", F.lit(-1)).alias(
        "point", "opens"
    )
    return ranges.filter(_is_non_empty()).select("id_lo", "id_hi", endpoints)


def _split_ranges(ranges: DataFrame, chunk_size: Column) -> DataFrame:
    starts = ranges.withColumn(
        "_start", F.explode(F.sequence("id_lo", F.col("id_hi") - 1, chunk_size))
    )
    end = F.col("_start") + F.least(chunk_size, F.col("id_hi") - F.col("_start"))
    return starts.withColumns({"id_lo": F.col("_start"), "id_hi": end}).drop("_start")

"""Per-group ranking, deduplication and aggregation. Every operator reduces groups map-side before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pistelake.operators.joins import lookup_join


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    Spark also applies the limit map-side, so each task shuffles at most ``limit`` rows for a hot key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. ``order_by`` must break all ties between distinct rows."""
    return top_per_group(rows, keys, order_by, 1).drop("position")


def with_rank(
    rows: DataFrame, keys: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """Add each row's rank within its group as ``position``: 1 plus the number of rows with higher ``score_cols``.

    Scores are low-cardinality counts, so the window ranks the distinct scores rather than the individual rows.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(*map(F.desc, score_cols))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    position = (F.zeroifnull(F.sum(F.count("*")).over(window)) + 1).cast("int")
    return lookup_join(
        rows,
        rows.groupBy(*keys, *score_cols).agg(position.alias("position")),
        [*keys, *score_cols],
    )


def deduplicate_and_drop_conflicts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key, dropping any key whose rows have conflicting values."""
    values = F.struct(*(name for name in rows.columns if name not in keys))
    bounds = rows.groupBy(*keys).agg(
        F.min(values).alias("_least"), F.max(values).alias("_greatest")
    )
    return (
        bounds.filter(F.col("_least") == F.col("_greatest"))
        .select(*keys, "_least.*")
        .select(*rows.columns)
    )


def with_subtotals(
    rows: DataFrame, dimensions: Mapping[str, str], *measures: Column
) -> DataFrame:
    """Aggregate ``measures`` over a cube of ``dimensions``, which maps column names to labels.

    The ``level`` column concatenates the labels of the grouped dimensions, or is 'all' for the grand total. It
    distinguishes a subtotal from a group whose value is null.
    """
    labels = [
        F.when(F.grouping(column) == 0, label) for column, label in dimensions.items()
    ]
    is_grand_total = F.grouping_id() == 2 ** len(dimensions) - 1
    level = (
        F.when(is_grand_total, "all")
        .otherwise(F.concat_ws("_", *labels))
        .alias("level")
    )
    totals = rows.cube(*dimensions).agg(*measures, level)
    return totals.select("level", *totals.columns[:-1])


def sum_prior_days(
    rows: DataFrame, keys: Sequence[str], date_col: str, **measures: Column
) -> DataFrame:
    """Return running totals of the named ``measures`` per group and ``date_col``, excluding the current day.

    Rows are pre-aggregated by day, so each window partition holds at most one row per day.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = (
        F.zeroifnull(F.sum(F.sum(measure)).over(window)).alias(name)
        for name, measure in measures.items()
    )
    return rows.groupBy(*keys, date_col).agg(*running_totals)

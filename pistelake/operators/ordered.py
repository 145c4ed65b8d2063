"""Ordered computations that avoid moving the whole dataset, or all rows of one key, into a single task.

Rows are range-partitioned into slices of consecutive rows. Each slice is processed independently, and one
summary row per slice provides the state that later slices need.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pistelake.sources.scratch import materialize

SLICE_COLUMN = "_slice"


def materialise_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add a slice id that increases with the sort order.

    Partition boundaries are sampled and vary between evaluations, so the result is materialised.
    """
    return materialize(_with_slice_id(df, order_by))


def with_running_sums(
    sliced_df: DataFrame, order_by: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a global running sum, including the current row, for each named expression in ``amounts``."""
    preceding_slices = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sliced_df.groupBy(SLICE_COLUMN).agg(
        *(
            F.sum(F.sum(amount)).over(preceding_slices).alias(f"_before_{name}")
            for name, amount in amounts.items()
        )
    )
    window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: F.sum(amount).over(window) + F.zeroifnull(f"_before_{name}")
        for name, amount in amounts.items()
    }
    # ``offsets`` has one row per shuffle partition, so the unpartitioned window and the broadcast stay small.
    return (
        sliced_df.join(F.broadcast(offsets), SLICE_COLUMN)
        .withColumns(sums)
        .drop(*offsets.columns[1:])
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row index. ``order_by`` must order the rows without ties."""
    indexed = with_running_sums(
        materialise_range_slices(df, order_by), order_by, {output_col: F.lit(1)}
    )
    return indexed.select(*df.columns, output_col)


def collapse_runs(
    df: DataFrame, key_col: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each run of consecutive rows with the same key and value into one row.

    Returns ``key_col``, ``stretch`` (the 1-based run number within the key), ``value_col``, the ``first`` and ``last``
    value of the leading sort column, and the row count as ``rows``. Keys and values must not be null.
    """
    sliced_df = _with_slice_id(
        df.select(key_col, *order_by, value_col), [key_col, *order_by]
    )
    slice_window = Window.partitionBy(key_col, SLICE_COLUMN).orderBy(*order_by)
    flagged = sliced_df.withColumn(
        "_starts", ~F.col(value_col).eqNullSafe(F.lag(value_col).over(slice_window))
    )
    partial_runs = materialize(
        flagged.withColumn("_piece", F.count_if("_starts").over(slice_window))
        .groupBy(key_col, SLICE_COLUMN, "_piece", value_col)
        .agg(
            F.min(order_by[0]).alias("first"),
            F.max(order_by[0]).alias("last"),
            F.count("*").alias("rows"),
        )
    )

    # A run crosses a slice boundary if a slice starts with the value that the previous slice ended with.
    slice_summaries = partial_runs.groupBy(key_col, SLICE_COLUMN).agg(
        F.count("*").alias("_pieces"),
        F.min_by(value_col, "_piece").alias("_opening"),
        F.max_by(value_col, "_piece").alias("_closing"),
    )
    key_window = Window.partitionBy(key_col).orderBy(SLICE_COLUMN)
    continues_run = (
        F.col("_opening").eqNullSafe(F.lag("_closing").over(key_window)).cast("int")
    )
    offsets = slice_summaries.withColumn(
        "_new", F.col("_pieces") - continues_run
    ).select(
        key_col,
        SLICE_COLUMN,
        (F.sum("_new").over(key_window) - F.col("_pieces")).alias("_offset"),
    )
    return (
        partial_runs.join(offsets, [key_col, SLICE_COLUMN])
        .groupBy(
            key_col,
            (F.col("_offset") + F.col("_piece")).cast("int").alias("stretch"),
            value_col,
        )
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("rows").alias("rows"),
        )
    )


def with_offset_value(
    runs: DataFrame, key_col: str, offset: int, value_col: str, output_col: str
) -> DataFrame:
    """Add ``value_col`` from the run ``offset`` positions ahead as ``output_col``: a lead or lag via a self-join."""
    shifted = runs.select(
        key_col,
        (F.col("stretch") - offset).alias("stretch"),
        F.col(value_col).alias(output_col),
    )
    return runs.join(shifted, [key_col, "stretch"], "left")


def _with_slice_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )

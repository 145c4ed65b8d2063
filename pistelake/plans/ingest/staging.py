"""Import the batches of the initial historical load from a staging folder into the lake."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.functions.batch_names import range_start
from pistelake.operators.ordered import with_row_index
from pistelake.session import run_concurrently
from pistelake.sources.lake import Lake
from pistelake.sources.scratch import materialize

logger = logging.getLogger(__name__)


class ImportReport(NamedTuple):
    """Staged batches matching the prefix, split into those with a range start (with import order) and those without."""

    imported: DataFrame
    unnumbered: DataFrame


def import_batches(
    staging: Lake,
    lake: Lake,
    prefix: str = "initial",
    *,
    others: bool = False,
    into: str | None = None
) -> ImportReport:
    """Copy the staged batches whose name starts with ``prefix``, byte for byte, regardless of schema.

    Load order follows the numeric range start, after any previously imported batches. With ``others``, all remaining
    batches follow in name order. ``into`` sets a lake subfolder, to avoid name collisions between staging folders.
    An interrupted import is safe to rerun.
    """
    has_prefix = F.col("batch_file").startswith(prefix)
    files = staging.files().withColumn(
        "range_start", F.when(has_prefix, range_start(F.col("batch_file")))
    )
    files = materialize(files.filter(has_prefix | F.lit(others)).hint("rebalance"))
    batches = files.filter(has_prefix).select("batch_file", "range_start").distinct()
    unnumbered = batches.filter(F.col("range_start").isNull()).select("batch_file")
    unnumbered_count, example = unnumbered.agg(
        F.count("*"), F.min("batch_file")
    ).first()
    if unnumbered_count and not others:
        logger.warning(
            "%d batches stay in staging as their names have no range start, e.g. %s",
            unnumbered_count,
            example,
        )

    to_copy = files.withColumn("is_other", F.col("range_start").isNull()).filter(
        ~F.col("is_other") | F.lit(others)
    )
    to_copy = to_copy.withColumn(
        "relative_path", F.concat_ws("/", F.lit(into), "relative_path")
    )
    numbered, _ = run_concurrently(
        lake.spark,
        lambda: with_row_index(
            batches.dropna(subset="range_start"),
            ["range_start", "batch_file"],
            "import_order",
        ),
        lambda: lake.copy_in(
            to_copy, ["is_other", "range_start", "batch_file", "relative_path"]
        ),
    )
    return ImportReport(numbered, unnumbered)


def with_batch_sizes(batches: DataFrame, lake: Lake) -> DataFrame:
    """Add each batch's document count and total ``events`` text length, as read from the lake."""
    sizes = lake.read().groupBy("batch_file")
    sizes = sizes.agg(
        F.count("*").alias("documents"), F.sum(F.length("events")).alias("events_chars")
    )
    return batches.join(sizes, "batch_file", "left").fillna(
        0, ["documents", "events_chars"]
    )

"""Incremental merges of new silver rows into stored tables, avoiding a full rebuild.

Merges are atomic, so they can be interrupted at any point and safely rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.sources.tables import MergeCounts, StoredTable


def upsert(
    table: StoredTable, source: DataFrame, key: str, tag: str | None = None
) -> MergeCounts:
    """Upsert ``source`` into ``table`` by ``key``. Unchanged rows are skipped and cause no partition rewrites."""
    if table.exists():
        source = source.subtract(table.read().select(*source.columns))
    return table.merge(source, [key], tag=tag)


def replace_competitions(
    table: StoredTable, results: DataFrame, tag: str | None = None
) -> MergeCounts:
    """Replace all stored results for the competitions in ``results``, so that withdrawn events are deleted."""
    return table.merge(results, ["comp_id"], tag=tag)


def with_upsert_action(
    merged: DataFrame, pre_merge: DataFrame, source: DataFrame, key: str
) -> DataFrame:
    """Add an ``action`` column indicating whether the upsert 'inserted', 'replaced' or 'kept' each row."""
    flagged = merged.join(
        pre_merge.select(key, F.lit(True).alias("was_stored")), key, "left"
    )
    flagged = flagged.join(
        source.select(key, F.lit(True).alias("was_delivered")), key, "left"
    )
    action = (
        F.when(F.isnull("was_stored"), "inserted")
        .when(F.isnull("was_delivered"), "kept")
        .otherwise("replaced")
    )
    return flagged.select(*merged.columns, action.alias("action"))

"""Change history across deliveries of a competition. The silver tables keep only the latest version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.functions.arrays import once
from pistelake.functions.athletes import is_known_uid
from pistelake.functions.documents import (
    final_placings,
    numbered_entries,
    recency,
    result_entries,
)
from pistelake.operators.joins import lookup_join
from pistelake.operators.ordered import collapse_runs, with_offset_value
from pistelake.plans.silver.models import filter_identified_documents


def build_competition_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of raw competition details. Reverting to earlier values creates a new version."""
    detail_cols = [
        F.col("cmp.name").alias("comp_name"),
        "cmp.comp_start",
        "cmp.comp_end",
        "cmp.host",
        "cmp.category",
    ]
    documents = filter_identified_documents(bronze).withColumn(
        "details", F.struct(*detail_cols)
    )
    versions = collapse_runs(documents, "comp_id", ["loaded_at", "doc_id"], "details")
    return with_offset_value(versions, "comp_id", +1, "first", "valid_to").select(
        "comp_id",
        F.col("stretch").alias("version"),
        "details.*",
        F.col("rows").alias("documents"),
        F.col("first").alias("valid_from"),
        "valid_to",
    )


def find_corrected_placings(bronze: DataFrame) -> DataFrame:
    """Find placings 'added', 'removed' or 'moved' between a competition's earliest and latest parseable documents.

    If an event lists an athlete more than once, the first occurrence in the document is used.
    """
    entries = _get_first_and_last_versions(bronze).select(
        "*", F.posexplode("entries").alias("entry_no", "event")
    )
    placings = entries.select(
        "comp_id",
        "is_old",
        "entry_no",
        "event.event_number",
        F.posexplode(final_placings(F.col("event.entry"), "uid", "place")).alias(
            "list_pos", "placing"
        ),
    ).filter(is_known_uid(F.col("placing.uid")))

    occurrence = F.struct("entry_no", "list_pos", "placing.place")
    placing_pairs = placings.groupBy("comp_id", "event_number", "placing.uid").agg(
        F.min(F.when(F.col("is_old"), occurrence)).alias("old"),
        F.min(F.when(~F.col("is_old"), occurrence)).alias("new"),
    )
    old_place = F.col("old.place")
    new_place = F.col("new.place")
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~old_place.eqNullSafe(new_place), "moved")
    )
    changes = placing_pairs.withColumns(
        {"change": change_type, "old_place": old_place, "new_place": new_place}
    )
    return changes.dropna(subset="change").drop("old", "new")


def _get_first_and_last_versions(bronze: DataFrame) -> DataFrame:
    """Return the ``entries`` of each competition's earliest and latest parseable documents, where they differ.

    Most competitions are delivered only once and are filtered out before parsing.
    """
    documents = filter_identified_documents(bronze)
    redelivered = documents.groupBy("comp_id").count().filter(F.col("count") > 1)
    parsed = lookup_join(documents, redelivered, ["comp_id"], "left_semi").select(
        "comp_id",
        recency().alias("recency"),
        once(numbered_entries(result_entries())).alias("entries"),
    )
    version_pairs = (
        parsed.filter(F.col("entries").isNotNull())
        .groupBy("comp_id")
        .agg(
            F.min_by("entries", "recency").alias("oldest"),
            F.max_by("entries", "recency").alias("newest"),
        )
    )
    unpivot_expr = F.stack(
        F.lit(2), F.lit(True), "oldest", F.lit(False), "newest"
    ).alias("is_old", "entries")
    return version_pairs.filter(F.col("oldest") != F.col("newest")).select(
        "comp_id", unpivot_expr
    )

"""Results table maintenance: compaction and export to other analytics platforms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pistelake import schemas
from pistelake.functions.arrays import total
from pistelake.operators.joins import lookup_join
from pistelake.sources.files import AnyPath, escape_glob


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Remove exact duplicates, comparing nested fields too, and add each row's occurrence count as ``copies``.

    Map entry order is ignored because Spark sorts maps used as grouping keys.
    """
    return results.groupBy(*schemas.RESULTS.names).agg(F.count("*").alias("copies"))


def summarize_versions(deduplicated: DataFrame) -> DataFrame:
    """Summarize each row from ``deduplicate_results`` and add its event's number of ``versions``."""
    version_counts = deduplicated.groupBy("event_key").agg(
        F.count("*").alias("versions")
    )
    placing_count = F.array_size("drawtournresults.place").alias("placings")
    summary = deduplicated.select(
        "event_key", "comp_id", "event_number", "copies", placing_count
    )
    return lookup_join(summary, version_counts, ["event_key"]).select(
        *summary.columns[:-1], "versions", "placings"
    )


def export_json(results: DataFrame, output_dir: AnyPath) -> DataFrame:
    """Write UTF-8 JSON Lines, including null fields, to a new directory and return the data read back from it."""
    results.write.json(str(output_dir), ignoreNullFields=False)
    return results.sparkSession.read.json(
        escape_glob(output_dir), schemas.RESULTS, mode="FAILFAST"
    )


def compute_control_totals(results: DataFrame) -> DataFrame:
    """Compute per-competition control totals over every nested column, to verify that a table copy is complete."""
    placings = F.col("drawtournresults")

    def count_poule_cells(poule: Column) -> Column:
        return total(
            F.map_values(poule), lambda slot: F.array_size(F.map_keys(slot["matches"]))
        )

    metrics = {
        "placings": F.zeroifnull(F.array_size(placings)),
        "null_uids": total(placings["uid"], lambda uid: uid.isNull().cast("int")),
        "name_chars": total(placings["name"], F.length),
        "poule_cells": total(F.map_values("drawpouleround.poules"), count_poule_cells),
        "tableau_lines": total(
            F.map_values("drawtableaux"),
            lambda tableau: F.array_size(tableau["tableau_data"]),
        ),
    }
    return results.groupBy("comp_id").agg(
        F.count("*").alias("result_rows"),
        F.count_if(placings.isNull()).alias("null_lists"),
        F.count_if(F.array_size(placings) == 0).alias("empty_lists"),
        *(F.sum(metric).alias(name) for name, metric in metrics.items()),
    )

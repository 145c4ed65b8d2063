"""Convert results payloads to JSON, either losslessly or with the legacy repair used for older tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.functions.arrays import once
from pistelake.functions.documents import (
    competition_id,
    legacy_result_entries,
    result_entries,
    is_missing_results,
)
from pistelake.functions.python_literal import dict_to_json, legacy_repair

_EMBEDDED_NONE_PATTERN = r"None(?:(?=[A-Za-z])|(?<=[A-Za-z]None))"


def apply_strict_repair(bronze: DataFrame) -> DataFrame:
    """Convert each document's results losslessly to standard JSON, flagging missing or unparseable payloads."""
    converted = bronze.withColumn("converted", dict_to_json(F.col("events")))
    state = (
        F.when(is_missing_results(), "absent")
        .when(F.col("converted").isNull(), "unreadable")
        .otherwise("ok")
    )
    return converted.select(
        "doc_id",
        state.alias("state"),
        "converted.entries",
        F.col("converted.json").alias("events_json"),
    )


def apply_legacy_repair(bronze: DataFrame) -> DataFrame:
    """Apply the legacy repair to each document's results, counting 'None' replacements overall and within words."""
    return bronze.select(
        "doc_id",
        legacy_repair(F.col("events")).alias("events_cleaned"),
        F.regexp_count("events", F.lit("None")).alias("nones_replaced"),
        F.regexp_count("events", F.lit(_EMBEDDED_NONE_PATTERN)).alias("words_damaged"),
    )


def find_legacy_repair_errors(bronze: DataFrame) -> DataFrame:
    """Find parseable documents that the legacy repair corrupts.

    ``effect`` is 'lost' if the repaired payload cannot be parsed, which drops all its events, and
    'altered' if some entries change value, such as a name with the substring 'None' removed.
    """
    parsed = bronze.withColumn("faithful", once(result_entries())).withColumn(
        "legacy", once(legacy_result_entries())
    )
    corrupted_entries = F.array_except("faithful", F.coalesce("legacy", F.array()))
    return parsed.select(
        "doc_id",
        competition_id().alias("comp_id"),
        F.when(F.col("legacy").isNull(), "lost").otherwise("altered").alias("effect"),
        F.array_size("faithful").alias("entries"),
        F.array_size(corrupted_entries).alias("entries_damaged"),
    ).filter(F.col("entries_damaged") > 0)

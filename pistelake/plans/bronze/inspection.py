"""Summaries and previews of bronze documents, without cleaning, filtering or deduplication."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pistelake import schemas
from pistelake.functions.documents import newest_first

_FLATTENED_COLUMN_NAMES = {"name": "comp_name", "date": "display_date"}


def competition_fields() -> list[Column]:
    """Return the fields of the ``cmp`` struct as top-level columns, with their values unchanged."""
    return [
        F.col("cmp")[name].alias(_FLATTENED_COLUMN_NAMES.get(name, name))
        for name in schemas.COMPETITION.names
    ]


def summarise_documents(bronze: DataFrame) -> DataFrame:
    """Return each document's flattened competition fields, listed event count and result text length."""
    return bronze.select(
        "doc_id",
        "batch_file",
        "loaded_at",
        *competition_fields(),
        "firstevent",
        F.array_size("availevents").alias("listed_events"),
        F.length("events").alias("events_chars"),
    )


def preview(bronze: DataFrame, limit: int = 50) -> DataFrame:
    """Summarise the latest ``limit`` documents. Ids are collected first, so text is read only from their row groups."""
    latest_keys = (
        bronze.select("doc_id", "loaded_at").orderBy(*newest_first()).take(limit)
    )
    documents = bronze.filter(F.col("doc_id").isin([row.doc_id for row in latest_keys]))
    columns = [
        "doc_id",
        "batch_file",
        "loaded_at",
        "cmp_id",
        "comp_name",
        "events_chars",
    ]
    summaries = (
        summarise_documents(documents)
        .select(*columns)
        .orderBy(*newest_first())
        .limit(limit)
    )
    return summaries.select(
        F.row_number().over(Window.orderBy(*newest_first())).alias("position"), "*"
    )


def schema_json(df: DataFrame) -> str:
    """Return the DataFrame's nested schema as an indented JSON string."""
    return json.dumps(df.schema.jsonValue(), indent=2)

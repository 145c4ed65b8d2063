"""Readers for the input tables used by the queries."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pistelake import schemas
from pistelake.session import configure_session
from pistelake.sources.files import AnyPath, Location, escape_glob
from pistelake.sources.lake import Lake
from pistelake.sources.tables import StoredTable

TABLE_SCHEMAS = {
    "load_runs": schemas.LOAD_RUNS,
    "bad_records": schemas.LEDGER_LINES,
    "fetch_log": schemas.FETCH_LOG,
    "results_bronze": schemas.BRONZE,
    "archive_competitions": schemas.COMPETITIONS,
    "archive_events": schemas.EVENTS,
    "archive_results": schemas.RESULTS,
}


class SilverTables(NamedTuple):
    """The three typed tables that every report is built from."""

    competitions: DataFrame
    events: DataFrame
    results: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: AnyPath, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory tree, merging the file schemas unless ``schema`` is given."""
    reader = configure_session(spark).read.option("recursiveFileLookup", True)
    reader = (
        reader.option("mergeSchema", True) if schema is None else reader.schema(schema)
    )
    return reader.parquet(escape_glob(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared.

    ``data_dir`` may also be a lakehouse. Bronze is then read from its lake and the archive from its silver tables.
    """
    path = table_path(data_dir, name)
    if not Location(configure_session(spark), path).exists():
        if (
            name == "results_bronze"
            and (lake := Lake(spark, f"{data_dir}/bronze")).root.exists()
        ):
            return lake.read()
        if (
            table := StoredTable(spark, f"{data_dir}/{name.removeprefix('archive_')}")
        ).exists():
            return table.read()
    return read_parquet(spark, path, TABLE_SCHEMAS.get(name))


def read_archive(spark: SparkSession, data_dir: str) -> SilverTables:
    """Read the archived competitions, events and results."""
    return SilverTables(
        *(
            read_table(spark, data_dir, f"archive_{name}")
            for name in SilverTables._fields
        )
    )

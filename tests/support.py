"""Helpers for building and comparing small tables."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pistelake.catalog import load_reference_sql


def create_df(spark, rows, schema) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(path, rows, schema: StructType) -> None:
    """Write tuples or dicts to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(_to_arrow_table(rows, schema), path)


def read_rows(data_dir, table_name: str) -> list[dict]:
    return pyarrow.parquet.read_table(f"{data_dir}/{table_name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def run_sql(data_dir, query_name: str) -> pyarrow.Table:
    """Run a reference SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(load_reference_sql(query_name)).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Compare DataFrames or lists of tuples or dicts, ignoring row order. Floats are rounded to nine significant digits."""
    row_lists = (
        rows.collect() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    actual_counts, expected_counts = (Counter(map(frozen, rows)) for rows in row_lists)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


def frozen(value):
    """Convert a nested value to a hashable form that ignores dict entry order."""
    if isinstance(value, dict):
        return frozenset((key, frozen(child)) for key, child in value.items())
    if isinstance(value, list | tuple):
        return tuple(map(frozen, value))
    return float(f"{value:.9g}") if isinstance(value, float) else value


def read_data_files(root_dir) -> dict[str, bytes]:
    """Return the contents of every file Spark would read under ``root_dir``, keyed by relative path."""
    files = (
        file.relative_to(root_dir)
        for file in Path(root_dir).rglob("*")
        if file.is_file()
    )
    visible_files = (
        file
        for file in files
        if not any(part.startswith(("_", ".")) for part in file.parts)
    )
    return {str(file): (root_dir / file).read_bytes() for file in visible_files}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total shuffle records written across all exchanges."""

    def count_records_written(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_records_written(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_records_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_records + sum(
            count_records_written(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


@contextmanager
def spark_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def simulate_executor_loss(spark) -> None:
    """Unregister all shuffle output and remove all cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner, method: str, when):
    """Patch ``owner.method`` to raise ``Stop`` if the call arguments satisfy the ``when`` predicate."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise Stop
        return original(*args, **kwargs)

    with patch.object(owner, method, inject_failure):
        yield


def _to_arrow_table(rows, schema: StructType) -> pyarrow.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pyarrow.Table.from_pylist(records, to_arrow_schema(schema))

"""Tests for ingestion and refresh of a lake with many small batches."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pistelake.plans.bronze.quality import parse_bronze
from pistelake.plans.lakehouse.builds import Lakehouse
from pistelake.sources.batches import _write_with_arrow, write_batches
from pistelake.sources.files import Location
from pistelake.sources.inputs import read_table, table_path
from pistelake.sources.lake import Lake
from pistelake.sources.scratch import ScratchSpace
from tests.support import assert_same_rows, read_data_files, read_rows, spark_settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_single_file_is_parsed_by_multiple_tasks(spark, awkward_dir):
    with ScratchSpace(spark) as scratch:
        parsed = parse_bronze(
            read_table(spark, awkward_dir, "results_bronze").coalesce(1), scratch
        ).documents
        rows_per_file = Counter(parsed.select(F.input_file_name()).collect())
    assert max(rows_per_file.values()) < rows_per_file.total() / 2


def test_refresh_reads_each_document_once(spark, awkward_dir, tmp_path, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda: read_count.add(1) is None, "boolean"
    ).asNondeterministic()
    lake = Lake(spark, table_path(awkward_dir, "results_bronze"))
    bronze = lake.register().filter(count_reads_udf())
    monkeypatch.setattr(lake, "register", lambda: bronze)
    Lakehouse(spark, tmp_path).refresh(lake)
    assert read_count.value == len(read_rows(awkward_dir, "results_bronze"))


def test_write_batches_matches_spark_partitioned_write(spark, awkward_dir, tmp_path):
    batch_names = [
        "weekly_load_1_6.parquet",
        "../a/b",
        "50% [of] {x}=é+ y:*?",
        "line\nbreak",
        "",
        None,
    ]
    batch_name = F.get(
        F.lit(batch_names), F.pmod("doc_id", F.lit(len(batch_names))).cast("int")
    )
    documents = read_table(spark, awkward_dir, "results_bronze").withColumn(
        "batch_file", batch_name
    )
    actual_dir = tmp_path / "100% ours"
    expected_dir = tmp_path / "sparks"
    by_batch = documents.withColumn("batch", batch_name).hint("rebalance", "batch")
    by_batch.write.parquet(str(expected_dir), partitionBy="batch")
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        write_batches(documents, Location(spark, actual_dir))
        # Write again to simulate task retries.
        _write_with_arrow(by_batch, str(actual_dir))

    partition_dirs = [
        sorted(path.split("/")[0] for path in read_data_files(root))
        for root in (actual_dir, expected_dir)
    ]
    assert partition_dirs[0] == partition_dirs[1]
    actual, expected = (
        spark.read.parquet(str(root)) for root in (actual_dir, expected_dir)
    )
    assert actual.schema == expected.schema
    assert_same_rows(actual, expected)

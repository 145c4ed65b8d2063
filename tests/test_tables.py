import random
from itertools import count
from types import SimpleNamespace

import pytest

from pistelake.operators.constraints import PrimaryKeyViolationError
from pistelake.sources.files import Location
from pistelake.sources.journals import Journal
from pistelake.sources.layouts import Buckets, Layout
from pistelake.sources.scratch import ScratchSpace, materialize, create_scratch_folder
from pistelake.sources.tables import StoredTable
from tests.support import (
    Stop,
    assert_same_rows,
    read_data_files,
    create_df,
    read_rows,
    stopped_at,
)

SCHEMA = "key int, part string"
LAYOUT = Layout(partition_by=("part",), cluster_by=("key",), primary_key="key")


def corrupt_files(files) -> None:
    """Deliberately corrupt files, so that any job that opens one fails."""
    for file in files:
        file.write_bytes(b"no longer Parquet")


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "odd [name] 100%", LAYOUT)
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(create_df(spark, [(1, "007")], SCHEMA), tag="first")
    snapshot_files = {
        path: content
        for path, content in read_data_files(tmp_path).items()
        if "/data/" in path
    }
    table.replace(create_df(spark, [(2, "b")], SCHEMA), tag="second")
    assert (snapshot_df.collect(), table.read().collect(), table.tag()) == (
        [(1, "007")],
        [(2, "b")],
        "second",
    )
    assert snapshot_files.items() <= read_data_files(tmp_path).items()


@pytest.mark.parametrize("broken", [[(1, "a"), (1, "b")], [(None, "a")]])
def test_version_with_primary_key_violation_is_not_published(spark, tmp_path, broken):
    table = StoredTable(spark, tmp_path, LAYOUT)
    table.replace(create_df(spark, [(5, "a")], SCHEMA))
    with pytest.raises(PrimaryKeyViolationError):
        table.replace(create_df(spark, broken, SCHEMA))
    with pytest.raises(PrimaryKeyViolationError):
        table.merge(create_df(spark, broken, SCHEMA), ["key"])
    assert table.read().collect() == [(5, "a")]


@pytest.mark.usefixtures("like_a_cluster")
def test_large_partition_is_split_into_sorted_files(spark, tmp_path):
    table = StoredTable(spark, tmp_path, LAYOUT)
    rows = [
        (key, "large" if key % 5 else "small")
        for key in random.Random(1).sample(range(5000), 2000)
    ]
    table.replace(create_df(spark, rows[:1500], SCHEMA))
    assert len(list(tmp_path.rglob("part=large/part-*.parquet"))) > 4
    table.merge(create_df(spark, rows[1000:], SCHEMA), ["key"])
    for file in tmp_path.rglob("part-*.parquet"):
        keys = [row["key"] for row in read_rows(file.parent, file.stem)]
        assert keys == sorted(keys)


def test_partitions_distinguish_empty_string_from_null(spark, tmp_path):
    table = StoredTable(spark, tmp_path, LAYOUT)
    table.replace(create_df(spark, [(1, ""), (2, None), (3, " "), (4, "")], SCHEMA))
    table.merge(create_df(spark, [(4, "a"), (5, "")], SCHEMA), ["key"])
    assert_same_rows(table.read(), [(1, ""), (2, None), (3, " "), (4, "a"), (5, "")])


def test_partition_values_round_trip_and_plain_values_allow_pruning(spark, tmp_path):
    values = [
        "open",
        "x" * 1_000,
        "é" * 130,
        "__EMPTY_TEXT__",
        "__HIVE_DEFAULT_PARTITION__",
        "~0",
        "../b=\x00",
        None,
    ]
    table = StoredTable(spark, tmp_path, LAYOUT)
    assert_same_rows(
        table.replace(create_df(spark, list(enumerate(values)), SCHEMA)),
        enumerate(values),
    )
    assert table.read().filter(f"part = '{values[1]}'").collect() == [(1, values[1])]
    corrupt_files(
        file
        for file in tmp_path.rglob("part-*.parquet")
        if file.parent.name == "part=__HIVE_DEFAULT_PARTITION__"
    )
    assert table.read().filter("part = 'open'").collect() == [(0, "open")]


def test_small_merge_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    table = StoredTable(spark, tmp_path, Layout(buckets=Buckets("key", neighbours=100)))
    table.replace(create_df(spark, [(key, "old") for key in range(1_000)], SCHEMA))
    unaffected_files = [
        file
        for file in tmp_path.rglob("part-*.parquet")
        if read_rows(file.parent, file.stem)[0]["key"] >= 100
    ]
    assert len(unaffected_files) == 9
    corrupt_files(unaffected_files)
    assert table.merge(create_df(spark, [(7, "new")], SCHEMA), ["key"]) == (1, 1)
    assert_same_rows(
        table.matching(create_df(spark, [(7,), (8,)], "key int"), ["key"]),
        [(7, "new"), (8, "old")],
    )
    assert all(file.exists() for file in unaffected_files)
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 11


@pytest.mark.parametrize("renames", [0, 1, 2, 4, 6])
def test_interrupted_merge_is_atomic_and_retryable(spark, tmp_path, renames):
    existing = [(1, "a"), (2, "b"), (3, "c")]
    updates = [(1, "b"), (4, "d")]
    table = StoredTable(spark, tmp_path, LAYOUT)
    move_counter = count()
    table.replace(create_df(spark, existing, SCHEMA))
    with stopped_at(
        Location, "move_to", lambda *_: next(move_counter) >= renames
    ), pytest.raises(Stop):
        table.merge(create_df(spark, updates, SCHEMA), ["key"])
    assert_same_rows(table.read(), existing[1:] + updates if renames else existing)
    table.merge(create_df(spark, updates, SCHEMA), ["key"])
    assert_same_rows(table.read(), existing[1:] + updates)


def test_merge_updates_inserts_and_deletes(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "odd [name] 100%", LAYOUT)
    assert table.merge(
        create_df(spark, [(1, "é%41"), (2, "é%41"), (3, None), (4, "a+b c")], SCHEMA),
        ["key"],
    ) == (0, 4)
    keys_df = create_df(spark, [(1,), (3,), (9,)], "key int")
    assert table.merge(
        create_df(spark, [(1, "x"), (9, "x")], SCHEMA), ["key"], keys_df
    ) == (2, 2)
    assert_same_rows(table.read(), [(1, "x"), (2, "é%41"), (4, "a+b c"), (9, "x")])
    assert table.merge(create_df(spark, [], SCHEMA), ["key"], table.read()) == (4, 0)
    assert table.read().isEmpty()


@pytest.mark.usefixtures("like_a_cluster")
def test_merge_splits_skewed_key_across_files(spark, tmp_path):
    table = StoredTable(
        spark, tmp_path, Layout(cluster_by=("key",), buckets=Buckets("key"))
    )
    table.start_from(
        create_df(
            spark, [(7, "copy")] * 900 + [(key, "a") for key in range(100, 200)], SCHEMA
        )
    )
    assert table.merge(create_df(spark, [(100, "b")], SCHEMA), ["key"]) == (1, 1)
    rows_per_file = [
        row_count
        for _, row_count in table.read()
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 1000
    assert max(rows_per_file) < 250


def test_journal_append_is_idempotent_per_batch_name(spark, tmp_path):
    journal = Journal(spark, tmp_path / "journal", create_df(spark, [], SCHEMA).schema)
    assert journal.read().isEmpty()
    for keys, batch_name in [
        ([1], "first"),
        ([2], "second"),
        ([2], "second"),
        ([], "third"),
    ]:
        journal.add_batch(
            batch_name, create_df(spark, [(key, "a") for key in keys], SCHEMA)
        )
    assert_same_rows(journal.read(), [(1, "a"), (2, "a")])
    assert sorted(folder.name for folder in (tmp_path / "journal").iterdir()) == [
        "first",
        "second",
    ]


def test_key_lookup_is_null_safe(spark, tmp_path):
    table = StoredTable(spark, tmp_path, Layout(buckets=Buckets("key", neighbours=2)))
    table.replace(create_df(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")], SCHEMA))
    for keys, expected_parts in [([1, 3, 3, 9], "ac"), ([None], "d"), ([], "")]:
        matched_df = table.matching(
            create_df(spark, [(key,) for key in keys], "key int"), ["key"]
        )
        assert (
            "".join(sorted(row.part for row in matched_df.collect())) == expected_parts
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_cleanup_preserves_other_scratch_data(spark):
    materialized_df = materialize(spark.range(3))
    with ScratchSpace(spark) as scratch:
        assert scratch.write(materialized_df).count() == 3
    assert materialized_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )

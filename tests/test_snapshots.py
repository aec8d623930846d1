"""Tests for atomic multi-table publishing and job scratch space."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from lendlake import ConflictError, SnapshotFolder, open_library, plans
from lendlake.sources import table
from lendlake.sources.location import Location, plain_path
from lendlake.sources.scratch import scratch_scope, get_shared_folder, stage
from tests.support.spark import make_int_df, collect_tuples


def read_sorted_ids(snapshot, table_name="numbers"):
    return sorted(
        row_id for (row_id,) in collect_tuples(snapshot.read(table_name), "id")
    )


def test_publish_preserves_unlisted_tables_and_previous_versions(spark, tmp_path):
    snapshots = SnapshotFolder(spark, tmp_path)
    snapshots.publish(
        {"numbers": spark.range(2), "kept": spark.range(1), "dropped": spark.range(1)},
        "first",
    )
    snapshots.publish(
        {"numbers": spark.range(3), "dropped": None}, "second", remember=False
    )

    reopened = SnapshotFolder(spark, tmp_path)
    assert reopened.latest.tables.keys() == {"numbers", "kept"}
    assert (
        read_sorted_ids(reopened.latest),
        read_sorted_ids(reopened.latest, "kept"),
        read_sorted_ids(reopened.find("first")),
    ) == ([0, 1, 2], [0], [0, 1])
    assert reopened.find("second") is None


def test_failed_write_publishes_no_tables_and_leaves_no_files(spark, tmp_path):
    failing_df = spark.range(1).select(
        raise_error("made-up failure").cast("int").alias("id")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        SnapshotFolder(spark, tmp_path).publish(
            {"numbers": spark.range(2), "broken": failing_df}, "first"
        )
    assert SnapshotFolder(spark, tmp_path).latest is None
    assert list(tmp_path.glob("data/*")) == []


def test_second_concurrent_writer_raises_conflict(spark, tmp_path):
    first_writer = SnapshotFolder(spark, tmp_path)
    second_writer = SnapshotFolder(spark, tmp_path)
    first_writer.publish({"numbers": spark.range(1)}, "one")
    with pytest.raises(ConflictError):
        second_writer.publish({"numbers": spark.range(2)}, "other")
    assert read_sorted_ids(SnapshotFolder(spark, tmp_path).latest) == [0]


@pytest.mark.parametrize("folder", ["plain", "bücher 100% #1 [a+b]?"])
def test_only_files_with_deleted_rows_are_rewritten(spark, tmp_path, folder):
    snapshots = SnapshotFolder(spark, tmp_path / folder)
    original_table = snapshots.publish(
        {"numbers": spark.range(0, 40, numPartitions=4)}, "first"
    ).table("numbers")
    updated_snapshot = snapshots.publish(
        {"numbers": original_table.delete(spark.range(5)).insert(spark.range(40, 42))},
        "second",
    )
    assert read_sorted_ids(updated_snapshot) == list(range(5, 42))
    assert len(original_table.files() & updated_snapshot.table("numbers").files()) == 3


def test_record_returns_does_not_rewrite_saved_closed_loan_files(spark, odd, tmp_path):
    plans.save_tables(spark, odd, tmp_path)
    plans.record_returns(
        spark, tmp_path, tmp_path, odd / "loan_returns.parquet", only_open=True
    )

    def get_loan_files(version, condition):
        loans_df = open_library(spark, tmp_path, version).borrows.filter(
            f"actualreturndate {condition}"
        )
        return set(collect_tuples(loans_df, "_metadata.file_path"))

    assert get_loan_files(1, "is not null") < get_loan_files(2, "is not null")
    assert get_loan_files(2, "is null").isdisjoint(get_loan_files(2, "is not null"))


def test_upsert_matches_null_keys_and_uncommitted_rows(spark):
    counts = table.Table(make_int_df(spark, "key n", [(None, 1), (1, 1)]))
    counts = counts.upsert(make_int_df(spark, "key n", [(None, 2), (2, 2)]), "key")
    counts = counts.upsert(make_int_df(spark, "key n", [(2, 3)]), "key")
    assert sorted(collect_tuples(counts.rows, "n", "key")) == [
        (1, 1),
        (2, None),
        (3, 2),
    ]


@pytest.mark.parametrize("job", [plans.save_tables, plans.stamp_serials])
def test_rejects_target_inside_source_export(spark, branch, tmp_path, job):
    (tmp_path / "link").symlink_to(branch)
    for target in (
        branch,
        branch / "copy",
        f"file://{branch}/../{branch.name}/",
        tmp_path / "link",
    ):
        with pytest.raises(ValueError, match="outside the input folder"):
            job(spark, branch, target)


def test_staged_files_remain_in_shared_folder_until_scope_exits(spark):
    with scratch_scope():
        (staged_path,) = map(
            plain_path, stage(spark.range(3, numPartitions=1)).inputFiles()
        )
        assert Location(spark, staged_path).is_within(get_shared_folder(spark))
    assert not Path(staged_path.removeprefix("file:")).exists()
    assert get_shared_folder(spark).exists()

"""Tests that shard assignment is balanced, gap-free and deterministic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from lendlake.llm import assign_shards, jobs, write_shards
from lendlake.llm.sharding import permuted
from tests.llm.support import corpus, max_partition_size, with_clashing_columns
from tests.support.spark import physical_plan, settings, collect_tuples


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 101, 10_001])
def test_permutation_is_bijective_for_any_count(spark, count):
    positions_df = spark.range(count).select(permuted(col("id"), count, seed=3))
    assert sorted(collect_tuples(positions_df)) == [
        (position,) for position in range(count)
    ]


def test_permutation_decorrelates_adjacent_ids_at_trillion_row_scale(spark):
    count = 3 * 10**12 + 1
    positions = np.array(
        collect_tuples(
            spark.range(count - 5000, count).select(permuted(col("id"), count))
        )
    ).ravel()
    assert (
        len(set(positions)) == 5000 and 0 <= positions.min() and positions.max() < count
    )
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.05


def test_shard_and_slot_are_derived_from_permuted_row_number(cluster):
    row_number = col("id")
    df = cluster.range(1003).select(
        (row_number * 7 - 50).alias("doc_id"), permuted(row_number, 1003, 5).alias("at")
    )
    sharded_df = assign_shards(df.repartition(6), 40, seed=5)
    assert (
        "Python" not in physical_plan(sharded_df)
        and physical_plan(sharded_df).count("Exchange hash") == 2
    )
    assert all(
        (slot, shard) == divmod(position, 40)
        for position, shard, slot in collect_tuples(sharded_df, "at", "shard", "slot")
    )
    assert sorted(collect_tuples(sharded_df)) != sorted(
        collect_tuples(assign_shards(df, 40, seed=6))
    )


def test_ties_duplicates_and_nulls_get_unique_deterministic_positions(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (1, None, {"a": 1}),
        (None, None, None),
        (None, "b", {}),
        (2, "", None),
    ]
    schema = "doc_id int, text string, tags map<string, int>"
    dfs = [
        spark.createDataFrame(ordered_rows, schema)
        for ordered_rows in (rows, rows[::-1])
    ]
    first, second = (
        sorted(collect_tuples(assign_shards(df, 4), "slot", "shard", *df.columns))
        for df in dfs
    )
    assert first == second and [row[:2] for row in first] == [
        divmod(position, 4) for position in range(6)
    ]


def test_skewed_duplicates_are_split_across_tasks_with_same_result(cluster):
    df = cluster.range(3000, numPartitions=6).selectExpr(
        "if(id < 2700, null, id div 2) doc_id", "map(1, 2) tags"
    )
    with settings(cluster, {"spark.sql.shuffle.partitions": "16"}):
        unsplit_df, split_df = (
            assign_shards(with_clashing_columns(df), 7, repeats_per_task=limit)
            for limit in (3000, 100)
        )
    assert sorted(collect_tuples(split_df), key=lambda row: row[-2:]) == sorted(
        collect_tuples(unsplit_df), key=lambda row: row[-2:]
    )
    assert (
        max_partition_size(split_df) < 1000 and max_partition_size(unsplit_df) >= 2700
    )


def test_written_shards_are_sorted_by_slot(cluster, tmp_path):
    write_shards(
        assign_shards(corpus(cluster, map(str, range(100))), 2), tmp_path / "shards"
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        row.slot for file in files for row in cluster.read.parquet(str(file)).collect()
    ] == list(range(50))


def test_manifest_reports_sizes_in_bytes(spark, tmp_path):
    corpus(spark, [None, "123456789", "é"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest = sorted(
        collect_tuples(
            jobs.shard_manifest(spark, tmp_path),
            "doc_id",
            "size",
            "text_crc32",
            "law",
            "slot",
        )
    )
    assert manifest == [
        (0, 16, 0, "rows", 0),
        (1, 25, 0xCBF43926, "rows", 0),
        (2, 18, 0x0E048D3E, "rows", 0),
    ]

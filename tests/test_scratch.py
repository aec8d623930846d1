"""Tests for retention and cleanup of staged intermediate tables."""

import pytest
from pyspark.sql.functions import col

from lendlake.sources.scratch import scratch_scope, stage, stage_sequentially
from tests.support.spark import list_scratch_entries, collect_tuples


def doubled(rows):
    return stage(rows).withColumn("id", 2 * col("id"))


def test_stage_sequentially_retains_at_most_two_results_and_preserves_input(spark):
    input_df = stage(spark.range(1, 3))
    initial_entries = list_scratch_entries(spark)
    staged_counts = []

    def record_count_and_double(rows):
        staged_counts.append(len(list_scratch_entries(spark) - initial_entries))
        return doubled(rows)

    assert sorted(
        collect_tuples(stage_sequentially(input_df, [record_count_and_double] * 3))
    ) == [(8,), (16,)]
    assert (
        staged_counts == [1, 2, 2]
        and len(list_scratch_entries(spark) - initial_entries) == 1
    )
    assert sorted(collect_tuples(input_df)) == [(1,), (2,)]
    assert stage_sequentially(input_df, []) is input_df


def test_scratch_scope_cleans_up_after_failed_step(spark):
    def fail_step(rows):
        raise ValueError("no such step")

    initial_entries = list_scratch_entries(spark)
    with pytest.raises(ValueError, match="no such step"), scratch_scope():
        stage_sequentially(spark.range(2), [doubled, fail_step])
    assert list_scratch_entries(spark) == initial_entries

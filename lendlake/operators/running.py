"""Skew-safe ranks and running aggregates within groups of any size.

A plain window sorts each group in one task, which becomes a straggler when a bestseller accounts for a third of all
reservations. Here the rows are range-partitioned by their full sort key, so a hot group spans many partitions.
Each partition computes a local window, and the aggregates of the preceding partitions are merged in afterwards.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from lendlake.sources.scratch import stage

SortOrder = Sequence[Column | str]


class RunningAggregate(NamedTuple):
    """An ``aggregate`` function over ``value``, with a ``merge`` function that combines two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum that ignores nulls."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, **aggs: RunningAggregate
) -> DataFrame:
    """Add a column per aggregate, computed over the current and preceding rows of each group. The result is staged.

    Rows are grouped by ``keys``; without keys they form a single group. ``order`` must have no ties within
    a group, or the result would depend on the partitioning and tied rows could not be split across partitions.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    local_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partials = stage(
        partitioned.select(
            "*",
            *(
                agg.aggregate(agg.value).over(running_window).alias(name)
                for name, agg in aggs.items()
            ),
            lead("_slice").over(local_window).isNull().alias("_ends_run"),
        )
    )
    is_single_partition = partials.filter(col("_slice") > 0).isEmpty()
    return (
        partials
        if is_single_partition
        else _merge_partition_carry(partials, keys, aggs)
    ).select(*rows.columns, *aggs)


def ranked(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add the 1-based row number within each group as the column ``name``."""
    return with_running_aggregates(rows, keys, order, **{name: running_sum(lit(1))})


def with_sequential_ids(
    rows: DataFrame, order: SortOrder, key: str, last_id: Column
) -> DataFrame:
    """Assign consecutive ids in the column ``key``, starting after ``last_id``.

    The ids are deterministic for a given input, so a retried task or a restarted job assigns the same ones.
    """
    numbered = ranked(rows.withColumn("_last_id", last_id), [], order, "_number")
    return numbered.withColumn(key, col("_last_id") + col("_number")).drop(
        "_last_id", "_number"
    )


def _merge_partition_carry(
    partials: DataFrame, keys: Sequence[str], aggs: dict[str, RunningAggregate]
) -> DataFrame:
    """Merge the aggregates carried over from earlier partitions into the first group of each partition.

    Only a partition's first group (head) can start in an earlier partition, and only its last (tail) can continue
    into a later one. Two rows per partition are therefore enough: each head aggregates its group's preceding tails.
    """
    # Struct comparison treats null fields as equal, so null keys form a group like any other.
    group_key = struct(lit(0).alias("_all"), *keys)
    boundaries = (
        partials.filter("_ends_run")
        .groupBy("_slice")
        .agg(
            F.min(group_key).alias("head"),
            F.max(struct(group_key.alias("_group"), *aggs)).alias("tail"),
        )
        .withColumn("is_tail", explode(lit([False, True])))
        .withColumn(
            "_group", when(col("is_tail"), col("tail._group")).otherwise(col("head"))
        )
    )
    carry_window = Window.partitionBy("_group").orderBy("_slice", "is_tail")
    carry_columns = [
        agg.aggregate(when(col("is_tail"), col("tail")[name]))
        .over(carry_window)
        .alias(name)
        for name, agg in aggs.items()
    ]
    heads = boundaries.withColumn("_carry", struct(*carry_columns)).filter(
        ~col("is_tail")
    )
    carry = stage(heads.select("_slice", "_group", "_carry"))
    # One row per partition, so the broadcast size is bounded by the number of shuffle partitions.
    joined = partials.join(broadcast(carry), "_slice", "left")
    group_carry = when(group_key == col("_group"), col("_carry"))
    return joined.withColumns(
        {name: agg.merge(group_carry[name], col(name)) for name, agg in aggs.items()}
    )

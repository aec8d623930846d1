"""Reproducibly shuffle rows into equal-sized shards with a seeded permutation, using only native Spark expressions."""

import math
import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from lendlake.llm.tables import Folder, with_row_number, row_hash
from lendlake.operators.joins import skew_safe_join
from lendlake.operators.running import with_running_aggregates, running_sum
from lendlake.sources.scratch import stage

REPEATS_PER_TASK = 1000

_FEISTEL_ROUNDS = 6


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    repeats_per_task: int = REPEATS_PER_TASK,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within it. Slots are contiguous and shard sizes differ by at most one.

    Rows are indexed from 0 in ``id_column`` order, nulls first, with ties broken by a hash of the whole row. The
    ``permuted`` index is the row's position in the shuffled corpus, and positions are assigned to shards round-robin.
    The result depends only on the rows and the ``seed``, and a row's shard and slot can be computed from its index.

    No rows are dropped, and duplicate rows each get their own position. A row with more than ``repeats_per_task``
    duplicates is numbered across several tasks, with the same result. Existing ``shard`` or ``slot`` columns are
    overwritten and do not affect the result. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    key = struct(col(id_column).alias("id"), row_hash(df).alias("row_hash"))
    # Sort only the keys. The full rows are shuffled once, to join them to their indices.
    key_counts = with_running_aggregates(
        df.select(key.alias("key")).groupBy("key").count(),
        [],
        ["key"],
        through=running_sum("count"),
    )
    (total_rows,) = key_counts.agg(F.max("through")).first()

    keyed_df = df.select(
        key.cast(key_counts.schema["key"].dataType).alias("key"),
        struct("*").alias("row"),
    )
    row_index = col("through") - col("repeat")
    position = col("place")
    return (
        _with_repeat_number(keyed_df, key_counts, repeats_per_task)
        .select("row", permuted(row_index, total_rows or 1, seed).alias("place"))
        .select(
            "row.*",
            (position % num_shards).cast("int").alias("shard"),
            _int_div(position, num_shards).alias("slot"),
        )
    )


def permuted(index: Column, count: int, seed: int = 0) -> Column:
    """Apply a seeded permutation of ``[0, count)`` to ``index`` (Black and Rogaway, CT-RSA 2002).

    A Feistel network permutes the smallest near-square grid that covers the range. Cycle walking maps out-of-range
    results back into it, which takes at most one step per unused cell.
    """
    height = math.isqrt(count - 1) + 1
    width = -(-count // height)

    def feistel_round(cell: Column, round_number: Column) -> Column:
        left, right = _int_div(cell, width), cell % width
        return (
            right * height
            + (left + pmod(xxhash64(lit(seed), round_number, right), height)) % height
        )

    def apply_feistel(cell: Column) -> Column:
        return aggregate(sequence(lit(1), lit(_FEISTEL_ROUNDS)), cell, feistel_round)

    def cycle_walk(start_cell: Column) -> Column:
        steps = array_repeat(
            lit(0), when(start_cell < count, 0).otherwise(height * width - count)
        )
        return aggregate(
            steps,
            start_cell,
            lambda cell, _: when(cell < count, cell).otherwise(apply_feistel(cell)),
        )

    return transform(array(apply_feistel(index.cast("bigint"))), cycle_walk)[0]


def write_shards(df: DataFrame, folder: Folder) -> None:
    """Write Parquet to a new ``folder``, partitioned by shard. Reading a shard's files by name gives slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(os.fspath(folder))


def _with_repeat_number(
    df: DataFrame, key_counts: DataFrame, repeats_per_task: int
) -> DataFrame:
    """Join ``df`` to ``key_counts`` and add ``repeat``, the 1-based row number within each key."""

    def number_with_window(subset_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy("key").orderBy("key")
        return subset_df.join(key_counts, "key").withColumn(
            "repeat", row_number().over(key_window)
        )

    hot_keys = key_counts.filter(col("count") > repeats_per_task)
    if hot_keys.isEmpty():
        return number_with_window(df)
    hot_keys = stage(hot_keys)
    hot_rows = with_row_number(
        skew_safe_join(df, hot_keys, "key"), "through", [], "repeat"
    )
    return number_with_window(
        skew_safe_join(df, hot_keys, "key", how="left_anti")
    ).unionByName(hot_rows)


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))

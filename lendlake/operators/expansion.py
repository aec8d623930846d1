"""Helpers for high-fan-out transformations, which repartition the input before exploding it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

RANGE_BLOCK_SIZE = 4096


def hash_repartition(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition ``df`` by ``columns`` across all shuffle partitions.

    The partition count is explicit because adaptive query execution (AQE) coalesces by input size, and would
    pack the small input of a high-fan-out step into a few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, name: str, block: int = RANGE_BLOCK_SIZE
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last`` inclusive; an empty range drops the row.

    Long ranges are split into blocks and repartitioned first, so no single task has to generate a whole range.
    """
    block_start = col("_block_start")
    block_starts = sequence(
        first.cast("bigint"), last.cast("bigint"), lit(block).cast("bigint")
    )
    blocks = df.filter(first <= last).withColumn("_block_start", explode(block_starts))
    block_values = sequence(block_start, least(block_start + (block - 1), last))
    return (
        hash_repartition(blocks, *blocks.columns)
        .withColumn(name, explode(block_values))
        .drop("_block_start")
    )

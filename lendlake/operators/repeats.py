"""Detection of duplicate records stored under different ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lendlake.operators.joins import skew_safe_join


def find_duplicates(df: DataFrame, id_col: str, match_key: Column) -> DataFrame:
    """Return the rows that share a non-null ``match_key``, with their group's ``first_id`` and size (``repeats``).

    Each row is linked only to the lowest id in its group, so the output is linear in group size, not quadratic.
    """
    keyed = df.withColumn("_same", match_key).filter(col("_same").isNotNull())
    groups = keyed.groupBy("_same").agg(
        F.min(id_col).alias("first_id"), count("*").alias("repeats")
    )
    return skew_safe_join(keyed, groups.filter(col("repeats") > 1), "_same").drop(
        "_same"
    )

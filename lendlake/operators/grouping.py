"""Helpers for grouping by normalised free text and for unioning DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from lendlake.functions.text import normalize_text


def group_by_normalized_text(
    df: DataFrame, text_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by normalised ``text_col``, labelling each group with its lexicographically smallest raw value."""
    grouped = df.groupBy(normalize_text(text_col).alias("_text_key"))
    return grouped.agg(F.min(text_col).alias(text_col), *aggregates).drop("_text_key")


def rank_by_total_count(df: DataFrame, text_col: str, count_col: str) -> DataFrame:
    """Sum ``count_col`` by normalised ``text_col`` and sort by the total, descending."""
    return group_by_normalized_text(
        df, text_col, F.sum(count_col).alias(count_col)
    ).orderBy(desc(count_col), text_col)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

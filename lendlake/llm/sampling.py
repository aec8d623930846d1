"""Bounded, class-balanced sampling of labelled texts for classifier training."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from lendlake.llm.tables import valid_utf8_text

MAX_LABELS = 1000


def sample_balanced_rows(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` rows with a non-null ``label``, as balanced across labels as their counts allow.

    Adds ``place``, each row's expected rank in a random ordering of its label's rows, so sorting by it interleaves the
    labels. The sample depends only on the input rows and ``seed``.
    """
    df = df.dropna(subset="label")
    counts = dict(df.groupBy("label").count().take(MAX_LABELS + 1))
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier tells at most {MAX_LABELS} labels apart")
    label_count = (
        create_map(*(lit(item) for pair in counts.items() for item in pair))[
            col("label")
        ]
        if counts
        else 0
    )
    ranked_df = df.withColumn(
        "place", (xxhash64(lit(seed), *df.columns) / 2.0**64 + 0.5) * label_count
    )
    return (
        ranked_df.filter(
            col("place") <= _compute_label_quota(counts.values(), max_rows)
        )
        .orderBy("place", "label")
        .limit(max_rows)
    )


def collect_sampled_texts(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect the first rows by ``place`` to the driver as sorted, distinct pairs of ``label`` and full ``text``.

    Stops adding rows once there are ``max_rows``, or once their texts total at least ``max_bytes``.
    """
    top_rows = (
        df.select("place", "label", valid_utf8_text().alias("text"))
        .orderBy("place", "label")
        .limit(max_rows)
    )
    preceding_window = Window.orderBy("place", "label").rowsBetween(
        Window.unboundedPreceding, -1
    )
    top_rows = top_rows.withColumn(
        "bytes_before", zeroifnull(F.sum(octet_length("text")).over(preceding_window))
    )
    sample = top_rows.filter(col("bytes_before") < max_bytes).toArrow()
    return (
        sample.group_by(["label", "text"])
        .aggregate([])
        .sort_by([("label", "ascending"), ("text", "ascending")])
    )


def _compute_label_quota(counts: Collection[int], total: int) -> float:
    """Return the per-label row cap at which all labels together contribute ``total`` rows."""
    for num_exhausted, count in enumerate(sorted(counts)):
        quota = total / (len(counts) - num_exhausted)
        if quota <= count:
            return quota
        total -= count
    return max(counts, default=0)

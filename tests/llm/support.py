"""Helpers for building and inspecting small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sol", "pa"],
    "bb": ["zhe", "vy", "ork", "ush", "qi", "dh"],
    "cc": ["при", "вет", "ми", "ру", "до"],
}

# Names that collide with the operators' output or internal columns, or that need escaping in Spark.
CLASHING_NAMES = (
    "_record",
    "_KEY",
    "_value",
    "_row",
    "_document",
    "_slice",
    "_route",
    "count",
    "document",
    "label",
    "place",
    "leaf",
    "tokens",
    "fingerprint",
    "bytes",
    "key",
    "a.b",
    "score",
    "leaks",
    "kept",
    "epoch",
    "notices",
    "shard",
)


def random_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def values_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    return max(
        Counter(
            df.withColumn("_task", spark_partition_id()).toArrow()["_task"].to_pylist()
        ).values()
    )


def read_sample_rows(corpus_dir: Path, table: str) -> list[dict]:
    """Read a sample corpus table as a list of dicts."""
    return parquet.read_table(corpus_dir / f"{table}.parquet").to_pylist()

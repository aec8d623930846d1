"""From raw documents to training shards: filter by language, deduplicate, decontaminate, mix and shard.

    spark-submit --py-files lendlake.zip corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER

Each stage takes a SparkSession, the documents output by the previous stage, and the corpus directory.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, size, struct

from lendlake import build_session, llm
from lendlake.llm import recipe
from lendlake.llm.tables import Folder, read_table
from lendlake.sources.scratch import stage_sequentially


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Drop documents whose language is ambiguous, including those whose text is null or contains no letters.

    The language model is trained on the ``lang`` column, and null labels are filled with the predicted language.
    If no document is labelled, the model has no languages and all documents are dropped.
    """
    predictions = llm.identify_languages(
        _wrap_document(docs, "text"), llm.train_language_model(docs)
    )
    labelled_doc = col("document").withField(
        "lang", coalesce("document.lang", "lang_pred")
    )
    return (
        predictions.filter(~col("ambiguous"))
        .select(labelled_doc.alias("document"))
        .select("document.*")
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return llm.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    docs_with_leaks = llm.find_leaks(
        _wrap_document(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return docs_with_leaks.filter(size("leaks") == 0).select("document.*")


def mix_to_recipe(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Downsample or upsample documents to match the recipe's token mix. Null languages and sources count as other."""
    mixed = llm.mix(
        _wrap_document(docs, "doc_id", "text", "lang", "source"),
        recipe.build_mix_levels(),
        max_epochs=recipe.MAX_EPOCHS,
    )
    return mixed.select("document.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including duplicates, overwriting columns with those names."""
    return llm.assign_shards(docs, recipe.SHARDS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_recipe),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next one is written.
    """
    steps = [partial(stage_fn, spark, sf_dir=sf_dir) for _, stage_fn in STAGES]
    return stage_sequentially(read_table(spark, sf_dir, "documents"), steps)


def _wrap_document(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and nest the full row in a ``document`` struct so operators cannot overwrite its columns."""
    return docs.select(struct("*").alias("document"), *input_cols)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    folders = parser.parse_args()
    llm.write_shards(run(build_session(), folders.corpus), folders.output)

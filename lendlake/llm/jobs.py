"""Jobs that run each operator on the full tables of a corpus folder with production settings.

The folder contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels``
(doc_id, toxic) and ``embeddings`` (vec_id, embedding), each as a Parquet file or folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from lendlake import llm
from lendlake.llm import recipe
from lendlake.llm.mixing import word_count
from lendlake.llm.tables import Folder, read_table, text_or_empty

TOXICITY_THRESHOLD = 0.7
QUERY_SAMPLE_INTERVAL = 100
# Per-document overhead in a shard: eight bytes each for the id and the length.
RECORD_HEADER_BYTES = 16

TOP_INNER_PRODUCTS_SQL = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(1024 * x::double)) as vector
    from embeddings
    where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
),
scores as (
    select queries.vec_id as query_id, others.vec_id, list_dot_product(queries.vector, others.vector)::bigint as score
    from vectors as queries join vectors as others on queries.vec_id <> others.vec_id
    where queries.vec_id % 100 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scores
qualify rank <= 10
"""


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, the third of the corpus reserved for evaluating classifiers."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def document_languages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not ``held_out``."""
    documents = read_table(spark, folder, "documents")
    predictions = llm.identify_languages(
        documents, llm.train_language_model(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def benchmark_leaks(spark: SparkSession, folder: Folder) -> DataFrame:
    """Flag whether each document is ``contaminated`` by the benchmark, and list its ``leaks``."""
    with_leaks = llm.find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return with_leaks.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def repeated_bytes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Remove duplicate substrings of 400 bytes or more, and report each document's removal counts and output digest."""
    return llm.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        (octet_length(text_or_empty()) - length("kept"))
        .cast("bigint")
        .alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def top_inner_products(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by fixed-point inner product, excluding self-matches."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", llm.quantize("embedding").alias("vector")
    )
    return llm.search(
        llm.build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
    )


def training_mix(spark: SparkSession, folder: Folder) -> DataFrame:
    """Sample a corpus-sized training mix according to the recipe, with one row per document and epoch."""
    mixed = llm.mix(
        read_table(spark, folder, "documents"),
        recipe.build_mix_levels(),
        max_epochs=recipe.MAX_EPOCHS,
    )
    domain = recipe.domain().alias("domain")
    token_count = word_count().alias("n_tokens")
    return mixed.select("doc_id", "epoch", domain, "lang", "source", token_count)


def simhash_components(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = llm.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_notices(spark: SparkSession, folder: Folder) -> DataFrame:
    """List the ``licenses`` mentioned in each document, if any, and the location of each notice."""
    scanned = llm.scan_licenses(read_table(spark, folder, "documents"))
    has_license = (size("notices") > 0).alias("has_license")
    licenses = col("notices.license").alias("licenses")
    return scanned.select("doc_id", has_license, licenses, "notices")


def toxicity_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Score each document for toxicity with a model trained on the labelled documents that are not ``held_out``."""
    documents = read_table(spark, folder, "documents")
    model = llm.train_toxicity_model(
        documents, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    return llm.score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def shard_manifest(spark: SparkSession, folder: Folder) -> DataFrame:
    """List each document's shard and slot, with its size and checksum for verification on read.

    Shards are balanced by row count. Changing the shard count reassigns all rows, so ``grown_shard`` is always null.
    """
    return llm.assign_shards(
        read_table(spark, folder, "documents"), recipe.SHARDS
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )

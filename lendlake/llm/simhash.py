"""Near-duplicate detection with SimHash (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007).

If two fingerprints differ in at most d bits and are split into d + 1 blocks, at least one block matches exactly.
Fingerprints are therefore bucketed by block, and Hamming distances are computed only within buckets. An oversized
bucket, caused by a huge corpus or a text with many variants, is split the same way on the bits that still vary in it.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lendlake.llm.kernels.texts import sizes_to_offsets, iter_batch_bounds
from lendlake.llm.tables import (
    document_key,
    map_text_chunks,
    row_hash,
    unique_column_name,
)
from lendlake.operators.components import connected_components
from lendlake.operators.grouping import union_by_name
from lendlake.operators.joins import skew_safe_join
from lendlake.sources.scratch import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
FINGERPRINTS_PER_BUCKET = 2048

_HASH_SEED = 42
_BATCH_SIZE = 1 << 16


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = FINGERPRINTS_PER_BUCKET,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its group.

    Texts are split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in more than
    half of the XXH64 hashes of the text's shingles; a text shorter than ``shingle_words`` is a single shingle.
    Documents are linked if their Hamming distance is at most ``max_distance``, and groups are the connected
    components. ``max_bucket_size`` does not affect recall, and exact duplicates are never compared pairwise.

    Null, empty and blank texts have fingerprint 0 and are grouped normally, as are duplicate rows. A null id stays
    null, and is the ``component_id`` only if the group has no non-null id. Other columns are ignored.
    """
    members = _assign_duplicate_groups(
        documents, shingle_words, max_distance, max_bucket_size
    )
    return members.select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest id from each of the ``near_duplicate_groups``, preserving all columns.

    Rows with the same ``doc_id`` and ``text`` are deduplicated map-side, however many there are. If they differ in
    other columns, the row with the smallest row hash is kept, so the result does not depend on input order.
    """
    members = _assign_duplicate_groups(
        documents, shingle_words, max_distance, FINGERPRINTS_PER_BUCKET
    )
    key_col = unique_column_name(documents, "_document")
    canonical_keys = stage(
        members.filter(col("document") == col("first"))
        .groupBy(col("document").alias(key_col))
        .count()
    )
    keyed_df = documents.withColumn(key_col, document_key())
    # This aggregation sorts the texts, so skip it unless there are duplicate rows.
    if not canonical_keys.filter(col("count") > 1).isEmpty():
        candidates = keyed_df.select(
            key_col, struct("*").alias("row"), row_hash(documents).alias("row_hash")
        )
        deduped_df = candidates.groupBy(key_col).agg(
            min_by("row", "row_hash").dropFields(key_col).alias("row")
        )
        keyed_df = deduped_df.select(key_col, "row.*")
    return keyed_df.join(canonical_keys, key_col, "left_semi").drop(key_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within ``max_distance``."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    num_blocks = max_distance + 1
    fingerprint = col("fingerprint")
    initial_masks = (
        fingerprints.sparkSession.range(1)
        .select(_build_block_masks(lit(-1), num_blocks))
        .scalar()
    )
    pending = fingerprints.select(
        fingerprint, lit(0).alias("bucket"), initial_masks.alias("masks")
    )
    edge_dfs = []
    while True:
        exploded = pending.select("bucket", fingerprint, explode("masks").alias("mask"))
        entries = stage(
            exploded.select(
                xxhash64("bucket", "mask", fingerprint.bitwiseAND(exploded.mask)).alias(
                    "bucket"
                ),
                fingerprint,
            )
        )
        varying_bits = bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint))
        buckets = entries.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        # Requiring a varying bit per block makes every sub-bucket smaller than its parent, so the loop terminates.
        needs_split = (col("size") > max_bucket_size) & (
            bit_count("varying") >= num_blocks
        )
        oversized = stage(
            buckets.filter(needs_split).select(
                "bucket", _build_block_masks(col("varying"), num_blocks).alias("masks")
            )
        )

        leaf_buckets = skew_safe_join(
            entries, oversized, "bucket", how="left_anti"
        ).groupBy("bucket")
        leaf_buckets = (
            leaf_buckets.agg(collect_list(fingerprint).alias("values"))
            .filter(size("values") > 1)
            .select("values")
        )
        edge_dfs.append(
            leaf_buckets.mapInArrow(
                partial(_emit_bucket_edges, max_distance), "member bigint, root bigint"
            )
        )
        if oversized.isEmpty():
            return union_by_name(edge_dfs)
        pending = skew_safe_join(entries, oversized, "bucket")


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``first``, the key of its group's canonical document."""
    fingerprint = map_text_chunks(
        partial(_compute_fingerprints, shingle_words), "bigint"
    )
    fingerprints = stage(
        documents.select(
            document_key().alias("document"), fingerprint.alias("fingerprint")
        )
    )
    precedence = struct(isnull("document.doc_id").alias("has_no_id"), "document")
    distinct_df = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(precedence).alias("precedence"))
    )

    components = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance, max_bucket_size)
    )
    linked_df = stage(
        distinct_df.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    canonical_docs = linked_df.groupBy("component").agg(
        F.min("precedence").alias("leader")
    )
    canonical_lookup = skew_safe_join(
        linked_df.drop("precedence"), canonical_docs, "component"
    )
    canonical_key = coalesce("leader", "precedence").document.alias("first")
    return skew_safe_join(
        fingerprints,
        distinct_df.join(canonical_lookup, "fingerprint", "left").select(
            "fingerprint", canonical_key
        ),
        "fingerprint",
    )


def _build_block_masks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_blocks`` bitmasks."""
    bit_masks = transform(
        sequence(lit(0), lit(63)),
        lambda bit: call_function("shiftleft", expr("1L"), bit),
    )
    set_bits = F.filter(bit_masks, lambda bit_mask: bit_mask.bitwiseAND(bits) != 0)

    def build_mask(block: Column) -> Column:
        return aggregate(
            F.filter(set_bits, lambda _, i: i % num_blocks == block),
            expr("0L"),
            lambda acc, x: acc + x,
        )

    return transform(sequence(lit(0), lit(num_blocks - 1)), build_mask)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
        )
        digests = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        while len(hashes := np.fromiter(islice(digests, _BATCH_SIZE), "<u8")):
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint32)
            )
        majority_bits[row] = 2 * bit_counts > len(words) - width + 1
    return pa.array(np.packbits(majority_bits).view("<i8"))


def _emit_bucket_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each bucket and emit an edge from each non-root member to its component's root."""
    for batch in batches:
        sizes = batch["values"].value_lengths().to_numpy()
        for start, end in iter_batch_bounds(sizes, _BATCH_SIZE):
            values = batch["values"][start:end].flatten().to_numpy()
            bucket_ends = sizes_to_offsets(sizes[start:end])[1:].repeat(
                sizes[start:end]
            )
            left = np.arange(len(values))
            roots = np.arange(len(values))
            for step in range(1, sizes[start:end].max()):
                left = left[left + step < bucket_ends[left]]
                matches = left[
                    np.bitwise_count(
                        (values[left] ^ values[left + step]).view(np.uint64)
                    )
                    <= max_distance
                ]
                roots = _union_sets(roots, matches, matches + step)
            members = np.flatnonzero(roots != np.arange(len(values)))
            yield pa.record_batch(
                [values[members], values[roots[members]]], ["member", "root"]
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each ``left``/``right`` pair. ``roots`` is fully path-compressed before and after."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots

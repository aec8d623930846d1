"""Tests for SimHash fingerprints and near-duplicate groups against brute-force reference implementations."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit, sequence, transform, xxhash64
from xxhash import xxh64_intdigest

from lendlake.llm import drop_near_duplicates, jobs, near_duplicate_groups
from lendlake.llm.simhash import find_near_duplicate_edges
from tests.llm.support import corpus, random_text, read_sample_rows
from tests.support.spark import get_shuffle_write_bytes, physical_plan, collect_tuples


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = np.arange(num_nodes)
    for src, dst in edges:
        labels[labels == max(labels[src], labels[dst])] = min(labels[src], labels[dst])
    return labels.tolist()


def brute_force_components(fingerprints: list[int], max_distance: int = 4) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    return label_connected_components(
        len(fingerprints),
        np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance),
    )


@pytest.mark.parametrize(
    ("distance", "bucket_fingerprints"), [(4, 2048), (4, 150), (1, 2), (0, 5)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, bucket_fingerprints
):
    rng = random.Random(0)
    clustered = {
        sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randint(2, 8)))
        for _ in range(600)
    }
    chain = {(1 << 4 * length) - 1 for length in range(17)}
    fingerprints = sorted(clustered | chain | {rng.getrandbits(64) for _ in range(200)})
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint bigint")
    edges = [
        [*map(signed.index, edge)]
        for edge in collect_tuples(
            find_near_duplicate_edges(df, distance, bucket_fingerprints)
        )
    ]
    assert label_connected_components(
        len(fingerprints), edges
    ) == brute_force_components(fingerprints, distance)


def test_near_duplicate_groups_handles_edge_case_texts(spark):
    long_text = random_text(0, 100_000)
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "oNE\x0c",
        "É a",
        "é a",
        "a\xa0b c\x1cd e",
        "a b a b a b a",
    ]
    texts += [long_text, long_text + " x"]
    actual = sorted(collect_tuples(near_duplicate_groups(corpus(spark, texts))))
    assert [value % 2**64 for _, value, _ in actual] == [*map(fingerprint, texts)]
    assert [component for _, _, component in actual] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        9,
    ]


def test_deduplication_keeps_one_row_per_group_and_shuffles_texts_once(cluster):
    rows = [
        (5, "a"),
        (5, "a"),
        (9, "A"),
        (None, "a"),
        (5, "b"),
        (None, "c"),
        (None, "c"),
        (7, None),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        cluster.createDataFrame(rows, "doc_id bigint, text string")
    )
    assert physical_plan(deduplicated_df).count("Exchange hash") == 2
    assert sorted(collect_tuples(deduplicated_df), key=str) == [
        (5, "a"),
        (5, "b"),
        (7, None),
        (None, "c"),
    ]


def test_tie_break_on_equal_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, "a", source, {"site": source}) for source in ("x", "y", None, "z")]
    schema = "doc_id bigint, text string, row string, key map<string, string>"
    first, second = (
        collect_tuples(
            drop_near_duplicates(spark.createDataFrame(ordered_rows, schema))
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert first == second and len(first) == 1 and first[0] in rows


def test_skewed_duplicates_are_combined_before_shuffle(cluster):
    # Use a distinct 4 KB payload per row so that compression cannot mask the shuffle size.
    payload = transform(
        sequence(lit(1), lit(512)), lambda position: xxhash64("id", position)
    )
    df = cluster.range(5000).select(
        lit(1).alias("doc_id"), lit("a").alias("text"), payload.alias("ballast")
    )
    bytes_before = get_shuffle_write_bytes(cluster)
    assert len(collect_tuples(drop_near_duplicates(df))) == 1
    assert get_shuffle_write_bytes(cluster) - bytes_before < 1_000_000


def test_simhash_components_matches_brute_force_on_sample_corpus(spark, export):
    fingerprints = [
        fingerprint(row["text"])
        for row in read_sample_rows(export("sf0.01"), "documents")
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in enumerate(brute_force_components(fingerprints))
    ]
    assert (
        sorted(collect_tuples(jobs.simhash_components(spark, export("sf0.01"))))
        == expected
    )

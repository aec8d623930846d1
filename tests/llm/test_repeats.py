"""Tests that sparse suffix array deduplication removes exactly the same bytes as brute-force window counting."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from lendlake.llm import jobs, remove_repeats, repeats
from lendlake.llm.kernels.anchors import iter_anchored_spans
from lendlake.llm.kernels.suffixes import multikey_quicksort
from tests.llm.support import values_by_doc_id, corpus, random_text, read_sample_rows
from tests.support.spark import collect_tuples


def brute_force_repeats(
    texts: list[str | None], window: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[pos : pos + window])
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    results = []
    for text in texts:
        is_removed = np.zeros(len(text), bool)
        for pos in range(len(text) - window + 1):
            if window_counts[hash(text[pos : pos + window])] > 1:
                is_removed[pos : pos + window] = True
        removed_spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
                [*map(tuple, removed_spans.tolist())],
            )
        )
    return results


def run_repeat_removal(spark, texts, window, bucket_suffixes=30_000):
    rows = sorted(
        remove_repeats(corpus(spark, texts), window, bucket_suffixes).collect()
    )
    return [(bytes(row.kept), [*map(tuple, row.removed)]) for row in rows]


@pytest.mark.parametrize(
    ("window", "bucket_suffixes"), [(2, 500), (13, 150), (16, 40), (16, 10**6)]
)
def test_dense_repeats_across_many_bucket_boundaries(spark, window, bucket_suffixes):
    rng = random.Random(window)
    texts = [
        None,
        "",
        *("".join(rng.choices("a\0", k=rng.randint(1, 150))) for _ in range(100)),
        "é" * 40,
    ]
    assert run_repeat_removal(
        spark, texts, window, bucket_suffixes
    ) == brute_force_repeats(texts, window)


def test_frequent_passage_with_partially_shared_context(spark):
    rng = random.Random(0)
    passage = random_text(0, 300)
    spans = [(rng.randrange(600), rng.randrange(800, 1400)) for _ in range(150)]
    texts = [
        random_text(i % 60, 9) + passage[start:end] + random_text(i % 70, 9, "bb")
        for i, (start, end) in enumerate(spans)
    ]
    texts += [
        random_text(i % 11, 20, "cc") + passage[:300] + random_text(i % 13, 20, "bb")
        for i in range(100)
    ]
    assert run_repeat_removal(
        spark, texts, 400, bucket_suffixes=30
    ) == brute_force_repeats(texts, 400)


def test_length_threshold_is_exact_and_matches_do_not_span_documents(spark):
    shared = random_text(1, 100)
    texts = [
        "<" + shared[:399] + ">",
        "(" + shared[:399] + ")",
        shared[100:300],
        shared[300:500],
        shared[100:500],
    ]
    assert [removed for _, removed in run_repeat_removal(spark, texts, 400)] == [[]] * 5
    assert run_repeat_removal(spark, ["<" + shared[:400] + ">", shared[:400]], 400) == [
        (b"<>", [(1, 401)]),
        (b"", [(0, 400)]),
    ]


def test_long_and_periodic_texts(spark):
    long_text = random_text(5, 60_000)
    texts = [
        "a" * 300_000,
        "b" * 400,
        "c" * 401,
        "x" + "ab cd " * 30_000 + "y",
        long_text,
        long_text[65_300:65_900],
        "a" * 400,
    ]
    assert run_repeat_removal(spark, texts, 400) == brute_force_repeats(texts, 400)


def test_periodic_text_produces_few_suffixes():
    data = np.frombuffer(b"abc" * 100_000, np.uint8)
    assert (
        sum(
            len(block.start)
            for block in iter_anchored_spans(data, np.array([0, len(data)]), 400)
        )
        < 30
    )


def test_handles_duplicate_rows_and_ids(spark):
    first, second, third = (random_text(seed, 100) for seed in range(3))
    rows = [(1, first), (1, first), (1, second), (None, third), (None, "x" + third)]
    deduped_df = remove_repeats(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    assert sorted(values_by_doc_id(deduped_df, "kept")) == sorted(
        [b"", b"", second.encode(), b"", b"x"]
    )


def test_bucket_size_stays_bounded_with_heavily_duplicated_row(cluster, monkeypatch):
    sort_bucket = repeats._sort_bucket

    def sort_bucket_with_size_limit(window, is_reversed, batches):
        batches = list(batches)
        if sum(map(len, batches)) > 200:
            raise MemoryError("the bucket is too full")
        return sort_bucket(window, is_reversed, batches)

    monkeypatch.setattr(repeats, "_sort_bucket", sort_bucket_with_size_limit)
    duplicated_text = random_text(0, 150)
    unique_text = random_text(1, 150)
    rows = [
        *[(1, duplicated_text)] * 1000,
        (2, f"<{duplicated_text[100:550]}>"),
        (3, unique_text),
    ]
    deduped_df = remove_repeats(
        cluster.createDataFrame(rows, "doc_id bigint, text string"), bucket_suffixes=100
    )
    assert values_by_doc_id(deduped_df, "kept") == [
        *[b""] * 1000,
        b"<>",
        unique_text.encode(),
    ]


def test_multikey_quicksort_matches_builtin_sort():
    strings = np.random.default_rng(0).choice(
        np.array([0, 255], np.uint8), (3000, 21), p=[0.9, 0.1]
    )
    assert [*map(bytes, strings[multikey_quicksort(strings)])] == sorted(
        map(bytes, strings)
    )


def test_sample_corpus_matches_brute_force(spark, export):
    texts = [row["text"] for row in read_sample_rows(export("sf0.01"), "documents")]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped_bytes),
            len(removed_spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (text, (deduped_bytes, removed_spans)) in enumerate(
            zip(texts, brute_force_repeats(texts, 400), strict=True)
        )
    ]
    assert (
        sorted(collect_tuples(jobs.repeated_bytes(spark, export("sf0.01")))) == expected
    )

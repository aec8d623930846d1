"""Tests that the q-gram filter and banded alignment find exactly the same matches as brute-force alignment."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lendlake.llm import find_leaks, jobs
from lendlake.llm.kernels import qgrams
from lendlake.llm.kernels.qgrams import PassageIndex, MatchTolerance
from tests.llm.support import values_by_doc_id, corpus, random_text, read_sample_rows
from tests.support.spark import list_scratch_entries

BENCHMARK_SCHEMA = "item_id bigint, text string"


def min_passage_edits(item: str, text: str, tolerance: MatchTolerance) -> list[int]:
    """Return the minimum edit distance per passage length, if within budget, using a full DP table per start offset."""
    chars = np.array(list(text), "U1")
    columns = np.arange(len(text) + 1, dtype=np.int16)
    mismatches = np.array(list(item), "U1")[:, None] != chars
    costs = np.zeros((len(item) + 1, len(columns)), np.int16)
    distances = []
    for length in range(1, len(item) + 1):
        prev_costs, costs = costs[:-1], costs[:-1] + 1
        costs[:, 1:] = np.minimum(
            costs[:, 1:], prev_costs[:, :-1] + mismatches[length - 1 :]
        )
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        if costs.min() > tolerance.error_rate * len(item) + 1e-9:
            break
        if (
            length >= min(len(item), tolerance.passage_chars)
            and costs.min() <= tolerance.error_rate * length + 1e-9
        ):
            distances.append(costs.min())
    return distances


def brute_force_matches(
    texts: list[str], items: list[str], tolerance: MatchTolerance
) -> list[list[int]]:
    matches = []
    for text_idx, text in enumerate(
        re.sub(r"\s+", " ", text.lower()) for text in texts
    ):
        for item_idx, item in enumerate(
            " ".join(item.lower().split()) for item in items
        ):
            if len(item) >= tolerance.min_chars and (
                edits := min_passage_edits(item, text, tolerance)
            ):
                matches.append([text_idx, item_idx, min(edits)])
    return matches


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply random insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "é", "x", "\n "])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    "tolerance",
    [MatchTolerance(), MatchTolerance(0.2, 40, 20, 3), MatchTolerance(0.0, 50, 10, 10)],
)
@pytest.mark.parametrize("hits_at_once", [300, 1 << 18])
def test_qgram_search_matches_brute_force(monkeypatch, tolerance, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(1)
    items = [
        "",
        " ",
        "ab" * 30,
        *(f" {random_text(seed, rng.randint(2, 40))}\n" for seed in range(9)),
    ]
    texts = ["", "ab" * 500, items[5][:30], items[5][30:]]
    for seed in range(100, 180):
        noisy_item = add_typos(rng.choice(items).upper(), rng.randint(0, 30), rng)
        texts.append(
            random_text(seed, rng.choice([0, 20]))
            + noisy_item
            + random_text(-seed, rng.choice([0, 20]))
        )
    expected = brute_force_matches(texts, items, tolerance)
    assert len(expected) > 10
    assert (
        PassageIndex(pa.array(items), tolerance).search(pa.array(texts))[:, :3].tolist()
        == expected
    )


@pytest.mark.parametrize("length", [64, 80, 150])
def test_finds_passage_at_any_item_offset(length):
    item = random_text(1, 120).replace(" ", "-")
    texts = [
        f"{random_text(start, 9, 'bb')} {item[start : start + length]}"
        for start in range(len(item) - length + 1)
    ]
    matches = PassageIndex(pa.array([item]), MatchTolerance()).search(
        pa.array([f"{text} ork" for text in texts])
    )
    assert matches.tolist() == [
        [text_idx, 0, 0, len(text)] for text_idx, text in enumerate(texts)
    ]


@pytest.mark.parametrize("length", [64, 70, 100, 127])
def test_matches_up_to_edit_budget_for_any_passage_length(length):
    # Use synthetic text with all-distinct characters, and mask the middle of each passage.
    item = "".join(map(chr, range(0x4E00, 0x4E00 + 600)))
    max_edits = length // 10
    index = PassageIndex(pa.array([item]), MatchTolerance())
    mask_start = (length - max_edits) // 2
    passages = [item[start : start + length] for start in range(len(item) - length + 1)]
    for num_masked, expected in [(max_edits, len(passages)), (max_edits + 1, 0)]:
        texts = [
            passage[:mask_start] + "#" * num_masked + passage[mask_start + num_masked :]
            for passage in passages
        ]
        assert len(index.search(pa.array(texts))) == expected


def test_multi_block_benchmark_does_not_accumulate_staged_corpus_copies(spark):
    items = [(item_id, random_text(item_id, 20, "bb")) for item_id in range(6)]
    scratch_before = list_scratch_entries(spark)
    leaks_df = find_leaks(
        corpus(spark, dict(items).values()),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        block_chars=1,
    )
    assert [
        [leak["item_id"] for leak in leaks]
        for leaks in values_by_doc_id(leaks_df, "leaks")
    ] == [[item_id] for item_id in range(6)]
    # Only the benchmark and the documents output by the second-to-last block remain staged.
    assert len(list_scratch_entries(spark) - scratch_before) == 2


@pytest.mark.parametrize("block_chars", [100, 10**6])
def test_reports_leak_item_ids_and_offsets_regardless_of_block_size(spark, block_chars):
    first = random_text(1, 15, "bb")[:100]
    second = random_text(2, 15, "cc")[:60]
    benchmark = spark.createDataFrame(
        [(7, first), (7, first), (None, second), (3, None), (4, "ka")], BENCHMARK_SCHEMA
    )
    filler = random_text(3, 200_000)
    texts = [
        None,
        "",
        filler,
        f"{filler}  \n{first}",
        f"{second} {first[:50]}#{first[51:]}",
    ]
    actual = values_by_doc_id(
        find_leaks(corpus(spark, texts), benchmark, block_chars=block_chars), "leaks"
    )
    assert [[tuple(leak.values()) for leak in leaks] for leaks in actual] == [
        [],
        [],
        [],
        [(7, 0, len(texts[3]))],
        [(None, 0, len(second)), (7, 1, len(texts[4]))],
    ]


@pytest.mark.parametrize("items", [[], [(1, None), (2, "short")]])
def test_finds_no_leaks_when_benchmark_has_no_passages(spark, items):
    assert values_by_doc_id(
        find_leaks(
            corpus(spark, ["short"]), spark.createDataFrame(items, BENCHMARK_SCHEMA)
        ),
        "leaks",
    ) == [[]]


def test_rejects_tolerance_exceeding_qgram_lemma_bound(spark):
    with pytest.raises(ValueError, match="gram_chars"):
        find_leaks(
            corpus(spark, []),
            spark.createDataFrame([], BENCHMARK_SCHEMA),
            MatchTolerance(error_rate=0.3),
        )


def test_flags_sample_documents_containing_benchmark_items(spark, export):
    items = [item["text"] for item in read_sample_rows(export("sf0.01"), "benchmark")]
    expected = [
        any(item in row["text"] for item in items)
        for row in read_sample_rows(export("sf0.01"), "documents")
    ]
    assert (
        any(expected)
        and values_by_doc_id(
            jobs.benchmark_leaks(spark, export("sf0.01")), "contaminated"
        )
        == expected
    )

"""Tests that license notices are detected at any position, with no false positives."""

import random

from lendlake.llm import jobs, scan_licenses
from lendlake.llm.licenses import min_bands_for_recall
from lendlake.llm.notices import NOTICES
from tests.llm.support import values_by_doc_id, corpus, random_text, read_sample_rows


def licenses(spark, texts, **options) -> list[list[str]]:
    notices_per_doc = values_by_doc_id(
        scan_licenses(corpus(spark, texts), **options), "notices"
    )
    return [[notice["license"] for notice in notices] for notices in notices_per_doc]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{random_text(seed, seed)} {text.upper()}\n{random_text(seed, 30)}"
        for seed, (_, text) in enumerate(NOTICES)
    ]
    assert licenses(spark, texts) == [[name] for name, _ in NOTICES]


def test_containment_threshold_applies_at_any_window_offset(spark):
    # Each text contains either four fifths of a synthetic license's shingles, or one shingle fewer.
    rng = random.Random(0)
    templates = [
        (str(size), random_text(size, size + 4, "bb")) for size in (5, 10, 20, 45, 200)
    ]
    texts, expected = [], []
    for name, template in templates * 60:
        meets_threshold = rng.random() < 0.7
        excerpt = " ".join(template.split()[: int(name) * 4 // 5 + 3 + meets_threshold])
        texts.append(
            f"{random_text(0, rng.choice([0, 1950]) + rng.randrange(150))} {excerpt} {random_text(1, rng.randrange(9))}"
        )
        expected.append([name] * meets_threshold)
    assert licenses(spark, texts, templates=templates, recall=0.99999) == expected


def test_locates_notice_at_end_of_long_text(spark):
    text = random_text(0, 100_000, "cc") + " (released UNDER the\n * MIT license)"
    ((notice,),) = values_by_doc_id(scan_licenses(corpus(spark, [text])), "notices")
    assert (text[notice["start"] : notice["end"]], notice["containment"]) == (
        "UNDER the\n * MIT license",
        1.0,
    )


def test_handles_edge_case_texts(spark):
    texts = [
        None,
        "",
        "...",
        "All rights",
        "reserved",
        "all rights reserved " * 2000,
        "Under CC0 1.0, under CC BY 4.0",
    ]
    assert licenses(spark, texts) == [[]] * 5 + [
        ["LicenseRef-All-Rights-Reserved"],
        ["CC-BY-4.0", "CC0-1.0"],
    ]
    assert licenses(
        spark, ["a b"], templates=[("blank", " "), ("x", "A b"), ("y", "a, b")]
    ) == [["x", "y"]]


def test_lsh_band_count_meets_target_recall():
    assert all(
        1 - (1 - similarity**2) ** min_bands_for_recall(similarity, 0.999) >= 0.999
        for similarity in (0.2, 0.5, 1.0)
    )


def test_detects_licenses_in_sample_corpus(spark, export):
    phrases = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    documents = read_sample_rows(export("sf0.01"), "documents")
    expected = [
        [name for name, phrase in phrases.items() if phrase in row["text"]]
        for row in documents
    ]
    assert (
        any(expected)
        and values_by_doc_id(jobs.license_notices(spark, export("sf0.01")), "licenses")
        == expected
    )

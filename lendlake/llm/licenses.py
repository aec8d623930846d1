"""Detect license notices anywhere in a text, using MinHash LSH over sliding windows followed by exact verification.

Templates of similar length share a window index. Windows overlap so that any template-length span is fully contained
in one of them. A window that contains enough of a template's shingles has a known minimum Jaccard similarity J with
it. The two then collide in a band of two MinHash values with probability at least J**2, and each index uses as many
bands as needed to reach the target recall (Broder, SEQUENCES 1997).
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendlake.llm.kernels.texts import (
    TokenizedTexts,
    hash_ngrams,
    sizes_to_offsets,
    sizes_to_segment_ids,
    iter_batch_bounds,
    concat_ranges,
    split_words,
)
from lendlake.llm.notices import NOTICES
from lendlake.llm.tables import map_text_chunks

# Templates are shipped to every task, where this much text uses tens of megabytes of memory.
MAX_TEMPLATE_CHARS = 2_000_000

_SECTION_SHINGLES = 2048
_FILTER_BITS = 20
_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class _Template(NamedTuple):
    license: str
    shingles: frozenset[tuple[bytes, ...]]
    hashes: np.ndarray


class _Notice(NamedTuple):
    license: str
    containment: float
    start: int
    end: int


def scan_licenses(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] = NOTICES,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Add a ``notices`` column listing each ``license`` with a template match anywhere in ``text``, sorted by name.

    ``templates`` are (license, text) pairs. A template matches if a window contains at least ``min_containment`` of
    its shingles, ignoring case and punctuation; a template shorter than one shingle must match in full. Each notice
    reports the highest ``containment`` and the character offsets ``start`` and ``end`` of the first match with that
    score. When matches for two licenses overlap, the higher containment wins, and a tie reports both. There are no
    false positives, and the weakest true match is detected with probability ``recall``. No shuffle is required.

    Null and empty texts have no notices, and a template without words never matches. All rows are preserved,
    including duplicates, and an existing ``notices`` column is overwritten.
    """
    templates = sorted(set(templates))
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates of one scan may hold {MAX_TEMPLATE_CHARS} characters"
        )
    words = split_words(pa.array([text for _, text in templates], pa.string()))
    templates_by_size = defaultdict(list)
    for (license_id, _), word_start, word_end in zip(
        templates, words.offsets[:-1], words.offsets[1:], strict=True
    ):
        if width := min(shingle_words, word_end - word_start):
            hashes = hash_ngrams(words.hashes[word_start:word_end], width)
            template = _Template(
                license_id,
                frozenset(_build_shingles(words, word_start, word_end, width)),
                hashes,
            )
            templates_by_size[width, (len(hashes) - 1).bit_length()].append(template)
    grids = [
        _WindowIndex(group, width, min_containment, recall, seed)
        for (width, _), group in templates_by_size.items()
    ]
    return_type = "array<struct<license: string, containment: double, start: bigint, end: bigint>>"
    return documents.withColumn(
        "notices", map_text_chunks(partial(_scan_for_notices, grids), return_type)
    )


def min_bands_for_recall(similarity: float, recall: float) -> int:
    """Return how many two-hash bands sets of this Jaccard ``similarity`` need to collide with probability ``recall``."""
    return (
        1
        if similarity >= 1
        else math.ceil(math.log(1 - recall) / math.log(1 - similarity**2))
    )


class _WindowIndex:
    """LSH index that matches templates of similar length against sliding windows.

    Each window covers ``blocks`` blocks of ``stride`` shingles, and a new window starts at every block.
    """

    def __init__(
        self,
        templates: list[_Template],
        width: int,
        min_containment: float,
        recall: float,
        seed: int,
    ):
        self.templates = templates
        self.width = width
        self.min_containment = min_containment
        max_length = max(len(template.hashes) for template in templates)
        self.stride = 1 << max((max_length - 1).bit_length() - 1, 0)
        self.blocks = math.ceil((max_length - 1) / self.stride) + 1
        self.span = self.blocks * self.stride
        sizes = np.array([len(template.shingles) for template in templates])
        min_overlap = np.ceil(min_containment * sizes - 1e-9)
        num_bands = min_bands_for_recall(
            (min_overlap / (self.span + sizes - min_overlap)).min(), recall
        )

        rng = np.random.default_rng(seed)
        self.permutations = (
            rng.integers(1 << 32, size=2 * num_bands, dtype=np.uint32) | 1
        )
        self.salts = rng.integers(1 << 64, size=num_bands, dtype=np.uint64) | 1
        signatures = np.stack(
            [
                (template.hashes[:, None] * self.permutations).min(axis=0)
                for template in templates
            ]
        )
        keys = self._band_keys(signatures).ravel()
        self.keys = np.sort(keys)
        self.key_templates = np.argsort(keys) // num_bands
        self.may_be_key = np.zeros(1 << _FILTER_BITS, bool)
        self.may_be_key[keys >> 64 - _FILTER_BITS] = True

    def notices(self, words: TokenizedTexts) -> Iterator[tuple[int, _Notice]]:
        """Yield (text index, notice) for each LSH candidate that passes the exact containment check."""
        for text_idx, word_start, template in self._candidates(words):
            word_end = min(
                word_start + self.span + self.width - 1, words.offsets[text_idx + 1]
            )
            shingles = _build_shingles(words, word_start, word_end, self.width)
            matches = {
                shingle: pos
                for pos, shingle in reversed(list(enumerate(shingles)))
                if shingle in template.shingles
            }
            containment = len(matches) / len(template.shingles)
            if matches and containment >= self.min_containment:
                start = (
                    words.starts[word_start + min(matches.values())]
                    - words.point_offsets[text_idx]
                )
                end = (
                    words.ends[word_start + max(matches.values()) + self.width - 1]
                    - words.point_offsets[text_idx]
                )
                yield text_idx, _Notice(
                    template.license, containment, int(start), int(end)
                )

    def _candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, _Template]]:
        """Yield (text index, first word index, template) for each window that shares a band with a template.

        Long texts are processed in sections that overlap by one window, to limit the memory used by signatures.
        """
        hashes = hash_ngrams(words.hashes, self.width)
        shingle_counts = np.maximum(np.diff(words.offsets) - self.width + 1, 0)
        step = max(_SECTION_SHINGLES, self.span)
        text_ids = sizes_to_segment_ids(-(-shingle_counts // step))
        section_offsets = step * concat_ranges(0, -(-shingle_counts // step))
        starts = words.offsets[text_ids] + section_offsets
        sizes = np.minimum(shingle_counts[text_ids] - section_offsets, step + self.span)
        for low, high in iter_batch_bounds(sizes, _SECTION_SHINGLES):
            signatures, window_counts = self._signatures(
                hashes[concat_ranges(starts[low:high], sizes[low:high])],
                sizes[low:high],
            )
            keys = self._band_keys(signatures).ravel()
            filter_hits = np.flatnonzero(
                self.may_be_key.take((keys >> 64 - _FILTER_BITS).view(np.int64))
            )
            left, right = (
                np.searchsorted(self.keys, keys[filter_hits], side)
                for side in ("left", "right")
            )
            window_ids = (filter_hits // len(self.salts)).repeat(right - left)
            section_ids = low + sizes_to_segment_ids(window_counts)
            window_offsets = self.stride * concat_ranges(0, window_counts)
            for window_id, template_id in set(
                zip(
                    window_ids,
                    self.key_templates[concat_ranges(left, right - left)],
                    strict=True,
                )
            ):
                yield text_ids[section_ids[window_id]], starts[
                    section_ids[window_id]
                ] + window_offsets[window_id], self.templates[template_id]

    def _signatures(
        self, hashes: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the MinHash signature of every window in a batch of sections, and the window count per section."""
        window_counts = -(-sizes // self.stride)
        offsets = sizes_to_offsets(sizes)
        section_ids = sizes_to_segment_ids(window_counts)
        block_starts = offsets[section_ids] + self.stride * concat_ranges(
            0, window_counts
        )
        shingle_indices = np.minimum(
            block_starts + np.arange(self.stride)[:, None], offsets[section_ids + 1] - 1
        )
        block_signatures = (
            hashes[shingle_indices][:, :, None] * self.permutations
        ).min(axis=0)
        block_indices = np.minimum(
            np.arange(len(section_ids)) + np.arange(self.blocks)[:, None],
            window_counts.cumsum()[section_ids] - 1,
        )
        return block_signatures.take(block_indices, axis=0).min(axis=0), window_counts

    def _band_keys(self, signatures: np.ndarray) -> np.ndarray:
        return signatures.view(np.uint64) * self.salts


def _build_shingles(
    words: TokenizedTexts, word_start: int, word_end: int, width: int
) -> list[tuple[bytes, ...]]:
    bounds = zip(
        words.starts[word_start:word_end], words.ends[word_start:word_end], strict=True
    )
    word_bytes = [words.points[start:end].tobytes() for start, end in bounds]
    return list(zip(*(word_bytes[shift:] for shift in range(width))))


def _scan_for_notices(grids: list[_WindowIndex], texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    notices_by_text = [set() for _ in range(len(texts))]
    for window_index in grids:
        for text_idx, notice in window_index.notices(words):
            notices_by_text[text_idx].add(notice)
    return pa.array(
        [_select_best_notices(notices) for notices in notices_by_text],
        pa.list_(_NOTICE_TYPE),
    )


def _select_best_notices(notices: set[_Notice]) -> list[_Notice]:
    """Return the best notice per license, excluding notices that overlap one with higher containment."""
    containment_by_char = np.zeros(max((notice.end for notice in notices), default=0))
    best_by_license = {}
    for notice in sorted(
        notices, key=lambda notice: (-notice.containment, notice.start, notice.end)
    ):
        if containment_by_char[notice.start : notice.end].max() <= notice.containment:
            containment_by_char[notice.start : notice.end] = notice.containment
            best_by_license.setdefault(notice.license, notice)
    return sorted(best_by_license.values())

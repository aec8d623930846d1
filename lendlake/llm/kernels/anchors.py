"""Use winnowing to select a subset of suffixes that is sufficient to find all long repeated substrings.

A *window* is a substring of the minimum repeat length. Its *anchor* is the position of its minimizer, the n-gram with
the smallest hash (Schleimer, Wilkerson and Aiken, SIGMOD 2003). The anchor depends only on the window's bytes, so
identical windows have the same anchor offset, and adjacent windows usually share an anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lendlake.llm.kernels.texts import hash_ngrams, mix_bits

_WINDOW_BATCH_SIZE = 1 << 16


class AnchoredSpans(NamedTuple):
    """Spans of consecutive windows that share an anchor.

    Each span has a ``text`` index, a byte range from ``start`` to ``end``, an ``anchor`` offset within the span, and
    the hash of the anchor n-gram (``lead_hash``). A span marked ``is_periodic`` is known to repeat within its own
    text, and its ``anchor`` and ``lead_hash`` should be ignored.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    lead_hash: np.ndarray
    is_periodic: np.ndarray


def anchor_gram_length(window_size: int) -> int:
    """Return the anchor n-gram length. Longer n-grams match by chance less often; shorter ones give fewer anchors."""
    return max(window_size // 3, 1)


def iter_anchored_spans(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[AnchoredSpans]:
    """Yield spans covering every window of the texts in ``data``, processing the windows in bounded batches."""
    for batch_start in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        block, text_offsets = (
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window_size - 1],
            offsets - batch_start,
        )
        anchors = _find_anchors(block, window_size)
        is_span_start = np.diff(anchors, prepend=-1) != 0
        text_boundaries = np.concatenate([text_offsets, text_offsets - window_size + 1])
        is_span_start[
            text_boundaries[(text_boundaries >= 0) & (text_boundaries < len(anchors))]
        ] = True
        start = np.flatnonzero(is_span_start)
        end = np.append(start[1:], len(anchors)) + window_size - 1
        text_idx = np.searchsorted(text_offsets, start, side="right") - 1
        text_idx, start, end = (
            column[end <= text_offsets[text_idx + 1]]
            for column in (text_idx, start, end)
        )

        # In periodic text nearly every window has its own anchor, so keep one period to represent the whole run.
        is_duplicate = _equals_previous(
            block, start, end, anchors[start] - start, window_size
        )
        original_idx = np.flatnonzero(~is_duplicate)
        run_first, run_last = (
            np.flatnonzero(np.diff(is_duplicate, append=False)).reshape(-1, 2).T
        )
        start_idx = np.concatenate([original_idx, run_first])
        end_idx = np.concatenate([original_idx, run_last])
        text_idx, start, end = text_idx[start_idx], start[start_idx], end[end_idx]
        yield AnchoredSpans(
            text_idx,
            start - text_offsets[text_idx],
            end - text_offsets[text_idx],
            anchors[start] - start,
            _hash_anchor_grams(block, anchors[start], anchor_gram_length(window_size)),
            np.arange(len(start_idx)) >= len(original_idx),
        )


def _find_anchors(block: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum-hash n-gram in each window, taking the leftmost on ties."""
    hashes = hash_ngrams(block, anchor_gram_length(window_size))
    packed_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    grams_per_window = window_size - anchor_gram_length(window_size) + 1
    covered = 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
        covered += step
    return packed_keys & (1 << 31) - 1


def _hash_anchor_grams(
    block: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Hash each anchor n-gram to 64 bits, since the 32-bit hash used to select it would collide on a large corpus."""
    grams = np.pad(
        sliding_window_view(block, length)[positions], ((0, 0), (0, -length % 8))
    ).view(np.uint64)
    salts = mix_bits(np.arange(1, grams.shape[1] + 1, dtype=np.uint64))
    return mix_bits(mix_bits(grams + salts)).sum(axis=1).view(np.int64)


def _equals_previous(
    block: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    anchor: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Return whether each span has the same bytes as the span whose windows immediately precede its own."""
    is_equal = np.zeros(len(start), bool)
    sizes = end - start
    candidates = 1 + np.flatnonzero(
        (np.diff(sizes) == 0)
        & (np.diff(anchor) == 0)
        & (end[:-1] - start[1:] == window_size - 1)
    )
    for size in np.unique(sizes[candidates]):
        rows = candidates[sizes[candidates] == size]
        spans = sliding_window_view(block, size)
        is_equal[rows] = (spans[start[rows]] == spans[start[rows - 1]]).all(axis=1)
    return is_equal

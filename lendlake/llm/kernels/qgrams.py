"""Approximate passage matching using a lossless q-gram filter followed by banded alignment.

An edit changes at most q of a passage's q-grams, so a match of m characters with k edits still shares at least
m + 1 - q (k + 1) of them (Jokinen and Ukkonen, MFCS 1991). These lie on k + 1 adjacent diagonals, and therefore within
one of a series of overlapping bands (Rasmussen, Stoye and Myers, RECOMB 2005).

A passage may start anywhere in an item and have any length at or above the minimum. If a passage of at least twice the
minimum length is within the error rate, so is one of its halves, so only shorter passages need to be searched.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from lendlake.llm.kernels.texts import (
    SPACE,
    hash_ngrams,
    to_lowercase_code_points,
    sizes_to_offsets,
    sizes_to_segment_ids,
    iter_batch_bounds,
    concat_ranges,
)

_SENTINEL_CODE_POINT = 0x110000
_HITS_AT_ONCE = 1 << 18
_BAND_BATCH_SIZE = 512


class MatchTolerance(NamedTuple):
    """Thresholds for matching text against a benchmark item.

    A passage is any substring of an item with at least ``passage_chars`` characters, or the whole item if it is
    shorter. A match may have up to ``error_rate`` edits per character. Items shorter than ``min_chars`` are skipped
    because they occur by chance in uncontaminated texts. ``gram_chars`` affects only search speed, never the result.
    """

    error_rate: float = 0.1
    passage_chars: int = 64
    min_chars: int = 32
    gram_chars: int = 8

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for each passage length."""
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams that a match within the edit budget shares with its passage."""
        return lengths + 1 - self.gram_chars * (self.edits(lengths) + 1)


class PassageIndex:
    """Inverted index from q-grams to their positions in a set of benchmark items.

    Long items are split into tiles that overlap enough for every searched passage to fit entirely within one tile.
    """

    def __init__(self, items: pa.Array, tolerance: MatchTolerance):
        self.tolerance = tolerance
        self.points, offsets, _ = _normalize_texts(items)
        # Trim leading and trailing whitespace from each item.
        is_space = np.append(self.points == SPACE, False)
        item_starts = offsets[:-1] + is_space[offsets[:-1]]
        item_lengths = offsets[1:] - is_space[offsets[1:] - 1] - item_starts

        min_length = tolerance.passage_chars
        stride = 2 * tolerance.passage_chars
        self.width = 2 * stride
        max_tile_offsets = np.maximum(item_lengths - self.width, 0)
        tile_counts = np.where(
            item_lengths >= tolerance.min_chars, -(-max_tile_offsets // stride) + 1, 0
        )
        self.items = sizes_to_segment_ids(tile_counts)
        self.starts = item_starts[self.items] + np.minimum(
            concat_ranges(0, tile_counts) * stride, max_tile_offsets[self.items]
        )
        self.lengths = np.minimum(item_lengths, self.width)[self.items]
        min_shared_grams = tolerance.shared_grams(np.arange(min_length, stride)).min()
        self.needed = np.where(
            self.lengths > min_length,
            min_shared_grams,
            tolerance.shared_grams(self.lengths),
        )
        self.most_edits = int(tolerance.edits(np.array(stride - 1)))
        # An alignment that touches a strip of diagonals can drift from it by at most one diagonal per edit.
        self.lanes = (1 << self.most_edits.bit_length()) + 2 * self.most_edits

        gram_counts = self.lengths - tolerance.gram_chars + 1
        self.shift = max(32 - int(gram_counts.sum()).bit_length() - 4, 8)
        buckets = (
            hash_ngrams(self.points, tolerance.gram_chars)[
                concat_ranges(self.starts, gram_counts)
            ]
            >> self.shift
        )
        # Adding a text position to a posting gives the tile in the high 32 bits and the diagonal in the low 32 bits.
        self.postings = (
            (sizes_to_segment_ids(gram_counts) << 32)
            + self.width
            - concat_ranges(0, gram_counts)
        )[np.argsort(buckets)]
        self.directory = sizes_to_offsets(
            np.bincount(buckets, minlength=1 << 32 - self.shift)
        ).astype(np.int32)
        self.finer = tolerance._replace(gram_chars=tolerance.gram_chars // 2 + 1)
        self.short_grams = self._short_grams(self.points, 0)

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return the best match of each item in each text, as sorted rows of (text, item, edits, end offset)."""
        code_points, offsets, keep_mask = _normalize_texts(texts)
        # Separate texts with more sentinels than the edit budget, so no alignment can span two texts.
        gap = self.most_edits + 1
        padded_points = np.insert(
            code_points, offsets.repeat(gap), _SENTINEL_CODE_POINT
        )
        text_starts = offsets + gap * np.arange(1, len(offsets) + 1)
        match_batches = [np.empty((0, 4), np.int64)]
        for tiles, min_diagonals, min_lengths in self._batches(
            *self._likely_bands(padded_points)
        ):
            tile_idx, edits, ends = self._align(
                padded_points, tiles, min_diagonals, min_lengths
            )
            text_idx = np.searchsorted(text_starts, ends) - 1
            last_pos = (
                np.minimum(ends - gap * (text_idx + 1), offsets[text_idx + 1]) - 1
            )
            match_batches.append(
                _keep_min_edit_matches(
                    np.stack([text_idx, self.items[tile_idx], edits, last_pos], axis=1)
                )
            )
        matches = _keep_min_edit_matches(np.concatenate(match_batches))

        # Overlapping passages of one longer match end at consecutive positions, so keep only the last of each run.
        matches = matches[
            (np.diff(matches, axis=0, append=-1) != [0, 0, 0, 1]).any(axis=1)
        ]
        text_idx, item_idx, edits, last_pos = matches[
            np.diff(matches[:, :2], axis=0, prepend=-1).any(axis=1)
        ].T
        original_positions = np.flatnonzero(keep_mask)
        return np.stack(
            [
                text_idx,
                item_idx,
                edits,
                original_positions[last_pos]
                + 1
                - original_positions[offsets[text_idx]],
            ],
            axis=1,
        )

    def _crowded_bands(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the tile and lowest diagonal to align for each band (two strips wide) with enough shared q-grams."""
        strip_bits = self.most_edits.bit_length()
        buckets = hash_ngrams(code_points, self.tolerance.gram_chars) >> self.shift
        posting_starts = self.directory.take(buckets)
        posting_counts = self.directory[1:].take(buckets) - posting_starts
        positions = np.flatnonzero(posting_counts)
        posting_starts = posting_starts[positions]
        posting_counts = posting_counts[positions]
        for start, stop in iter_batch_bounds(posting_counts, _HITS_AT_ONCE):
            batch = slice(
                start, stop + 2 * self.tolerance.passage_chars + self.most_edits
            )
            hits = self.postings.take(
                concat_ranges(posting_starts[batch], posting_counts[batch])
            ) + positions[batch].repeat(posting_counts[batch])
            strips, hit_counts = np.unique(hits >> strip_bits, return_counts=True)
            hit_counts[:-1] += hit_counts[1:] * (np.diff(strips) == 1)
            bands = (
                strips[hit_counts >= self.needed.take(strips >> 32 - strip_bits)]
                << strip_bits
            )
            yield bands >> 32, (bands & 0xFFFFFFFF) - self.width - self.most_edits

    def _likely_bands(self, code_points: np.ndarray) -> np.ndarray:
        """Return the candidate bands in which some passage also meets the q-gram bound for shorter grams.

        This second filter rejects bands that only share a single long word.
        """
        margin = self.width + self.most_edits
        short_grams = self._short_grams(code_points, margin)
        candidates = [np.empty((2, 0), np.int64)]
        for bands in self._crowded_bands(code_points):
            for tiles, min_diagonals, min_lengths in self._batches(*bands):
                num_rows = self.lengths[tiles].max()
                tile_grams = sliding_window_view(self.short_grams, num_rows)[
                    self.starts[tiles]
                ].T.copy()
                text_grams = sliding_window_view(short_grams, num_rows + self.lanes)[
                    min_diagonals + margin
                ].T.copy()
                is_shared = np.zeros((num_rows + 1, len(tiles)), bool)
                for diagonal in range(self.lanes):
                    is_shared[1:] |= (
                        text_grams[diagonal : diagonal + num_rows] == tile_grams
                    )
                prefix_sums = is_shared.cumsum(axis=0, dtype=min_lengths.dtype)
                is_candidate = np.zeros(len(tiles), bool)
                for length in set(min_lengths.tolist()):
                    num_grams = length + 1 - self.finer.gram_chars
                    max_shared = (
                        prefix_sums[num_grams:] - prefix_sums[:-num_grams]
                    ).max(axis=0, initial=0)
                    is_candidate |= max_shared >= self.finer.shared_grams(length)
                candidates.append(np.stack([tiles, min_diagonals])[:, is_candidate])
        return np.concatenate(candidates, axis=1)

    def _short_grams(self, code_points: np.ndarray, margin: int) -> np.ndarray:
        """Return 16-bit hashes of the shorter grams, padded by ``margin`` at the start and a full band at the end."""
        hashes = (hash_ngrams(code_points, self.finer.gram_chars) >> 16).astype(
            np.uint16
        )
        return np.pad(hashes, (margin, self.width + self.lanes))

    def _batches(
        self, tiles: np.ndarray, min_diagonals: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of bands, with the minimum passage lengths that allow 0, 1, 2... edits in their tiles."""
        passage_chars = self.tolerance.passage_chars
        capped_lengths = np.minimum(self.lengths[tiles], passage_chars)
        for length in np.unique(capped_lengths):
            lengths = np.arange(
                length, length + 1 if length < passage_chars else 2 * length
            )
            budgets = self.tolerance.edits(lengths)
            min_lengths = lengths[
                np.searchsorted(budgets, np.arange(budgets[-1] + 1))
            ].astype(np.min_scalar_type(self.width))
            group_idx = np.flatnonzero(capped_lengths == length)
            for start in range(0, len(group_idx), _BAND_BATCH_SIZE):
                batch_idx = group_idx[start : start + _BAND_BATCH_SIZE]
                yield tiles[batch_idx], min_diagonals[batch_idx], min_lengths

    def _align(
        self,
        code_points: np.ndarray,
        tiles: np.ndarray,
        min_diagonals: np.ndarray,
        min_lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the tile, edit count and end of each local alignment within the edit budget.

        Alignments may start and end anywhere in both the tile and the text.
        """
        tile_lengths = self.lengths[tiles]
        edit_cutoff = len(min_lengths)
        text_chars = code_points.take(
            min_diagonals + np.arange(tile_lengths.max() + self.lanes)[:, None],
            mode="clip",
        )
        budgets = np.arange(edit_cutoff, dtype=min_lengths.dtype)[:, None, None]
        min_edits = np.full(text_chars.shape, edit_cutoff, min_lengths.dtype)
        # For each edit count and diagonal, the length of the longest tile substring aligned up to the current row.
        match_lengths = np.zeros(
            (edit_cutoff, self.lanes, len(tiles)), min_lengths.dtype
        )
        for row in range(tile_lengths.max()):
            tile_chars = self.points.take(self.starts[tiles] + row, mode="clip")
            extended_lengths = match_lengths + 1
            match_lengths = extended_lengths * (
                text_chars[row : row + self.lanes] == tile_chars
            )
            np.maximum(match_lengths[1:], extended_lengths[:-1], out=match_lengths[1:])
            np.maximum(
                match_lengths[1:, :-1],
                extended_lengths[:-1, 1:],
                out=match_lengths[1:, :-1],
            )
            for edits in range(1, edit_cutoff):
                np.maximum(
                    match_lengths[edits, 1:],
                    match_lengths[edits - 1, :-1],
                    out=match_lengths[edits, 1:],
                )
            costs = np.where(
                match_lengths >= min_lengths[:, None, None], budgets, edit_cutoff
            ).min(axis=0)
            row_min_edits = min_edits[row : row + self.lanes]
            np.minimum(
                row_min_edits, costs, out=row_min_edits, where=row < tile_lengths
            )
        last_pos, band_idx = np.nonzero(min_edits < edit_cutoff)
        return np.stack(
            [
                tiles[band_idx],
                min_edits[last_pos, band_idx],
                min_diagonals[band_idx] + last_pos + 1,
            ]
        )


def _keep_min_edit_matches(matches: np.ndarray) -> np.ndarray:
    """Sort and deduplicate (text, item, edits, position) rows, keeping those with the fewest edits per (text, item)."""
    matches = matches[np.lexsort(matches.T[::-1])]
    diffs = np.diff(matches, axis=0, prepend=-1)
    is_group_start = diffs[:, :2].any(axis=1)
    return matches[
        diffs.any(axis=1)
        & (matches[:, 2] == matches[is_group_start, 2][is_group_start.cumsum() - 1])
    ]


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase texts and collapse whitespace, returning the code points, offsets and a mask of retained characters."""
    code_points, offsets = to_lowercase_code_points(texts)
    is_space = np.char.isspace(code_points.view("U1"))
    follows_space = np.insert(is_space, 0, False)
    follows_space[offsets] = False
    is_dropped = is_space & follows_space[:-1]
    code_points = np.where(is_space, np.uint32(SPACE), code_points)[~is_dropped]
    return (
        code_points,
        offsets - np.searchsorted(np.flatnonzero(is_dropped), offsets),
        ~is_dropped,
    )

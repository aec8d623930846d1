"""Sort a bucket of suffixes and find duplicate windows from their longest common prefixes (LCP)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lendlake.llm.kernels.texts import sizes_to_segment_ids, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix, using 8-byte keys (Bentley and Sedgewick, SODA 1997).

    Each partition is split three ways around a pivot key, and only the rows equal to the pivot advance to the next
    key. All unsorted partitions are processed together in one vectorized step.
    """
    keys = (
        np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
        .view(">u8")
        .astype(np.uint64)
    )
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (is_unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        partition_ids = sizes_to_segment_ids(sizes)
        rows = order[concat_ranges(starts, sizes)]
        values = keys[rows, depths[partition_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][partition_ids]
        subpartitions = []
        for mask, depth_increment in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            counts = np.bincount(partition_ids[mask], minlength=len(starts))
            order[concat_ranges(starts, counts)] = rows[mask]
            subpartitions.append((starts, counts, depths + depth_increment))
            starts = starts + counts
        starts, sizes, depths = np.concatenate(subpartitions, axis=1)
    return order


def compare_windows(
    data: np.ndarray, offsets: np.ndarray, anchors: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find windows that are duplicated within this bucket's segments, and those that may recur in another bucket.

    Two windows that start ``lookback`` bytes before their anchors are equal if the suffixes at the anchors share the
    rest of the window and the reversed prefixes share ``lookback`` bytes. In sorted order, each condition holds over
    a contiguous run. A run containing the bucket's first or last suffix may continue into an adjacent bucket, so one
    representative of each group of equal windows in it is marked as a *boundary* window. Returns the duplicate and
    boundary byte ranges as rows of (segment, start, end).
    """
    sizes = np.diff(offsets)
    max_anchor = int(anchors.max())
    padded = np.pad(data, window_size)
    anchor_positions = offsets[:-1] + anchors + window_size
    suffixes = sliding_window_view(padded, window_size)[anchor_positions] * (
        np.arange(window_size) < (sizes - anchors)[:, None]
    )
    suffix_ranks, suffix_lcp = _ranks_and_common_prefixes(suffixes)
    prefixes = sliding_window_view(padded, max_anchor + 1)[
        anchor_positions - max_anchor - 1, ::-1
    ]
    prefix_ranks, prefix_lcp = _ranks_and_common_prefixes(prefixes)

    is_duplicate, is_boundary = np.zeros((2, len(sizes), max_anchor + 1), bool)
    for lookback in range(max_anchor + 1):
        rows = np.flatnonzero(
            (lookback <= anchors) & (anchors - lookback + window_size <= sizes)
        )
        run_ids = np.cumsum(suffix_lcp < window_size - lookback)
        suffix_runs = run_ids[suffix_ranks[rows]]
        prefix_runs = np.cumsum(prefix_lcp < lookback)[prefix_ranks[rows]]
        _, first_idx, group_ids, group_sizes = np.unique(
            suffix_runs << 32 | prefix_runs, True, True, True
        )
        duplicate_rows = rows[group_sizes[group_ids] > 1]
        boundary_rows = rows[
            first_idx[
                (suffix_runs[first_idx] == run_ids[0])
                | (suffix_runs[first_idx] == run_ids[-1])
            ]
        ]
        is_duplicate[duplicate_rows, anchors[duplicate_rows] - lookback] = True
        is_boundary[boundary_rows, anchors[boundary_rows] - lookback] = True
    return _get_covered_byte_ranges(
        is_duplicate, window_size
    ), _get_covered_byte_ranges(is_boundary, window_size)


def _ranks_and_common_prefixes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and the LCP array, i.e. the prefix length each rank shares with the previous one."""
    order = multikey_quicksort(strings)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    strings = strings[order]
    is_mismatch = np.pad(
        strings[1:] != strings[:-1], ((1, 0), (0, 1)), constant_values=True
    )
    return ranks, is_mismatch.argmax(axis=1)


def _get_covered_byte_ranges(is_marked: np.ndarray, window_size: int) -> np.ndarray:
    """Return the (row, start, end) byte range covered by each run of marked windows."""
    rows, edges = np.nonzero(np.diff(is_marked, axis=1, prepend=False, append=False))
    return np.stack([rows[::2], edges[::2], edges[1::2] + window_size - 1], axis=1)

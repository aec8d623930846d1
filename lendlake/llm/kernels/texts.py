"""Vectorized helpers for batches of texts stored as one flat symbol array plus boundary offsets."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# Standard Fibonacci hashing multipliers (2**32 and 2**64 over the golden ratio, made odd), keyed by item size in bytes.
_GOLDEN_RATIO_MULTIPLIERS = {4: np.uint32(0x9E3779B1), 8: np.uint64(0x9E3779B97F4A7C15)}


class TokenizedTexts(NamedTuple):
    """Word tokens of a batch: ``starts`` and ``ends`` index into ``points``; ``offsets`` has each text's first word."""

    points: np.ndarray
    point_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the concatenated segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``sizes[i]`` consecutive integers beginning at each ``starts[i]``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_batch_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) bounds of batches whose total size, excluding the last element, is below ``limit``."""
    batch_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*batch_starts.tolist(), len(sizes)])


def segment_sum(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment. Empty segments sum to zero."""
    sums = np.zeros((len(sizes), *values.shape[1:]), values.dtype)
    sums[sizes > 0] = np.add.reduceat(values, sizes_to_offsets(sizes)[:-1][sizes > 0])
    return sums


def iter_text_chunks(
    texts: pa.Array, target_bytes: int = 1 << 18
) -> Iterator[pa.Array]:
    """Yield chunks of whole texts of about ``target_bytes``. A 64-byte overhead per text caps the rows per chunk."""
    for start, stop in iter_batch_bounds(
        pc.binary_length(texts).to_numpy() + 64, target_bytes
    ):
        yield texts[start:stop]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and offsets of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_lowercase_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase code points, one per original code point, and the offsets of the texts."""
    data, _ = to_byte_buffer(pc.utf8_lower(texts))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned integers."""
    mixed = values * _GOLDEN_RATIO_MULTIPLIERS[values.itemsize]
    mixed ^= mixed >> (4 * values.itemsize - 1)
    return mixed


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a 32-bit hash of every n-gram of ``length`` symbols, doubling the hashed length on each pass."""
    hashes = symbols.astype(np.uint32, copy=False)
    hashed_length = 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = mix_bits(hashes[:-step]) + hashes[step:]
        hashed_length += step
    return mix_bits(hashes)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase alphanumeric words and compute a 64-bit hash of each word."""
    code_points, point_offsets = to_lowercase_code_points(texts)
    code_points = np.insert(code_points, point_offsets[1:], SPACE)
    point_offsets = point_offsets + np.arange(len(point_offsets))
    in_word = np.char.isalnum(code_points.view("U1"))
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    position_char_keys = (
        concat_ranges(0, ends - starts) << 21 | code_points[in_word]
    ).view(np.uint64)
    hashes = segment_sum(mix_bits(mix_bits(position_char_keys)), ends - starts)
    return TokenizedTexts(
        code_points,
        point_offsets,
        starts,
        ends,
        hashes,
        np.searchsorted(starts, point_offsets),
    )

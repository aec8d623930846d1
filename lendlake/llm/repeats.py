"""Exact substring deduplication: remove every long repeated byte string, using a distributed sparse suffix array.

1. Each window of the minimum repeat length is assigned one of its suffixes as an anchor (``kernels/anchors.py``).
2. Suffixes with a unique prefix cannot match anything, so they are filtered out before any text is shuffled.
3. The rest are range-partitioned by prefix, with range boundaries that Spark determines by sampling. Equal suffixes
   are salted with a hash of their position, so a passage with a billion copies is spread over many buckets.
4. Each bucket is sorted with multikey quicksort, and adjacent suffixes are compared (``kernels/suffixes.py``).
5. Windows whose run of equal suffixes reaches a bucket boundary are compared across buckets: they are repartitioned by
   the bytes preceding their anchor, and the few that reach a boundary again are grouped by their full contents.

Hashes are only used to select and filter suffixes. Every repeat is verified on the actual bytes, and none is missed.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    isnull,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from lendlake.llm.kernels.anchors import iter_anchored_spans, anchor_gram_length
from lendlake.llm.kernels.suffixes import compare_windows
from lendlake.llm.kernels.texts import to_byte_buffer, iter_batch_bounds
from lendlake.llm.tables import (
    DOCUMENT_KEY_TYPE,
    document_key,
    text_or_empty,
    with_struct_fields,
    join_lookup_value,
)
from lendlake.operators.joins import skew_safe_join
from lendlake.sources.scratch import stage

# Sorting this many suffixes takes about 100 MB of memory when repeats are 400 bytes long.
SUFFIXES_PER_BUCKET = 30_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCATION_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, start bigint, end bigint, anchor bigint"
)
_LOCATION_COLUMNS = ["document", "start", "end", "anchor"]
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs at another position in the corpus.

    Adds ``removed``, the maximal removed spans as ``start`` and ``end`` byte offsets into the UTF-8 encoded ``text``,
    and ``kept``, the remaining bytes. A span boundary may fall inside a multi-byte character. All occurrences are
    removed, including the first and any that overlap, so no tie-breaking is needed. Matches never cross document
    boundaries. ``bucket_suffixes`` only controls task size.

    A null text is treated as empty, and ``doc_id`` may be null or non-unique. All rows are preserved; the text of a
    duplicate row counts as a repeat like any other. Existing ``kept`` and ``removed`` columns are overwritten.
    """
    if min_bytes < 2:
        raise ValueError("a repeat is at least two bytes long")
    texts = documents.select(
        document_key().alias("document"), _text_bytes().alias("bytes")
    )
    with _shuffle_cleanup_enabled(documents.sparkSession):
        spans = stage(
            _find_repeated_spans(
                texts.filter(length("bytes") >= min_bytes), min_bytes, bucket_suffixes
            )
        )
    joined, spans_col = join_lookup_value(documents, document_key(), spans, "left")
    remove_spans_udf = arrow_udf(
        _remove_spans, "kept binary, removed array<struct<start: bigint, end: bigint>>"
    ).asNondeterministic()
    joined = with_struct_fields(
        joined,
        remove_spans_udf(when(col(spans_col).isNotNull(), _text_bytes()), spans_col),
    )
    return joined.withColumn("kept", coalesce("kept", _text_bytes())).drop(spans_col)


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files once its result is staged, so they do not accumulate on disk."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _find_repeated_spans(
    texts: DataFrame, window: int, bucket_suffixes: int
) -> DataFrame:
    """Return the sorted, possibly overlapping ``spans`` of repeated text for each ``document`` that has any."""
    anchored = stage(
        texts.mapInArrow(
            partial(_emit_anchored_spans, window),
            f"{_LOCATION_SCHEMA}, lead_hash bigint",
        )
    )
    suffixes = anchored.dropna(subset="lead_hash")
    shared_prefixes = suffixes.groupBy("lead_hash").count().filter(col("count") > 1)
    candidates = skew_safe_join(
        suffixes, shared_prefixes, "lead_hash", how="left_semi"
    ).groupBy("document")
    # Range partitioning cannot split the identical suffixes of duplicate rows. Two copies suffice to detect the repeat.
    distinct_spans = collect_set(struct("start", "end", "anchor"))
    is_duplicate = count("*") > size(distinct_spans)
    capped_spans = when(is_duplicate, concat(distinct_spans, distinct_spans)).otherwise(
        distinct_spans
    )
    candidates = stage(
        candidates.agg(
            capped_spans.alias("stretches"), is_duplicate.alias("is_repeated")
        )
    )
    num_pending, has_duplicate_rows = candidates.agg(
        zeroifnull(F.sum(size("stretches"))), F.max("is_repeated")
    ).first()
    if has_duplicate_rows:
        texts = texts.dropDuplicates(["document"])

    spans = anchored.filter(isnull("lead_hash")).select("document", "start", "end")
    pending_spans = texts.join(candidates, "document").mapInArrow(
        _extract_span_bytes, f"{_LOCATION_SCHEMA}, bytes binary"
    )
    for is_reversed in (False, True):
        suffix_bytes = substr("bytes", col("anchor") + 1)
        salt = xxhash64("document", "start")
        buckets = pending_spans.repartitionByRange(
            max(math.ceil(num_pending / bucket_suffixes), 1), suffix_bytes, salt
        )
        compared = stage(
            buckets.mapInArrow(
                partial(_sort_bucket, window, is_reversed), pending_spans.schema
            )
        )
        spans = spans.union(compared.filter(isnull("bytes")).select(spans.columns))
        pending_spans = compared.dropna(subset="bytes")
        num_pending = pending_spans.count()

    spans = spans.union(_find_duplicate_windows(pending_spans, window))
    return spans.groupBy("document").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )


def _find_duplicate_windows(pending_spans: DataFrame, window: int) -> DataFrame:
    """Return the spans of windows that occur more than once.

    Each bucket emits at most one copy of each distinct window, which bounds the group sizes.
    """
    windows = pending_spans.withColumn(
        "shift", explode(sequence(lit(0), length("bytes") - window))
    )
    start = col("start") + col("shift")
    span = struct("document", start.alias("start"), (start + window).alias("end"))
    grouped = windows.groupBy(substring("bytes", col("shift") + 1, window)).agg(
        collect_list(span).alias("spans")
    )
    return grouped.filter(size("spans") > 1).select(inline("spans"))


def _emit_anchored_spans(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each anchored span with its prefix hash, ``lead_hash``, which is null if it is already known to repeat."""
    for batch in batches:
        data, offsets = to_byte_buffer(batch["bytes"])
        for chunk_start, chunk_end in iter_batch_bounds(np.diff(offsets), 1 << 21):
            chunk_offsets = offsets[chunk_start : chunk_end + 1]
            if blocks := list(
                iter_anchored_spans(
                    data[chunk_offsets[0] : chunk_offsets[-1]],
                    chunk_offsets - chunk_offsets[0],
                    window,
                )
            ):
                text_idx, start, end, anchor, prefix_hash, is_periodic = map(
                    np.concatenate, zip(*blocks, strict=True)
                )
                columns = [
                    batch["document"].take(chunk_start + text_idx),
                    start,
                    end,
                    anchor,
                ]
                yield pa.record_batch(
                    [*columns, pa.array(prefix_hash, mask=is_periodic)],
                    [*_LOCATION_COLUMNS, "lead_hash"],
                )


def _extract_span_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice the candidate spans out of their texts. A Spark expression would copy the whole text for each span."""
    for batch in batches:
        data, offsets = to_byte_buffer(batch["bytes"])
        parent_indices, candidates = (
            batch["stretches"].value_parent_indices().to_numpy(),
            batch["stretches"].flatten(),
        )
        for chunk_start in range(0, len(candidates), 10_000):
            chunk = slice(chunk_start, chunk_start + 10_000)
            text_idx, (start, end, anchor) = parent_indices[chunk], (
                field.to_numpy() for field in candidates[chunk].flatten()
            )
            span_bytes = [
                data[low:high].tobytes()
                for low, high in zip(offsets[text_idx] + start, offsets[text_idx] + end)
            ]
            columns = [
                batch["document"].take(text_idx),
                start,
                end,
                anchor,
                pa.array(span_bytes, pa.binary()),
            ]
            yield pa.record_batch(columns, [*_LOCATION_COLUMNS, "bytes"])


def _sort_bucket(
    window: int, is_reversed: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans that repeat within a bucket, with null bytes, then the unresolved spans, with reversed bytes."""
    if not (batches := list(batches)):
        return
    bucket = pa.concat_batches(batches)
    data, offsets = to_byte_buffer(bucket["bytes"])
    starts, ends, anchors = (bucket[name].to_numpy() for name in _LOCATION_COLUMNS[1:])

    def to_record_batch(spans: np.ndarray, span_bytes: list) -> pa.RecordBatch:
        row, low, high = spans.T
        start = ends[row] - high if is_reversed else starts[row] + low
        reversed_anchor = high - anchors[row] - anchor_gram_length(window)
        columns = [
            bucket["document"].take(row),
            start,
            start + high - low,
            reversed_anchor,
        ]
        return pa.record_batch(
            [*columns, pa.array(span_bytes, pa.binary())], bucket.schema.names
        )

    repeated, unresolved = compare_windows(data, offsets, anchors, window)
    yield to_record_batch(repeated, [None] * len(repeated))
    yield to_record_batch(
        unresolved,
        [
            data[offsets[row] :][low:high][::-1].tobytes()
            for row, low, high in unresolved
        ],
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge the sorted ``spans`` and remove them from each text.

    Returns the remaining bytes, which are null for a null text, and the merged spans.
    """
    starts, ends = (field.to_numpy() for field in spans.values.flatten())
    offsets = spans.offsets.to_numpy()
    kept = [None] * len(texts)
    removed = [[]] * len(texts)
    for row in np.flatnonzero(np.diff(offsets)).tolist():
        row_slice = slice(offsets[row], offsets[row + 1])
        text, start, max_end = (
            texts[row].as_py(),
            starts[row_slice],
            np.maximum.accumulate(ends[row_slice]),
        )
        has_gap = start[1:] > max_end[:-1]
        start, end = (
            start[np.append(True, has_gap)].tolist(),
            max_end[np.append(has_gap, True)].tolist(),
        )
        kept[row] = b"".join(
            text[low:high]
            for low, high in zip([0, *end], [*start, len(text)], strict=True)
        )
        removed[row] = list(zip(start, end, strict=True))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, _SPANS_TYPE)],
        ["kept", "removed"],
    )

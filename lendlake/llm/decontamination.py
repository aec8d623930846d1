"""Detect benchmark contamination: documents containing an exact or approximate match of a benchmark passage."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, floor, length

from lendlake.llm.kernels.qgrams import PassageIndex, MatchTolerance
from lendlake.llm.tables import map_text_chunks, valid_utf8_text
from lendlake.operators.running import with_running_aggregates, running_sum
from lendlake.sources.scratch import stage_sequentially

# The index for a block of this size takes about 140 MB. Tasks only receive one block's index at a time.
BLOCK_CHARS = 4_000_000

_LEAKS_TYPE = "array<struct<item_id: bigint, edits: bigint, ends_at: bigint>>"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items with a passage found in ``text`` within ``tolerance``.

    The full text is searched, and a passage may start anywhere in its item. Matching ignores case and collapses
    whitespace. Each leak contains the ``item_id``, the minimum edit distance over the item's passages (``edits``),
    and the character offset where the first best match ends (``ends_at``). That match is extended for as long as
    passages keep matching at the same distance. Leaks are sorted by item id.

    The documents are not shuffled. A benchmark longer than ``block_chars`` is split into blocks, with one pass
    over the documents per block; this does not affect the result.

    Null and empty texts never match on either side, and an empty benchmark produces no leaks. Benchmark items are
    deduplicated, and items without an id are reported with a null id. All document rows are kept, including
    duplicates, and an existing ``leaks`` column is overwritten.
    """
    passage_lengths = np.arange(tolerance.min_chars, 2 * tolerance.passage_chars)
    if (
        not 0 < tolerance.min_chars <= tolerance.passage_chars
        or tolerance.shared_grams(passage_lengths).min() < 1
    ):
        raise ValueError(
            f"a copy might share no q-gram with its passage under {tolerance}; lower gram_chars"
        )

    documents = documents.withColumn("leaks", array().cast(_LEAKS_TYPE))
    searches = [
        partial(_append_block_leaks, block, tolerance)
        for block in _split_benchmark(benchmark, block_chars)
    ]
    if not searches:
        return documents
    # Materialize between blocks so that a task never holds more than one index in memory.
    *earlier_searches, final_search = searches
    return final_search(stage_sequentially(documents, earlier_searches))


def _split_benchmark(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    """Deduplicate the items and split them, in order, into blocks of about ``block_chars``, keeping items whole."""
    items = benchmark.select(
        col("item_id").cast("bigint"), valid_utf8_text().alias("text")
    ).distinct()
    items = with_running_aggregates(
        items, [], ["item_id", "text"], chars=running_sum(length("text"))
    )
    items = items.withColumn(
        "block", floor((col("chars") - length("text")) / block_chars)
    )
    block_ids = sorted(items.select("block").distinct().collect())
    return [
        items.filter(col("block") == block_id).select("item_id", "text")
        for (block_id,) in block_ids
    ]


def _append_block_leaks(
    block: DataFrame, tolerance: MatchTolerance, documents: DataFrame
) -> DataFrame:
    items = block.toArrow().sort_by(
        [("item_id", "ascending"), ("text", "ascending")], null_placement="at_start"
    )
    index = PassageIndex(items["text"].combine_chunks(), tolerance)
    block_leaks = map_text_chunks(
        partial(_find_leaks, index, items["item_id"].combine_chunks()),
        _LEAKS_TYPE,
        chunk_bytes=1 << 20,
    )
    return documents.withColumn("leaks", concat("leaks", block_leaks))


def _find_leaks(index: PassageIndex, item_ids: pa.Array, texts: pa.Array) -> pa.Array:
    text_idx, item_idx, edits, ends_at = index.search(texts).T
    leaks = pa.StructArray.from_arrays(
        [item_ids.take(item_idx), edits, ends_at], ["item_id", "edits", "ends_at"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), leaks
    )

"""Exact top-k inner product search over a pivot-distance index (Jagadish et al., TODS 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Sorted by this key, the vectors form annuli
around each pivot, and the triangle inequality gives an upper bound on the score of any vector in an annulus. A query
first searches its home cell, and is then routed only to the annuli whose bound is at least its k-th best score.

When the bounds prune little, every query visits nearly every cell. Cells are therefore grouped into task-sized
partitions (``shelves``), and a query is sent once to each partition that contains a candidate cell.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lendlake.llm.kernels.annuli import (
    Annuli,
    to_padded_matrix,
    pairwise_distances,
    fit_pivots,
    search_cell,
)
from lendlake.operators.grouping import union_by_name
from lendlake.operators.running import ranked
from lendlake.sources.scratch import stage

VECTORS_PER_CELL = 4096
QUERIES_PER_BLOCK = 1024

# Limits on the data shipped to every task: the pivots, and a directory of 40 bytes per cell.
MAX_PIVOTS = 1024
MAX_CELLS = 1_000_000
# Approximate per-task limit on vector components (64 MB), applied separately to indexed vectors and to queries.
TASK_COMPONENTS = 1 << 23

_SAMPLE_PER_PIVOT = 32
_BOUNDS_BATCH_SIZE = 1 << 22
_QUERIES_TYPE = "array<struct<query_id: bigint, vector: array<bigint>, floor: bigint>>"
_MIN_SCORE = -(2**63)


class PivotIndex(NamedTuple):
    """Pivot-distance index. ``cells`` has a row per annulus with its sorted ``members``; ``directory`` has its bounds."""

    pivots: np.ndarray
    cell_ids: np.ndarray
    directory: Annuli
    cells: DataFrame
    vector_count: int


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Multiply each component by ``scale`` and round down. Null, non-finite and bigint-overflowing values become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def build_index(
    vectors: DataFrame, cell_vectors: int = VECTORS_PER_CELL, seed: int = 0
) -> PivotIndex:
    """Build an index from the ``vec_id`` and integer ``vector`` columns; other columns are ignored.

    Up to 1024 pivots are fitted on a sample of 32 vectors per pivot. The pivots and ``cell_vectors`` affect search
    performance but never the results.

    A row is dropped if its id, its vector or any component is null, or if its scores could overflow a bigint. Rows are
    deduplicated by id, keeping the smallest vector. Shorter vectors, including empty ones, are zero-padded.
    """
    vectors = stage(_clean_vectors(vectors))
    num_vectors, dim = vectors.agg(
        count("*"), greatest(F.max(F.size("vector")), lit(1))
    ).first()
    num_pivots = min(math.isqrt(num_vectors) // 4 + 1, MAX_PIVOTS)
    sample_size = _SAMPLE_PER_PIVOT * num_pivots
    sample_hash = xxhash64(lit(seed), "vec_id")
    # Without the filter, every partition would send a full sample to the single task that applies the limit.
    sample = (
        vectors.filter((sample_hash / 2.0**64 + 0.5) * num_vectors <= 2 * sample_size)
        .orderBy(sample_hash)
        .limit(sample_size)
        .toArrow()
    )
    pivots = fit_pivots(
        to_padded_matrix(sample["vector"].combine_chunks(), dim), num_pivots
    )

    def compute_index_keys(batch: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(batch, dim)
        distances = pairwise_distances(matrix, pivots)
        columns = [
            distances.argmin(axis=1),
            distances.min(axis=1),
            np.linalg.norm(matrix, axis=1),
        ]
        return pa.StructArray.from_arrays(columns, ["pivot", "distance", "norm"])

    key = arrow_udf(compute_index_keys, "pivot bigint, distance double, norm double")(
        "vector"
    )
    keyed = vectors.withColumn("key", key).select("vec_id", "vector", "key.*")
    ordered = ranked(keyed, ["pivot"], ["distance", "vec_id"], "place")
    annulus_idx = floor(
        (col("place") - 1) / max(cell_vectors, math.ceil(num_vectors / MAX_CELLS))
    )
    cells = stage(
        ordered.groupBy(
            (annulus_idx * MAX_PIVOTS + col("pivot")).alias("cell"), "pivot"
        ).agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("norm").alias("longest"),
            sort_array(collect_list(struct("distance", "vec_id", "vector"))).alias(
                "members"
            ),
        )
    )
    cell_ids, *directory = (
        column.to_numpy()
        for column in cells.select("cell", *Annuli._fields).toArrow().columns
    )
    return PivotIndex(pivots, cell_ids, Annuli(*directory), cells, num_vectors)


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int = 10,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``vector`` columns and is cleaned as in ``build_index``. A query never matches its
    own id, and ties are broken by the smaller id. Queries are processed in blocks of ``block_queries``, so there is no
    limit on their number.
    """
    queries = stage(_clean_vectors(queries).withColumnRenamed("vec_id", "query_id"))
    num_queries = queries.count()
    vectors_per_task = max(TASK_COMPONENTS // index.pivots.shape[1], 1)
    num_blocks, num_replicas = (
        max(math.ceil(num_queries / size), 1)
        for size in (block_queries, vectors_per_task)
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    shelves = max(
        math.ceil(index.vector_count / vectors_per_task),
        min(parallelism, len(index.cell_ids)),
        1,
    )
    # Each replica (the "lane" column) has its own copy of every index partition and serves a subset of the query blocks.
    replica_id = explode(sequence(lit(0), lit(num_replicas - 1))).alias("lane")
    replicated_cells = index.cells.select(
        _assign_partition(col("cell"), shelves).alias("shelf"),
        replica_id,
        "cell",
        "members",
    )

    def assign_block(query_id: Column) -> Column:
        return pmod(F.hash(query_id), lit(num_blocks))

    def run_search_pass(query_df: DataFrame, home_only: bool) -> DataFrame:
        shared_args = (index.pivots, index.cell_ids, index.directory, home_only)
        routed_queries = (
            query_df.repartitionById(num_blocks, assign_block(col("query_id")))
            .mapInArrow(
                partial(_route, *shared_args, shelves, block_queries),
                f"shelf bigint, queries {_QUERIES_TYPE}",
            )
            .withColumn(
                "lane", assign_block(col("queries")[0]["query_id"]) % num_replicas
            )
        )
        # Avoid a join: Spark would estimate the routed queries to be as small as the input queries and broadcast them.
        return (
            union_by_name([replicated_cells, routed_queries])
            .repartitionById(
                num_replicas * shelves,
                (col("lane") * shelves + col("shelf")).cast("int"),
            )
            .sortWithinPartitions(isnull("cell"))
            .select("cell", "members", "queries")
            .mapInArrow(
                partial(_search_partition, *shared_args, k),
                "query_id bigint, vec_id bigint, score bigint",
            )
        )

    home_hits = run_search_pass(
        queries.withColumn("floor", lit(_MIN_SCORE)), home_only=True
    )
    thresholds = home_hits.groupBy("query_id").agg(
        when(count("*") >= k, F.min("score")).alias("floor")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        run_search_pass(
            queries.join(thresholds, "query_id", "left").fillna({"floor": _MIN_SCORE}),
            home_only=False,
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    non_null = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        non_null.filter(squared_norm < 2.0**62)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _assign_partition(
    cell_id: Column | np.ndarray, shelves: int
) -> Column | np.ndarray:
    """Assign cells to partitions round-robin over both pivots and annuli, so a dense pivot does not cause skew."""
    pivot = cell_id % MAX_PIVOTS
    return (pivot + (cell_id - pivot) / MAX_PIVOTS) % shelves


def _iter_candidate_cells(
    pivots: np.ndarray,
    directory: Annuli,
    home_only: bool,
    cell_indices: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (directory index, query mask) for each of ``cell_indices`` that at least one query must search."""
    home_cells = directory.homes(queries, pivots) if home_only else None
    chunk_size = max(_BOUNDS_BATCH_SIZE // queries.size, 1)
    for start in range(0, len(cell_indices), chunk_size):
        chunk = cell_indices[start : start + chunk_size]
        if home_only:
            query_masks = chunk[:, None] == home_cells
        else:
            query_masks = (
                Annuli(*(column[chunk] for column in directory))
                .bounds(queries, pivots)
                .T
                >= thresholds
            )
        is_candidate = query_masks.any(axis=1)
        yield from zip(
            chunk[is_candidate].tolist(), query_masks[is_candidate], strict=True
        )


def _route(
    pivots: np.ndarray,
    cell_ids: np.ndarray,
    directory: Annuli,
    home_only: bool,
    shelves: int,
    block_queries: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each query block and index partition, yield the queries that have a candidate cell in that partition."""
    partition_ids = _assign_partition(cell_ids, shelves).astype(np.int64)
    partition_order = np.argsort(partition_ids)
    for batch in batches if len(cell_ids) else ():
        for start in range(0, batch.num_rows, block_queries):
            block = batch[start : start + block_queries]
            matrix = to_padded_matrix(block["vector"], pivots.shape[1])
            thresholds = block["floor"].to_numpy()
            candidates = _iter_candidate_cells(
                pivots, directory, home_only, partition_order, matrix, thresholds
            )
            for partition_id, group in groupby(
                candidates, lambda candidate: partition_ids[candidate[0]]
            ):
                routed_queries = block.to_struct_array().filter(
                    reduce(np.logical_or, (mask for _, mask in group))
                )
                queries = pa.ListArray.from_arrays(
                    [0, len(routed_queries)], routed_queries
                )
                yield pa.record_batch(
                    [pa.array([partition_id]), queries], ["shelf", "queries"]
                )


def _search_partition(
    pivots: np.ndarray,
    cell_ids: np.ndarray,
    directory: Annuli,
    home_only: bool,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer the partition's cells, which must arrive first, then search them for each query block that follows."""
    dim = pivots.shape[1]
    id_order = np.argsort(cell_ids)
    cells = {}
    for cell_id, members, queries in chain.from_iterable(
        zip(*batch.columns, strict=True) for batch in batches
    ):
        if cell_id.is_valid:
            cell_idx = id_order[
                np.searchsorted(cell_ids, cell_id.as_py(), sorter=id_order)
            ]
            radii, ids, vectors = members.values.flatten()
            cells[cell_idx] = (
                pivots[directory.pivot[cell_idx]],
                radii.to_numpy(),
                ids.to_numpy(),
                to_padded_matrix(vectors, dim),
            )
            continue
        ids, vectors, thresholds = queries.values.flatten()
        ids = ids.to_numpy()
        matrix = to_padded_matrix(vectors, dim)
        thresholds = thresholds.to_numpy()
        for cell_idx, mask in _iter_candidate_cells(
            pivots, directory, home_only, np.array(list(cells)), matrix, thresholds
        ):
            hits = search_cell(
                *cells[cell_idx], ids[mask], matrix[mask], thresholds[mask], k
            )
            yield pa.record_batch(list(hits), ["query_id", "vec_id", "score"])

"""Tests that pivot-distance index search matches brute-force search."""

import tracemalloc
from importlib import import_module

import numpy as np
import pytest
from duckdb import connect
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from lendlake.llm import build_index, jobs, quantize, search
from lendlake.llm.kernels.annuli import fit_pivots
from lendlake.sources.scratch import stage
from tests.llm.support import with_clashing_columns
from tests.support.spark import (
    get_shuffle_write_bytes,
    physical_plan,
    settings,
    collect_tuples,
)

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate((vectors @ vectors[query_id]).tolist())
        )
        ranked = [(vec_id, -score) for score, vec_id in ranked if vec_id != query_id][
            :k
        ]
        results += [(query_id, rank, *hit) for rank, hit in enumerate(ranked, 1)]
    return results


def clustered(random: np.random.Generator) -> np.ndarray:
    return random.integers(-1000, 1000, (12, 8)).repeat(250, axis=0) + random.integers(
        -40, 40, (3000, 8)
    )


def tied(random: np.random.Generator) -> np.ndarray:
    return np.where(
        random.random((3000, 1)) < 0.4, [1, 1, 0], random.integers(-1, 2, (3000, 3))
    )


def of_all_lengths(random: np.random.Generator) -> np.ndarray:
    return (
        random.integers(-9, 10, (3000, 5)) * 10 ** random.integers(0, 8, (3000, 1)) + 1
    )


@pytest.mark.parametrize(
    ("make", "cell_vectors"), [(clustered, 50), (tied, 700), (of_all_lengths, 4096)]
)
def test_search_matches_brute_force(spark, make, cell_vectors):
    matrix = make(np.random.default_rng(0))
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    result_df = search(
        build_index(vectors_df, cell_vectors),
        vectors_df.filter("vec_id % 20 = 0"),
        block_queries=40,
    )
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(
        matrix, range(0, 3000, 20), 10
    )


def test_bounds_prune_most_cells_for_clustered_vectors(spark):
    matrix = clustered(np.random.default_rng(0))
    index = build_index(
        spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA),
        cell_vectors=50,
    )
    tenth_best_scores = np.sort(matrix[::20] @ matrix.T, axis=1)[:, [-11]]
    assert index.cells.agg(F.sum(size("members")), F.max(size("members"))).first() == (
        3000,
        50,
    )
    assert (
        index.directory.bounds(matrix[::20], index.pivots) >= tenth_best_scores
    ).mean() < 0.25


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_queries_probing_all_cells_are_not_broadcast_or_replicated_per_cell(
    spark, broadcast_limit
):
    matrix = np.random.default_rng(0).integers(-200, 200, (3000, 64))
    vectors_df = stage(
        spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    )
    index = build_index(vectors_df, cell_vectors=10)
    bytes_before = get_shuffle_write_bytes(spark)
    # Replicating the 150 queries to each of the 300 cells would take 25 MB.
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.maxBroadcastTableSize": "8m",
    }
    with settings(spark, limits):
        result_df = search(index, vectors_df.filter("vec_id % 20 = 0"))
        assert sorted(collect_tuples(result_df)) == brute_force_top_k(
            matrix, range(0, 3000, 20), 10
        )
    assert "BroadcastHashJoin [cell" not in physical_plan(result_df)
    assert (
        get_shuffle_write_bytes(spark) - bytes_before
        < 2_500_000 + 50_000 * spark.sparkContext.defaultParallelism
    )


def test_search_split_across_tasks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(
        import_module("lendlake.llm.search"), "TASK_COMPONENTS", 3 * 300
    )
    matrix = tied(np.random.default_rng(0))
    vectors_df = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    result_df = search(
        build_index(vectors_df, 100),
        vectors_df.filter("vec_id % 8 = 0"),
        block_queries=100,
    )
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(
        matrix, range(0, 3000, 8), 10
    )


def test_fitting_max_pivots_uses_bounded_memory():
    sample = np.random.default_rng(0).integers(-200, 200, (32 * 1024, 8))
    tracemalloc.start()
    try:
        pivots, (_, peak_bytes) = (
            fit_pivots(sample, 1024),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert len(pivots) == 1024 and peak_bytes < 50_000_000


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (8, [1e30]),
        (None, [1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
    )
    vectors_df = with_clashing_columns(
        embeddings_df.withColumn("vector", quantize("embedding"))
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id not in (1, 2, 3)")
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 1, 1024 * 512),
        (0, 2, 2, 0),
        (0, 3, 3, -1024),
    ]


def test_empty_index_or_empty_queries_return_no_rows(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    vectors_df = spark.createDataFrame([(1, [1]), (2, [2])], VECTORS_SCHEMA)
    assert (
        search(build_index(empty_df), vectors_df).count()
        == search(build_index(vectors_df), empty_df).count()
        == 0
    )


def test_top_inner_products_matches_sql_definition_on_sample_embeddings(spark, export):
    with connect() as connection:
        connection.read_parquet(
            str(export("sf0.1") / "embeddings.parquet")
        ).create_view("embeddings")
        expected = connection.sql(jobs.TOP_INNER_PRODUCTS_SQL).fetchall()
    assert expected and sorted(
        collect_tuples(jobs.top_inner_products(spark, export("sf0.1")))
    ) == sorted(expected)

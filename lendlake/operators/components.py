"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lendlake.operators.joins import skew_safe_join
from lendlake.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has a neighbour with a representative node of its ``component``.

    ``edges`` has two bigint columns. Each iteration draws a new pseudo-random order and maps every node to the
    minimum of itself and its neighbours. On average this shrinks the graph by a constant factor regardless of its
    shape, so even a long chain needs only a logarithmic number of iterations. The loop ends when no edges remain.
    """
    graph = stage(_deduplicate_edges(edges))
    leader_mappings = []
    while not graph.isEmpty():
        leader_mappings.append(_select_leaders(graph, seed=len(leader_mappings)))
        graph = stage(_deduplicate_edges(_relabel_edges(graph, leader_mappings[-1])))

    labels = graph.toDF("node", "component")
    for mapping in reversed(leader_mappings):
        joined = skew_safe_join(
            mapping, labels.withColumnRenamed("node", "leader"), "leader", how="left"
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges as ``low`` and ``high``, excluding self-loops."""
    ordered = edges.select(
        least(*edges.columns).alias("low"), greatest(*edges.columns).alias("high")
    )
    return ordered.filter(col("low") < col("high")).distinct()


def _select_leaders(graph: DataFrame, seed: int) -> DataFrame:
    # For a fixed seed this hash is collision-free on bigints, so the order has no ties.
    low_sorts_first = xxhash64(lit(seed), "low") < xxhash64(lit(seed), "high")
    candidates = graph.select(
        explode(array("low", "high")).alias("node"),
        when(low_sorts_first, col("low")).otherwise(col("high")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        min_by("offer", xxhash64(lit(seed), "offer")).alias("leader")
    )


def _relabel_edges(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("low", "high"):
        graph = skew_safe_join(
            graph, leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint
        )
    return graph.select("low_leader", "high_leader")

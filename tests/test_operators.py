"""Tests that compare the DataFrame operators with plain Python, using groups that span multiple tasks."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from lendlake.operators.components import connected_components
from lendlake.operators.cooccurrence import find_frequent_pairs
from lendlake.operators.expansion import explode_range
from lendlake.operators.intervals import (
    find_overlapping_pairs,
    count_active_spans,
    with_next_event_time,
)
from lendlake.operators.running import (
    running_min,
    ranked,
    with_running_aggregates,
    running_sum,
    with_sequential_ids,
)
from tests.support.spark import get_shuffle_write_bytes, make_int_df, collect_tuples


@pytest.fixture
def dice():
    return random.Random(7)


def random_skewed_key(rng):
    return rng.choice([5, 5, 5, 5, None, rng.randrange(10)])


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_running_aggregates_accumulate_across_partitions(request, dice, session):
    rows = [
        (random_skewed_key(dice), step, dice.choice([None, dice.randint(-9, 9)]))
        for step in range(300)
    ]
    expected, values_by_key = [], defaultdict(list)
    for key, step, value in rows:
        values_by_key[key] += [] if value is None else [value]
        expected.append(
            (
                step,
                sum(values_by_key[key]) if values_by_key[key] else None,
                min(values_by_key[key], default=None),
            )
        )

    input_df = make_int_df(request.getfixturevalue(session), "key step value", rows)
    result_df = with_running_aggregates(
        input_df,
        ["key"],
        ["step"],
        total=running_sum("value"),
        least=running_min("value"),
    )
    assert sorted(collect_tuples(result_df, "step", "total", "least")) == expected


def test_hot_key_is_ranked_across_multiple_tasks(cluster):
    ranked_df = ranked(
        cluster.range(3000).withColumn("book", lit(1)), ["book"], [desc("id")], "place"
    )
    assert ranked_df.filter(col("id") + col("place") != 3000).isEmpty()
    slices_df = (
        cluster.read.schema("_slice int, id bigint")
        .parquet(*ranked_df.inputFiles())
        .dropna()
    )
    assert slices_df.groupBy("_slice").count().agg(F.max("count")).first()[0] < 1500


def test_sequential_ids_are_independent_of_partitioning(cluster):
    for num_partitions in (1, 7):
        input_df = cluster.range(0, 300, 3, num_partitions)
        assert sorted(
            collect_tuples(with_sequential_ids(input_df, ["id"], "new", lit(2**40)))
        ) == [(3 * n, 2**40 + n + 1) for n in range(100)]


def test_explode_range_emits_every_value_across_blocks(spark):
    ranges_df = make_int_df(
        spark, "first last", [(1, 10), (4, 4), (5, 4), (-2, 1), (3, None)]
    )
    result_df = explode_range(ranges_df, col("first"), col("last"), "number", block=3)
    assert Counter(collect_tuples(result_df, "number")) == Counter(
        (n,) for n in [*range(1, 11), 4, *range(-2, 2)]
    )


def test_next_event_time_is_strictly_later(cluster, dice):
    points = [
        (point_id, dice.choice([1, 1, 2, 3]), dice.randrange(30))
        for point_id in range(150)
    ]
    events = [(dice.choice([1, 1, 2]), dice.randrange(25)) for _ in range(20)]
    input_dfs = make_int_df(cluster, "id key time", points), make_int_df(
        cluster, "key time", events
    )
    result_df = with_next_event_time(
        *input_dfs, "key", "time", tiebreak="id", name="next"
    )
    assert sorted(collect_tuples(result_df, "id", "next")) == [
        (
            point_id,
            min(
                (
                    event_time
                    for event_key, event_time in events
                    if event_key == key and event_time > time
                ),
                default=None,
            ),
        )
        for point_id, key, time in points
    ]


def test_active_spans_include_start_and_exclude_end(cluster, dice):
    points = [
        (point_id, dice.choice([1, 1, 2, 3]), dice.randrange(30))
        for point_id in range(150)
    ]
    spans = [
        (dice.choice([1, 1, 2]), dice.randrange(30), dice.choice([None, *range(30)]))
        for _ in range(80)
    ]
    input_dfs = make_int_df(cluster, "id key time", points), make_int_df(
        cluster, "key start end", spans
    )
    result_df = count_active_spans(*input_dfs, "key", "time", tiebreak="id")
    assert sorted(
        collect_tuples(result_df.filter("change is null"), "id", "active")
    ) == [
        (
            point_id,
            sum(
                span_key == key and start <= time and (end is None or time < end)
                for span_key, start, end in spans
            ),
        )
        for point_id, key, time in points
    ]


@pytest.mark.parametrize("window_rows", [20, 1000])
def test_finds_all_overlapping_pairs(cluster, dice, window_rows):
    starts = [
        (random_skewed_key(dice) or 0, span_id, dice.randrange(400))
        for span_id in range(150)
    ]
    spans = [
        (key, span_id, start, start + dice.choice([1, 2, 3, 40]))
        for key, span_id, start in starts
    ]
    candidate_pairs = [
        (left[0], left[1], right[1], max(left[2], right[2]), min(left[3], right[3]))
        for left, right in combinations(spans, 2)
        if left[0] == right[0]
    ]
    result_df = find_overlapping_pairs(
        make_int_df(cluster, "key id start end", spans), "key", window_rows
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        pair for pair in candidate_pairs if pair[3] < pair[4]
    )


@pytest.mark.parametrize("minimum", [1, 3, 5])
def test_frequent_pair_counts_are_exact_for_large_baskets(spark, dice, minimum):
    sizes = [38, 30, 30, 25, *(dice.randint(1, 6) for _ in range(60))]
    baskets = [sorted(dice.sample(range(40), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    entries = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = find_frequent_pairs(
        make_int_df(spark, "basket item", entries + entries[:50]), minimum, tile_items=8
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= minimum
    ]
    assert sorted(collect_tuples(result_df, "first", "second", "shared")) == sorted(
        expected
    )


def test_basket_with_all_items_does_not_cause_pair_explosion(spark):
    large_basket_df = spark.range(200_000).select(
        lit(-1).cast("bigint").alias("basket"), col("id").alias("item")
    )
    small_baskets_df = make_int_df(
        spark, "basket item", [(1, 10), (1, 11), (2, 10), (2, 11), (3, 10), (3, 12)]
    )
    assert collect_tuples(
        find_frequent_pairs(large_basket_df.union(small_baskets_df), 3),
        "first",
        "second",
        "shared",
    ) == [(10, 11, 3)]


def test_tiling_heavily_pruned_basket_keeps_shuffle_small(spark):
    # Baskets 0 and 1 contain the same 20,000 items; basket 2 shares only the last 300 of them.
    entries_df = spark.range(60_000).selectExpr(
        "id % 3 as basket", "id div 3 + if(id % 3 = 2, 19700, 0) as item"
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert find_frequent_pairs(entries_df, 3, tile_items=8).count() == 300 * 299 // 2
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 3_000_000


def test_connected_components_handles_long_chains(spark, dice):
    chain = dice.sample(range(1000), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((-1, leaf) for leaf in range(-60, -1)),
        (5000, 5000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(make_int_df(spark, "one other", edges))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(range(-60, 0)),
        set(chain),
    ]

"""Tests for data mixing: token budgets checked against hand-computed values, and document selection."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendlake.llm import Level, jobs, mix, plan_mix, recipe
from tests.llm.support import with_clashing_columns
from tests.support.spark import physical_plan, collect_tuples

LEVELS = [Level("lang", {"en": 1, "de": 1}, default=0), Level("source", {"a": 3})]


@pytest.fixture(scope="module")
def documents(spark):
    """Create documents of ten words each."""
    sizes = {
        ("en", "a"): 10,
        ("en", "b"): 100,
        ("de", "a"): 200,
        ("de", None): 200,
        ("xx", "a"): 50,
    }
    leaves = [leaf for leaf, size in sizes.items() for _ in range(size)]
    rows = [(doc_id, f"w{doc_id} " * 10, *leaf) for doc_id, leaf in enumerate(leaves)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string"
    )


def get_leaf_budgets(plan) -> list[int]:
    budget_by_leaf = {
        tuple(leaf): budget for leaf, budget in collect_tuples(plan, "leaf", "budget")
    }
    return [
        budget_by_leaf[leaf]
        for leaf in [("en", "a"), ("en", "b"), ("de", "a"), ("de", None), ("xx", "a")]
    ]


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        pytest.param(400, [150, 50, 150, 50, 0], id="no shortage"),
        pytest.param(
            2000, [200, 800, 750, 250, 0], id="the sibling takes the shortage"
        ),
        pytest.param(6200, [200, 2000, 3000, 1000, 0], id="then the parent's sibling"),
        pytest.param(10**6, [200, 2000, 4000, 4000, 0], id="all run short"),
    ],
)
def test_reallocates_shortfall_to_nearest_nodes_in_hierarchy(
    documents, total, expected
):
    assert get_leaf_budgets(plan_mix(documents, LEVELS, total)) == expected


def test_path_weight_takes_precedence_and_integer_budgets_sum_to_total(documents):
    levels = [LEVELS[0], Level("source", {"a": 2, ("de", None): 4})]
    budgets = get_leaf_budgets(plan_mix(documents, levels, 200))
    assert sum(budgets) == 200 and budgets == pytest.approx(
        [66.7, 33.3, 33.3, 66.7, 0], abs=1
    )


@pytest.mark.parametrize(("total", "expected"), [(None, 5600), (400, 400)])
def test_allocates_total_budget_without_cross_join(documents, total, expected):
    plan = plan_mix(documents, LEVELS, total)
    assert "NestedLoop" not in physical_plan(plan) and "Cartesian" not in physical_plan(
        plan
    )
    assert sum(get_leaf_budgets(plan)) == expected


def test_each_leaf_yields_full_epochs_then_partial_epoch(cluster, documents):
    mixed = mix(documents, LEVELS, 6200)
    assert Counter(collect_tuples(mixed, "lang", "source", "epoch")) == {
        **{
            ("en", source, epoch): size
            for source, size in [("a", 10), ("b", 100)]
            for epoch in (0, 1)
        },
        **{("de", "a", 0): 200, ("de", "a", 1): 100, ("de", None, 0): 100},
    }
    assert mixed.select("doc_id", "epoch").distinct().count() == 620
    assert "Python" not in physical_plan(mixed)


def test_order_depends_only_on_seed_and_larger_budget_selects_superset(documents):
    def select_documents(df, total, seed):
        return set(collect_tuples(mix(df, LEVELS, total, seed=seed), "doc_id", "epoch"))

    small_selection = select_documents(documents, 400, seed=1)
    assert small_selection < select_documents(documents.repartition(5), 2000, seed=1)
    assert small_selection != select_documents(documents, 400, seed=2)


def test_handles_null_texts_and_duplicate_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, None, "x"),
        (2, "", "hollow"),
        (3, "c " * 500_000, "long"),
    ]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix(documents, [Level("source")], max_epochs=1)
    assert Counter(collect_tuples(mixed, "doc_id")) == {(1,): 2, (None,): 1, (3,): 1}


@pytest.mark.parametrize("total", [1504, 4496])
def test_fills_budget_when_cutoff_falls_within_duplicate_rows(cluster, total):
    rows = [(doc_id, f"w{doc_id} " * 10, "x") for doc_id in [*range(100), *[100] * 200]]
    documents = with_clashing_columns(
        cluster.createDataFrame(rows, "doc_id bigint, text string, source string")
    )
    mixed = mix(documents, [Level("source")], total)
    assert mixed.columns == [*documents.drop("epoch").columns, "epoch"]
    assert Counter(collect_tuples(mixed, "epoch")) == (
        {(0,): 150} if total < 3000 else {(0,): 300, (1,): 150}
    )


def test_selects_partial_duplicates_deterministically_using_per_row_token_counts(
    cluster,
):
    documents = cluster.range(200).selectExpr(
        "1 doc_id", "'same' text", "'x' source", "id", "1 + id % 10 size"
    )
    first, second = (
        sorted(
            collect_tuples(
                mix(df, [Level("source")], 400, tokens=col("size")), "id", "size"
            )
        )
        for df in (documents, documents.repartition(5))
    )
    assert first == second and sum(size for _, size in first) == pytest.approx(
        400, abs=5
    )


def test_sample_corpus_mix_matches_recipe_weights(spark, export):
    tokens_by_domain = dict(
        collect_tuples(
            jobs.training_mix(spark, export("sf0.1"))
            .groupBy("domain")
            .agg(F.sum("n_tokens"))
        )
    )
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.005)

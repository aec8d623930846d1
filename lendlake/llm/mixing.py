"""Resample a corpus to target weights over a hierarchy such as domain, language and source, using Spark expressions.

The token budget is allocated top-down: each node splits its share among its children by weight. A leaf is capped at a
maximum number of epochs over its documents. Any shortfall is redistributed to its siblings first, and moves up to the
parent's siblings, and so on, only once all of them are at capacity.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from lendlake.llm.tables import document_key, row_hash, text_or_empty, join_lookup_value
from lendlake.operators.joins import skew_safe_join
from lendlake.operators.running import with_running_aggregates, running_sum
from lendlake.sources.conform import quoted
from lendlake.sources.scratch import stage


class Level(NamedTuple):
    """One level of the hierarchy: the ``column`` that names a document's node, and the relative weights of siblings.

    A key in ``weights`` is either a node name or a tuple with the full path to a single node; paths take precedence.
    Unlisted nodes get the ``default`` weight. Null is a valid node name, and a weight of 0 excludes the subtree.
    """

    column: Column | str
    weights: Mapping[str | None | tuple[str | None, ...], float] = {}
    default: float = 1.0


def word_count() -> Column:
    """Count the whitespace-delimited words in ``text``. This is the default token count."""
    return regexp_count(text_or_empty(), lit(r"\S+")).cast("bigint")


def plan_mix(
    documents: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None = None,
    max_epochs: float = 2.0,
    tokens: Column | None = None,
) -> DataFrame:
    """Return the allocation ``mix`` would use: each ``leaf`` path, its available tokens (``supply``) and ``budget``."""
    return _allocate_budgets(
        _aggregate_token_counts(documents, levels, tokens),
        levels,
        total_tokens,
        max_epochs,
    )


def mix(
    documents: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None = None,
    max_epochs: float = 2.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample ``total_tokens`` (default: the corpus size), returning one row per occurrence with a zero-based ``epoch``.

    Each epoch of a leaf is a new permutation of its documents, determined by ``seed``. The leaf contributes the prefix
    of these epochs that is closest to its budget, so it deviates by at most half a document. Budgets sum to the total
    unless the whole tree cannot supply that many tokens within ``max_epochs``. Only ids and token counts are sorted.

    Null and empty texts, and null or negative ``tokens`` values, count as zero tokens, and a leaf with no tokens
    contributes no rows. Duplicates on ``doc_id`` and ``text`` all count and are adjacent within an epoch. If the cutoff
    falls inside a group of duplicates, those rows are also sorted, and as many as fit are selected. An existing
    ``epoch`` column is overwritten.
    """
    token_counts = _aggregate_token_counts(documents, levels, tokens)
    budget, supply = col("budget"), col("supply")
    quotas = _allocate_budgets(token_counts, levels, total_tokens, max_epochs).filter(
        budget > 0
    )
    quotas = stage(
        quotas.select(
            "leaf",
            expr("budget div supply").alias("epochs"),
            (budget % supply).alias("rest"),
        )
    )

    def sort_key(epoch: Column, doc_hash: Column) -> Column:
        return xxhash64(lit(seed), epoch, doc_hash)

    # Full epochs include every document, so ordering only matters for the final, partial epoch.
    last_epoch = skew_safe_join(token_counts, quotas, "leaf").withColumn(
        "draw", sort_key(col("epochs"), col("identity"))
    )
    last_epoch = with_running_aggregates(
        last_epoch.drop("identity"), ["leaf"], ["draw"], drawn=running_sum("tokens")
    )
    remaining_budget = col("rest") - col("drawn") + col("tokens")
    is_split = (
        (col("copies") > 1)
        & (remaining_budget > 0)
        & (remaining_budget < col("tokens"))
    )
    cutoffs = last_epoch.groupBy("leaf", "epochs").agg(
        F.max(when(_fits_budget(col("rest")) & ~is_split, col("draw"))).alias(
            "last_draw"
        ),
        F.max(when(is_split, col("draw"))).alias("split_draw"),
        F.max(when(is_split, remaining_budget)).alias("room"),
    )
    cutoffs = stage(
        cutoffs.select(
            "leaf", struct("epochs", "last_draw", "split_draw", "room").alias("cut")
        )
    )

    joined, cutoff_col = join_lookup_value(
        documents, _leaf_key(levels), cutoffs, "inner"
    )
    cutoff = col(cutoff_col)
    num_epochs = cutoff.epochs + when(
        sort_key(cutoff.epochs, _document_hash()) <= cutoff.last_draw, 1
    ).otherwise(0)
    epochs = when(num_epochs > 0, sequence(lit(0), (num_epochs - 1).cast("int")))
    mixed = joined.drop("epoch").withColumn("epoch", explode(epochs)).drop(cutoff_col)
    if cutoffs.filter(col("cut.room").isNotNull()).isEmpty():
        return mixed

    without_epoch = documents.drop("epoch")
    duplicates = joined.filter(
        sort_key(cutoff.epochs, _document_hash()) == cutoff.split_draw
    ).select(
        struct(
            *map(quoted, without_epoch.columns),
            cutoff.epochs.cast("int").alias("epoch")
        ).alias("row"),
        row_hash(without_epoch).alias("row_hash"),
        _leaf_key(levels).alias("leaf"),
        _token_count(tokens).alias("tokens"),
        cutoff.room.alias("room"),
    )
    return mixed.union(_select_copies_within_budget(duplicates).select("row.*"))


def _fits_budget(budget: Column) -> Column:
    """Return whether including this row's ``tokens`` brings the running total ``drawn`` closer to ``budget``."""
    return 2 * col("drawn") - col("tokens") < 2 * budget


def _select_copies_within_budget(duplicates: DataFrame) -> DataFrame:
    """Select the prefix of each leaf's ``duplicates`` whose token total is closest to the remaining budget, ``room``.

    The running total is distributed across tasks.
    """
    # Staging materializes the generated ids, so a retried task partitions the rows the same way.
    with_row_ids = stage(duplicates.withColumn("serial", monotonically_increasing_id()))
    return with_running_aggregates(
        with_row_ids, ["leaf"], ["row_hash", "serial"], drawn=running_sum("tokens")
    ).filter(_fits_budget(col("room")))


def _leaf_key(levels: Sequence[Level]) -> Column:
    columns = (
        col(level.column) if isinstance(level.column, str) else level.column
        for level in levels
    )
    return array(*(column.cast("string") for column in columns))


def _document_hash() -> Column:
    return xxhash64(document_key())


def _token_count(tokens: Column | None) -> Column:
    return greatest((word_count() if tokens is None else tokens).cast("bigint"), lit(0))


def _aggregate_token_counts(
    documents: DataFrame, levels: Sequence[Level], tokens: Column | None
) -> DataFrame:
    if not levels or any(
        weight < 0
        for level in levels
        for weight in (level.default, *level.weights.values())
    ):
        raise ValueError(
            "a mix needs at least one level, and no weight may be negative"
        )
    tokens = _token_count(tokens)
    keyed = documents.select(
        _leaf_key(levels).alias("leaf"),
        _document_hash().alias("identity"),
        tokens.alias("tokens"),
    )
    return stage(
        keyed.groupBy("leaf", "identity").agg(
            F.sum("tokens").alias("tokens"), count("*").alias("copies")
        )
    )


def _allocate_budgets(
    token_counts: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None,
    max_epochs: float,
) -> DataFrame:
    """Allocate the total level by level. Each node is capped at its leaves' capacity, so one top-down pass suffices."""
    leaves = stage(token_counts.groupBy("leaf").agg(F.sum("tokens").alias("supply")))
    weights = [
        _node_weight(level, F.slice("leaf", 1, depth))
        for depth, level in enumerate(levels, 1)
    ]
    eligible_leaves = leaves.withColumn("capacity", floor(col("supply") * max_epochs))
    eligible_leaves = eligible_leaves.filter(least("capacity", *weights) > 0)

    total_budget = (
        leaves.agg(F.sum("supply")).scalar()
        if total_tokens is None
        else lit(total_tokens)
    )
    budgets = None
    for depth, level in enumerate(levels, 1):
        nodes = eligible_leaves.groupBy(F.slice("leaf", 1, depth).alias("node")).agg(
            F.sum("capacity").alias("capacity")
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("node", 1, depth - 1),
                "weight": _node_weight(level, col("node")),
            }
        )
        children = (
            nodes.withColumn("offer", total_budget)
            if budgets is None
            else nodes.join(budgets, "parent")
        )
        budgets = _split_parent_budget(children).toDF("parent", "offer")
    return leaves.join(budgets.toDF("leaf", "budget"), "leaf", "left").fillna(
        {"budget": 0}
    )


def _node_weight(level: Level, node: Column) -> Column:
    weight = lit(float(level.default))
    for key, value in sorted(
        level.weights.items(), key=lambda entry: isinstance(entry[0], tuple)
    ):
        if isinstance(key, tuple):
            is_match = node == lit(list(key)).cast("array<string>")
        else:
            is_match = element_at(node, -1).eqNullSafe(key)
        weight = when(is_match, float(value)).otherwise(weight)
    return weight


def _split_parent_budget(children: DataFrame) -> DataFrame:
    """Split each parent's budget (``offer``) by ``weight``, redistributing the shortfall of children at ``capacity``.

    This is weighted water-filling. Children saturate in order of capacity per unit weight. Assuming all earlier
    children are saturated, the remaining budget gives a candidate rate per unit weight at each child, and the actual
    rate is the maximum of these.
    """
    capacity = col("capacity")
    weight = col("weight")
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(capacity / weight, "node")
    desc_window = sibling_window.orderBy((capacity / weight).desc(), desc("node"))
    rate = (col("offer") - F.sum(capacity).over(asc_window) + capacity) / F.sum(
        weight
    ).over(desc_window)
    share = least(capacity, F.max("rate").over(sibling_window) * weight)
    children = children.withColumn("rate", rate).withColumn("share", share)
    # Round the cumulative sum of the fractional parts to get integer budgets that preserve the total.
    fraction = col("share") % 1
    children = children.withColumn(
        "carried", floor(F.sum(fraction).over(asc_window) + 0.5)
    )
    budget = floor("share") + col("carried") - lag("carried", 1, 0).over(asc_window)
    return children.select("node", budget.alias("budget"))

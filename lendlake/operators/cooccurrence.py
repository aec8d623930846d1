"""Exact counts of the baskets that two items share, without pairing up the contents of huge baskets.

This is an overlap join with prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Order the large baskets
by size, and for each item set aside the ``minimum - 1`` largest that hold it. If two items share ``minimum``
baskets, the smallest shared one is set aside for neither, so the remaining entries are enough to discover the
pair. The baskets that were set aside are then only asked whether they hold a discovered pair. They count in
full, but a basket with half the catalogue in it produces no candidate at all.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from lendlake.operators.expansion import hash_repartition
from lendlake.operators.joins import skew_safe_join
from lendlake.sources.scratch import stage

# A basket with more items than this is large. No join key ever holds much more than this many.
ITEMS_PER_TILE = 256

_PAIR_COLUMNS = ["first", "second", "first_baskets", "second_baskets"]


def find_frequent_pairs(
    entries: DataFrame, minimum: int, tile_items: int = ITEMS_PER_TILE
) -> DataFrame:
    """The pairs of items that lie together in at least ``minimum`` baskets.

    ``entries`` has non-null ``basket`` and ``item``; repeats count once. The result has ``first`` (the lower
    item), ``second``, the baskets ``shared``, and each item's own ``first_baskets`` and ``second_baskets``.
    """
    if minimum < 1:
        raise ValueError(f"minimum must be at least 1, got {minimum}")
    entries = stage(entries.select("basket", "item").distinct())
    large = stage(
        entries.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > tile_items)
    )
    in_large = skew_safe_join(entries, large, "basket")
    items = stage(_build_item_profiles(entries, in_large, minimum))

    def kept(some: DataFrame) -> DataFrame:
        return skew_safe_join(some, items, "item").filter(
            ~array_contains("set_aside", col("basket"))
        )

    # Tiles go by what is left of a large basket, which is usually a small part of it.
    sizes = stage(kept(in_large).groupBy("basket").agg(count("*").alias("size")))
    candidates = _count_pairs_by_tile(
        skew_safe_join(kept(entries), sizes, "basket", how="left"), tile_items
    )
    candidates = candidates.filter(col("shared") + col("unseen_at_most") >= minimum)
    for side in ("first", "second"):
        candidates = skew_safe_join(
            candidates, items.toDF(side, f"{side}_baskets", f"{side}_set_aside"), side
        )
    return _add_deferred_basket_counts(candidates, in_large).filter(
        col("shared") >= minimum
    )


def _build_item_profiles(
    entries: DataFrame, in_large: DataFrame, minimum: int
) -> DataFrame:
    """Each ``item`` that is in enough ``baskets``, with the fewer than ``minimum`` that are ``set_aside`` for it."""
    # A limit on row_number is applied in every map task, so a bestseller's entries never meet in one place.
    place = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    largest = in_large.withColumn("place", place).filter(col("place") < minimum)
    set_aside = largest.groupBy("item").agg(collect_list("basket").alias("set_aside"))
    return (
        entries.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= minimum)
        .join(set_aside, "item", "left")
        .withColumn("set_aside", coalesce("set_aside", array()))
    )


def _count_pairs_by_tile(kept: DataFrame, tile_items: int) -> DataFrame:
    """Count the pairs among the kept entries. A large basket is cut into tiles, each a join key of its own.

    The shared baskets that go unseen here are all set aside for the item whose list reaches to the smaller basket,
    so the longer of the two lists bounds their number.
    """
    stripes = coalesce(ceil(col("size") / tile_items), lit(1))
    striped = kept.select(
        "basket",
        pmod(xxhash64("item"), stripes).alias("own_stripe"),
        explode(sequence(lit(0), stripes - 1)).alias("other_stripe"),
        "item",
        size("set_aside"),
    )
    tile = ["basket", "row", "column"]
    across = striped.toDF("basket", "row", "column", "first", "first_unseen")
    down = striped.toDF("basket", "column", "row", "second", "second_unseen")
    return (
        hash_repartition(across, *tile)
        .join(hash_repartition(down, *tile), tile)
        .filter(col("first") < col("second"))
        .groupBy(
            "first",
            "second",
            greatest("first_unseen", "second_unseen").alias("unseen_at_most"),
        )
        .agg(count("*").alias("shared"))
    )


def _add_deferred_basket_counts(
    candidates: DataFrame, in_large: DataFrame
) -> DataFrame:
    """Add the baskets that were set aside for both items, and look up those set aside for only one."""
    for_both = array_intersect("first_set_aside", "second_set_aside")
    for_one = array_except(array_union("first_set_aside", "second_set_aside"), for_both)
    holds_first = array_contains("first_set_aside", col("basket"))
    questions = candidates.withColumn("basket", explode_outer(for_one)).select(
        *_PAIR_COLUMNS,
        (col("shared") + size(for_both)).alias("sure"),
        "basket",
        when(holds_first, col("second")).otherwise(col("first")).alias("item"),
    )
    answers = questions.join(in_large, ["basket", "item"], "left")
    return answers.groupBy(_PAIR_COLUMNS).agg(
        (F.max("sure") + count("size")).alias("shared")
    )

"""Compute exact co-occurrence counts for item pairs that appear together more than once.

The algorithm is size-aware (Deng, Tao and Li, 2018). Pairs in small baskets are enumerated once per
distinct item set. The few large baskets would generate too many pairs, so they are checked only
for candidate pairs that could reach a count of two.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.operators.joins import broadcast_if_small, lookup, salted_join
from feedsift.scratch import materialize
from feedsift.session import get_shuffle_partitions

# Baskets with at most this many items are always treated as small.
SMALL_BASKET_LIMIT = 128


def find_cooccurring_pairs(
    df: DataFrame, basket: str, item: str, small_basket_limit: int = SMALL_BASKET_LIMIT
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` in two or more ``baskets``, with their ``jaccard`` index."""
    basket_items = materialize(
        df.select(basket, item).toDF("basket", "item").distinct()
    )
    # Prune items that appear in only one basket, since they cannot be in the result.
    support = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("support"))
        .filter("support > 1")
    )
    members = lookup(basket_items, support, "item").select(
        "basket", F.struct("item", "support").alias("member")
    )
    large_baskets = _large_baskets(basket_items, small_basket_limit)
    if large_baskets is None:
        pairs = _count_small_basket_pairs(members)
    else:
        small_counts = _count_small_basket_pairs(
            members.join(large_baskets, "basket", "left_anti")
        )
        pairs = _add_large_basket_counts(
            small_counts, members.join(large_baskets, "basket", "left_semi")
        )
    basket_count = F.col("baskets")
    return pairs.filter(basket_count > 1).select(
        F.col("a.item").alias("item_a"),
        F.col("b.item").alias("item_b"),
        basket_count,
        (basket_count / (F.col("a.support") + F.col("b.support") - basket_count)).alias(
            "jaccard"
        ),
    )


def _large_baskets(
    basket_items: DataFrame, small_basket_limit: int
) -> DataFrame | None:
    """Return the baskets above a size limit, doubling the limit until at most that many remain.

    This bounds both the items per small basket and the large baskets per item.
    """
    sizes = (
        basket_items.groupBy("basket")
        .count()
        .filter(F.col("count") > small_basket_limit)
    )
    if sizes.isEmpty():
        return None
    sizes = materialize(sizes)
    limit = small_basket_limit
    while sizes.filter(F.col("count") > limit).count() > limit:
        limit *= 2
    return broadcast_if_small(sizes.filter(F.col("count") > limit).select("basket"))


def _count_small_basket_pairs(members: DataFrame) -> DataFrame:
    item_sets = (
        members.groupBy("basket")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
        .filter(F.size("members") > 1)
        .groupBy("members")
        .count()
    )
    later_members = F.slice("members", F.col("position") + 2, F.size("members"))
    return (
        item_sets.select("*", F.posexplode("members").alias("position", "a"))
        .select("count", "a", F.explode(later_members).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("baskets"))
    )


def _add_large_basket_counts(small_counts: DataFrame, members: DataFrame) -> DataFrame:
    """Add the number of large baskets containing both items to each candidate pair's count."""
    inverted_index = materialize(
        members.groupBy("member").agg(F.collect_list("basket").alias("holders"))
    )
    pairs = materialize(
        small_counts.unionByName(
            _large_basket_candidates(inverted_index).withColumn("baskets", F.lit(0))
        )
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
    )
    for side in ("a", "b"):
        pairs = lookup(
            pairs, inverted_index.toDF(side, f"{side}_holders"), side, "left"
        )
    large_basket_count = F.zeroifnull(
        F.array_size(F.array_intersect("a_holders", "b_holders"))
    )
    return pairs.select(
        "a", "b", (F.col("baskets") + large_basket_count).alias("baskets")
    )


def _large_basket_candidates(inverted_index: DataFrame) -> DataFrame:
    """Generate candidate pairs from items that appear in at least two large baskets.

    To qualify, a pair found in no small basket must be in two large ones, and so must both items.
    """
    shared_items = inverted_index.filter(F.size("holders") > 1).select(
        "member", F.explode("holders")
    )
    # This join has high fan-out, so repartition across all tasks even when the input is small.
    left = shared_items.toDF("a", "basket").repartition(
        get_shuffle_partitions(inverted_index.sparkSession), "a"
    )
    pairs = salted_join(left, shared_items.toDF("b", "basket"), "basket")
    return pairs.filter(F.col("a") < F.col("b")).select("a", "b")

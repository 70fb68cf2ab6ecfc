"""Multi-source breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.scratch import cached, materialize, materialize_and_measure, read_together
from feedsift.session import get_shuffle_partitions

# Salt each account's links across this many buckets to avoid skew from high-degree nodes.
_SALT_BUCKETS = 16


def find_nearest_origin(
    links: DataFrame, origins: DataFrame, goals: DataFrame
) -> DataFrame:
    """Return the nearest ``origin_id`` and its distance in ``hops`` for each user in ``goals``.

    ``links`` must contain every link in both directions. Ties go to the lowest origin id, and both
    values are null if no origin is reachable. The links are partitioned once, so each hop shuffles
    only the frontier, and the search stops as soon as all goals are reached.
    """
    goals = goals.selectExpr("user_id", "true AS goal").distinct()
    goals, goals_remaining = materialize_and_measure(goals, F.count("*"))
    salted = materialize(links).withColumn(
        "lane", F.pmod(F.hash("target"), F.lit(_SALT_BUCKETS))
    )
    partitioned = salted.repartition(
        get_shuffle_partitions(links.sparkSession), "source", "lane"
    )
    next_frontier = origins.selectExpr(
        "user_id", "0 AS hops", "user_id AS origin_id"
    ).distinct()
    layers = []
    with cached(partitioned.sortWithinPartitions("source", "lane")) as links:
        while True:
            frontier, (frontier_size, goals_found) = materialize_and_measure(
                next_frontier.join(goals, "user_id", "left"),
                F.array(F.count("*"), F.count("goal")),
            )
            layers.append(frontier)
            goals_remaining -= goals_found
            if not frontier_size or not goals_remaining:
                break
            salts = F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1))).alias(
                "lane"
            )
            salted_frontier = frontier.select(
                F.col("user_id").alias("source"), salts, "origin_id"
            )
            neighbours = (
                links.join(salted_frontier, ["source", "lane"])
                .groupBy(F.col("target").alias("user_id"))
                .agg(
                    F.lit(len(layers)).alias("hops"),
                    F.min("origin_id").alias("origin_id"),
                )
            )
            # The graph is undirected, so any visited neighbour is in the last two layers.
            next_frontier = neighbours.join(
                read_together(layers[-2:]), "user_id", "left_anti"
            )
    return goals.join(read_together(layers), ["user_id", "goal"], "left").drop("goal")

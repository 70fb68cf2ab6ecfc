"""Contract the nodes of a graph into a hierarchy of groups.

Assignments have the columns ``node`` and ``group``. One level's groups are the nodes of the next.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.operators.joins import lookup
from feedsift.scratch import materialize


def map_links_to_groups(links: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replace the ``source`` and ``target`` of each link with their assigned groups."""
    for endpoint in ("source", "target"):
        groups = assignments.select("node", "group").toDF(endpoint, "group")
        links = (
            links.join(groups, endpoint)
            .drop(endpoint)
            .withColumnRenamed("group", endpoint)
        )
    return links


def assign_group_ids(
    accounts: DataFrame, levels: Sequence[DataFrame], prefix: str
) -> DataFrame:
    """Resolve each ``user_id`` to its top-level group.

    Adds the group's minimum user id as ``<prefix>_id`` and its account count as ``<prefix>_size``.
    """
    mappings = [accounts.select(F.col("user_id").alias("node"), _own(0, "user_id"))]
    mappings += [
        df.select("node", _own(level, "group")) for level, df in enumerate(levels, 1)
    ]
    # Join top-down, because higher levels are smaller. A node inherits the top-level group of its
    # immediate group, or keeps its immediate group if that is not a node in the level above.
    resolved = mappings.pop().toDF("node", "last")
    for mapping in reversed(mappings):
        joined = mapping.withColumn("group", F.col("own.name")).join(
            resolved.toDF("group", "last"), "group", "left"
        )
        resolved = joined.select("node", F.coalesce("last", "own").alias("last"))
    members = materialize(resolved.toDF("user_id", "last"))
    summary = members.groupBy("last").agg(
        F.min("user_id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return lookup(members, summary, "last").drop("last")


def _own(level: int, group_col: str) -> Column:
    """Build the key of a node's immediate group, including the level as ids recur across levels."""
    return F.struct(F.lit(level).alias("level"), F.col(group_col).alias("name")).alias(
        "own"
    )

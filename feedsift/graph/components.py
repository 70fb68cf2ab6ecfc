"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.graph.groups import map_links_to_groups, assign_group_ids
from feedsift.scratch import discard, materialize, materialize_and_measure


def connected_components(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each ``user_id`` a ``component_id`` (minimum member id) and ``component_size``.

    ``links`` must contain every link in both directions. Each iteration maps a node to the node
    with the lowest hash among itself and its neighbours. This shrinks the graph by a constant
    factor, so even long chains need few iterations, and each shuffles less data than the last.
    """
    levels = []
    links, link_count = materialize_and_measure(links, F.count("*"))
    while link_count:
        source_key, target_key = (
            F.struct(
                F.xxhash64(F.lit(len(levels)), endpoint).alias("hash"),
                F.col(endpoint).alias("id"),
            )
            for endpoint in ("source", "target")
        )
        assignments = links.groupBy("source").agg(
            F.min(F.least(source_key, target_key))["id"]
        )
        levels.append(materialize(assignments.toDF("node", "group")))
        contracted = (
            map_links_to_groups(links, levels[-1]).filter("source != target").distinct()
        )
        previous = links
        links, link_count = materialize_and_measure(contracted, F.count("*"))
        discard(previous)
    return assign_group_ids(accounts, levels, "component")

"""Community detection using a synchronous variant of the Louvain method (Blondel et al., 2008).

In each sweep of a level, all nodes move simultaneously to the neighbouring group with the highest
modularity gain. The final groups become the nodes of the next level. Gains are exact integers and
ties are broken by a seeded hash, so the result does not depend on how the data is partitioned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.graph.groups import map_links_to_groups, assign_group_ids
from feedsift.models.convergence import ConvergenceCriteria
from feedsift.operators.joins import with_group_total
from feedsift.scratch import discard, materialize, materialize_and_measure

MIN_GAIN = 0.001
DEFAULT_CONVERGENCE = ConvergenceCriteria(tolerance=0.05, max_steps=50)


def detect_communities(
    links: DataFrame,
    seed: int = 0,
    min_gain: float = MIN_GAIN,
    until: ConvergenceCriteria = DEFAULT_CONVERGENCE,
) -> DataFrame:
    """Assign each linked ``user_id`` a ``community_id`` (minimum member id) and ``community_size``.

    ``links`` must contain every link in both directions. The search stops at the first level that
    improves modularity by at most ``min_gain``; a level that lowers it is discarded. A level
    converges when the fractions of nodes moved in its last two sweeps (one in each direction) sum
    to at most ``until.tolerance``.
    """
    links, total_weight = materialize_and_measure(
        links.withColumn("weight", F.lit(1)), F.count("*")
    )
    nodes, modularity = _compute_degrees_and_modularity(links, total_weight)
    accounts = nodes.select("node").toDF("user_id")
    levels = []
    while total_weight:
        assignments = _optimise_modularity(
            links, nodes, total_weight, seed, len(levels), until
        )
        grouped_links = map_links_to_groups(links, assignments).groupBy(
            "source", "target"
        )
        links = materialize(grouped_links.agg(F.sum("weight").alias("weight")))
        nodes, new_modularity = _compute_degrees_and_modularity(links, total_weight)
        if new_modularity > modularity:
            levels.append(assignments)
        if new_modularity <= modularity + min_gain:
            break
        modularity = new_modularity
    return assign_group_ids(accounts, levels, "community")


def _optimise_modularity(
    links: DataFrame,
    nodes: DataFrame,
    total_weight: int,
    seed: int,
    level: int,
    until: ConvergenceCriteria,
) -> DataFrame:
    assignments = nodes.selectExpr("node", "degree", "node AS group")
    move_rates = [1.0]
    for sweep in range(until.max_steps):
        previous = assignments
        assignments, move_rate = materialize_and_measure(
            _reassign_nodes(
                links, assignments.drop("moved"), total_weight, seed, level, sweep
            ),
            F.avg("moved"),
        )
        discard(previous)
        move_rates.append(move_rate)
        if sum(move_rates[-2:]) <= until.tolerance:
            return assignments
    until.check(f"level {level} of the communities", until.max_steps)
    return assignments


def _compute_degrees_and_modularity(
    links: DataFrame, total_weight: int
) -> tuple[DataFrame, float]:
    """Return node degrees and the modularity with each node in its own community."""
    nodes = links.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("degree"),
        F.expr("sum(if(source = target, weight, 0))").alias("inside"),
    )
    modularity = F.sum(
        F.col("inside") / total_weight - F.pow(F.col("degree") / total_weight, 2)
    )
    return materialize_and_measure(nodes, modularity)


def _reassign_nodes(
    links: DataFrame,
    assignments: DataFrame,
    total_weight: int,
    seed: int,
    level: int,
    sweep: int,
) -> DataFrame:
    """Run one sweep, assigning each node to the best of its current and neighbouring groups."""
    if sweep:
        members = with_group_total(assignments, "group", "volume", weight="degree")
    else:
        members = assignments.withColumn("volume", F.col("degree"))
    neighbours = links.filter("source != target").join(
        members, F.col("target") == F.col("node")
    )
    candidates = (
        neighbours.select("source", "group", "volume", "weight")
        .union(members.select("node", "group", "volume", F.lit(0)))
        .groupBy("source", "group", "volume")
        .agg(F.sum("weight").cast("decimal(18,0)"))
        .toDF("node", "offer", "offer_volume", "weight")
    )

    # To stop two nodes from swapping groups indefinitely, order the groups by a seeded hash and
    # only allow moves to a lower hash on even sweeps and to a higher hash on odd sweeps.
    current_hash, candidate_hash = (
        F.xxhash64(F.lit(f"{seed}/{level}/{sweep // 2}"), name)
        for name in ("group", "offer")
    )
    is_current = F.col("offer") == F.col("group")
    degree = F.col("degree").cast("decimal(18,0)")
    gain = F.col("weight") * total_weight - degree * (
        F.col("offer_volume") - degree * is_current.cast("int")
    )
    return (
        candidates.join(assignments, "node")
        .filter(is_current | ((candidate_hash > current_hash) == bool(sweep % 2)))
        .groupBy("node", "degree", F.col("group").alias("former"))
        .agg(
            F.max_by("offer", F.struct(gain, is_current, candidate_hash)).alias("group")
        )
        .selectExpr("node", "degree", "group", "int(group != former) AS moved")
    )

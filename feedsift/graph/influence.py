"""PageRank with a guaranteed relative error bound for every account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.operators.joins import with_group_total
from feedsift.scratch import cached, discard, materialize_and_measure
from feedsift.session import session_settings, get_shuffle_partitions

# Accounts above this out-degree are hubs, whose edges are salted across all tasks.
HUB_DEGREE = 100_000

# Only the largest hubs are salted. Any hub beyond this limit has under 0.1% of the edges.
_MAX_HUBS = 1_000
_MIN_EDGES_PER_TASK = 50_000
_CHECKPOINT_INTERVAL = 6


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return each ``user_id`` with its ``influence`` (summing to 1) and ``mentioned_by`` count.

    ``edges`` must contain distinct ``source`` and ``target`` pairs. Every account starts with a
    score of 1 and propagates the fraction ``damping`` of its score. Random jumps, including those
    from dangling nodes, are uniform, so they only scale the result. If the last iteration added at
    most ``t`` to any score, every score is within relative error ``t`` of its limit.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "the damping must lie between 0 and 1, and the tolerance above 0"
        )
    spark = edges.sparkSession
    edges, edge_count = materialize_and_measure(
        with_group_total(edges, "source", "degree"), F.count("*")
    )
    salting = _SaltedJoinKey(edges, hub_degree)
    weighted_edges = edges.select(
        "source", "target", (damping / F.col("degree")).alias("share")
    )
    scores = weighted_edges.groupBy(F.col("target").alias("source")).agg(
        F.sum("share").alias("received"), F.sum("share").alias("added")
    )
    # The edges are shuffled and sorted once; after that only scores are shuffled. Every iteration
    # has the same plan, so AQE would only add replanning overhead.
    num_partitions = min(
        get_shuffle_partitions(spark), edge_count // _MIN_EDGES_PER_TASK + 2
    )
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with session_settings(spark, conf), cached(
        salting.arrange(weighted_edges)
    ) as cached_edges:
        max_delta = 1.0
        while max_delta > tolerance / (1 + tolerance):
            previous = scores
            for _ in range(_CHECKPOINT_INTERVAL):
                scores = _propagate_scores(
                    cached_edges, salting.copy(scores), salting.key
                )
            scores, max_delta = materialize_and_measure(
                scores, F.zeroifnull(F.max("added"))
            )
            discard(previous)
    return _normalise(edges, scores)


class _SaltedJoinKey:
    """Join key for edges and scores: ``source``, plus the salt column ``lane`` if hubs exist."""

    def __init__(self, edges: DataFrame, hub_degree: int):
        self._lanes = get_shuffle_partitions(edges.sparkSession)
        hubs = (
            edges.filter(F.col("degree") > hub_degree)
            .select("source", "degree")
            .distinct()
        )
        self._hubs = [
            hub.source for hub in hubs.orderBy(F.desc("degree")).take(_MAX_HUBS)
        ]
        self._is_hub = F.col("source").isin(self._hubs)
        self.key = ["source", "lane"] if self._hubs else ["source"]

    def arrange(self, edges: DataFrame) -> DataFrame:
        """Salt hub edges, then repartition and sort all edges by the join key."""
        if self._hubs:
            salt = F.when(
                self._is_hub, F.pmod(F.hash("target"), self._lanes)
            ).otherwise(0)
            edges = edges.withColumn("lane", salt)
        return edges.repartition(*self.key).sortWithinPartitions(*self.key)

    def copy(self, scores: DataFrame) -> DataFrame:
        """Replicate each hub's score across all salt buckets."""
        if not self._hubs:
            return scores
        max_salt = self._is_hub.cast("int") * (self._lanes - 1)
        return scores.withColumn("lane", F.explode(F.sequence(F.lit(0), max_salt)))


def _propagate_scores(
    edges: DataFrame, scores: DataFrame, join_keys: list[str]
) -> DataFrame:
    return (
        edges.join(scores.hint("merge"), join_keys, "left")
        .groupBy("target")
        .agg(
            F.expr("sum(share * (1 + nvl(received, 0)))"),
            F.expr("sum(share * nvl(added, 0))"),
        )
        .toDF("source", "received", "added")
    )


def _normalise(edges: DataFrame, scores: DataFrame) -> DataFrame:
    accounts, total = materialize_and_measure(
        edges.select(
            F.posexplode(F.array("source", "target")).alias("is_target", "user_id")
        )
        .groupBy("user_id")
        .agg(F.sum("is_target").alias("mentioned_by"))
        .join(scores.withColumnRenamed("source", "user_id"), "user_id", "left")
        .select(
            "user_id", (1 + F.zeroifnull("received")).alias("score"), "mentioned_by"
        ),
        F.sum("score"),
    )
    return accounts.select(
        "user_id", (F.col("score") / total).alias("influence"), "mentioned_by"
    )

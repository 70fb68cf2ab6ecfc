"""Build the mention graph and compute per-account graph metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.json_values import as_string, values_in_list
from feedsift.functions.routes import JOB_RULE, PhraseRule
from feedsift.graph.communities import MIN_GAIN, DEFAULT_CONVERGENCE, detect_communities
from feedsift.graph.components import connected_components
from feedsift.graph.distance import find_nearest_origin
from feedsift.graph.influence import page_rank
from feedsift.models.convergence import ConvergenceCriteria
from feedsift.operators.tweets import parse_tweets
from feedsift.scratch import materialize


class MentionNetwork:
    """Graph of mentions between accounts, built in a single pass over the messages."""

    def __init__(self, messages: DataFrame, rule: PhraseRule = JOB_RULE):
        ids = F.explode_outer(
            values_in_list(F.col("document"), "entities.user_mentions", "id_str")
        )
        mentioned_id = F.nullif(as_string(F.col("id")), F.col("user_id"))
        # A tweet that mentions no other account produces a row with a null target.
        self._mentions = materialize(
            parse_tweets(messages)
            .select("user_id", rule.matches().alias("classified"), ids.alias("id"))
            .groupBy(F.col("user_id").alias("source"), mentioned_id.alias("target"))
            .agg(F.bool_or("classified").alias("classified"))
        )

    def edges(self) -> DataFrame:
        """Return distinct edges from author (``source``) to mentioned account (``target``)."""
        return self._mentions.select("source", "target").dropna()

    def links(self) -> DataFrame:
        """Return the undirected edges, with one row for each direction."""
        forward = F.struct("source", "target")
        reverse = F.struct(
            F.col("target").alias("source"), F.col("source").alias("target")
        )
        return self.edges().select(F.inline(F.array(forward, reverse))).distinct()

    def accounts(self) -> DataFrame:
        """Return the ``user_id`` of every account that wrote a tweet or is mentioned in one."""
        endpoints = F.explode(F.array("source", "target"))
        return self._mentions.select(endpoints.alias("user_id")).dropna().distinct()

    def job_seekers(self) -> DataFrame:
        """Return the ``user_id`` of every account that wrote a classified tweet."""
        return (
            self._mentions.filter("classified")
            .select("source")
            .toDF("user_id")
            .distinct()
        )


def mention_influence(messages: DataFrame) -> DataFrame:
    """Score accounts by PageRank in the mention graph to identify those worth monitoring."""
    return page_rank(MentionNetwork(messages).edges())


def mention_components(messages: DataFrame) -> DataFrame:
    """Find connected components to separate isolated clusters from the main mention graph."""
    network = MentionNetwork(messages)
    return connected_components(network.accounts(), network.links())


def mention_communities(
    messages: DataFrame,
    seed: int = 0,
    min_gain: float = MIN_GAIN,
    until: ConvergenceCriteria = DEFAULT_CONVERGENCE,
) -> DataFrame:
    """Detect communities of accounts that mostly mention each other."""
    return detect_communities(MentionNetwork(messages).links(), seed, min_gain, until)


def recruiter_distance(
    messages: DataFrame, watch_list: DataFrame, rule: PhraseRule = JOB_RULE
) -> DataFrame:
    """Find each job seeker's nearest recruiter on the watch list and the distance in hops.

    ``hops`` and ``recruiter_id`` are null if no recruiter is reachable.
    """
    network = MentionNetwork(messages, rule)
    recruiters = watch_list.filter(F.col("segment") == "recruiter")
    distances = find_nearest_origin(network.links(), recruiters, network.job_seekers())
    return distances.withColumnRenamed("origin_id", "recruiter_id")

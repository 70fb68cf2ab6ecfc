"""Reconstruct conversation threads from reply chains of any length.

During traversal, ``top_id`` is a tweet's highest ancestor so far (initially itself), ``depth`` is
the distance to it, and ``next_id`` is that ancestor's parent, or null once the root is reached.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.json_values import string_at
from feedsift.operators.joins import lookup
from feedsift.operators.tweets import parse_tweets
from feedsift.scratch import discard, materialize, materialize_and_measure


def reply_threads(messages: DataFrame) -> DataFrame:
    """Reconstruct threads by following each tweet's reply chain to its root.

    Returns ``root_id``, ``depth`` and ``thread_size`` for each ``tweet_id``. A tweet whose parent
    is not among the messages is a root. All three values are null for a tweet whose chain leads
    to a cycle.
    """
    parent_id = string_at(F.col("document"), "in_reply_to_status_id_str")
    tweets = materialize(
        parse_tweets(messages)
        .select("tweet_id", parent_id.alias("next_id"))
        .groupBy("tweet_id")
        .agg(F.min("next_id").alias("next_id"))
    ).selectExpr("tweet_id", "tweet_id AS top_id", "0L AS depth", "next_id")
    # Iterate only over tweets that have replies. Leaf tweets then resolve in a single step.
    parents = tweets.join(
        tweets.selectExpr("next_id AS tweet_id").distinct(), "tweet_id"
    )
    return _add_thread_sizes(
        materialize(_advance_pointers(tweets, _find_roots(parents)))
    )


def _find_roots(tweets: DataFrame) -> DataFrame:
    """Resolve each tweet's root by pointer doubling.

    The iteration count is logarithmic in the longest chain. Each iteration resolves at least one
    tweet per unresolved acyclic chain, so once progress stops, the remaining tweets lead to cycles.
    """
    tweets, unresolved_count = materialize_and_measure(tweets, F.count("next_id"))
    previous_count = None
    while unresolved_count not in (0, previous_count):
        previous = tweets
        previous_count = unresolved_count
        tweets, unresolved_count = materialize_and_measure(
            _advance_pointers(tweets, tweets), F.count("next_id")
        )
        discard(previous)
    return tweets


def _advance_pointers(tweets: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Give each unresolved tweet the pointers of its ``next_id``, or resolve it if unmatched."""
    unresolved = tweets.filter(F.col("next_id").isNotNull()).selectExpr(
        "tweet_id AS own_id",
        "top_id AS own_top",
        "depth AS own_depth",
        "next_id AS tweet_id",
    )
    advanced = lookup(unresolved, ancestors, "tweet_id", "left").select(
        F.col("own_id").alias("tweet_id"),
        F.coalesce("top_id", "own_top").alias("top_id"),
        (F.col("own_depth") + F.zeroifnull(F.col("depth") + 1)).alias("depth"),
        "next_id",
    )
    return advanced.unionByName(tweets.filter(F.col("next_id").isNull()))


def _add_thread_sizes(tweets: DataFrame) -> DataFrame:
    resolved = tweets.filter(F.col("next_id").isNull()).selectExpr(
        "tweet_id", "top_id AS root_id", "int(depth) AS depth"
    )
    cyclic = tweets.filter(F.col("next_id").isNotNull()).select("tweet_id")
    reply_counts = (
        resolved.filter("depth > 0")
        .groupBy("root_id")
        .agg(F.count("*").alias("replies"))
    )
    return (
        lookup(resolved, reply_counts, "root_id", "left")
        .select(
            "tweet_id",
            "root_id",
            "depth",
            (F.zeroifnull("replies") + 1).alias("thread_size"),
        )
        .unionByName(cyclic, allowMissingColumns=True)
    )

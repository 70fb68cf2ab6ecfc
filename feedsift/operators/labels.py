"""Derive one text and one label per tweet from stored rows and human annotations."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.operators.joins import fits_broadcast
from feedsift.scratch import materialize


def tweet_texts(tweets: DataFrame) -> DataFrame:
    """Deduplicate by ``tweet_id``, keeping the lexicographically greatest ``tweet_txt``."""
    return tweets.groupBy("tweet_id").agg(F.max("tweet_txt").alias("tweet_txt"))


def majority_labels(annotations: DataFrame) -> DataFrame:
    """Assign each tweet a ``label`` by majority vote, dropping ties.

    A tweet is marked ``holdout`` if any of its annotations is.
    """
    vote = F.col("seeks_job").cast("int") * 2 - 1
    return (
        annotations.groupBy("tweet_id")
        .agg(F.sum(vote).alias("balance"), F.bool_or("holdout").alias("holdout"))
        .filter(F.col("balance") != 0)
        .select("tweet_id", (F.col("balance") > 0).alias("label"), "holdout")
    )


def labelled_tweets(
    tweets: DataFrame,
    annotations: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame] = tweet_texts,
) -> DataFrame:
    """Return the tweets that have a ``label``, reduced to one row per ID by ``deduplicate``.

    A small label set is broadcast to filter the tweets before any shuffle. A large one is joined
    only after deduplication, when the join key is no longer skewed.
    """
    labels = materialize(majority_labels(annotations))
    if fits_broadcast(labels):
        labels = F.broadcast(labels)
        tweets = tweets.join(labels, "tweet_id", "left_semi")
    return deduplicate(tweets).join(labels, "tweet_id")

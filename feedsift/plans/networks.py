"""Plans that analyze the topic's reply threads and mention graph."""

from pyspark.sql import DataFrame, SparkSession

from feedsift.graph import mentions, threads
from feedsift.sources.datasets import read_table


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's position in its reply thread."""
    return threads.reply_threads(read_table(spark, data_dir, "topic_messages"))


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the mention graph."""
    return mentions.mention_influence(read_table(spark, data_dir, "topic_messages"))


def mention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mention graph, exposing isolated account rings."""
    return mentions.mention_components(read_table(spark, data_dir, "topic_messages"))


def recruiter_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each job seeker's nearest watched recruiter and the distance in hops."""
    messages = read_table(spark, data_dir, "topic_messages")
    return mentions.recruiter_distance(
        messages, read_table(spark, data_dir, "watched_accounts")
    )


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly mention each other."""
    return mentions.mention_communities(read_table(spark, data_dir, "topic_messages"))

"""Plans that train models on the stored tweets."""

from pyspark.sql import DataFrame, SparkSession

from feedsift.models import automation, forecast, job_seekers, topics, word_vectors
from feedsift.plans.workspace import Workspace
from feedsift.sources.datasets import read_table


def job_seeker_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored tweet by the likelihood that its author is a job seeker."""
    workspace = Workspace(spark, data_dir)
    tweets = workspace.read("stored_tweets")
    annotations = workspace.read("tweet_labels")
    return job_seekers.classify_job_seekers(
        tweets, annotations, workspace.path("model")
    ).rows


def missed_job_seekers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the job seeker model, then stream the topic and store tweets only the model detects."""
    workspace = Workspace(spark, data_dir)
    tweets = workspace.read("stored_tweets")
    annotations = workspace.read("tweet_labels")
    job_seekers.train_model(tweets, annotations, workspace.path("model"))
    missed_df = job_seekers.missed_job_seekers(
        workspace.message_stream(), workspace.path("model")
    )
    return workspace.store(missed_df, "missed_job_seekers")


def automated_account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each author by the likelihood that the account is automated."""
    workspace = Workspace(spark, data_dir)
    tweets = workspace.read("stored_tweets")
    labels = workspace.read("account_labels")
    return automation.classify_accounts(tweets, labels, workspace.path("model")).rows


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly row count per route from the preceding days."""
    return forecast.volume_forecast(read_table(spark, data_dir, "stored_tweets"))


def tweet_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored tweets into eight topics and store each topic's top terms."""
    workspace = Workspace(spark, data_dir)
    result = topics.discover_topics(
        workspace.read("stored_tweets"), workspace.path("model")
    )
    workspace.store(result.telling_words, "topic_words")
    return result.tweets


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbors of each frequent word by word vector similarity."""
    return word_vectors.related_words(read_table(spark, data_dir, "stored_tweets"))

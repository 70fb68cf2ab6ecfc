"""Plans that report on feed health, routing quality, authors and vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from feedsift.analytics import (
    authors,
    corpus,
    feed,
    payloads,
    routing_quality,
    sketches,
    tags,
    vocabulary,
)
from feedsift.plans.workspace import Workspace
from feedsift.sources.datasets import read_table, read_texts


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message delivery outcomes per ten-minute window."""
    return feed.feed_health(read_table(spark, data_dir, "topic_messages"))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 20 seconds between topic messages."""
    return feed.feed_gaps(read_table(spark, data_dir, "topic_messages"))


def withheld_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets withheld by rate limiting per ten-minute window."""
    return feed.withheld_tweets(read_table(spark, data_dir, "topic_messages"))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much late data each of six allowed-lateness settings would drop."""
    return feed.lateness_tradeoff(read_table(spark, data_dir, "topic_messages"))


def topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and age of the consumer backlog per minute."""
    return feed.topic_backlog(read_table(spark, data_dir, "topic_messages"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each minute's volume with a trailing 30-minute baseline."""
    return feed.volume_spikes(read_table(spark, data_dir, "topic_messages"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types in the topic's payloads."""
    return payloads.payload_field_profile(read_table(spark, data_dir, "topic_messages"))


def rule_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each routing rule's matches in the stored tweets."""
    tweets = read_table(spark, data_dir, "stored_tweets")
    return routing_quality.rule_hit_report(
        tweets, read_table(spark, data_dir, "routing_rules")
    )


def phrase_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tweets in the topic that nearly match the job-seeking phrase."""
    return routing_quality.phrase_near_misses(
        read_table(spark, data_dir, "topic_messages")
    )


def routing_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of the job-seeking phrase."""
    tweets = read_table(spark, data_dir, "stored_tweets")
    return routing_quality.routing_accuracy(
        tweets, read_table(spark, data_dir, "tweet_labels")
    )


def phrase_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest phrases that match job seekers missed by the current phrase."""
    tweets = read_table(spark, data_dir, "stored_tweets")
    return routing_quality.phrase_suggestions(
        tweets, read_table(spark, data_dir, "tweet_labels")
    )


def job_seeker_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors who wrote the job-seeking phrase themselves."""
    return authors.job_seeker_leads(read_table(spark, data_dir, "stored_tweets"))


def daily_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tweet counts, author counts and weekly reach per day and route."""
    return authors.daily_route_report(read_table(spark, data_dir, "stored_tweets"))


def repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate texts posted by multiple accounts."""
    return authors.repeated_texts(read_table(spark, data_dir, "stored_tweets"))


def most_retweeted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most retweeted tweets per hour."""
    return authors.most_retweeted(read_table(spark, data_dir, "topic_messages"))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how overrepresented each word is among job seekers."""
    return vocabulary.distinctive_words(read_table(spark, data_dir, "stored_tweets"))


def top_words_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per ten-minute window and route."""
    return vocabulary.top_words_by_window(read_texts(spark, data_dir, "stored_tweets"))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trending words per hour."""
    return vocabulary.trending_words(read_texts(spark, data_dir, "stored_tweets"))


def pattern_words_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage of words about hiring and internships."""
    return vocabulary.pattern_words_by_day(read_texts(spark, data_dir, "stored_tweets"))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find word collocations in the uploaded text files."""
    return corpus.word_collocations(read_texts(spark, data_dir, "text_files"))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five most distinctive keywords from each uploaded text file."""
    return corpus.file_keywords(read_texts(spark, data_dir, "text_files"))


def tag_counts_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hashtag and ticker symbol per ten-minute window."""
    return tags.tag_counts_by_window(read_table(spark, data_dir, "topic_messages"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring hashtag pairs."""
    return tags.hashtag_pairs(read_table(spark, data_dir, "topic_messages"))


def screen_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each author's screen names with their validity periods."""
    workspace = Workspace(spark, data_dir)
    return workspace.store(
        authors.screen_name_history(workspace.read("stored_tweets")), "name_history"
    )


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and route, then estimate distinct author counts from the sketches."""
    workspace = Workspace(spark, data_dir)
    summaries = sketches.daily_author_summaries(workspace.read("stored_tweets"))
    return sketches.distinct_authors(workspace.store(summaries, "author_summaries"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per category, then estimate pairwise author overlap from the sketches."""
    workspace = Workspace(spark, data_dir)
    summaries = sketches.audience_summaries(
        workspace.read("stored_tweets"), workspace.read("routing_rules")
    )
    return sketches.audience_overlap(workspace.store(summaries, "audience_summaries"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for words that make up at least 0.1% of the uploaded text."""
    return sketches.frequent_words(
        read_texts(spark, data_dir, "text_files"), "file_text"
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery latency per hour."""
    return sketches.delivery_lag(read_table(spark, data_dir, "topic_messages"))

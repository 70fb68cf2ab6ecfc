"""Plans that read, validate, route and store tweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.json_values import boolean_at, is_object, long_at, string_at
from feedsift.functions.routes import JOB_PHRASE, JOB_RULE
from feedsift.functions.screening import may_contain
from feedsift.functions.times import utc_day
from feedsift.jobs import archive, field_tables, routing
from feedsift.operators import fields, filters, tweets
from feedsift.operators.fields import Field
from feedsift.plans.workspace import Workspace
from feedsift.sinks import tables
from feedsift.sinks.loads import EACH_FILE_ONCE
from feedsift.sinks.tweet_tables import RouteTables, reject_table
from feedsift.sources.datasets import read_table
from feedsift.streaming import rule_routing
from feedsift.streaming.runner import await_termination


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw topic messages, including redeliveries, into a table."""
    workspace = Workspace(spark, data_dir)
    return workspace.store(workspace.message_stream(), "messages")


def parse_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's valid tweets with their full JSON documents."""
    return tweets.tweet_records(read_table(spark, data_dir, "topic_messages"))


def tweet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's valid tweets in the tweet table schema."""
    return tweets.tweet_rows(
        tweets.parse_tweets(read_table(spark, data_dir, "topic_messages"))
    )


def filter_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's tweets that contain the job-seeking phrase."""
    candidates_df = read_table(spark, data_dir, "topic_messages").filter(
        may_contain(JOB_PHRASE)
    )
    return filters.filter_phrase(
        tweets.tweet_rows(tweets.parse_tweets(candidates_df)), JOB_PHRASE
    )


def exclude_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's tweets that do not contain the job-seeking phrase."""
    return filters.exclude_phrase(tweet_rows(spark, data_dir), JOB_PHRASE)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that are not valid tweets, with the reason and the invalid field."""
    workspace = Workspace(spark, data_dir)
    quarantine_table = reject_table(workspace.database)
    routing.quarantine_rejects(workspace.read("topic_messages"), quarantine_table)
    return quarantine_table.read()


def route_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the classified and general tables and return the rows of both."""
    workspace = Workspace(spark, data_dir)
    routes = RouteTables.open(workspace.database)
    await_termination(
        routing.route_stream(
            workspace.message_stream(), routes, workspace.stream_options
        )
    )
    return routes.read_tweets()


def route_tweets_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the topic's files into route tables preloaded with the stored tweets."""
    workspace = Workspace(spark, data_dir)
    routes = RouteTables.open(workspace.database)
    routing.route_stored_tweets(workspace.read("stored_tweets"), routes)
    routing.route_batch(workspace.read("topic_messages"), routes, EACH_FILE_ONCE)
    return routes.read_tweets()


def route_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into one table per routing rule category and return all routed tweets."""
    workspace = Workspace(spark, data_dir)
    messages_df = workspace.message_stream()
    rules_df = workspace.read("routing_rules")
    await_termination(
        rule_routing.route_by_rules(
            messages_df, rules_df, workspace.database, workspace.stream_options
        )
    )
    return rule_routing.read_routed_tweets(workspace.database)


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the stored tweets, then append the topic's tweets to it."""
    workspace = Workspace(spark, data_dir)
    for df in (workspace.read("stored_tweets"), tweet_rows(spark, data_dir)):
        tables.append_table(df, workspace.database, "tweets")
    return workspace.database.read("tweets")


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the stored tweets onto a list of typed fields."""
    summary_fields = [
        Field("tweet_id", "string", "tweet_id"),
        Field("day", "date", utc_day("timestamp")),
        Field("route", "string", JOB_RULE.route()),
        Field("handle", "string", "concat('@', screen_name)"),
        Field("text_length", "bigint", "length(tweet_txt)"),
    ]
    return fields.project_fields(
        read_table(spark, data_dir, "stored_tweets"), summary_fields
    )


def write_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write details of the topic's tweets to a table whose schema is defined by a field list."""
    workspace = Workspace(spark, data_dir)
    document = F.col("document")
    detail_fields = [
        Field("tweet_id", "string", "tweet_id"),
        Field("timestamp", "timestamp", "timestamp"),
        Field("user_id", "string", "user_id"),
        Field("lang", "string", string_at(document, "lang")),
        Field("followers", "bigint", long_at(document, "user.followers_count")),
        Field("verified", "boolean", boolean_at(document, "user.verified")),
        Field("is_retweet", "boolean", is_object(document, "retweeted_status")),
        Field("text_length", "int", "length(tweet_txt)"),
    ]
    parsed_df = tweets.parse_tweets(workspace.read("topic_messages"))
    field_tables.write_fields(
        parsed_df, detail_fields, workspace.database, "tweet_details"
    )
    return workspace.database.read("tweet_details")


def write_windowed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's tweets into a table with their 20-second window bounds and offsets."""
    workspace = Workspace(spark, data_dir)
    table_name = "windowed_tweets"
    window_fields = [
        Field("tweet_id", "string", "tweet_id"),
        Field("user_id", "string", "user_id"),
        Field("timestamp", "timestamp", "timestamp"),
        Field("window_start", "timestamp", "window.start"),
        Field("window_end", "timestamp", "window.end"),
        Field(
            "offset_ms", "bigint", "unix_millis(timestamp) - unix_millis(window.start)"
        ),
    ]
    parsed_df = tweets.parse_tweets(workspace.message_stream())
    options = workspace.stream_options
    await_termination(
        field_tables.write_windowed_fields(
            parsed_df, window_fields, workspace.database, table_name, options
        )
    )
    return workspace.database.read(table_name)


def write_window_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic in up to four shards per ten-minute window and read the archive back."""
    workspace = Workspace(spark, data_dir)
    archive.archive_messages(
        workspace.read("topic_messages"), workspace.path("archive"), shards=4
    )
    return archive.read_archive(spark, workspace.path("archive")).drop("ordering_key")

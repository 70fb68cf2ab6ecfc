"""Plans for event-time processing, windowing and stateful streaming."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.operators import windows as event_time
from feedsift.plans.workspace import Workspace
from feedsift.scratch import materialize
from feedsift.sources.datasets import read_table, stream_table
from feedsift.streaming import (
    authors,
    panes,
    redeliveries,
    replies,
    totals,
    uploads,
    windows,
)
from feedsift.streaming.clock import EVENT_TIME
from feedsift.streaming.runner import StreamOptions, append_stream, await_termination


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's tweets, using the payload timestamp as the event time when present."""
    return event_time.restamp_tweets(read_table(spark, data_dir, "topic_messages"))


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored tweet with the bounds of its 20-second window."""
    windowed_df = event_time.assign_windows(
        read_table(spark, data_dir, "stored_tweets")
    )
    return windowed_df.select("tweet_id", "timestamp", *event_time.window_bounds())


def closed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in publish order and write each window's counts once it closes."""
    workspace = Workspace(spark, data_dir)
    workspace.replay_topic(
        "publish_ts",
        windows.routed_times,
        lambda df: append_stream(
            windows.closed_window_counts(df), *workspace.target("counts")
        ),
        time="timestamp",
    )
    return workspace.database.read("counts")


def window_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in arrival order and write each window's panes as they fire."""
    workspace = Workspace(spark, data_dir)
    workspace.replay_topic(
        "received_ts",
        panes.tweet_arrivals,
        lambda df: panes.window_panes(df, *workspace.target("panes")),
        closed=True,
    )
    return workspace.database.read("panes")


def allow_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, route tweets by lateness and return all late ones, accepted or dropped."""
    workspace = Workspace(spark, data_dir)
    messages_df = workspace.message_stream()
    database = workspace.database
    await_termination(
        windows.allow_lateness(
            messages_df, database, "tweets", "dropped", workspace.stream_options
        )
    )
    return (
        database.read("tweets")
        .filter(F.col("verdict") != windows.ON_TIME)
        .unionByName(database.read("dropped"))
        .select("message_id", "tweet_id", "window_end", "late_us", "verdict")
    )


def drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in arrival order and deduplicate messages, keeping the first delivery."""
    workspace = Workspace(spark, data_dir)
    workspace.replay_topic(
        "received_ts",
        lambda messages_df: messages_df.drop("ordering_key"),
        lambda df: redeliveries.drop_redeliveries(df, *workspace.target("messages")),
    )
    return workspace.database.read("messages")


def running_route_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and maintain running word counts per route."""
    workspace = Workspace(spark, data_dir)
    table_name = "word_totals"
    messages_df = workspace.message_stream()
    await_termination(
        totals.running_route_word_counts(
            messages_df, workspace.database, table_name, workspace.stream_options
        )
    )
    return workspace.database.read(table_name)


def sliding_route_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and maintain the job-seeker share per ten-minute sliding window."""
    workspace = Workspace(spark, data_dir)
    table_name = "rates"
    messages_df = workspace.message_stream()
    await_termination(
        totals.sliding_route_rates(
            messages_df, workspace.database, table_name, workspace.stream_options
        )
    )
    return workspace.database.read(table_name)


def author_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in arrival order and upsert each author's latest profile."""
    workspace = Workspace(spark, data_dir)
    workspace.replay_topic(
        "received_ts",
        totals.profile_sightings,
        lambda df: totals.running_author_profiles(df, *workspace.target("profiles")),
        time="as_of.received_ts",
    )
    return workspace.database.read("profiles").drop("as_of")


def incremental_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploads and maintain word counts for the latest version of each path."""
    workspace = Workspace(spark, data_dir)
    table_name = "word_counts"
    uploads_df = stream_table(spark, data_dir, "text_files")
    options = StreamOptions(workspace.path("checkpoint"))
    await_termination(
        uploads.incremental_word_counts(
            uploads_df, workspace.database, table_name, options
        )
    )
    return workspace.database.read(table_name)


def author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in publish order and write each author's sessions as they close."""
    workspace = Workspace(spark, data_dir)
    workspace.replay_topic(
        "publish_ts",
        authors.author_activity,
        lambda df: authors.author_sessions(
            df, *workspace.target("sessions"), lateness=timedelta(0)
        ),
        time=EVENT_TIME,
        closed=True,
    )
    return workspace.database.read("sessions")


def watched_account_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and write tweets posted while their author was on the watchlist."""
    workspace = Workspace(spark, data_dir)
    watched_df = authors.watched_account_tweets(
        workspace.message_stream(), workspace.read("watched_accounts")
    )
    return workspace.store(watched_df, "watched_tweets")


def new_job_seeker_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in publish order and write at most one alert per job seeker per hour."""
    workspace = Workspace(spark, data_dir)
    known_seekers_df = materialize(
        authors.known_job_seekers(workspace.read("stored_tweets"))
    )
    workspace.replay_topic(
        "publish_ts",
        authors.job_seeker_times,
        lambda df: authors.job_seeker_alerts(
            df, known_seekers_df, *workspace.target("alerts")
        ),
        time="timestamp",
    )
    return workspace.database.read("alerts")


def replies_to_job_seekers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in publish order and write a reply summary for each classified tweet."""
    workspace = Workspace(spark, data_dir)
    workspace.replay_topic(
        "publish_ts",
        replies.reply_sightings,
        lambda df: replies.replies_to_job_seekers(df, *workspace.target("answers")),
        closed=True,
    )
    return workspace.database.read("answers")

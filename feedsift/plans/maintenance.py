"""Plans that build a tweet table from the stored tweets and run maintenance operations on it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.json_values import string_at
from feedsift.functions.routes import JOB_RULE, PhraseRule
from feedsift.jobs.routing import quarantine_rejects, route_stored_tweets
from feedsift.maintenance import (
    deletes,
    expiry,
    merge,
    recovery,
    reroute,
    restore,
    widen,
)
from feedsift.operators import reconcile
from feedsift.operators.fields import Field
from feedsift.operators.tweets import parse_tweets, tweet_rows
from feedsift.plans.workspace import Workspace
from feedsift.schemas import TWEET_COLUMNS
from feedsift.sinks.backup import write_backup
from feedsift.sinks.loads import append_once
from feedsift.sinks.tweet_tables import RouteTables, reject_table, tweet_table
from feedsift.sources.backup import read_backup, with_typed_timestamp
from feedsift.sources.datasets import read_table

# Matches job seekers in any field, excluding job ads aimed at them.
ANY_JOB_RULE = PhraseRule("looking for a job", unless=("are you looking",))

FIRST_KEPT_DAY = date(2024, 2, 27)


def diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the backup against the stored tweets and return missing or unexpected rows."""
    backup = with_typed_timestamp(read_table(spark, data_dir, "exported_tweets"))
    return reconcile.diff_rows(read_table(spark, data_dir, "stored_tweets"), backup)


def merge_new_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages into a table of current tweets in two batches and return the changes."""
    workspace = Workspace(spark, data_dir)
    table = tweet_table(workspace.database, "tweets", by_day=True)
    rejects = reject_table(workspace.database)
    initial_df = merge.get_latest_versions(workspace.read("stored_tweets"))
    append_once(table, table.clustered(initial_df))
    messages = workspace.read("topic_messages")
    received_ts = F.col("received_ts")
    (median_us,) = messages.agg(
        F.percentile_approx(F.unix_micros(received_ts), 0.5, 100)
    ).first()
    median_ts = F.timestamp_micros(F.lit(median_us).cast("bigint"))
    for batch in (
        messages.filter(received_ts <= median_ts),
        messages.filter(received_ts > median_ts),
    ):
        merge.merge_messages(batch, table, rejects)
    return merge.describe_changes(initial_df, table.read())


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's tweets to the stored tweets, applying its delete notices to both."""
    workspace = Workspace(spark, data_dir)
    table = tweet_table(workspace.database, "tweets", by_day=True)
    append_once(table, table.clustered(workspace.read("stored_tweets")))
    messages = workspace.read("topic_messages")
    notices = deletes.notice_table(workspace.database)
    deletes.apply_delete_notices(messages, table, notices)
    deletes.append_unless_deleted(messages, table, notices)
    return table.read()


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's rejects, then route and return those that can be repaired."""
    workspace = Workspace(spark, data_dir)
    routes = RouteTables.open(workspace.database, by_day=True)
    quarantine_rejects(workspace.read("topic_messages"), routes.rejects)
    return recovery.replay_rejects(routes)


def reroute_stored_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the stored tweets, then reroute them using a broader rule."""
    workspace = Workspace(spark, data_dir)
    routes = RouteTables.open(workspace.database, by_day=True)
    route_stored_tweets(
        routes.general.clustered(workspace.read("stored_tweets")), routes
    )
    reroute.reroute_tweets(routes, ANY_JOB_RULE)
    return routes.read_tweets().select(
        *TWEET_COLUMNS, JOB_RULE.route().alias("old_route"), "route"
    )


def restore_exported_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the CSV backup into a typed table and a quarantine table, and return both."""
    workspace = Workspace(spark, data_dir)
    write_backup(workspace.read("exported_tweets"), workspace.path("backup"))
    table = tweet_table(workspace.database, "tweets")
    quarantine = restore.open_quarantine_table(workspace.database, "unfit_rows")
    restore.restore_tweets(
        read_backup(spark, workspace.path("backup")), table, quarantine
    )
    return restore.restore_report(table, quarantine)


def expire_old_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the stored tweets, apply the retention cutoff and return stats per day and route."""
    workspace = Workspace(spark, data_dir)
    routes = RouteTables.open(workspace.database, by_day=True)
    summary = expiry.summary_table(workspace.database)
    route_stored_tweets(
        routes.general.clustered(workspace.read("stored_tweets")), routes
    )
    expiry.expire_tweets(routes, summary, FIRST_KEPT_DAY)
    retained_df = expiry.summarise_days(routes.read_tweets()).withColumn(
        "rows_left", F.col("row_count")
    )
    return retained_df.unionByName(summary.read().withColumn("rows_left", F.lit(0)))


def widen_tweet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all tweets into a five-column table, then backfill language and reply ID from the topic."""
    workspace = Workspace(spark, data_dir)
    table = tweet_table(workspace.database, "tweets")
    archive = workspace.read("topic_messages")
    append_once(
        table,
        workspace.read("stored_tweets").unionByName(tweet_rows(parse_tweets(archive))),
    )
    fields = [
        Field("lang", "string", string_at(F.col("document"), "lang")),
        Field(
            "reply_to_id",
            "string",
            string_at(F.col("document"), "in_reply_to_status_id_str"),
        ),
    ]
    return widen.widen_tweets(table, archive, fields).read()

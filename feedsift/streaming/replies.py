"""Join job seekers' tweets to their replies and identify unanswered tweets.

Spark's state store retains every tweet ID to deduplicate republished tweets. Classified tweets and
replies that are still within the time limit are carried over to the next batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsift.functions.json_values import string_at
from feedsift.functions.routes import JOB_RULE, PhraseRule
from feedsift.functions.times import millis
from feedsift.operators.joins import lookup
from feedsift.operators.tweets import has_required_fields, with_tweet_fields
from feedsift.scratch import materialize, materialize_and_measure
from feedsift.session import ROCKSDB_STATE_SETTINGS, session_settings
from feedsift.sinks.loads import Load
from feedsift.sinks.tables import Database
from feedsift.streaming.handover import BatchStateStore
from feedsift.streaming.redeliveries import get_first_occurrences, mark_new_keys
from feedsift.streaming.runner import StreamOptions, load_stream

REPLY_LIMIT = timedelta(minutes=30)

_RESULT_SCHEMA = "tweet_id string, user_id string, timestamp timestamp, replies bigint, first_reply_ms bigint"
_PENDING_SCHEMA = "tweet_id string, user_id string, time_ms bigint, parent_id string, classified boolean"
_PUBLISH_ORDER = ["publish_ts", "message_id", "received_ts"]


def reply_sightings(messages: DataFrame, rule: PhraseRule = JOB_RULE) -> DataFrame:
    """Select each message's timestamps, plus the ID, author, parent and classification of tweets."""
    return with_tweet_fields(messages).select(
        *_PUBLISH_ORDER,
        F.when(has_required_fields(), F.col("tweet_id")).alias("tweet_id"),
        "user_id",
        F.unix_millis("timestamp").alias("time_ms"),
        string_at(F.col("document"), "in_reply_to_status_id_str").alias("parent_id"),
        rule.matches().alias("classified"),
    )


def replies_to_job_seekers(
    events: DataFrame,
    database: Database,
    table: str,
    options: StreamOptions,
    max_delay: timedelta = REPLY_LIMIT,
) -> StreamingQuery:
    """Start a query that appends reply statistics for each classified tweet.

    Only replies from other accounts within ``max_delay`` are counted. Batches from
    :func:`reply_sightings` must arrive in publish order. A tweet is finalized once any message,
    including the end-of-input message, is published more than ``max_delay`` after it.
    """
    target = database.table(table, _RESULT_SCHEMA)
    state_store = BatchStateStore(database.spark, options.checkpoint, _PENDING_SCHEMA)

    def stage_batch(load: Load, batch: DataFrame, batch_id: int) -> None:
        pending, watermark = state_store.receive(batch_id)
        batch, watermark = materialize_and_measure(
            batch, F.greatest(F.max("time_ms"), F.lit(watermark))
        )
        new_tweets = get_first_occurrences(batch, "tweet_id", _PUBLISH_ORDER)
        relevant = new_tweets.filter(
            F.col("classified") | F.col("parent_id").isNotNull()
        )
        tweets = materialize(pending.unionByName(relevant.select(*pending.columns)))
        is_expired = F.col("time_ms") < watermark - millis(max_delay)
        finalized = tweets.filter(F.col("classified") & is_expired)
        load.append(target, _count_replies(finalized, tweets, max_delay))
        state_store.leave(batch_id, tweets.filter(~is_expired), watermark)

    with session_settings(events.sparkSession, ROCKSDB_STATE_SETTINGS):
        return load_stream(
            mark_new_keys(events, "tweet_id"), [target], stage_batch, options
        )


def _count_replies(
    parents: DataFrame, tweets: DataFrame, max_delay: timedelta
) -> DataFrame:
    parents = parents.select("tweet_id", "user_id", "time_ms")
    replies = tweets.filter(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("tweet_id"),
        F.col("user_id").alias("replier_id"),
        F.col("time_ms").alias("reply_ms"),
    )
    delay = F.col("reply_ms") - F.col("time_ms")
    reply_stats = (
        lookup(replies, parents, "tweet_id")
        .filter(
            (F.col("replier_id") != F.col("user_id"))
            & delay.between(0, millis(max_delay))
        )
        .groupBy("tweet_id")
        .agg(F.count("*").alias("replies"), F.min(delay).alias("first_reply_ms"))
    )
    return (
        parents.join(reply_stats, "tweet_id", "left")
        .withColumn("timestamp", F.timestamp_millis("time_ms"))
        .fillna({"replies": 0})
    )

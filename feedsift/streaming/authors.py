"""Per-author streaming jobs: sessionization, watch list matching and alerts."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedsift.functions.routes import JOB_RULE, PhraseRule
from feedsift.functions.times import HOUR, interval, millis
from feedsift.operators.joins import broadcast_if_small, salted_join
from feedsift.operators.tweets import classified_tweets, parse_tweets, tweet_rows
from feedsift.schemas import TWEET_COLUMNS
from feedsift.session import session_settings, get_shuffle_partitions
from feedsift.sinks.tables import Database
from feedsift.streaming.clock import (
    EVENT_TIME,
    extract_timed_fields,
    watermarked_tweets,
)
from feedsift.streaming.instants import merge_instants, pack_instants
from feedsift.streaming.runner import StreamOptions, append_stream

SESSION_GAP = timedelta(minutes=10)

# A watermark delay so long that only the end-of-input sentinel closes any window.
UNTIL_END_OF_INPUT = timedelta(days=1000 * 365)

_MERGE_SESSIONS_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
_NEVER_US = 2**63 - 1

# Each state function call costs milliseconds, so authors are hash-bucketed into shared state keys.
_STATE_KEYS_PER_TASK = 16


def author_activity(messages: DataFrame, rule: PhraseRule = JOB_RULE) -> DataFrame:
    """Extract the message fields required by :func:`author_sessions`."""
    return extract_timed_fields(
        messages, "user_id", "timestamp", rule.matches().alias("is_classified")
    )


def author_sessions(
    activity: DataFrame,
    database: Database,
    table: str,
    options: StreamOptions,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta = UNTIL_END_OF_INPUT,
) -> StreamingQuery:
    """Start appending each author's closed sessions, split by inactivity longer than ``gap``.

    ``lateness`` is the watermark delay: how far messages may be out of publish order. A session is
    written once no tweet within that delay can extend it. The default never drops late tweets, so
    all sessions stay in state until the end-of-input sentinel.
    """
    sessions = (
        watermarked_tweets(activity, lateness)
        .groupBy("user_id", F.session_window(EVENT_TIME, interval(gap)))
        .agg(
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.count("*").alias("tweets"),
            F.count_if("is_classified").alias("classified"),
        )
        .drop("session_window")
    )
    # Pre-aggregate so a high-volume author shuffles one partial session per task, not every tweet.
    with session_settings(activity.sparkSession, _MERGE_SESSIONS_BEFORE_SHUFFLE):
        return append_stream(sessions, database, table, options)


def watched_account_tweets(messages: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return tweets posted while their author was on the watch list, once per ``segment``.

    An entry is valid from ``added_ts`` (inclusive) to ``removed_ts`` (exclusive). The list is read
    once, so a stream must be restarted to pick up changes.
    """
    posted_us = F.unix_micros("timestamp")
    return (
        salted_join(
            tweet_rows(parse_tweets(messages)), _watch_periods(watch_list), "user_id"
        )
        .where((posted_us >= F.col("from_us")) & (posted_us < F.col("until_us")))
        .select(*TWEET_COLUMNS, "segment")
    )


def _watch_periods(watch_list: DataFrame) -> DataFrame:
    """Clip the validity intervals of each account and segment so that they do not overlap.

    A tweet then matches at most one interval per segment, avoiding stateful deduplication.
    """
    preceding_window = (
        Window.partitionBy("user_id", "segment")
        .orderBy("from_us", "until_us")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return watch_list.select(
        "user_id",
        F.coalesce("segment", F.lit("unknown")).alias("segment"),
        F.unix_micros("added_ts").alias("from_us"),
        F.coalesce(F.unix_micros("removed_ts"), F.lit(_NEVER_US)).alias("until_us"),
    ).withColumn(
        "from_us", F.greatest("from_us", F.max("until_us").over(preceding_window))
    )


def job_seeker_times(messages: DataFrame, rule: PhraseRule = JOB_RULE) -> DataFrame:
    """Return the ``user_id`` and ``timestamp`` of each classified tweet."""
    return classified_tweets(messages, rule).select("user_id", "timestamp")


def known_job_seekers(
    stored_tweets: DataFrame, rule: PhraseRule = JOB_RULE
) -> DataFrame:
    """Return each distinct ``user_id`` with a classified tweet, flagged as ``known``."""
    return (
        stored_tweets.where(rule.matches())
        .selectExpr("user_id", "true AS known")
        .distinct()
    )


def job_seeker_alerts(
    tweet_times: DataFrame,
    known_authors: DataFrame,
    database: Database,
    table: str,
    options: StreamOptions,
    cooldown: timedelta = HOUR,
) -> StreamingQuery:
    """Start appending tweet alerts, throttled so each author's are at least ``cooldown`` apart.

    ``tweet_times`` comes from :func:`job_seeker_times`, and its batches must be in publish order.
    Each alert flags whether its author is in ``known_authors`` (see :func:`known_job_seekers`).
    The state holds an alert count and the next eligible alert time for each alerted author.
    """
    spark = tweet_times.sparkSession
    cooldown_ms = millis(cooldown)
    if cooldown_ms < 1:
        raise ValueError(f"the wait between alerts must be positive, not {cooldown}")
    num_partitions = options.partitions or get_shuffle_partitions(spark)
    num_state_keys = options.settled(
        spark, "state_keys", _STATE_KEYS_PER_TASK * num_partitions
    )

    alerts = (
        pack_instants(
            tweet_times.withColumn("instant", F.unix_millis("timestamp")), ["user_id"]
        )
        .withColumn("state_key", F.pmod(F.xxhash64("user_id"), F.lit(num_state_keys)))
        .groupBy("state_key")
        .applyInPandasWithState(
            lambda _key, chunks, state: _emit_alerts(chunks, state, cooldown_ms),
            "user_id string, alert_number int, alert_ms bigint",
            "authors array<struct<user_id: string, alert_number: int, not_before_ms: bigint>>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        # Project before the join: Spark 4.1 cannot shuffle a state function's output directly.
        .select(
            "user_id", "alert_number", F.timestamp_millis("alert_ms").alias("alert_ts")
        )
    )
    enriched_df = alerts.join(
        broadcast_if_small(known_authors), "user_id", "left"
    ).fillna({"known": False})
    return append_stream(enriched_df, database, table, options)


def _emit_alerts(
    chunks: Iterator[pd.DataFrame], state: GroupState, cooldown_ms: int
) -> Iterator[pd.DataFrame]:
    author_states = {
        entry[0]: tuple(entry) for entry in (state.get[0] if state.exists else ())
    }
    alerts = []
    for (user_id,), (times_ms, _) in merge_instants(chunks, ["user_id"]).items():
        _, alert_number, not_before_ms = author_states.get(
            user_id, (user_id, 0, int(times_ms[0]))
        )
        while (index := np.searchsorted(times_ms, not_before_ms)) < len(times_ms):
            alert_number = alert_number + 1
            not_before_ms = int(times_ms[index]) + cooldown_ms
            alerts.append((user_id, alert_number, times_ms[index]))
        author_states[user_id] = user_id, alert_number, not_before_ms
    if alerts:
        state.update((list(author_states.values()),))
        yield pd.DataFrame(alerts, columns=["user_id", "alert_number", "alert_ms"])

"""Aggregate windows with a watermark, and classify and route late-arriving tweets."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsift.functions.routes import JOB_RULE, PhraseRule
from feedsift.functions.times import interval, micros, period_index
from feedsift.operators.tweets import parse_tweets, with_route
from feedsift.operators.windows import (
    ALLOWED_LATENESS,
    TWEET_WINDOW,
    assign_windows,
    window_bounds,
)
from feedsift.schemas import TWEET_COLUMNS
from feedsift.sinks.loads import DESTINATION, Load
from feedsift.sinks.tables import Database
from feedsift.sources.messages import require_receipt_times
from feedsift.streaming.runner import StreamOptions, load_stream

ON_TIME = "on_time"
ACCEPTED = "accepted"
DROPPED = "dropped"
UNKNOWN = "unknown"


def routed_times(messages: DataFrame, rule: PhraseRule = JOB_RULE) -> DataFrame:
    """Select the ``timestamp`` and ``route`` of each tweet."""
    return with_route(parse_tweets(messages), rule).select("timestamp", "route")


def closed_window_counts(
    tweets: DataFrame,
    size: timedelta = TWEET_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count the tweets from :func:`routed_times` per window and route.

    In append mode, a window is emitted once and its state is evicted as soon as any tweet has a
    publish time at least ``lateness`` past the window end.
    """
    return (
        assign_windows(tweets.withWatermark("timestamp", interval(lateness)), size)
        .groupBy("window", "route")
        .agg(F.count("*").alias("tweets"))
        .select(*window_bounds(), "route", "tweets")
    )


def judge_lateness(
    messages: DataFrame,
    size: timedelta = TWEET_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute each tweet's delay from window end to receipt, and classify it in ``verdict``.

    Each delivery is classified by its own ``received_ts``, so this is stateless and independent of
    order. If ``received_ts`` is null, ``verdict`` is ``unknown`` and the tweet is not dropped.
    """
    late_us = F.unix_micros("received_ts") - F.unix_micros("window.end")
    return assign_windows(parse_tweets(require_receipt_times(messages)), size).select(
        "message_id",
        *TWEET_COLUMNS,
        F.col("window.end").alias("window_end"),
        late_us.alias("late_us"),
        _classify_lateness(late_us, lateness, ACCEPTED, DROPPED).alias("verdict"),
    )


def with_timing(
    messages: DataFrame,
    size: timedelta = TWEET_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Add a ``timing`` column: ``on_time``, ``late``, ``expired`` or ``unknown``."""
    late_us = F.unix_micros("received_ts") - (
        period_index("publish_ts", size) + 1
    ) * micros(size)
    timing = _classify_lateness(late_us, lateness, "late", "expired")
    return require_receipt_times(messages).withColumn("timing", timing)


def _classify_lateness(
    late_us: Column, lateness: timedelta, late_label: str, expired_label: str
) -> Column:
    return (
        F.when(late_us.isNull(), UNKNOWN)
        .when(late_us < 0, ON_TIME)
        .when(late_us < micros(lateness), late_label)
        .otherwise(expired_label)
    )


def allow_lateness(
    messages: DataFrame,
    database: Database,
    table: str,
    dropped_table: str,
    options: StreamOptions,
    size: timedelta = TWEET_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a query that appends tweets to ``table``, or to ``dropped_table`` if too late."""
    labeled = judge_lateness(messages, size, lateness)
    main_output, side_output = (
        database.table(name, labeled.schema) for name in (table, dropped_table)
    )
    destination = F.when(F.col("verdict") == DROPPED, side_output.name).otherwise(
        main_output.name
    )

    def stage_batch(load: Load, batch: DataFrame, _batch_id: int) -> None:
        load.fan_out(batch, main_output)

    return load_stream(
        labeled.withColumn(DESTINATION, destination),
        [main_output, side_output],
        stage_batch,
        options,
    )

"""Assign event times and tumbling windows. Supports both batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.json_values import long_at, string_at
from feedsift.functions.text import is_full_match
from feedsift.functions.times import EPOCH, floor_time, interval, millis
from feedsift.operators.tweets import parse_tweets

# Defaults for the tweet window size, the trigger delay before a pane fires, the allowed lateness
# after a window ends, and the window size for word counts and reports.
TWEET_WINDOW = timedelta(seconds=20)
FIRING_DELAY = timedelta(seconds=5)
ALLOWED_LATENESS = timedelta(milliseconds=500)
REPORT_WINDOW = timedelta(minutes=10)


def with_event_time(
    df: DataFrame, epoch_ms: Column | str, output_col: str = "timestamp"
) -> DataFrame:
    """Set each row's event time from epoch milliseconds, with no limit on the resulting shift."""
    return df.withColumn(output_col, F.timestamp_millis(epoch_ms))


def spread_event_time(
    df: DataFrame,
    start: datetime,
    end: datetime,
    seed: int = 0,
    key: Sequence[str] = ("value",),
) -> DataFrame:
    """Add a synthetic ``timestamp`` uniformly distributed over ``[start, end)``.

    The timestamp is derived from a seeded hash of the ``key`` columns, so it is deterministic across
    task retries and identical for equal keys. Both bounds must be timezone-aware.
    """
    span_ms = millis(end - start)
    if span_ms < 1:
        raise ValueError(f"the end {end} must lie after the start {start}")
    offset_ms = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), *key), F.lit(span_ms))
    return with_event_time(df, offset_ms + millis(start - EPOCH))


def assign_windows(
    df: DataFrame, size: timedelta = TWEET_WINDOW, ts_col: str = "timestamp"
) -> DataFrame:
    """Add the epoch-aligned, half-open ``window`` (``start``, ``end``) containing ``ts_col``."""
    return df.withColumn("window", F.window(ts_col, interval(size)))


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end`` columns."""
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]


def restamp_tweets(messages: DataFrame, size: timedelta = TWEET_WINDOW) -> DataFrame:
    """Set tweet event times from the payload's ``timestamp_ms`` and report the resulting shift.

    Falls back to the message timestamp if ``timestamp_ms`` is not 1 to 13 digits.
    """
    document = F.col("document")
    raw_ts = F.col("stated")
    numeric_ts = long_at(document, "timestamp_ms")
    # Parsing normalizes -0 to 0, so check the raw payload for the sign.
    is_negative_zero = (numeric_ts == 0) & F.col("payload").rlike(
        r'"timestamp_ms"\s*:\s*-0'
    )
    ts_string = F.coalesce(
        string_at(document, "timestamp_ms"),
        F.when(~is_negative_zero, numeric_ts.cast("string")),
    )
    payload_ms = F.col("payload_ms")
    message_ms = F.unix_millis("timestamp")
    parsed_ms = F.when(is_full_match(raw_ts, "[0-9]{1,13}"), raw_ts.try_cast("bigint"))
    tweets = (
        parse_tweets(messages)
        .withColumn("stated", ts_string)
        .withColumn("payload_ms", parsed_ms)
    )
    return with_event_time(
        tweets, F.coalesce(payload_ms, message_ms), "event_ts"
    ).select(
        "message_id",
        "tweet_id",
        "event_ts",
        F.when(payload_ms.isNull(), "message")
        .otherwise("payload")
        .alias("time_source"),
        (F.unix_millis("event_ts") - message_ms).alias("shift_ms"),
        floor_time("event_ts", size).alias("window_start"),
    )

"""Watermarks for message streams."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.times import MILLISECOND, interval
from feedsift.operators.tweets import has_required_fields, with_tweet_fields

EVENT_TIME = "event_time"


def extract_timed_fields(messages: DataFrame, *fields: Column | str) -> DataFrame:
    """Select ``event_time`` and a ``tweet`` struct of the given fields (null for non-tweets)."""
    tweet = F.when(has_required_fields(), F.struct(*fields)).alias("tweet")
    return with_tweet_fields(messages).select(
        F.col("timestamp").alias(EVENT_TIME), tweet
    )


def watermarked_tweets(events: DataFrame, lateness: timedelta) -> DataFrame:
    """Apply a watermark to the output of :func:`extract_timed_fields`, then filter to tweets.

    Every message advances the watermark, so notices close windows when no tweets arrive, and the
    end-of-input message closes all windows. The extra millisecond prevents rows that tie with an
    earlier batch's maximum event time from being treated as late.
    """
    watermarked = events.withWatermark(EVENT_TIME, interval(lateness + MILLISECOND))
    # Reference the event time so the optimizer cannot push the filter below the watermark.
    tweets = watermarked.filter(
        F.when(F.col("tweet").isNotNull(), F.col(EVENT_TIME)).isNotNull()
    )
    return tweets.select(EVENT_TIME, "tweet.*")

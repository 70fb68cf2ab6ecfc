"""Running aggregates, updated incrementally by each micro-batch.

The aggregates are sums, minima and maxima, so late and out-of-order rows are always included. The
stored :class:`Totals` are the only state, and each batch writes one row per changed key.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsift.functions.json_values import long_at, string_at
from feedsift.functions.routes import JOB_RULE, PhraseRule
from feedsift.functions.times import MINUTE, floor_time, interval
from feedsift.operators.tweets import parse_tweets, with_route
from feedsift.operators.windows import REPORT_WINDOW, window_bounds
from feedsift.operators.words import extract_words
from feedsift.sinks.loads import Load
from feedsift.sinks.tables import Database
from feedsift.sinks.totals import Totals
from feedsift.streaming.runner import StreamOptions, load_stream

_MERGE_WORD_COUNTS_SQL = """
    SELECT route, word, sum(count) AS count, max(last_seen) AS last_seen
    FROM {rows} GROUP BY route, word
"""
_MERGE_RATES_SQL = """
    SELECT window_start, window_end, sum(tweets) AS tweets, sum(classified) AS classified,
        sum(classified) / sum(tweets) AS classified_share
    FROM {rows} GROUP BY window_start, window_end
"""
_LATEST_PROFILES_SQL = """
    SELECT user_id, profile.*, first_seen, last_seen, deliveries
    FROM (
        SELECT user_id, max(struct(as_of, screen_name, location, followers)) AS profile,
            min(first_seen) AS first_seen, max(last_seen) AS last_seen,
            sum(deliveries) AS deliveries
        FROM {rows} GROUP BY user_id
    )
"""


def running_route_word_counts(
    messages: DataFrame,
    database: Database,
    table: str,
    options: StreamOptions,
    rule: PhraseRule = JOB_RULE,
) -> StreamingQuery:
    """Start a query that maintains ``count`` and ``last_seen`` per ``route`` and ``word``."""
    tweets = with_route(parse_tweets(messages), rule)
    words = extract_words(tweets, "tweet_txt", ["route", "timestamp"])
    occurrences = words.selectExpr(
        "route", "word", "1L AS count", "timestamp AS last_seen"
    )
    return _maintain_totals(
        occurrences, _MERGE_WORD_COUNTS_SQL, database, table, options
    )


def sliding_route_rates(
    messages: DataFrame,
    database: Database,
    table: str,
    options: StreamOptions,
    size: timedelta = REPORT_WINDOW,
    slide: timedelta = MINUTE,
    rule: PhraseRule = JOB_RULE,
) -> StreamingQuery:
    """Start a query that maintains tweet counts and the classified share per sliding window."""
    if size % slide:
        raise ValueError(
            f"the window size {size} must be a multiple of the slide {slide}"
        )

    def pre_aggregate(tweets: DataFrame) -> DataFrame:
        # Aggregate per slide first so overlapping windows replicate a few counts, not every tweet.
        slide_counts = tweets.groupBy("slide_start").agg(
            F.count("*").alias("tweets"),
            F.count_if("is_classified").alias("classified"),
        )
        window = F.window("slide_start", interval(size), interval(slide))
        share = (F.col("classified") / F.col("tweets")).alias("classified_share")
        windowed = slide_counts.withColumn("window", window)
        return windowed.select(*window_bounds(), "tweets", "classified", share)

    tweets = parse_tweets(messages).select(
        floor_time("publish_ts", slide).alias("slide_start"),
        rule.matches().alias("is_classified"),
    )
    return _maintain_totals(
        tweets, _MERGE_RATES_SQL, database, table, options, pre_aggregate
    )


def profile_sightings(messages: DataFrame) -> DataFrame:
    """Extract an author profile snapshot from each tweet, with activity for that tweet only."""
    return parse_tweets(messages).select(
        "user_id",
        F.struct("publish_ts", "message_id", "received_ts").alias("as_of"),
        "screen_name",
        string_at(F.col("document"), "user.location").alias("location"),
        long_at(F.col("document"), "user.followers_count").alias("followers"),
        F.col("timestamp").alias("first_seen"),
        F.col("timestamp").alias("last_seen"),
        F.lit(1).cast("bigint").alias("deliveries"),
    )


def running_author_profiles(
    snapshots: DataFrame, database: Database, table: str, options: StreamOptions
) -> StreamingQuery:
    """Start a query that maintains author profiles and activity from :func:`profile_sightings`.

    All profile fields come from the author's latest published tweet. The ``as_of`` column
    identifies that tweet, so a late-arriving message cannot overwrite newer data.
    """
    return _maintain_totals(snapshots, _LATEST_PROFILES_SQL, database, table, options)


def _maintain_totals(
    df: DataFrame,
    merge_sql: str,
    database: Database,
    table: str,
    options: StreamOptions,
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    totals = Totals.open(database, table, pre_aggregate(df).schema, merge_sql)

    def stage_batch(load: Load, batch: DataFrame, _batch_id: int) -> None:
        totals.add(load, pre_aggregate(batch))

    return load_stream(df, totals.tables, stage_batch, options)

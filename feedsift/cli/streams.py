"""Commands that consume the message stream and write results to tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from feedsift.cli import options
from feedsift.cli.inputs import WATCH_LIST
from feedsift.cli.options import command, duration_option, option, table_option
from feedsift.functions.times import HOUR, MINUTE
from feedsift.operators.windows import (
    ALLOWED_LATENESS,
    FIRING_DELAY,
    REPORT_WINDOW,
    TWEET_WINDOW,
)
from feedsift.sinks.tweet_tables import CLASSIFIED_TABLE
from feedsift.streaming import authors, panes, redeliveries, replies, totals, windows
from feedsift.streaming.runner import append_stream, await_termination

_COMMON_OPTIONS = options.SOURCE | options.DATABASE | options.STREAM
_TIMING_OPTIONS = duration_option(
    "--window", "the size of the window", TWEET_WINDOW
) | duration_option(
    "--lateness", "how long a window accepts tweets after its end", ALLOWED_LATENESS
)


@command(_COMMON_OPTIONS, table_option("window_counts"), _TIMING_OPTIONS, options.RULE)
def closed_window_counts(spark: SparkSession, args: Namespace) -> None:
    """Append tweet counts per window and route once the watermark passes the end of the window."""
    tweets = windows.routed_times(options.messages(spark, args), options.rule(args))
    counts = windows.closed_window_counts(tweets, args.window, args.lateness)
    await_termination(append_stream(counts, *options.stream_target(spark, args)))


@command(
    _COMMON_OPTIONS,
    table_option("window_panes"),
    _TIMING_OPTIONS,
    duration_option(
        "--delay", "the time from a pane's first row to its firing", FIRING_DELAY
    ),
    options.RULE,
)
def window_panes(spark: SparkSession, args: Namespace) -> None:
    """Append each window's early, on-time and late panes."""
    arrivals = panes.tweet_arrivals(options.messages(spark, args), options.rule(args))
    target = options.stream_target(spark, args)
    await_termination(
        panes.window_panes(arrivals, *target, args.window, args.delay, args.lateness)
    )


@command(_COMMON_OPTIONS, table_option("timed_messages"), _TIMING_OPTIONS)
def ingest_messages(spark: SparkSession, args: Namespace) -> None:
    """Append every message, tagged as on time, late or expired relative to its window."""
    timed_messages = windows.with_timing(
        options.messages(spark, args), args.window, args.lateness
    )
    await_termination(
        append_stream(timed_messages, *options.stream_target(spark, args))
    )


@command(
    _COMMON_OPTIONS,
    table_option("timely_tweets"),
    option(
        "--dropped-table",
        "the table for tweets that come too late",
        default="late_tweets",
    ),
    _TIMING_OPTIONS,
)
def allow_lateness(spark: SparkSession, args: Namespace) -> None:
    """Append tweets within the allowed lateness and route the rest to a separate table."""
    database, table, stream_options = options.stream_target(spark, args)
    messages = options.messages(spark, args)
    query = windows.allow_lateness(
        messages,
        database,
        table,
        args.dropped_table,
        stream_options,
        args.window,
        args.lateness,
    )
    await_termination(query)


@command(_COMMON_OPTIONS, table_option("messages"))
def drop_redeliveries(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate messages, appending only the first delivery of each."""
    target = options.stream_target(spark, args)
    await_termination(
        redeliveries.drop_redeliveries(options.messages(spark, args), *target)
    )


@command(_COMMON_OPTIONS, table_option("route_word_counts"), options.RULE)
def running_word_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain running word counts for each route."""
    messages = options.messages(spark, args)
    target = options.stream_target(spark, args)
    await_termination(
        totals.running_route_word_counts(messages, *target, options.rule(args))
    )


@command(
    _COMMON_OPTIONS,
    table_option("route_rates"),
    duration_option("--window", "the size of the window", REPORT_WINDOW),
    duration_option("--slide", "the time between the starts of windows", MINUTE),
    options.RULE,
)
def sliding_route_rates(spark: SparkSession, args: Namespace) -> None:
    """Track the share of classified tweets over sliding windows."""
    messages = options.messages(spark, args)
    target = options.stream_target(spark, args)
    rule = options.rule(args)
    await_termination(
        totals.sliding_route_rates(messages, *target, args.window, args.slide, rule)
    )


@command(_COMMON_OPTIONS, table_option("author_profiles"))
def author_profiles(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest profile for each author."""
    profile_events = totals.profile_sightings(options.messages(spark, args))
    await_termination(
        totals.running_author_profiles(
            profile_events, *options.stream_target(spark, args)
        )
    )


@command(
    _COMMON_OPTIONS,
    table_option("author_sessions"),
    duration_option("--gap", "the longest pause within a session", authors.SESSION_GAP),
    duration_option(
        "--lateness",
        "how far messages may be out of order; without it, sessions wait for end-input",
        authors.UNTIL_END_OF_INPUT,
    ),
    options.RULE,
)
def author_sessions(spark: SparkSession, args: Namespace) -> None:
    """Group each author's activity into sessions and append the closed sessions."""
    activity = authors.author_activity(
        options.messages(spark, args), options.rule(args)
    )
    target = options.stream_target(spark, args)
    await_termination(
        authors.author_sessions(activity, *target, args.gap, args.lateness)
    )


@command(_COMMON_OPTIONS, table_option("watched_tweets"), WATCH_LIST.options)
def watched_account_tweets(spark: SparkSession, args: Namespace) -> None:
    """Append tweets from accounts that were on the watch list when they posted."""
    watch_list = WATCH_LIST.value(spark, args)
    watched_tweets = authors.watched_account_tweets(
        options.messages(spark, args), watch_list
    )
    await_termination(
        append_stream(watched_tweets, *options.stream_target(spark, args))
    )


@command(
    _COMMON_OPTIONS,
    table_option("job_seeker_alerts"),
    option("--known-table", "the table of earlier tweets", default=CLASSIFIED_TABLE),
    duration_option("--wait", "the least time between an author's alerts", HOUR),
    options.RULE,
)
def job_seeker_alerts(spark: SparkSession, args: Namespace) -> None:
    """Append alerts for classified tweets, rate-limited per author."""
    database, table, stream_options = options.stream_target(spark, args)
    tweet_times = authors.job_seeker_times(
        options.messages(spark, args), options.rule(args)
    )
    known_seekers = authors.known_job_seekers(
        database.read(args.known_table), options.rule(args)
    )
    await_termination(
        authors.job_seeker_alerts(
            tweet_times, known_seekers, database, table, stream_options, args.wait
        )
    )


@command(
    _COMMON_OPTIONS,
    table_option("job_seeker_replies"),
    duration_option(
        "--limit", "how long a tweet waits for replies", replies.REPLY_LIMIT
    ),
    options.RULE,
)
def job_seeker_replies(spark: SparkSession, args: Namespace) -> None:
    """Append each classified tweet with the number of replies received within the time limit."""
    reply_events = replies.reply_sightings(
        options.messages(spark, args), options.rule(args)
    )
    target = options.stream_target(spark, args)
    await_termination(replies.replies_to_job_seekers(reply_events, *target, args.limit))

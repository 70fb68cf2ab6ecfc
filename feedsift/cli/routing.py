"""Commands that route, store and archive messages."""

from argparse import Namespace

from pyspark.sql import SparkSession

from feedsift.cli import options
from feedsift.cli.inputs import RULES
from feedsift.cli.options import command, duration_option, option
from feedsift.jobs import archive, field_tables, routing
from feedsift.operators.fields import Field
from feedsift.operators.tweets import parse_tweets
from feedsift.operators.windows import REPORT_WINDOW, TWEET_WINDOW
from feedsift.sinks import tables
from feedsift.sources.messages import end_of_input
from feedsift.streaming import rule_routing
from feedsift.streaming.runner import await_termination

_FIELD_TABLE_OPTIONS = (
    option("--table", "the table to append to", required=True) | options.FIELDS
)


@command(
    options.SOURCE,
    options.DATABASE,
    options.ROUTE_TABLES,
    options.RULE,
    options.STREAM,
    option(
        "--bounded",
        "read the source once as a batch, for a backfill",
        action="store_true",
    ),
    options.LOAD_ID,
)
def route_tweets(spark: SparkSession, args: Namespace) -> None:
    """Append each tweet to the classified or general table, and quarantine other messages."""
    messages = options.messages(spark, args, streaming=not args.bounded)
    route_tables = options.route_tables(spark, args)
    rule = options.rule(args)
    if args.bounded:
        routing.route_batch(messages, route_tables, args.load_id, rule)
    else:
        await_termination(
            routing.route_stream(
                messages, route_tables, options.stream(spark, args), rule
            )
        )


@command(
    options.SOURCE,
    options.DATABASE,
    RULES.options,
    option(
        "--table-prefix",
        "what precedes a category's name",
        default=rule_routing.TABLE_PREFIX,
    ),
    options.REJECTS,
    options.BY_DAY,
    options.STREAM,
)
def route_by_rules(spark: SparkSession, args: Namespace) -> None:
    """Append each tweet to the category table for its best-matching rule."""
    query = rule_routing.route_by_rules(
        options.messages(spark, args),
        RULES.value(spark, args),
        options.database(spark, args),
        options.stream(spark, args),
        args.table_prefix,
        args.reject_table,
        args.by_day,
    )
    await_termination(query)


@command(options.SOURCE, options.DATABASE, _FIELD_TABLE_OPTIONS)
def write_fields(spark: SparkSession, args: Namespace) -> None:
    """Append selected fields from a batch of tweets to a table with those fields as its schema."""
    tweets = parse_tweets(options.messages(spark, args, streaming=False))
    fields = [Field(*field) for field in args.field]
    field_tables.write_fields(tweets, fields, options.database(spark, args), args.table)


@command(
    options.SOURCE,
    options.DATABASE,
    _FIELD_TABLE_OPTIONS,
    duration_option("--window", "the size of the window", TWEET_WINDOW),
    options.STREAM,
)
def write_windowed_fields(spark: SparkSession, args: Namespace) -> None:
    """Append selected fields of streamed tweets. Expressions can use window.start and window.end."""
    tweets = parse_tweets(options.messages(spark, args))
    fields = [Field(*field) for field in args.field]
    target = options.stream_target(spark, args)
    await_termination(
        field_tables.write_windowed_fields(tweets, fields, *target, args.window)
    )


@command(
    option("--input", "the Parquet files to append", required=True),
    options.DATABASE,
    option("--table", "the table to append to", required=True),
)
def append_checked(spark: SparkSession, args: Namespace) -> None:
    """Append Parquet files to a table, failing on a schema mismatch."""
    tables.append_checked(
        spark.read.parquet(args.input), options.database(spark, args), args.table
    )


@command(
    options.SOURCE,
    option("--output", "the folder of the archive", required=True),
    duration_option("--window", "the size of the window", REPORT_WINDOW),
    options.SHARDS,
)
def archive_messages(spark: SparkSession, args: Namespace) -> None:
    """Archive raw messages as JSON Lines, in separate files for each window."""
    messages = options.messages(spark, args, streaming=False)
    archive.archive_messages(messages, args.output, args.window, args.shards)


@command(
    option(
        "--source", "the folder of message files that a stream reads", required=True
    ),
    option("--format", "the format of these files", default="parquet"),
)
def end_input(spark: SparkSession, args: Namespace) -> None:
    """Write an end-of-input marker to a source directory so its streams flush pending state."""
    end_of_input(spark).write.save(args.source, format=args.format, mode="append")

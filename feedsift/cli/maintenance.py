"""Commands for tweet table maintenance."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from feedsift.cli import options
from feedsift.cli.options import command, option
from feedsift.maintenance import (
    compaction,
    deletes,
    expiry,
    leftovers,
    merge,
    recovery,
    reroute,
    restore,
    widen,
)
from feedsift.operators.fields import Field
from feedsift.operators.reconcile import require_same_rows
from feedsift.operators.tweets import tweet_rows
from feedsift.sinks.backup import write_backup
from feedsift.sinks.tables import Database, Table
from feedsift.sinks.tweet_tables import (
    compacted_table,
    existing_tweet_table,
    reject_table,
    tweet_table,
)
from feedsift.sources.backup import read_backup, with_typed_timestamp

_TABLE = options.DATABASE | option("--table", "the tweet table", required=True)
_BACKUP = option("--backup", "the folder of CSV files", required=True)


@command(options.SOURCE, _TABLE, options.REJECTS, options.LOAD_ID, options.RULE)
def merge_tweets(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of messages into a table with one current row per tweet."""
    messages = options.messages(spark, args, False)
    database = options.database(spark, args)
    table = _open_tweet_table(database, args)
    rejects = reject_table(database, args.reject_table)
    merge.merge_messages(messages, table, rejects, args.load_id)


@command(
    options.SOURCE,
    _TABLE,
    option(
        "--notice-table",
        "the table of all notices so far",
        default=deletes.NOTICE_TABLE,
    ),
    option(
        "--append",
        "also append the source's tweets that no notice names",
        action="store_true",
    ),
    options.LOAD_ID,
    options.RULE,
)
def apply_delete_notices(spark: SparkSession, args: Namespace) -> None:
    """Delete tweets from a table based on the delete notices in the source messages."""
    messages = options.messages(spark, args, False)
    database = options.database(spark, args)
    table = _open_tweet_table(database, args)
    notices = deletes.notice_table(database, args.notice_table)
    deletes.apply_delete_notices(messages, table, notices)
    if args.append:
        deletes.append_unless_deleted(messages, table, notices, args.load_id)


@command(options.DATABASE, options.ROUTE_TABLES, options.RULE)
def replay_rejects(spark: SparkSession, args: Namespace) -> None:
    """Route quarantined messages whose missing fields have fallback values."""
    recovery.replay_rejects(options.route_tables(spark, args), options.rule(args))


@command(options.DATABASE, options.ROUTE_TABLES, options.RULE)
def reroute_tweets(spark: SparkSession, args: Namespace) -> None:
    """Move stored tweets between the two route tables according to a new rule."""
    reroute.reroute_tweets(options.route_tables(spark, args), options.rule(args))


@command(
    _TABLE,
    option(
        "--into", "a table, partitioned by day and route, to fill; by default in place"
    ),
    option(
        "--file-mb",
        "the size of a file",
        type=int,
        default=compaction.TARGET_FILE_BYTES >> 20,
    ),
    option(
        "--day", "a day to compact, as yyyy-MM-dd; may be repeated", action="append"
    ),
    options.RULE,
)
def compact_tweets(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a tweet table and compact it into a few files per day and route."""
    database = options.database(spark, args)
    rule = options.rule(args)
    source = existing_tweet_table(database, args.table, rule)
    target = compacted_table(database, args.into, rule) if args.into else None
    report = compaction.compact_tweets(
        source, target, args.file_mb << 20, args.day, rule
    )
    report.orderBy("day", "route").show(1000)


@command(
    options.DATABASE,
    options.ROUTE_TABLES,
    option(
        "--first-day",
        "the first UTC day to keep",
        type=date.fromisoformat,
        required=True,
    ),
    option(
        "--summary-table", "the table of expired days", default=expiry.SUMMARY_TABLE
    ),
    options.RULE,
)
def expire_tweets(spark: SparkSession, args: Namespace) -> None:
    """Summarise days past the retention period and delete their rows from both route tables."""
    route_tables = options.route_tables(spark, args)
    summary_table = expiry.summary_table(
        route_tables.general.database, args.summary_table
    )
    expiry.expire_tweets(route_tables, summary_table, args.first_day)


@command(options.SOURCE, _TABLE, options.FIELDS, options.RULE)
def widen_tweets(spark: SparkSession, args: Namespace) -> None:
    """Add columns to a tweet table and backfill them from archived messages."""
    table = existing_tweet_table(
        options.database(spark, args), args.table, options.rule(args)
    )
    fields = [Field(*field) for field in args.field]
    widen.widen_tweets(table, options.messages(spark, args, False), fields)


@command(
    options.DATABASE, option("--table", "the table that was rewritten", required=True)
)
def superseded_files(spark: SparkSession, args: Namespace) -> None:
    """List files a table no longer references. Deleted tweets persist until these files are removed."""
    for uri in leftovers.list_superseded_files(
        options.database(spark, args), args.table
    ):
        print(uri)


@command(_TABLE, _BACKUP)
def back_up_tweets(spark: SparkSession, args: Namespace) -> None:
    """Back up a tweet table as CSV files in a new directory."""
    write_backup(options.database(spark, args).read(args.table), args.backup)


@command(
    _BACKUP,
    _TABLE,
    option("--unfit-table", "the table for rows that do not fit", default="unfit_rows"),
    options.BY_DAY,
    options.LOAD_ID,
)
def restore_tweets(spark: SparkSession, args: Namespace) -> None:
    """Append a CSV backup to a tweet table and quarantine invalid rows."""
    backup_rows = read_backup(spark, args.backup)
    database = options.database(spark, args)
    table = tweet_table(database, args.table, args.by_day)
    quarantine_table = restore.open_quarantine_table(database, args.unfit_table)
    restore.restore_tweets(backup_rows, table, quarantine_table, args.load_id)


@command(_TABLE, _BACKUP)
def verify_backup(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a CSV backup against a tweet table and fail if any rows differ."""
    table_rows = tweet_rows(options.database(spark, args).read(args.table))
    require_same_rows(table_rows, with_typed_timestamp(read_backup(spark, args.backup)))


def _open_tweet_table(database: Database, args: Namespace) -> Table:
    """Open ``--table`` with its existing layout. A new table is partitioned by day."""
    return tweet_table(database, args.table, by_day=True, rule=options.rule(args))

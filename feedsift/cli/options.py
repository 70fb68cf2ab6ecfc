"""Shared CLI options and helpers that build objects from parsed arguments."""

import hashlib
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedsift.files import Files, join
from feedsift.functions.routes import JOB_PHRASE, PhraseRule
from feedsift.operators.windows import FIRING_DELAY
from feedsift.sinks.loads import EACH_FILE_ONCE
from feedsift.sinks.tables import Database
from feedsift.sinks.tweet_tables import (
    CLASSIFIED_TABLE,
    GENERAL_TABLE,
    REJECT_TABLE,
    RouteTables,
)
from feedsift.sources.messages import MessageSource, read_messages
from feedsift.streaming.runner import StreamOptions

Options = dict[str, dict[str, Any]]
Job = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand that runs a job. The first line of its description is the help summary."""

    name: str
    description: str
    run: Job
    options: Options

    def add_to(self, subparsers) -> None:
        parser = subparsers.add_parser(
            self.name.replace("_", "-"),
            help=self.description.splitlines()[0],
            description=self.description,
        )
        parser.set_defaults(run=self.run)
        for flag, settings in self.options.items():
            parser.add_argument(flag, **settings)


def command(*groups: Options) -> Callable[[Job], Command]:
    """Wrap a job in a ``Command`` using its name, its docstring and the given option groups."""
    return lambda job: Command(job.__name__, job.__doc__, job, merge_options(*groups))


def merge_options(*groups: Options) -> Options:
    """Merge option groups, keeping the last definition of any duplicate flag."""
    return {flag: settings for group in groups for flag, settings in group.items()}


def option(flag: str, help_text: str, **settings: Any) -> Options:
    """Define a CLI option. ``settings`` are passed to ``ArgumentParser.add_argument``."""
    if settings.get("default") not in (None, []):
        help_text += " (default: %(default)s)"
    return {flag: {"help": help_text, **settings}}


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def duration_option(flag: str, help_text: str, default: timedelta) -> Options:
    default_seconds = f"{default.total_seconds():.15g}"
    return option(
        flag, help_text, type=seconds, default=default_seconds, metavar="SECONDS"
    )


def table_option(default: str) -> Options:
    return option("--table", "the table to write", default=default)


SOURCE = (
    option(
        "--source",
        "a Kafka topic, or a file, folder or glob of messages",
        required=True,
    )
    | option("--format", "kafka, or the format of the message files", default="parquet")
    | option(
        "--source-option",
        "an option for Spark's reader; may be repeated",
        type=key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    | option(
        "--receipt-header",
        "the Kafka header with the receipt time, in epoch microseconds",
    )
    | option(
        "--id-header", "the Kafka header with the message id; by default its position"
    )
)
DATABASE = option(
    "--database", "the database of the tables", default="feedsift"
) | option("--location", "the folder of the database, if it is not in the catalog yet")
STREAM = (
    option(
        "--checkpoint",
        "the stream's checkpoint folder; by default beside what it writes",
    )
    | duration_option("--trigger", "the time between micro-batches", FIRING_DELAY)
    | option(
        "--until-idle", "work off the present input, then stop", action="store_true"
    )
)
PHRASE = option("--phrase", "the phrase that classifies a tweet", default=JOB_PHRASE)
RULE = PHRASE | option(
    "--unless",
    "a phrase that prevents this; may be repeated",
    action="append",
    default=[],
)
BY_DAY = option("--by-day", "partition new tweet tables by day", action="store_true")
REJECTS = option(
    "--reject-table", "the table for invalid messages", default=REJECT_TABLE
)
ROUTE_TABLES = (
    option(
        "--classified-table",
        "the table for classified tweets",
        default=CLASSIFIED_TABLE,
    )
    | option("--general-table", "the table for all other tweets", default=GENERAL_TABLE)
    | REJECTS
    | BY_DAY
)
LOAD_ID = option(
    "--load-id", "a name under which to apply a load once", default=EACH_FILE_ONCE
)
SHARDS = option(
    "--shards", "the most files to write, per window if there are windows", type=int
)
FIELDS = option(
    "--field",
    "a column, as SQL over the message, the tweet and its variant `document`; may be repeated",
    nargs=3,
    action="append",
    required=True,
    metavar=("NAME", "TYPE", "EXPRESSION"),
)
RESULT = option(
    "--output", "a new folder for the result as Parquet; without it, rows are shown"
)


def messages(spark: SparkSession, args: Namespace, streaming: bool = True) -> DataFrame:
    headers = args.receipt_header, args.id_header
    source = MessageSource(args.source, args.format, dict(args.source_option), *headers)
    return read_messages(spark, source, streaming)


def database(spark: SparkSession, args: Namespace) -> Database:
    return Database.open(spark, args.database, args.location)


def route_tables(spark: SparkSession, args: Namespace) -> RouteTables:
    table_names = (args.classified_table, args.general_table, args.reject_table)
    return RouteTables.open(
        database(spark, args), *table_names, args.by_day, rule(args)
    )


def rule(args: Namespace) -> PhraseRule:
    return PhraseRule(args.phrase, tuple(args.unless))


def deliver(result: DataFrame, args: Namespace) -> None:
    """Write the result to ``--output`` as Parquet, or show its first rows if no output is set."""
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def stream(spark: SparkSession, args: Namespace) -> StreamOptions:
    """Build stream options. A rerun with the same command, source and sink resumes the stream."""
    checkpoint = args.checkpoint or _default_checkpoint(spark, args)
    return StreamOptions(checkpoint, None if args.until_idle else args.trigger)


def _default_checkpoint(spark: SparkSession, args: Namespace) -> str:
    """Return a checkpoint path alongside the stream's output so that they share a lifecycle."""
    arg_values = vars(args)
    if "database" in arg_values:
        checkpoint_root = join(database(spark, args).location, "_checkpoints")
    else:
        checkpoint_root = f"{args.output.rstrip('/')}.checkpoints"
    is_file_source = arg_values.get("format") != "kafka"
    source = (
        Files(spark, args.source).absolute(args.source)
        if is_file_source
        else args.source
    )
    table_names = [
        arg_values.get(name, "").lower()
        for name in ("table", "general_table", "table_prefix")
    ]
    stream_hash = hashlib.sha256(repr([source, *table_names]).encode()).hexdigest()
    return join(checkpoint_root, f"{args.command}-{stream_hash[:16]}")


def stream_target(
    spark: SparkSession, args: Namespace
) -> tuple[Database, str, StreamOptions]:
    """Return the database, table name and options for a stream that writes to a single table."""
    return database(spark, args), args.table, stream(spark, args)

"""Commands that count words."""

from argparse import Namespace
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from feedsift import schemas
from feedsift.cli import options
from feedsift.cli.options import command, duration_option, option
from feedsift.jobs import word_count as jobs
from feedsift.operators.windows import REPORT_WINDOW
from feedsift.sources.paths import read_files
from feedsift.streaming import uploads
from feedsift.streaming.runner import await_termination

_INPUT = option("--input", "a text file, folder or glob", default=jobs.CORPUS_GLOB)
_OUTPUT = option("--output", "the folder for the counts", required=True)
_WINDOW = duration_option("--window", "the size of the window", REPORT_WINDOW)


@command(_INPUT, _OUTPUT, options.SHARDS)
def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count words in text files and write the results as 'word: count' lines."""
    jobs.word_count(spark, args.input, args.output, args.shards)


@command()
def minimal_word_count(spark: SparkSession, _args: Namespace) -> None:
    """Count words in corpus/* and write the results to the wordcounts directory."""
    jobs.minimal_word_count(spark)


@command(
    _INPUT,
    option(
        "--pattern",
        "the regular expression of words to keep",
        default=jobs.DEFAULT_PATTERN,
    ),
    option(
        "--expect",
        "the counts that must be kept, and no others",
        type=options.key_and_value,
        nargs="*",
        default=list(jobs.DEFAULT_EXPECTED.items()),
        metavar="WORD=COUNT",
    ),
)
def checked_word_count(spark: SparkSession, args: Namespace) -> None:
    """Count words that match a pattern and fail if the counts differ from the expected values."""
    expected_counts = {word: int(count) for word, count in args.expect}
    jobs.checked_word_count(
        spark, args.input, args.pattern, expected_counts
    ).require_passed()


@command(
    _INPUT,
    _OUTPUT,
    _WINDOW,
    option(
        "--start",
        "the earliest time, in ISO 8601; by default now",
        type=options.instant,
    ),
    option(
        "--end", "the end of the span; by default an hour later", type=options.instant
    ),
    option("--seed", "the seed of the random times", type=int, default=0),
    options.SHARDS,
)
def windowed_word_count(spark: SparkSession, args: Namespace) -> None:
    """Assign each input line a random timestamp within a time range and count words per window."""
    start = args.start or datetime.now(UTC)
    jobs.windowed_word_count(
        spark,
        args.input,
        args.output,
        start,
        args.end,
        args.window,
        args.seed,
        args.shards,
    )


@command(
    options.SOURCE,
    _OUTPUT,
    _WINDOW,
    options.SHARDS,
    duration_option(
        "--lateness", "how long a window waits for stragglers", timedelta(0)
    ),
    options.STREAM,
)
def streaming_word_count(spark: SparkSession, args: Namespace) -> None:
    """Count words in streamed tweets and write each window's output files when it closes."""
    texts = jobs.timed_texts(options.messages(spark, args))
    stream_options = options.stream(spark, args)
    query = jobs.streaming_word_count(
        texts, args.output, stream_options, args.window, args.shards, args.lateness
    )
    await_termination(query)


@command(
    option("--source", "the folder of Parquet files of uploads", required=True),
    options.DATABASE,
    options.table_option("word_counts"),
    options.STREAM,
)
def incremental_word_counts(spark: SparkSession, args: Namespace) -> None:
    """Update word counts incrementally as files are added, replaced and removed."""
    source = read_files(spark, args.source, schemas.UPLOAD, streaming=True)
    target = options.stream_target(spark, args)
    await_termination(uploads.incremental_word_counts(source, *target))

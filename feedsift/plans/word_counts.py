"""Plans that read text and count its words."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.text import split_lines
from feedsift.functions.times import HOUR
from feedsift.jobs import word_count
from feedsift.operators import filters, windows, words
from feedsift.plans.workspace import Workspace
from feedsift.sinks import text as text_sink
from feedsift.sources import text as text_source
from feedsift.sources.datasets import read_table, read_texts
from feedsift.streaming.clock import EVENT_TIME

# Start of the one-hour range of synthetic event times for lines without a timestamp.
SPREAD_START = datetime(2024, 1, 1, tzinfo=UTC)
TRIAL_PATTERNS = (word_count.DEFAULT_PATTERN, "[A-Z][a-z]+", "[0-9]+")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the uploaded texts from text files."""
    return text_source.read_lines(spark, Workspace(spark, data_dir).text_files())


def write_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every line of the uploaded texts to sharded files and read them back."""
    output_path = Workspace(spark, data_dir).path("lines")
    text_sink.write_lines(_numbered_lines(spark, data_dir), output_path)
    return text_source.read_lines(spark, output_path)


def extract_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the uploaded texts into one row per word occurrence, with its file ID."""
    return words.extract_words(
        read_texts(spark, data_dir, "text_files"), "file_text", ["file_id"]
    )


def count_per_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored tweet rows per author."""
    return words.count_per_element(
        read_table(spark, data_dir, "stored_tweets"), "user_id"
    )


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return words.count_words(read_texts(spark, data_dir, "documents"), "text")


def count_words_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word in the stored tweets per ten-minute window."""
    tweets_df = read_texts(spark, data_dir, "stored_tweets")
    return words.count_words_by_window(tweets_df, text="tweet_txt")


def format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the word counts of the uploaded texts as ``word: count`` lines."""
    return words.format_counts(_upload_word_counts(spark, data_dir))


def filter_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of capitalised words in the uploaded texts."""
    return filters.filter_regex(_upload_word_counts(spark, data_dir), "[A-Z][a-z]+")


def spread_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each uploaded line a deterministic pseudorandom event time within one hour."""
    lines_df = _numbered_lines(spark, data_dir)
    end = SPREAD_START + HOUR
    return windows.spread_event_time(
        lines_df, SPREAD_START, end, key=["file_id", "line_number"]
    )


def empty_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and empty lines in the uploaded texts."""
    return words.empty_line_stats(read_lines(spark, data_dir))


def match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct matched and unmatched words in the uploads for each of three patterns."""
    return words.match_stats(
        read_texts(spark, data_dir, "text_files"), TRIAL_PATTERNS, "file_text"
    )


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-based word count job on the uploaded texts and read the counts back."""
    workspace = Workspace(spark, data_dir)
    word_count.word_count(spark, workspace.text_files(), workspace.path("counts"))
    counts_df = words.parse_counts(
        text_source.read_lines(spark, workspace.path("counts"))
    )
    return counts_df.select("word", "count", F.col("value").alias("line"))


def minimal_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the minimal file-based word count job on the documents and read the lines back."""
    workspace = Workspace(spark, data_dir)
    output_path = workspace.path(word_count.CORPUS_OUTPUT)
    word_count.minimal_word_count(
        spark, workspace.text_files("documents", "text"), output_path
    )
    return text_source.read_lines(spark, output_path).toDF("line")


def checked_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the counts of two words in the uploaded texts with their expected counts."""
    return word_count.checked_word_count(
        spark, Workspace(spark, data_dir).text_files()
    ).rows


def windowed_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp the uploaded lines across an hour, write counts per window and read them back."""
    workspace = Workspace(spark, data_dir)
    word_count.windowed_word_count(
        spark, workspace.text_files(), workspace.path("counts"), SPREAD_START
    )
    return word_count.read_window_counts(spark, workspace.path("counts"))


def streaming_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic, write its word counts as each window closes and read them back."""
    workspace = Workspace(spark, data_dir)
    output_path = workspace.path("counts")
    workspace.replay_topic(
        "publish_ts",
        word_count.timed_texts,
        lambda df: word_count.streaming_word_count(
            df, output_path, workspace.stream_options
        ),
        time=EVENT_TIME,
        closed=True,
    )
    return word_count.read_window_counts(spark, output_path)


def _upload_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.count_words(read_texts(spark, data_dir, "text_files"), "file_text")


def _numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    exploded_lines = F.posexplode(split_lines("file_text")).alias(
        "line_number", "value"
    )
    return read_table(spark, data_dir, "text_files").select("file_id", exploded_lines)

"""Count words in text files or in a stream of tweets, and write ``word: count`` lines."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedsift.functions.times import HOUR
from feedsift.operators.filters import check_pattern, filter_regex
from feedsift.operators.reconcile import compare_rows, require_all_matched
from feedsift.operators.windows import REPORT_WINDOW, spread_event_time
from feedsift.operators.words import (
    count_words,
    count_words_by_window,
    format_counts,
    line_counters,
    match_counters,
    parse_counts,
)
from feedsift.scratch import materialize
from feedsift.session import session_settings
from feedsift.sinks.text import write_lines, write_window_files
from feedsift.sources.text import read_lines, read_window_files
from feedsift.streaming.clock import (
    EVENT_TIME,
    extract_timed_fields,
    watermarked_tweets,
)
from feedsift.streaming.runner import StreamOptions

logger = logging.getLogger(__name__)

# Default input and output paths for minimal_word_count.
CORPUS_GLOB = "corpus/*"
CORPUS_OUTPUT = "wordcounts"

# Default pattern and expected counts for checked_word_count.
DEFAULT_PATTERN = "Flourish|stomach"
DEFAULT_EXPECTED = {"Flourish": 3, "stomach": 1}

# If the input has no words, this AQE rule would prune the completed stages and lose their counters.
_PRESERVE_COUNTERS_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
}


def word_count(
    spark: SparkSession, input_path: str, output: str, shards: int | None = None
) -> dict[str, int]:
    """Count the words in a file, directory or glob and overwrite ``output`` with the results.

    Logs and returns the counters ``line_count`` and ``empty_lines``.
    """
    observation = Observation()
    lines = read_lines(spark, input_path).observe(observation, *line_counters())
    with session_settings(spark, _PRESERVE_COUNTERS_CONF):
        write_lines(format_counts(count_words(lines)), output, shards)
    logger.info("word count of %s: %s", input_path, observation.get)
    return observation.get


def minimal_word_count(
    spark: SparkSession, input_glob: str = CORPUS_GLOB, output: str = CORPUS_OUTPUT
) -> None:
    """Count the words in a corpus with default settings and no counters."""
    write_lines(format_counts(count_words(read_lines(spark, input_glob))), output)


@dataclass(frozen=True)
class WordCountCheck:
    """Result of :func:`checked_word_count`.

    ``rows`` contains each actual or expected ``word`` and ``count`` with its comparison ``status``.
    """

    rows: DataFrame
    counters: dict[str, int]

    def require_passed(self) -> None:
        """Raise ``RowMismatch`` unless the filtered counts exactly match the expected counts."""
        require_all_matched(self.rows)


def checked_word_count(
    spark: SparkSession,
    input_path: str,
    pattern: str = DEFAULT_PATTERN,
    expected: Mapping[str, int] = DEFAULT_EXPECTED,
) -> WordCountCheck:
    """Count words, keep those that fully match a pattern, and compare with expected counts."""
    check_pattern(spark, pattern)
    line_metrics = Observation()
    word_metrics = Observation()
    lines = read_lines(spark, input_path).observe(line_metrics, *line_counters())
    actual_df = filter_regex(
        count_words(lines).observe(word_metrics, *match_counters(pattern)), pattern
    )
    expected_table = pa.table(
        {"word": list(expected), "count": list(expected.values())}
    )
    expected_df = spark.createDataFrame(expected_table, "word string, count bigint")
    with session_settings(spark, _PRESERVE_COUNTERS_CONF):
        comparison = materialize(compare_rows(expected_df, actual_df).drop("copies"))
    counters = line_metrics.get | word_metrics.get
    logger.info("checked word count of %s: %s", input_path, counters)
    return WordCountCheck(comparison, counters)


def windowed_word_count(
    spark: SparkSession,
    input_path: str,
    output: str,
    start: datetime,
    end: datetime | None = None,
    window_size: timedelta = REPORT_WINDOW,
    seed: int = 0,
    shards: int | None = None,
) -> None:
    """Assign lines event times in a range (default one hour) and write word counts per window."""
    lines = spread_event_time(
        read_lines(spark, input_path), start, end or start + HOUR, seed
    )
    counts = format_counts(
        count_words_by_window(lines, window_size), keep=["window_start"]
    )
    write_window_files(
        counts, output, window_size, "window_start", shards, keep_other_windows=False
    )


def timed_texts(messages: DataFrame) -> DataFrame:
    """Extract the time and text fields required by :func:`streaming_word_count`."""
    return extract_timed_fields(messages, "tweet_txt")


def streaming_word_count(
    texts: DataFrame,
    output: str,
    options: StreamOptions,
    window_size: timedelta = REPORT_WINDOW,
    shards: int | None = None,
    watermark_delay: timedelta = timedelta(0),
) -> StreamingQuery:
    """Start a streaming word count over tweets, writing each window's files when it closes.

    A window closes once any message, tweet or not, is published ``watermark_delay`` after its end.
    Writes are idempotent: a replayed micro-batch overwrites the same windows.
    """
    counts = count_words_by_window(
        watermarked_tweets(texts, watermark_delay), window_size, "tweet_txt", EVENT_TIME
    )

    def write_closed_windows(lines: DataFrame, _batch_id: int) -> None:
        # Stateful streaming disables AQE, but it is needed to size the output files.
        with session_settings(
            lines.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_window_files(lines, output, window_size, "window_start", shards)

    with options.writer(format_counts(counts, keep=["window_start"])) as writer:
        return writer.foreachBatch(write_closed_windows).start()


def read_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of a windowed or streaming word count into a DataFrame."""
    return parse_counts(read_window_files(spark, path)).drop("value")

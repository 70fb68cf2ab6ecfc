"""Tokenize text and count words."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.text import format_word_count, is_blank, is_full_match, words
from feedsift.operators.filters import check_pattern
from feedsift.operators.windows import REPORT_WINDOW, assign_windows, window_bounds


def extract_words(
    rows: DataFrame, text: str = "value", keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Explode a text column into one row per ``word`` occurrence, with the ``keep`` columns."""
    # Project first so the ``keep`` expressions are evaluated once per text instead of once per word.
    texts = rows.select(*keep, F.col(text).alias("_text"))
    return texts.withColumn("word", F.explode(words("_text"))).drop("_text")


def count_per_element(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the exact row ``count`` grouped by ``columns`` (all columns by default).

    Each task aggregates partially before the shuffle, so a frequent value costs no more than a rare
    one.
    """
    return rows.groupBy(*(columns or rows.columns)).count()


def count_words(rows: DataFrame, text: str = "value") -> DataFrame:
    """Return the ``count`` of each ``word`` in a text column."""
    return count_per_element(extract_words(rows, text))


def count_words_by_window(
    rows: DataFrame,
    size: timedelta = REPORT_WINDOW,
    text: str = "value",
    ts_col: str = "timestamp",
) -> DataFrame:
    """Return the ``count`` of each ``word`` per tumbling window, for batch or streaming input."""
    occurrences = extract_words(
        assign_windows(rows, size, ts_col), text, keep=["window"]
    )
    return count_per_element(occurrences).select(*window_bounds(), "word", "count")


def format_counts(counts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Format word counts as ``word: count`` lines."""
    return counts.select(*keep, format_word_count("word", "count").alias("value"))


def parse_counts(lines: DataFrame) -> DataFrame:
    """Parse ``word: count`` lines, adding ``word`` and ``count`` columns."""
    parts = F.split("value", ": ")
    return lines.withColumns({"word": parts[0], "count": parts[1].cast("bigint")})


def line_counters(text: str = "value") -> list[Column]:
    """Return aggregates counting total lines and blank lines (no character above U+0020)."""
    return [
        F.count("*").alias("line_count"),
        F.count_if(is_blank(text)).alias("empty_lines"),
    ]


def empty_line_stats(lines: DataFrame, text: str = "value") -> DataFrame:
    """Count total lines and blank lines (no character above U+0020)."""
    return lines.agg(*line_counters(text))


def match_counters(pattern: str) -> list[Column]:
    """Return aggregates counting rows whose ``word`` does and does not fully match ``pattern``."""
    is_match = is_full_match("word", pattern)
    return [
        F.count_if(is_match).alias("matched_words"),
        F.count_if(~is_match).alias("unmatched_words"),
    ]


def match_stats(
    rows: DataFrame, patterns: Iterable[str], text: str = "value"
) -> DataFrame:
    """Count the distinct matched and unmatched words for each pattern in a single scan."""
    patterns = list(dict.fromkeys(patterns))
    if not patterns:
        raise ValueError("at least one pattern is needed")
    for pattern in patterns:
        check_pattern(rows.sparkSession, pattern)
    stats = [
        F.struct(F.lit(regex).alias("pattern"), *match_counters(regex))
        for regex in patterns
    ]
    vocabulary = extract_words(rows, text).distinct()
    return vocabulary.agg(F.array(*stats).alias("stats")).select(F.inline("stats"))

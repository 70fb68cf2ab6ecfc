"""Tests for tokenization, line splitting, regex matching and word counts."""

from collections import Counter
from datetime import timedelta

import pytest
import xxhash

from feedsift.functions.text import (
    is_blank,
    is_full_match,
    split_lines,
    word_ngrams,
    words,
)
from feedsift.operators.filters import InvalidPattern, filter_regex
from feedsift.operators.windows import assign_windows, spread_event_time, window_bounds
from feedsift.operators.words import (
    count_words,
    empty_line_stats,
    extract_words,
    format_counts,
    match_stats,
)
from tests.support.builders import (
    timestamp_at,
    create_df,
    create_lines_df,
    epoch_micros_at,
)
from tests.support.compare import collect_row_counts, collect_tuples


def test_extract_words_ignores_extra_whitespace(spark):
    words_df = extract_words(create_lines_df(spark, " some  input  words ", " ", None))
    assert collect_tuples(words_df) == [("some",), ("input",), ("words",)]


def test_words_are_counted_and_formatted(spark):
    lines_df = create_lines_df(
        spark, "hi there", "hi", "hi sue bob", "hi sue", "", "bob hi"
    )
    formatted_df = format_counts(count_words(lines_df))
    assert sorted(collect_tuples(formatted_df)) == [
        ("bob: 2",),
        ("hi: 5",),
        ("sue: 2",),
        ("there: 1",),
    ]
    assert collect_tuples(empty_line_stats(lines_df)) == [(6, 1)]


def test_tokenization_blank_and_full_match_edge_cases(spark):
    expected = {
        "don't stop": (["don", "t", "stop"], False, False),
        "a1b_c": (["a", "b", "c"], False, False),
        "#job @ann": (["job", "ann"], False, False),
        "naïve Straße": (["naïve", "Straße"], False, False),
        "e\N{COMBINING ACUTE ACCENT}x": (["e", "x"], False, False),
        "日本語 𝐨𝐤": (["日本語", "𝐨𝐤"], False, False),
        "": ([], True, False),
        "\t\x1a ": ([], True, False),
        "\N{NO-BREAK SPACE}": ([], False, False),
        "stomach": (["stomach"], False, True),
        "stomachs": (["stomachs"], False, False),
        "stomach\n": (["stomach"], False, False),
    }
    result_df = create_lines_df(spark, *expected).select(
        words("value"), is_blank("value"), is_full_match("value", "Flourish|stomach")
    )
    assert collect_tuples(result_df) == list(expected.values())


def test_trailing_newline_does_not_add_empty_line(spark):
    expected = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\n\rb\n": ["a", "", "b"],
        "a\x0bb": ["a\x0bb"],
    }
    result_df = create_lines_df(spark, *expected).select(split_lines("value"))
    assert collect_tuples(result_df) == [(lines,) for lines in expected.values()]


def test_word_ngrams_excludes_partial_ngrams(spark):
    ngrams_df = create_lines_df(spark, "a b,c d", "a b", "").select(
        word_ngrams(words("value"), 3)
    )
    assert collect_tuples(ngrams_df) == [(["a b c", "b c d"],), ([],), ([],)]


def test_count_words_does_not_truncate_long_lines(spark):
    assert collect_row_counts(
        count_words(create_lines_df(spark, "a " * 400_000 + "z"))
    ) == {("a", 400_000): 1, ("z", 1): 1}


def test_match_stats_count_distinct_words(spark):
    lines_df = create_lines_df(
        spark, "stomach secret Flourish message Flourish here Flourish"
    )
    stats_df = match_stats(lines_df, ["Flourish|stomach", "x", "x"])
    assert collect_tuples(stats_df) == [("Flourish|stomach", 2, 3), ("x", 0, 5)]


@pytest.mark.parametrize("pattern", ["(", "a)(b", "[z-a]", "*"])
def test_invalid_pattern_fails_fast(spark, pattern):
    with pytest.raises(InvalidPattern):
        filter_regex(create_lines_df(spark), pattern, "value")
    with pytest.raises(InvalidPattern):
        match_stats(create_lines_df(spark), ["a", pattern])


def test_windows_are_half_open_and_aligned_to_the_epoch(spark):
    events_df = create_df(
        spark,
        [(timestamp_at(-0.000001),), (timestamp_at(0),), (timestamp_at(19.999999),)],
        "timestamp timestamp",
    )
    windows_df = assign_windows(events_df).select(*window_bounds())
    assert collect_tuples(windows_df) == [
        (epoch_micros_at(-20), epoch_micros_at(0)),
        (epoch_micros_at(0), epoch_micros_at(20)),
        (epoch_micros_at(0), epoch_micros_at(20)),
    ]


def test_spread_event_time_distributes_uniformly_by_seeded_hash(spark):
    def compute_expected_micros(value: str, seed: int) -> int:
        seed_hash = xxhash.xxh64_intdigest(seed.to_bytes(8, "little"), 42)
        signed_hash = int.from_bytes(xxhash.xxh64_digest(value, seed_hash), signed=True)
        return epoch_micros_at() + signed_hash % 6000 * 1000

    values = [str(i) for i in range(3000)]
    actual = collect_tuples(
        spread_event_time(
            create_lines_df(spark, *values), timestamp_at(0), timestamp_at(6), seed=7
        )
    )
    assert actual == [(value, compute_expected_micros(value, 7)) for value in values]
    counts_per_second = Counter(epoch_micros // 1_000_000 for _, epoch_micros in actual)
    assert len(counts_per_second) == 6 and all(
        400 < count < 600 for count in counts_per_second.values()
    )


def test_spread_event_time_rejects_empty_time_range(spark):
    with pytest.raises(ValueError, match="must lie after"):
        spread_event_time(
            create_lines_df(spark),
            timestamp_at(),
            timestamp_at() + timedelta(microseconds=999),
        )

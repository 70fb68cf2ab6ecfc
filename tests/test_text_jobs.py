"""Tests for the word count jobs and their text file sources and sinks."""

import math
import re
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
import regex

from feedsift.jobs import archive, word_count
from feedsift.operators.filters import InvalidPattern
from feedsift.operators.reconcile import RowMismatch
from feedsift.plans import word_counts
from feedsift.sinks.text import BYTE_ORDER_MARK, write_lines
from feedsift.sources.datasets import read_table
from feedsift.sources.messages import MessageSource, read_messages
from feedsift.sources.text import read_lines
from feedsift.streaming.runner import append_stream, await_termination
from tests.support.builders import (
    timestamp_at,
    create_lines_df,
    message,
    messages,
    epoch_micros_at,
)
from tests.support.compare import (
    assert_results_equal,
    run_reference_query,
    collect_tuples,
)


@pytest.fixture
def corpus(tmp_path) -> str:
    corpus_dir = tmp_path / "corpus"
    corpus_dir.mkdir()
    (corpus_dir / "a b.txt").write_bytes(b"stomach secret Flourish\r\n\t\rmessage\n")
    (corpus_dir / "c.txt").write_bytes(b"Flourish here Flourish")
    (corpus_dir / "notes.md").write_bytes(b"ignored")
    return str(corpus_dir / "*.txt")


def read_output_lines(output_dir: Path) -> list[str]:
    return sorted(
        line
        for file in output_dir.rglob("part-*")
        for line in file.read_text().splitlines()
    )


def test_word_count_writes_shards_and_overwrites_on_rerun(spark, corpus, tmp_path):
    output_dir = tmp_path / "counts"
    counters = word_count.word_count(spark, corpus, str(output_dir), shards=2)
    assert counters == {"line_count": 4, "empty_lines": 1}
    expected = ["Flourish: 3", "here: 1", "message: 1", "secret: 1", "stomach: 1"]
    assert read_output_lines(output_dir) == expected
    assert len(list(output_dir.glob("part-*"))) == 2

    word_count.word_count(spark, corpus.replace("txt", "md"), str(output_dir))
    assert read_output_lines(output_dir) == ["ignored: 1"]


def test_empty_lines_are_counted_when_input_has_no_words(spark, tmp_path):
    (tmp_path / "blank.txt").write_text("\n \n7\n")
    counters = word_count.word_count(
        spark, str(tmp_path / "blank.txt"), str(tmp_path / "out")
    )
    assert counters == {"line_count": 3, "empty_lines": 2}


@pytest.mark.parametrize("target", ["", "thesis.txt"])
def test_write_lines_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "thesis.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_lines(create_lines_df(spark, "x"), str(tmp_path / target))
    assert (tmp_path / "thesis.txt").read_text() == "keep me"


def test_checked_word_count_passes_on_expected_counts(spark, corpus):
    result = word_count.checked_word_count(spark, corpus)
    result.require_passed()
    assert sorted(collect_tuples(result.rows)) == [
        ("Flourish", 3, "matched"),
        ("stomach", 1, "matched"),
    ]
    assert result.counters == {
        "line_count": 4,
        "empty_lines": 1,
        "matched_words": 2,
        "unmatched_words": 3,
    }


def test_checked_word_count_fails_on_count_mismatch(spark, corpus):
    result = word_count.checked_word_count(spark, corpus, "here", {"here": 2})
    assert sorted(collect_tuples(result.rows)) == [
        ("here", 1, "unexpected"),
        ("here", 2, "missing"),
    ]
    with pytest.raises(RowMismatch, match="here"):
        result.require_passed()


def test_checked_word_count_rejects_invalid_pattern_before_reading(spark, tmp_path):
    with pytest.raises(InvalidPattern):
        word_count.checked_word_count(spark, str(tmp_path / "missing"), "(")


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_windowed_counts_sum_to_totals_and_are_evenly_distributed(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts_by_word = Counter()
    counts_by_window = Counter()
    for start, end, word, count in collect_tuples(
        word_counts.windowed_word_count_job(spark, data_dir)
    ):
        assert end - start == 600_000_000
        counts_by_word[word] += count
        counts_by_window[start] += count
    assert counts_by_word == {
        word: count
        for word, count, _ in collect_tuples(
            run_reference_query("word_count_job", data_dir)
        )
    }

    line_counts = Counter(
        line for (line,) in collect_tuples(run_reference_query("read_lines", data_dir))
    )
    weights = [
        len(regex.findall(r"\p{L}+", line)) * count
        for line, count in line_counts.items()
    ]
    assert len(counts_by_window) == 6
    for total in counts_by_window.values():
        assert abs(total - sum(weights) / 6) <= 2 * math.hypot(*weights)


def test_windowed_rerun_removes_stale_windows(spark, corpus, tmp_path):
    output_dir = tmp_path / "counts"
    word_count.windowed_word_count(spark, corpus, str(output_dir), timestamp_at(86_400))
    word_count.windowed_word_count(
        spark, corpus, str(output_dir), timestamp_at(3000), timestamp_at(3600), shards=1
    )
    (file,) = output_dir.rglob("part-*")
    assert file.parent.name == "window=20240309T235000Z-20240310T000000Z"
    assert "Flourish: 3" in read_output_lines(output_dir)


def test_archive_respects_shard_limit_and_is_readable_as_message_source(
    spark, awkward_data, tmp_path
):
    messages_df = read_table(spark, awkward_data, "topic_messages")
    archive.archive_messages(messages_df.repartition(5), str(tmp_path), shards=2)
    for window_dir in tmp_path.glob("window=*"):
        assert re.fullmatch(r"window=\d{8}T\d{6}Z-\d{8}T\d{6}Z", window_dir.name)
        assert 1 <= len(list(window_dir.glob("part-*"))) <= 2
    assert_results_equal(
        read_messages(spark, MessageSource(str(tmp_path), "json")), messages_df
    )


def test_archive_rerun_overwrites_only_affected_windows(spark, tmp_path):
    archive_dir = str(tmp_path)
    window_size = timedelta(milliseconds=500)
    archive.archive_messages(
        messages(spark, message("old", 0), message("kept", 0.5)),
        archive_dir,
        window_size,
    )
    archive.archive_messages(
        messages(spark, message("new", 0.499)), archive_dir, window_size
    )
    archived_df = archive.read_archive(spark, archive_dir).select(
        "window_start", "window_end", "payload"
    )
    assert sorted(collect_tuples(archived_df)) == [
        (epoch_micros_at(0), epoch_micros_at(0.5), "new"),
        (epoch_micros_at(0.5), epoch_micros_at(1), "kept"),
    ]


def test_read_lines_optionally_keeps_leading_byte_order_mark(spark, tmp_path):
    (tmp_path / "marked.txt").write_text(f"{BYTE_ORDER_MARK}\nx", encoding="utf-8")
    assert collect_tuples(read_lines(spark, str(tmp_path))) == [("",), ("x",)]
    with_bom_df = read_lines(spark, str(tmp_path), keep_byte_order_mark=True)
    assert collect_tuples(with_bom_df) == [(BYTE_ORDER_MARK,), ("x",)]


def test_read_lines_reads_directories_recursively(spark, corpus, tmp_path):
    (tmp_path / "top.txt").write_text("top")
    assert (
        read_lines(spark, str(tmp_path)).count()
        == read_lines(spark, corpus).count() + 2
    )


def test_read_lines_supports_streaming(spark, corpus, database, stream_options):
    stream_df = read_lines(spark, corpus, streaming=True)
    await_termination(append_stream(stream_df, database, "lines", stream_options))
    assert_results_equal(database.read("lines"), read_lines(spark, corpus))

"""Tests for output timing and state retention in streaming queries."""

import os
from bisect import bisect_left
from datetime import timedelta
from random import Random

import pytest

from feedsift.functions.routes import JOB_PHRASE
from feedsift.plans.workspace import Workspace
from feedsift.sources.messages import (
    END_OF_INPUT,
    MessageSource,
    NoReceiptTimes,
    from_kafka_records,
    read_messages,
)
from feedsift.sources.replay import batch_starts, replay
from feedsift.streaming.authors import author_activity, author_sessions
from feedsift.streaming.handover import BatchStateStore
from feedsift.streaming.panes import tweet_arrivals, window_panes
from feedsift.streaming.replies import replies_to_job_seekers, reply_sightings
from feedsift.streaming.runner import StreamOptions, append_stream, await_termination
from feedsift.streaming.windows import (
    closed_window_counts,
    judge_lateness,
    routed_times,
    with_timing,
)
from tests.support.builders import timestamp_at, message, make_payload, epoch_micros_at
from tests.support.compare import collect_tuples

END_OF_INPUT_ROW = (-1, END_OF_INPUT, END_OF_INPUT, None, None)


def make_arrivals(*receipt_times: float) -> list[tuple]:
    """Build one tweet message per receipt time, all published in the first window."""
    return [
        message(make_payload(), published=1, received=time) for time in receipt_times
    ]


def run(stream_df, database, options) -> tuple[list[tuple], int]:
    """Process available input and return all rows emitted so far and the state row count."""
    query = append_stream(stream_df, database, "result", options)
    await_termination(query)
    num_state_rows = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    return sorted(collect_tuples(database.read("result"))), num_state_rows


def run_and_collect_panes(stream_input, database, options, *durations) -> list[tuple]:
    """Process available input and return all panes emitted so far, without window and route columns."""
    await_termination(
        window_panes(
            tweet_arrivals(stream_input.stream()),
            database,
            "result",
            options,
            *durations,
        )
    )
    return sorted(collect_tuples(database.read("result").drop("window_start", "route")))


def test_panes_fire_on_receipt_time_and_state_is_evicted(
    spark, database, inbox, stream_options
):
    def count_open_windows(batch_id: int) -> int:
        state_df, _ = BatchStateStore(
            spark, stream_options.checkpoint, "timing string"
        ).receive(batch_id)
        return state_df.filter("timing IS NULL").count()

    inbox.deliver(*make_arrivals(1, 5.999999, 6))
    assert (
        run_and_collect_panes(inbox, database, stream_options),
        count_open_windows(1),
    ) == ([(0, "EARLY", 2)], 1)

    inbox.deliver(*make_arrivals(6), message("only moves the clock", received=20.1))
    expected = [(0, "EARLY", 2), (1, "EARLY", 2), (2, "ON_TIME", 0)]
    assert (
        run_and_collect_panes(inbox, database, stream_options),
        count_open_windows(2),
    ) == (expected, 1)

    inbox.deliver(*make_arrivals(20.1, 20.499999, 20.5, 21))
    assert (
        run_and_collect_panes(inbox, database, stream_options)[3:],
        count_open_windows(3),
    ) == ([(3, "LATE", 2)], 0)


def test_long_allowed_lateness_emits_multiple_late_panes(
    database, inbox, stream_options
):
    inbox.deliver(*make_arrivals(10, 11, 12, 15.5, 16), END_OF_INPUT_ROW)
    window_size, delay, lateness = (
        timedelta(seconds=seconds) for seconds in (10, 2, 6)
    )
    panes = run_and_collect_panes(
        inbox, database, stream_options, window_size, delay, lateness
    )
    assert panes == [(0, "LATE", 2), (1, "LATE", 1), (2, "LATE", 1)]


def test_out_of_order_row_does_not_reopen_pane(database, inbox, stream_options):
    inbox.deliver(*make_arrivals(19, 20.2))
    inbox.deliver(*make_arrivals(3), END_OF_INPUT_ROW)
    assert run_and_collect_panes(inbox, database, stream_options) == [
        (0, "ON_TIME", 1),
        (1, "LATE", 2),
    ]


def test_hot_window_panes_match_sequential_scan(database, inbox, stream_options):
    times = sorted(Random(0).choices(range(21_000_000), k=60_000))
    for batch in (times[:7000], times[7000:45_000], times[45_000:]):
        inbox.deliver(*make_arrivals(*(time / 1e6 for time in batch)))
    expected_sizes = []
    remaining = [time for time in times if time < 20_500_000]
    while remaining:
        trigger_time = min(
            remaining[0] + 3_000_000,
            20_000_000 if remaining[0] < 20_000_000 else 20_500_000,
        )
        expected_sizes.append(bisect_left(remaining, trigger_time))
        remaining = remaining[expected_sizes[-1] :]
    panes = run_and_collect_panes(
        inbox, database, stream_options, timedelta(seconds=20), timedelta(seconds=3)
    )
    assert [tweet_count for *_, tweet_count in panes] == expected_sizes


def test_on_time_kafka_record_is_not_classified_as_late(spark):
    def make_record(offset: int, *headers: tuple[str, str]) -> tuple:
        encoded_headers = [(name, value.encode()) for name, value in headers]
        return (
            0,
            offset,
            timestamp_at(19),
            None,
            make_payload().encode(),
            encoded_headers or None,
        )

    receipt_headers = [
        (("got", str(epoch_micros_at(seconds))),) for seconds in (19.999999, 20, 20.5)
    ]
    records_df = spark.createDataFrame(
        [
            make_record(offset, *headers)
            for offset, headers in enumerate([*receipt_headers, (), [("got", "x")]])
        ],
        "partition int, offset long, timestamp timestamp, key binary, value binary, "
        "headers array<struct<key: string, value: binary>>",
    )
    classified_df = judge_lateness(from_kafka_records(records_df, "got")).select(
        "message_id", "verdict"
    )
    expected = ["on_time", "accepted", "dropped", "unknown", "unknown"]
    assert sorted(collect_tuples(classified_df)) == list(enumerate(expected))
    for transform in (judge_lateness, tweet_arrivals, with_timing):
        with pytest.raises(NoReceiptTimes):
            transform(from_kafka_records(records_df))


def test_window_closes_only_on_tweet_past_allowed_lateness(
    database, inbox, stream_options
):
    inbox.deliver(
        message(make_payload(), 1),
        message(make_payload(), 20.499999),
        message("no tweet", 99),
    )
    counts_df = closed_window_counts(routed_times(inbox.stream()))
    assert run(counts_df, database, stream_options) == ([], 2)

    inbox.deliver(message(make_payload(), 20.5))
    closed_windows = [(epoch_micros_at(0), epoch_micros_at(20), "general", 1)]
    assert run(counts_df, database, stream_options) == (closed_windows, 1)


def test_inactivity_equal_to_gap_duration_does_not_end_session(
    database, inbox, stream_options
):
    inbox.deliver(message(make_payload(), 0), message("only moves the clock", 600))
    inbox.deliver(message("only moves the clock", 600))
    inbox.deliver(
        message(make_payload(), 600.000999),
        message(make_payload(), 1200.001),
        END_OF_INPUT_ROW,
    )
    activity_df = author_activity(inbox.stream())
    await_termination(
        author_sessions(
            activity_df, database, "result", stream_options, lateness=timedelta(0)
        )
    )
    assert sorted(collect_tuples(database.read("result"))) == [
        ("9", epoch_micros_at(0), epoch_micros_at(600), 2, 0),
        ("9", epoch_micros_at(1200.001), epoch_micros_at(1200.001), 1, 0),
    ]


def test_tweet_stays_in_state_until_reply_window_expires(
    database, inbox, stream_options
):
    def make_reply(tweet_id: str, user_id: str, published: float) -> tuple:
        return message(
            make_payload(tweet_id, "x", user_id, in_reply_to_status_id_str="1"),
            published,
        )

    inbox.deliver(make_reply("same millisecond", "a", 0.0001))
    inbox.deliver(
        message(make_payload("1", JOB_PHRASE), 0.0009), make_reply("own", "9", 1800)
    )
    inbox.deliver(
        make_reply("last", "b", 1800.000999),
        make_reply("too late", "c", 1800.001),
        END_OF_INPUT_ROW,
    )
    events_df = reply_sightings(inbox.stream())
    await_termination(
        replies_to_job_seekers(events_df, database, "result", stream_options)
    )
    assert collect_tuples(database.read("result")) == [
        ("1", "9", epoch_micros_at(0), 2, 0)
    ]
    state_df, _ = BatchStateStore(
        database.spark, stream_options.checkpoint, "tweet_id string"
    ).receive(3)
    assert state_df.isEmpty()


def test_stream_with_trigger_interval_keeps_running(database, inbox, tmp_path):
    options = StreamOptions(str(tmp_path / "checkpoint"), timedelta(milliseconds=100))
    query = append_stream(inbox.stream(), database, "result", options)
    try:
        for expected_count in (1, 2):
            inbox.deliver(message("x"))
            query.processAllAvailable()
            assert database.read("result").count() == expected_count
    finally:
        query.stop()


def test_rows_dropped_by_watermark_are_logged(database, inbox, stream_options, caplog):
    for published in (100, 101, 102, 1):
        inbox.deliver(message(make_payload(), published))
    with caplog.at_level("INFO", "feedsift"):
        run(
            closed_window_counts(routed_times(inbox.stream())), database, stream_options
        )
    assert caplog.messages[0].startswith("batch 0: 1 rows read in ")
    assert (
        caplog.messages[-1] == "batch 3: 1 rows or partial counts were dropped as late"
    )


def test_batch_read_excludes_end_of_input_marker(spark, inbox):
    inbox.deliver(message("x"), END_OF_INPUT_ROW)
    batch_df = read_messages(spark, MessageSource(str(inbox.folder)))
    assert collect_tuples(batch_df.select("payload")) == [("x",)]


def test_replay_order_is_independent_of_file_modification_times(
    spark, tmp_path, stream_options
):
    def start_query(stream_df):
        for file in tmp_path.glob("replay/**/part-*"):
            os.utime(file, (10**9, 10**9 - Random(str(file)).randrange(1000)))
        with stream_options.writer(stream_df) as writer:
            return writer.foreachBatch(
                lambda batch_df, _: batches.append(sorted(collect_tuples(batch_df)))
            ).start()

    df = spark.range(1000, numPartitions=3).selectExpr(
        "timestamp_micros(id * 7 % 1000) AS time"
    )
    batches = []
    replay(
        df,
        "time",
        batch_starts(df, "time", min_batches=4),
        str(tmp_path / "replay"),
        start_query,
    )
    assert len(batches) == 4 and max(map(len, batches)) < 270
    assert [ts for batch in batches for (ts,) in batch] == list(range(1000))


def test_replay_copies_only_required_columns(spark, small_data):
    workspace = Workspace(spark, small_data)
    workspace.replay_topic(
        "publish_ts",
        routed_times,
        lambda df: append_stream(df, *workspace.target("t")),
        "timestamp",
    )
    copied_df = spark.read.option("recursiveFileLookup", True).parquet(
        workspace.path("topic/inbox")
    )
    assert copied_df.columns == ["timestamp", "route"]

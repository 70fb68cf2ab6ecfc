"""Test that streaming commands produce correct results across batch boundaries and restarts.

The edge-case topic is delivered in three batches, split within runs of equal timestamps. The command
is restarted for each batch, and one commit is deleted from the checkpoint so that Spark replays
that batch.
"""

import uuid
from pathlib import Path
from random import Random

import pytest

from feedsift import schemas
from feedsift.cli import main
from feedsift.jobs.word_count import read_window_counts
from feedsift.sinks import totals
from feedsift.sinks.tables import Database
from feedsift.sinks.tweet_tables import RouteTables
from feedsift.sources.datasets import read_table, table_path
from feedsift.streaming.rule_routing import read_routed_tweets
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import FileStreamInput
from tests.support.compare import assert_results_equal, run_reference_query

PUBLISH_ORDER = 1
RECEIPT_ORDER = 2
ANY_ORDER = None


def make_topic_messages(sort_index: int | None) -> list[tuple]:
    rows = generate_edge_case_tables()["topic_messages"]
    Random(0).shuffle(rows)
    return (
        rows
        if sort_index is ANY_ORDER
        else sorted(rows, key=lambda row: row[sort_index])
    )


def run_in_batches(
    stream_input: FileStreamInput,
    rows: list[tuple],
    command: list[str],
    end=False,
    schema=schemas.MESSAGE,
) -> None:
    checkpoint_dir = stream_input.folder.with_name("checkpoint")
    source_args = ["--source", str(stream_input.folder)]
    batch_size = len(rows) // 3
    for batch_index, batch in enumerate(
        (rows[:batch_size], rows[batch_size : 2 * batch_size], rows[2 * batch_size :])
    ):
        stream_input.deliver(*batch, schema=schema)
        if end and batch_index == 2:
            assert main(["end-input", *source_args]) == 0
        assert (
            main(
                [
                    *command,
                    *source_args,
                    "--checkpoint",
                    str(checkpoint_dir),
                    "--until-idle",
                ]
            )
            == 0
        )
        if batch_index == 1:
            delete_last_commit(checkpoint_dir)


def delete_last_commit(checkpoint_dir: Path) -> None:
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("command", "name", "order", "end"),
    [
        ("closed-window-counts", "closed_window_counts", PUBLISH_ORDER, True),
        ("window-panes", "window_panes", RECEIPT_ORDER, True),
        ("drop-redeliveries", "drop_redeliveries", RECEIPT_ORDER, False),
        ("running-word-counts", "running_route_word_counts", ANY_ORDER, False),
        ("sliding-route-rates", "sliding_route_rates", ANY_ORDER, False),
        ("author-profiles", "author_profile_upsert", ANY_ORDER, False),
        ("author-sessions", "author_sessions", ANY_ORDER, True),
        ("author-sessions --lateness 0", "author_sessions", PUBLISH_ORDER, True),
        ("job-seeker-replies", "replies_to_job_seekers", PUBLISH_ORDER, True),
        (
            "job-seeker-alerts --known-table stored",
            "new_job_seeker_alerts",
            PUBLISH_ORDER,
            False,
        ),
        (
            "watched-account-tweets --watch-list {watched}",
            "watched_account_tweets",
            None,
            False,
        ),
    ],
)
def test_single_table_stream(
    spark, database, inbox, awkward_data, command, name, order, end
):
    if "stored" in command:
        stored_df = read_table(spark, awkward_data, "stored_tweets")
        stored_df.write.saveAsTable(database.qualified("stored"))
    command_args = command.format(
        watched=table_path(awkward_data, "watched_accounts")
    ).split()
    target_args = ["--database", database.name, "--table", "result"]
    run_in_batches(
        inbox, make_topic_messages(order), [*command_args, *target_args], end
    )
    expected = run_reference_query(name, awkward_data)
    assert_results_equal(
        database.read("result").select(*expected.column_names), expected
    )


def test_route_tweets(spark, inbox, awkward_data, tmp_path):
    database_name = f"test_{uuid.uuid4().hex}"
    location = str(tmp_path / "tables")
    command = ["route-tweets", "--database", database_name, "--location", location]
    run_in_batches(inbox, make_topic_messages(ANY_ORDER), command)
    route_tables = RouteTables.open(Database.open(spark, database_name))
    assert_results_equal(
        route_tables.read_tweets(), run_reference_query("route_tweets", awkward_data)
    )
    assert_results_equal(
        route_tables.rejects.read(),
        run_reference_query("rejected_messages", awkward_data),
    )


def test_route_by_rules(database, inbox, awkward_data):
    rules_path = table_path(awkward_data, "routing_rules")
    command = [
        "route-by-rules",
        "--database",
        database.name,
        "--rules",
        rules_path,
        "--by-day",
    ]
    run_in_batches(inbox, make_topic_messages(ANY_ORDER), command)
    assert_results_equal(
        read_routed_tweets(database),
        run_reference_query("route_by_rules", awkward_data),
    )
    rejected_df = database.read("rejected_messages").drop("day")
    assert_results_equal(
        rejected_df, run_reference_query("rejected_messages", awkward_data)
    )
    for table_name in database.table_names("routed_"):
        assert database.read(table_name).select("category").distinct().count() == 1


def test_write_windowed_fields(database, inbox, awkward_data):
    command = [
        "write-windowed-fields",
        "--database",
        database.name,
        "--table",
        "result",
    ]
    command += ["--field", "tweet_id", "string", "tweet_id"]
    command += ["--field", "window_end", "timestamp", "window.end"]
    run_in_batches(inbox, make_topic_messages(ANY_ORDER), command)
    expected = run_reference_query("write_windowed_fields", awkward_data).select(
        ["tweet_id", "window_end"]
    )
    assert_results_equal(database.read("result"), expected)


def test_allow_lateness(database, inbox, awkward_data):
    run_in_batches(
        inbox,
        make_topic_messages(ANY_ORDER),
        ["allow-lateness", "--database", database.name],
    )
    timely_df = database.read("timely_tweets")
    dropped_df = database.read("late_tweets")
    expected = run_reference_query("allow_lateness", awkward_data)
    late_df = timely_df.filter("verdict = 'accepted'").union(
        dropped_df.filter("verdict = 'dropped'")
    )
    assert_results_equal(late_df.select(*expected.column_names), expected)
    assert timely_df.count() + dropped_df.count() == len(
        run_reference_query("tweet_rows", awkward_data)
    )


def test_streaming_word_count(spark, inbox, awkward_data, tmp_path):
    output_dir = str(tmp_path / "counts")
    command = ["streaming-word-count", "--output", output_dir, "--shards", "2"]
    run_in_batches(inbox, make_topic_messages(PUBLISH_ORDER), command, end=True)
    assert_results_equal(
        read_window_counts(spark, output_dir),
        run_reference_query("streaming_word_count_job", awkward_data),
    )


@pytest.mark.parametrize(
    "min_fold_bytes", [totals.MIN_FOLD_BYTES, 1], ids=["appended", "folded"]
)
def test_incremental_word_counts(
    database, inbox, awkward_data, monkeypatch, min_fold_bytes
):
    monkeypatch.setattr(totals, "MIN_FOLD_BYTES", min_fold_bytes)
    command = ["incremental-word-counts", "--database", database.name]
    run_in_batches(
        inbox, generate_edge_case_tables()["text_files"], command, schema=schemas.UPLOAD
    )
    counts_df = database.read("word_counts").select("word", "count", "files")
    assert_results_equal(
        counts_df, run_reference_query("incremental_word_counts", awkward_data)
    )

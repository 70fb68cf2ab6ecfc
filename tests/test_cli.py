"""End-to-end tests for the batch CLI commands. Streaming commands are tested separately."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import create_autospec, patch

import pytest

import feedsift
from feedsift import scratch
from feedsift.cli import main, options
from feedsift.cli.reports import REPORTS
from feedsift.jobs.routing import route_stored_tweets
from feedsift.jobs.word_count import read_window_counts
from feedsift.models.job_seekers import train_model
from feedsift.sinks.tables import Database
from feedsift.sinks.tweet_tables import CLASSIFIED_TABLE, GENERAL_TABLE, RouteTables
from feedsift.sources.datasets import read_table, table_path
from feedsift.sources.text import read_lines
from tests.support.builders import message, make_payload, epoch_micros_at
from tests.support.compare import (
    assert_results_equal,
    run_reference_query,
    collect_tuples,
)


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def text_file(tmp_path) -> Path:
    (tmp_path / "corpus").mkdir()
    path = tmp_path / "corpus" / "input.txt"
    path.write_text("stomach secret Flourish message Flourish here Flourish")
    return path


def test_minimal_word_count_runs_with_defaults(text_file, tmp_path, monkeypatch):
    monkeypatch.setenv("PYTHONPATH", str(Path(feedsift.__file__).parents[1]))
    monkeypatch.setenv(
        "PYSPARK_SUBMIT_ARGS", "--conf spark.ui.enabled=false pyspark-shell"
    )
    command = [sys.executable, "-m", "feedsift", "minimal-word-count"]
    subprocess.run(command, cwd=tmp_path, check=True, timeout=300)
    assert "Flourish: 3" in "".join(
        file.read_text() for file in tmp_path.glob("wordcounts/part-*")
    )


def test_stream_resumes_in_new_session_without_checkpoint_config(
    spark, inbox, tmp_path, monkeypatch
):
    monkeypatch.setenv("PYTHONPATH", str(Path(feedsift.__file__).parents[1]))
    monkeypatch.setenv(
        "PYSPARK_SUBMIT_ARGS", "--conf spark.ui.enabled=false pyspark-shell"
    )
    monkeypatch.setenv("SPARK_CONF_DIR", str(tmp_path / "no settings"))
    command = [sys.executable, "-m", "feedsift", "route-tweets", "--location=tables"]
    for source in (str(inbox.folder), "inbox/"):
        inbox.deliver(message(make_payload()))
        args = [*command, "--until-idle", "--source", source]
        subprocess.run(args, cwd=tmp_path, check=True, timeout=300)
    database = Database.open(spark, "resumed", str(tmp_path / "tables"))
    assert database.read(GENERAL_TABLE).count() == 2


def test_word_counts(spark, text_file, tmp_path):
    io_args = ["--input", text_file, "--output", tmp_path / "counts"]
    assert run("word-count", *io_args) == 0
    assert ("Flourish: 3",) in collect_tuples(
        read_lines(spark, str(tmp_path / "counts"))
    )

    window_args = [
        "--start",
        "2024-03-09T23:00",
        "--end",
        "2024-03-10T00:01+01:00",
        "--window",
        60,
    ]
    assert run("windowed-word-count", *io_args, *window_args) == 0
    counts = collect_tuples(read_window_counts(spark, str(tmp_path / "counts")))
    assert (epoch_micros_at(0), epoch_micros_at(60), "Flourish", 3) in counts


@pytest.mark.parametrize(
    ("options", "status"),
    [([], 0), (["--expect", "Flourish=3"], 1), (["--pattern", "("], 1)],
)
def test_checked_word_count_exit_status(spark, text_file, options, status):
    assert run("checked-word-count", "--input", text_file, *options) == status


def test_append_checked_and_write_fields(database, small_data):
    target_args = ["--database", database.name, "--table", "tweets"]
    for table, status in (("stored_tweets", 0), ("exported_tweets", 1)):
        assert (
            run(
                "append-checked", "--input", table_path(small_data, table), *target_args
            )
            == status
        )

    source_args = [
        "--source",
        table_path(small_data, "topic_messages"),
        "--database",
        database.name,
    ]
    field_args = [
        "--field",
        "text_length",
        "int",
        "length(variant_get(document, '$.text', 'string'))",
    ]
    assert run("write-fields", *source_args, "--table", "lengths", *field_args) == 0
    expected = run_reference_query("write_fields", small_data).select(["text_length"])
    assert_results_equal(database.read("lengths"), expected)


def test_archive_maintenance_and_backup_workflow(database, awkward_data, tmp_path):
    def count_rows(table: str) -> int:
        return database.read(table).count()

    topic_path = table_path(awkward_data, "topic_messages")
    db_args = ["--database", database.name]
    archive_args = ["--source", tmp_path / "archive", "--format", "json"]
    assert (
        run(
            "archive-messages", "--source", topic_path, "--output", tmp_path / "archive"
        )
        == 0
    )
    for _ in range(2):
        assert run("route-tweets", "--bounded", *archive_args, *db_args) == 0
    routed_count = len(run_reference_query("route_tweets", awkward_data))
    assert count_rows(GENERAL_TABLE) + count_rows(CLASSIFIED_TABLE) == routed_count

    assert run("replay-rejects", *db_args) == 0
    assert run("reroute-tweets", *db_args, "--phrase", "no tweet says this") == 0
    assert count_rows(GENERAL_TABLE) == routed_count + len(
        run_reference_query("replay_rejects", awkward_data)
    )

    assert (
        run("compact-tweets", *db_args, "--table", GENERAL_TABLE, "--into", "compact")
        == 0
    )
    assert count_rows("compact") == database.read(GENERAL_TABLE).distinct().count()
    assert run("compact-tweets", *db_args, "--table", "compact") == 0
    count_before_deletes = count_rows("compact")
    assert (
        run("apply-delete-notices", *archive_args, *db_args, "--table", "compact") == 0
    )
    assert count_rows("compact") < count_before_deletes
    assert run("superseded-files", *db_args, "--table", "compact") == 0

    backup_args = ["--backup", tmp_path / "backup", *db_args, "--table"]
    assert run("back-up-tweets", *backup_args, "compact") == 0
    assert run("restore-tweets", *backup_args, "restored") == 0
    assert run("verify-backup", *backup_args, "restored") == 0
    assert run("verify-backup", *backup_args, GENERAL_TABLE) == 1

    assert run("merge-tweets", *archive_args, *db_args, "--table", "current") == 0
    assert count_rows("current") == len(
        set(run_reference_query("tweet_rows", awkward_data)["tweet_id"].to_pylist())
    )


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.command.name)
def test_report_options_match_function_signature(spark, small_data, report):
    command = report.command
    path = table_path(small_data, "stored_tweets")
    required_flags = [
        flag for flag, spec in command.options.items() if spec.get("required")
    ]
    required_flags += ["--tweets"] if "--tweets" in command.options else []
    name = command.name.replace("_", "-")
    mock_compute = create_autospec(report.compute)
    with patch.object(report, "compute", mock_compute), patch.object(
        options, "deliver"
    ):
        mock_compute.__doc__ = command.description
        assert run("report", name, *(f"{flag}={path}" for flag in required_flags)) == 0
    mock_compute.assert_called_once()


def test_report_reads_route_tables_by_default(spark, database, small_data, tmp_path):
    route_stored_tweets(
        read_table(spark, small_data, "stored_tweets"), RouteTables.open(database)
    )
    args = ["--database", database.name, "--output", tmp_path / "leads"]
    assert run("report", "job-seeker-leads", *args) == 0
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "leads")),
        run_reference_query("job_seeker_leads", small_data),
    )


def test_report_on_stored_summaries_prints_to_stdout(small_data, tmp_path, capsys):
    tweet_args = ["--tweets", table_path(small_data, "stored_tweets")]
    assert (
        run(
            "report",
            "daily-author-summaries",
            *tweet_args,
            "--output",
            tmp_path / "days",
        )
        == 0
    )
    assert run("report", "distinct-authors", "--summaries", tmp_path / "days") == 0
    assert "|row_count|authors|" in capsys.readouterr().out


def test_report_cleans_up_shared_scratch_directory(spark, small_data, tmp_path):
    source_args = ["--source", table_path(small_data, "topic_messages")]
    with patch.object(scratch, "shared_folder", lambda _: str(tmp_path)):
        assert (
            run("report", "hashtag-pairs", *source_args, "--output", tmp_path / "pairs")
            == 0
        )
    assert [path.name for path in tmp_path.iterdir()] == ["pairs"]
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "pairs")),
        run_reference_query("hashtag_pairs", small_data),
    )


def test_runs_plan_by_name(spark, small_data, tmp_path):
    assert (
        run("run", "feed_gaps", "--data-dir", small_data, "--output", tmp_path / "gaps")
        == 0
    )
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "gaps")),
        run_reference_query("feed_gaps", small_data),
    )


@pytest.mark.parametrize(
    ("command", "labels", "result"),
    [
        ("classify-job-seekers", "tweet_labels", ""),
        ("classify-accounts", "account_labels", ""),
        ("discover-topics", None, "words"),
    ],
)
def test_training_saves_model_and_results(
    spark, small_data, tmp_path, command, labels, result
):
    input_args = ["--tweets", table_path(small_data, "stored_tweets")]
    input_args += ["--labels", table_path(small_data, labels)] if labels else []
    assert (
        run(
            command,
            *input_args,
            "--model",
            tmp_path / "model",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert (tmp_path / "model" / "stages").is_dir()
    assert not spark.read.parquet(str(tmp_path / "out" / result)).isEmpty()


def test_saved_model_scores_stream(spark, database, medium_data, tmp_path):
    training_dfs = (
        read_table(spark, medium_data, name)
        for name in ("stored_tweets", "tweet_labels")
    )
    train_model(*training_dfs, str(tmp_path / "model"))
    source_args = [
        "--source",
        table_path(medium_data, "topic_messages"),
        "--model",
        tmp_path / "model",
    ]
    stream_args = [
        "--database",
        database.name,
        "--checkpoint",
        tmp_path / "checkpoint",
        "--until-idle",
    ]
    assert run("missed-job-seekers", *source_args, *stream_args) == 0
    assert not database.read("missed_job_seekers").isEmpty()

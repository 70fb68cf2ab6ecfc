"""Tests that maintenance jobs are resumable, idempotent and modify only the affected data."""

import json
from collections import Counter
from datetime import date
from itertools import product
from unittest.mock import patch

import pytest

from feedsift import schemas
from feedsift.files import Files
from feedsift.functions.routes import JOB_PHRASE
from feedsift.jobs.routing import quarantine_rejects, route_batch, route_stored_tweets
from feedsift.maintenance import (
    compaction,
    deletes,
    expiry,
    merge,
    recovery,
    reroute,
    restore,
)
from feedsift.maintenance.leftovers import list_superseded_files
from feedsift.maintenance.widen import widen_tweets
from feedsift.operators.fields import Field
from feedsift.operators.reconcile import RowMismatch, diff_rows, require_same_rows
from feedsift.plans.maintenance import ANY_JOB_RULE
from feedsift.sinks.backup import write_backup
from feedsift.sinks.loads import append_once
from feedsift.sinks.tables import Database
from feedsift.sinks.tweet_tables import (
    GENERAL_TABLE,
    RouteTables,
    compacted_table,
    existing_tweet_table,
    reject_table,
    tweet_table,
)
from feedsift.sources.backup import read_backup
from feedsift.sources.datasets import read_table
from tests.support.builders import (
    create_df,
    message,
    messages,
    make_payload,
    make_tweet,
    tweets,
    epoch_micros_at,
)
from tests.support.compare import (
    assert_results_equal,
    collect_row_counts,
    run_reference_query,
    collect_tuples,
)
from tests.support.failures import reopen_in_new_catalog, interrupted_after

SECONDS_PER_DAY = 86_400


@pytest.fixture
def table(spark, database):
    """Return a day-partitioned table with one tweet in each of three partitions."""
    table = tweet_table(database, "tweets", by_day=True)
    append_once(
        table,
        tweets(
            spark,
            *(make_tweet(str(day), "old", day * SECONDS_PER_DAY) for day in range(3)),
        ),
    )
    return table


@pytest.fixture
def stored(spark, awkward_data):
    return read_table(spark, awkward_data, "stored_tweets")


def test_merge_moves_updated_tweet_and_preserves_other_partitions(
    spark, database, table
):
    files_before = set(table.read().inputFiles())
    rejects = reject_table(database)
    batch_df = messages(
        spark,
        message(make_payload("0", "new"), 5 * SECONDS_PER_DAY),
        message("not JSON"),
    )
    with interrupted_after(Files, "move", 2):
        merge.merge_messages(batch_df, table, rejects, "first")
    merge.merge_messages(batch_df, table, rejects, "first")
    merge.merge_messages(
        messages(spark, message(make_payload("0", "stale"), 4 * SECONDS_PER_DAY)),
        table,
        rejects,
    )
    assert sorted(
        collect_tuples(table.read().select("tweet_id", "tweet_txt", "timestamp"))
    ) == [
        ("0", "new", epoch_micros_at(5 * SECONDS_PER_DAY)),
        ("1", "old", epoch_micros_at(SECONDS_PER_DAY)),
        ("2", "old", epoch_micros_at(2 * SECONDS_PER_DAY)),
    ]
    assert len(files_before & set(table.read().inputFiles())) == 2
    assert rejects.read().count() == 1


def test_merge_rewrites_no_files_for_new_or_unchanged_tweets(spark, database, table):
    files_before = set(table.read().inputFiles())
    rejects = reject_table(database)
    batch_df = messages(
        spark, message(make_payload("0", "old")), message(make_payload("new"))
    )
    merge.merge_messages(batch_df, table, rejects)
    files_after = set(table.read().inputFiles())
    merge.merge_messages(batch_df, table, rejects)
    assert files_before < files_after == set(table.read().inputFiles())
    assert table.read().count() == 4


@pytest.mark.parametrize("by_day", [False, True])
def test_superseded_files_match_replaced_files(spark, database, by_day):
    table = tweet_table(database, "tweets", by_day)
    append_once(
        table, tweets(spark, make_tweet("0"), make_tweet("1", seconds=SECONDS_PER_DAY))
    )
    files_before = set(table.read().inputFiles())
    assert list_superseded_files(database, "tweets") == []
    with interrupted_after(Files, "move", 2):
        update_df = messages(spark, message(make_payload("0", "edited"), 1))
        merge.merge_messages(update_df, table, reject_table(database))
    superseded = list_superseded_files(database, "tweets")
    assert superseded and set(superseded) == files_before - set(
        table.read().inputFiles()
    )


def test_delete_notices_require_matching_author_and_block_reinsertion(
    spark, database, table
):
    def make_delete_notice(tweet_id: str, user_id: str) -> tuple:
        status = {"id_str": tweet_id, "user_id_str": user_id}
        return message(json.dumps({"delete": {"status": status}}))

    notices = deletes.notice_table(database)
    received_df = messages(
        spark,
        make_delete_notice("0", "9"),
        make_delete_notice("0", "9"),
        make_delete_notice("1", "someone else"),
    )
    with interrupted_after(Files, "move", 2):
        deletes.apply_delete_notices(received_df, table, notices)
    deletes.apply_delete_notices(received_df, table, notices)
    files = table.read().inputFiles()
    deletes.apply_delete_notices(received_df, table, notices)
    assert table.read().inputFiles() == files
    assert notices.read().count() == 2

    next_batch_df = messages(
        spark, message(make_payload("0")), message(make_payload("3"))
    )
    deletes.append_unless_deleted(next_batch_df, table, notices)
    assert sorted(collect_tuples(table.read().select("tweet_id"))) == [
        ("1",),
        ("2",),
        ("3",),
    ]


def test_replay_rejects_is_idempotent(spark, database, awkward_data):
    routes = RouteTables.open(database, by_day=True)
    quarantine_rejects(
        read_table(spark, awkward_data, "topic_messages"), routes.rejects
    )
    reject_count = routes.rejects.read().count()
    with interrupted_after(Files, "move", 2):
        recovery.replay_rejects(routes)
    assert recovery.replay_rejects(routes).isEmpty()
    expected = run_reference_query("replay_rejects", awkward_data)
    assert_results_equal(routes.read_tweets(), expected.drop_columns("message_id"))
    assert routes.rejects.read().count() == reject_count - len(expected)


def test_reroute_reports_move_counts_and_is_idempotent(database, stored, awkward_data):
    routes = RouteTables.open(database, by_day=True)
    route_stored_tweets(stored, routes)
    expected = run_reference_query("reroute_stored_tweets", awkward_data)
    expected_counts = collect_row_counts(expected.select(["old_route", "route"]))
    move_counts = reroute.reroute_tweets(routes, ANY_JOB_RULE)
    assert move_counts == (
        expected_counts["general", "classified"],
        expected_counts["classified", "general"],
    )
    assert min(move_counts) > 0
    assert reroute.reroute_tweets(routes, ANY_JOB_RULE) == (0, 0)
    assert_results_equal(routes.read_tweets(), expected.drop_columns("old_route"))


def test_interrupted_reroute_completes_on_retry(database, stored, awkward_data):
    routes = RouteTables.open(database)
    route_stored_tweets(stored, routes)
    with interrupted_after(Database, "alter"):
        reroute.reroute_tweets(routes, ANY_JOB_RULE)
    reroute.reroute_tweets(routes, ANY_JOB_RULE)
    expected = run_reference_query("reroute_stored_tweets", awkward_data).drop_columns(
        "old_route"
    )
    assert_results_equal(routes.read_tweets(), expected)


def test_compaction_drops_only_exact_duplicates_and_uses_target_file_size(
    database, stored, awkward_data
):
    source_table = tweet_table(database, "appended")
    append_once(source_table, stored.repartition(12))
    target_table = compacted_table(database, "compacted")
    report = collect_tuples(
        compaction.compact_tweets(source_table, target_table, target_file_bytes=4000)
    )

    rows = run_reference_query("routed_stored_tweets", awkward_data).to_pylist()
    keyed_rows = [
        ((row["timestamp"].date(), row["route"]), *row.values()) for row in rows
    ]
    counts_before, counts_after = (
        Counter(key for key, *_ in records) for records in (keyed_rows, set(keyed_rows))
    )
    assert sorted(row[:4] for row in report) == sorted(
        (*k, counts_before[k], counts_after[k]) for k in counts_after
    )
    assert max(file_count for *_, file_count in report) > 1

    rerun_report = collect_tuples(compaction.compact_tweets(target_table, target_table))
    assert {row[:2]: row[2:] for row in rerun_report} == {
        key: (n, n, 1) for key, n in counts_after.items()
    }
    assert_results_equal(target_table.read(), stored.distinct())


def test_failed_compaction_preserves_all_rows(spark, database):
    table = compacted_table(database, "compacted")
    tweets_df = tweets(
        spark,
        make_tweet("1"),
        make_tweet("2", JOB_PHRASE),
        make_tweet("3", seconds=SECONDS_PER_DAY),
    )
    append_once(table, tweets_df)
    with (
        patch.object(compaction, "_lay_out", lambda _target, df, _files: df.limit(2)),
        pytest.raises(compaction.CompactionMismatch),
    ):
        compaction.compact_tweets(table, table)
    assert_results_equal(table.read(), tweets_df)
    with interrupted_after(Database, "alter"):
        compaction.compact_tweets(table, table)
    assert_results_equal(table.read(), tweets_df)


def test_compaction_can_be_limited_to_selected_days(spark, database):
    table = compacted_table(database, "compacted")
    append_once(
        table,
        tweets(spark, *[make_tweet("1"), make_tweet("2", seconds=SECONDS_PER_DAY)] * 2),
    )
    compaction.compact_tweets(table, table, days=["2024-03-09"])
    assert collect_row_counts(table.read().select("tweet_id")) == {("1",): 1, ("2",): 2}


@pytest.mark.parametrize(("owner", "method"), [(Files, "move"), (Database, "alter")])
def test_unpartitioned_table_is_compacted_in_place(spark, database, owner, method):
    routes = RouteTables.open(database)
    for _ in range(3):
        route_stored_tweets(
            tweets(spark, make_tweet("1"), make_tweet("2", seconds=SECONDS_PER_DAY)),
            routes,
        )
    with interrupted_after(owner, method):
        compaction.compact_tweets(routes.general)
    assert database.read(GENERAL_TABLE).distinct().count() == 2

    reopened_db = reopen_in_new_catalog(database)
    compaction.compact_tweets(existing_tweet_table(reopened_db, GENERAL_TABLE))
    compacted_df = reopened_db.read(GENERAL_TABLE)
    assert compacted_df.columns[-2:] == ["day", "route"]
    assert compacted_df.count() == len(compacted_df.inputFiles()) == 2
    route_batch(
        messages(spark, message(make_payload("3")), message("no JSON")),
        RouteTables.open(reopened_db),
    )
    assert reopened_db.read(GENERAL_TABLE).filter("day = '2024-03-09'").count() == 2


@pytest.mark.parametrize("by_day", [False, True])
def test_expiry_retains_aggregates_and_deletes_rows(spark, database, by_day):
    routes = RouteTables.open(database, by_day=by_day)
    summary = expiry.summary_table(database)
    rows = [
        make_tweet("1"),
        make_tweet("1"),
        make_tweet("2", JOB_PHRASE),
        make_tweet("1", seconds=3600),
    ]
    route_stored_tweets(
        tweets(spark, *rows, make_tweet("3", seconds=SECONDS_PER_DAY + 3600)), routes
    )
    expiry.expire_tweets(routes, summary, date(2024, 3, 10))
    assert list_superseded_files(database, GENERAL_TABLE) == []
    with interrupted_after(Files, "move", 2):
        expiry.expire_tweets(routes, summary, date(2024, 3, 11))
    expiry.expire_tweets(routes, summary, date(2024, 3, 11))
    assert collect_tuples(routes.read_tweets().select("tweet_id")) == [("3",)]
    assert sorted(collect_tuples(summary.read())) == [
        (date(2024, 3, 9), "classified", 1, 1, 1),
        (date(2024, 3, 9), "general", 2, 1, 1),
        (date(2024, 3, 10), "general", 1, 1, 1),
    ]


def test_expiry_does_not_delete_files_from_other_runs(spark, database, caplog):
    route_stored_tweets(
        tweets(spark, make_tweet("1")), RouteTables.open(database, by_day=True)
    )
    reopened_db = reopen_in_new_catalog(database)
    expiry.expire_tweets(
        RouteTables.open(reopened_db),
        expiry.summary_table(reopened_db),
        date(2025, 1, 1),
    )
    assert reopened_db.read(GENERAL_TABLE).isEmpty()
    assert (
        list_superseded_files(reopened_db, GENERAL_TABLE)
        and "expired rows remain" in caplog.text
    )


def test_widen_tweets_uses_earliest_archived_version_and_is_rerunnable(
    spark, database, table
):
    fields = [Field("lang", "string", "try_variant_get(document, '$.lang', 'string')")]
    tweet_versions = [
        message(make_payload("0"), 1),
        message(make_payload("0", lang="late"), 2),
    ]
    archive_df = messages(spark, *tweet_versions, message(make_payload("1", lang="de")))
    with interrupted_after(Files, "move", 2):
        widen_tweets(table, archive_df, fields)
    assert table.read().count() == 3
    for batch_df in (
        archive_df,
        messages(spark, message(make_payload("2", lang="fr"))),
    ):
        widen_tweets(existing_tweet_table(database, "tweets"), batch_df, fields)
    widened_df = reopen_in_new_catalog(database).read("tweets")
    assert widened_df.columns == [*schemas.TWEET_COLUMNS, "lang", "day"]
    assert collect_row_counts(widened_df.select("tweet_id", "lang")) == {
        ("0", None): 1,
        ("1", "de"): 1,
        ("2", "fr"): 1,
    }


def test_backup_round_trips_special_characters(spark, tmp_path):
    characters = 'a"\\,\r\n\0 #\N{BYTE ORDER MARK}'
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(characters, repeat=length)
    ]
    rows = [(text, "x", text, None, text) for text in [None, "\\N", "null", *texts]]
    write_backup(
        create_df(spark, rows, schemas.EXPORTED_TWEET), str(tmp_path / "backup")
    )
    assert collect_row_counts(read_backup(spark, str(tmp_path / "backup"))) == Counter(
        rows
    )


def test_restore_quarantines_invalid_rows_with_raw_values(spark, database):
    valid_row = ("1", "x", "2024-03-09T15:00:00.250-08:00", "9", "a")
    invalid_rows = [
        ("2", "x", "2024-02-30T00:00:00.000Z", "9", "a"),
        ("3", None, "soon", "9", "a"),
    ]
    table = tweet_table(database, "restored", by_day=True)
    quarantine = restore.open_quarantine_table(database, "unfit")
    for _ in range(2):
        exported_df = create_df(
            spark, [valid_row, *invalid_rows], schemas.EXPORTED_TWEET
        )
        restore.restore_tweets(exported_df, table, quarantine, "the backup")
    assert collect_tuples(table.read()) == [("1", "x", epoch_micros_at(0.25), "9", "a")]
    expected = [
        (*invalid_rows[0], "bad_timestamp"),
        (*invalid_rows[1], "missing_field"),
    ]
    assert sorted(collect_tuples(quarantine.read())) == expected


def test_reconciliation_counts_missing_and_duplicated_rows(spark):
    expected = create_df(
        spark, [("a", None), ("b", ""), ("b", "")], "key string, value string"
    )
    actual = create_df(spark, [(None, "a"), (None, "a")], "value string, key string")
    assert sorted(collect_tuples(diff_rows(expected, actual))) == [
        ("a", None, "unexpected", 1),
        ("b", "", "missing", 2),
    ]
    require_same_rows(expected, expected.select("value", "key"))
    with pytest.raises(RowMismatch):
        require_same_rows(expected, actual)
    with pytest.raises(ValueError, match="cannot compare"):
        diff_rows(expected, actual.drop("value"))

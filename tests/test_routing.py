"""Tests for the routing jobs and rule table matching."""

import pyarrow.parquet as pq
import pytest

from feedsift import schemas
from feedsift.files import Files, join
from feedsift.functions.routes import JOB_PHRASE
from feedsift.jobs.routing import route_batch, route_stream
from feedsift.operators.rules import with_matching_rules
from feedsift.sinks.journal import LOADS_FOLDER
from feedsift.sinks.loads import EACH_FILE_ONCE, Load
from feedsift.sinks.manifest import InputFileChanged
from feedsift.sinks.tweet_tables import (
    CLASSIFIED_TABLE,
    GENERAL_TABLE,
    REJECT_TABLE,
    RouteTables,
)
from feedsift.sources.datasets import read_table
from feedsift.sources.messages import MessageSource, read_messages
from feedsift.streaming.runner import await_termination
from tests.support.builders import (
    create_arrow_table,
    message,
    messages,
    make_payload,
    tweets,
)
from tests.support.compare import (
    assert_results_equal,
    run_reference_query,
    collect_tuples,
)
from tests.support.failures import reopen_in_new_catalog, interrupted_after

BATCH = [
    message(make_payload("1", JOB_PHRASE)),
    message(make_payload("2")),
    message("not JSON"),
]


def count_route_rows(routes: RouteTables) -> list[int]:
    return [table.read().count() for table in routes.all]


def test_route_tables_match_tweet_schema(spark, database):
    RouteTables.open(database)
    for name in (CLASSIFIED_TABLE, GENERAL_TABLE):
        assert database.read(name).dtypes == tweets(spark).dtypes


@pytest.mark.parametrize(
    ("owner", "method", "calls"),
    [(Load, "fan_out", 2), (Files, "move", 7), (Load, "commit", 2)],
)
def test_failed_stream_stops_and_resumes_with_exactly_once_output(
    database, inbox, stream_options, owner, method, calls
):
    routes = RouteTables.open(database)
    for _ in range(3):
        inbox.deliver(*BATCH)
    with interrupted_after(owner, method, calls):
        query = route_stream(inbox.stream(), routes, stream_options)
        await_termination(query)
    assert not query.isActive
    await_termination(route_stream(inbox.stream(), routes, stream_options))
    assert count_route_rows(routes) == [3, 3, 3]


def test_stream_logs_each_batch_and_retains_one_journal_entry(
    database, inbox, stream_options, caplog
):
    for _ in range(3):
        inbox.deliver(*BATCH, BATCH[1])
    with caplog.at_level("INFO", "feedsift.sinks"):
        await_termination(
            route_stream(inbox.stream(), RouteTables.open(database), stream_options)
        )
    counts = {CLASSIFIED_TABLE: 1, GENERAL_TABLE: 2, REJECT_TABLE: 1}
    assert [line for line in caplog.messages if "routed" in line] == [
        f"routed {counts}"
    ] * 3
    assert (
        len(database.files.names(join(database.location, LOADS_FOLDER, "published")))
        == 1
    )


def test_stream_keeps_late_tweets_and_shares_tables_with_backfill(
    spark, database, inbox, stream_options
):
    routes = RouteTables.open(database, by_day=True)
    inbox.deliver(message(make_payload(), published=10**6))
    inbox.deliver(message(make_payload(), published=0, received=10**6))
    await_termination(route_stream(inbox.stream(), routes, stream_options))
    route_batch(messages(spark, *BATCH), RouteTables.open(database))
    assert count_route_rows(routes) == [1, 3, 1]
    assert database.read(GENERAL_TABLE).filter("day = '2024-03-09'").count() == 2


def test_corrupt_archive_record_is_quarantined(spark, database, tmp_path):
    # Synthetic archive containing a single truncated JSON line.
    (tmp_path / "archive.json").write_text('{"message_id": 1, "publ')
    corrupt_df = read_messages(
        spark, MessageSource(str(tmp_path / "archive.json"), "json")
    )
    routes = RouteTables.open(database, by_day=True)
    for _ in range(2):
        route_batch(corrupt_df, routes)
    assert (
        count_route_rows(routes)
        == count_route_rows(RouteTables.open(reopen_in_new_catalog(database)))
        == [0, 0, 2]
    )


def test_backfill_retry_is_idempotent(spark, database, awkward_data):
    routes = RouteTables.open(database)
    messages_df = read_table(spark, awkward_data, "topic_messages")
    with interrupted_after(Files, "move", 2):
        route_batch(messages_df, routes, EACH_FILE_ONCE)
    assert not route_batch(messages_df, routes, EACH_FILE_ONCE)
    assert_results_equal(
        routes.read_tweets(), run_reference_query("route_tweets", awkward_data)
    )
    assert_results_equal(
        routes.rejects.read(), run_reference_query("rejected_messages", awkward_data)
    )
    assert sum(count_route_rows(routes)) == messages_df.count()


@pytest.mark.parametrize(
    ("owner", "method", "calls"), [(Load, "fan_out", 1), (Files, "move", 3)]
)
def test_failed_backfill_can_be_retried_after_new_file_arrives(
    spark, database, inbox, caplog, owner, method, calls
):
    routes = RouteTables.open(database)
    source = MessageSource(str(inbox.folder))
    inbox.deliver(*BATCH)
    with interrupted_after(owner, method, calls):
        route_batch(read_messages(spark, source), routes, EACH_FILE_ONCE)
    inbox.deliver(BATCH[1])
    assert route_batch(read_messages(spark, source), routes, EACH_FILE_ONCE)
    with caplog.at_level("INFO", "feedsift"):
        assert not route_batch(read_messages(spark, source), routes, EACH_FILE_ONCE)
    assert "skipping 2 loaded before" in caplog.text
    assert count_route_rows(routes) == [1, 2, 1]


def test_input_file_modified_after_load_is_rejected(spark, database, tmp_path):
    routes = RouteTables.open(database)
    input_path = tmp_path / "the day's messages.parquet"
    pq.write_table(create_arrow_table(BATCH, schemas.MESSAGE), input_path)
    route_batch(
        read_messages(spark, MessageSource(str(input_path))), routes, EACH_FILE_ONCE
    )
    pq.write_table(create_arrow_table(BATCH[:2], schemas.MESSAGE), input_path)
    modified_df = read_messages(spark, MessageSource(str(input_path)))
    with pytest.raises(InputFileChanged, match="messages.parquet"):
        route_batch(modified_df, routes, EACH_FILE_ONCE)
    assert count_route_rows(routes) == [1, 1, 1]
    assert route_batch(modified_df, routes, "the corrected file")
    assert count_route_rows(routes) == [2, 2, 1]


def test_routing_appends_to_existing_external_table(spark, database, tmp_path):
    spark.sql(
        f"CREATE TABLE {database.qualified(GENERAL_TABLE)} ({schemas.TWEET}) USING parquet "
        f"LOCATION '{tmp_path / 'elsewhere'}'"
    )
    route_batch(messages(spark, *BATCH), RouteTables.open(database))
    assert database.read(GENERAL_TABLE).count() == 1


@pytest.mark.parametrize("broadcast_limit", [0, 10**6], ids=["joined", "broadcast"])
def test_rule_matching_is_equivalent_to_substring_search(
    spark, awkward_data, broadcast_limit
):
    rules_df = read_table(spark, awkward_data, "routing_rules")
    texts_df = read_table(spark, awkward_data, "exported_tweets").select("tweet_txt")
    phrases = [
        (rule.rule_id, rule.phrase) for rule in rules_df.collect() if rule.phrase
    ]
    rows = collect_tuples(
        with_matching_rules(
            texts_df, rules_df, ["rule_id"], "tweet_txt", broadcast_limit
        )
    )
    assert len(rows) == texts_df.count()
    for text, hits in rows:
        expected = [rule_id for rule_id, phrase in phrases if phrase in (text or "")]
        assert sorted(hit["rule_id"] for hit in hits) == expected


def test_large_rule_table_matches_across_chunks_and_blocks(spark, monkeypatch):
    monkeypatch.setattr("feedsift.operators.rules.CHUNK_BYTES", 20)
    monkeypatch.setattr("feedsift.operators.rules.BLOCK_BYTES", 8)
    phrases = ["job", "job", "a job", "é", "o", "never", "", None]
    rules_df = spark.createDataFrame(
        [*enumerate(phrases), (0, "job")], "rule_id long, phrase string"
    )
    expected = {
        "a job, a job": [0, 1, 2, 4],
        "café": [3],
        "no": [4],
        "x": [],
        "": [],
        None: [],
    }
    texts_df = spark.createDataFrame(
        [(text,) for text in expected] * 2, "tweet_txt string"
    )
    rows = collect_tuples(
        with_matching_rules(texts_df, rules_df, ["rule_id"], broadcast_limit=0)
    )
    assert len(rows) == 2 * len(expected)
    assert all(
        sorted(hit["rule_id"] for hit in hits) == expected[text] for text, hits in rows
    )
    assert with_matching_rules(
        texts_df.limit(0), rules_df, ["rule_id"], broadcast_limit=0
    ).isEmpty()

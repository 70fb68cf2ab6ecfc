"""Tests for per-message parsing, validation and routing. Invalid payloads are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from feedsift.functions.json_values import (
    boolean_at,
    integer_text_at,
    long_at,
    string_at,
)
from feedsift.functions.routes import JOB_PHRASE, PhraseRule
from feedsift.operators.filters import exclude_phrase, filter_phrase
from feedsift.operators.tweets import (
    parse_tweets,
    rejected_messages,
    tweet_records,
    tweet_rows,
    with_route,
)
from feedsift.plans import routing
from feedsift.sources.messages import from_kafka_records
from tests.support.builders import (
    timestamp_at,
    create_df,
    create_lines_df,
    message,
    messages,
    make_payload,
    make_tweet,
    tweets,
    epoch_micros_at,
)
from tests.support.compare import (
    assert_results_equal,
    run_reference_query,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("body", "route"),
    [
        (make_payload(), "general"),
        (make_payload(tweet_id="", text="", user_id="", screen_name=""), "general"),
        (make_payload(text=JOB_PHRASE), "classified"),
        (make_payload(text=f"over{JOB_PHRASE}jobs"), "classified"),
        (make_payload(text=JOB_PHRASE).replace("job", "j\\u006fb"), "classified"),
        (make_payload(text=JOB_PHRASE.upper()), "general"),
        (make_payload(text=JOB_PHRASE[:-1]), "general"),
        (make_payload(full_text=JOB_PHRASE), "general"),
        (f" \n{make_payload()} junk {{", "general"),
    ],
)
def test_valid_payload_gets_expected_route(spark, body, route):
    messages_df = messages(spark, message(body))
    assert collect_tuples(with_route(parse_tweets(messages_df)).select("route")) == [
        (route,)
    ]
    assert collect_tuples(rejected_messages(messages_df)) == []


@pytest.mark.parametrize(
    ("body", "reason", "field"),
    [
        (make_payload(tweet_id=1), "invalid", "id_str"),
        (make_payload(tweet_id=1, text=None), "invalid", "id_str"),
        (make_payload().replace("id_str", "ID_STR", 1), "invalid", "id_str"),
        ('{"delete":{}}', "invalid", "id_str"),
        (make_payload(text=None), "invalid", "text"),
        (make_payload(text={"text": "x"}), "invalid", "text"),
        (make_payload(user="a"), "invalid", "user"),
        (make_payload(user=[{"id_str": "9", "screen_name": "a"}]), "invalid", "user"),
        (make_payload(user={}), "invalid", "user.id_str"),
        (make_payload(screen_name=["a"]), "invalid", "user.screen_name"),
        (None, "malformed", None),
        ("", "malformed", None),
        (make_payload()[:-1], "malformed", None),
        (f"[{make_payload()}]", "malformed", None),
        (json.dumps(make_payload()), "malformed", None),
        (make_payload().replace('"', "'"), "malformed", None),
        (make_payload()[:-1] + ',"other":{"k":1,"k":1}}', "malformed", None),
    ],
)
def test_invalid_payload_is_rejected_with_first_error(spark, body, reason, field):
    messages_df = messages(spark, message(body))
    assert collect_tuples(rejected_messages(messages_df)) == [
        (1, epoch_micros_at(), body, reason, field)
    ]
    assert collect_tuples(tweet_rows(parse_tweets(messages_df))) == []


def test_parsing_truncates_publish_time_to_millis_and_keeps_duplicates(spark):
    row = message(
        make_payload(created_at="Mon Jan 01 00:00:00 +0000 2001"), 1.999999, received=7
    )
    expected = ("1", "x", epoch_micros_at(1.999), "9", "a")
    assert collect_tuples(tweet_rows(parse_tweets(messages(spark, row, row)))) == [
        expected,
        expected,
    ]


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_records_preserve_full_document(spark, request, data):
    def canonicalize(table, column):
        documents = map(json.loads, table[column].to_pylist())
        json_strings = (json.dumps(document, sort_keys=True) for document in documents)
        return sorted(zip(table["message_id"].to_pylist(), json_strings))

    data_dir = request.getfixturevalue(data)
    records = routing.parse_tweets(spark, data_dir).toArrow()
    expected = run_reference_query("topic_tweets", data_dir)
    assert_results_equal(
        records.drop_columns("document"), expected.select(records.column_names[:-1])
    )
    assert canonicalize(records, "document") == canonicalize(expected, "doc")


def test_document_is_preserved_verbatim_ignoring_trailing_content(spark):
    numbers = (
        ', "n": [1e400, -0, 0.12345678901234567890123456789012345678901234567890]}'
    )
    documents = [
        make_payload()[:-1] + numbers,
        make_payload(text='a "} { brace \\', other=[{"k": "}"}, {}]),
        make_payload(text='\n"é' * 100_000, many=[{}] * 100_000),
        json.dumps(json.loads(make_payload()), indent=2),
    ]
    cases = [
        (text, f" \n{text}{suffix}")
        for text in documents
        for suffix in ("", ' "}', make_payload())
    ]
    rows = [message(body, message_id=i) for i, (_, body) in enumerate(cases)]
    records_df = tweet_records(messages(spark, *rows)).select("message_id", "document")
    assert sorted(collect_tuples(records_df)) == [
        (i, text) for i, (text, _) in enumerate(cases)
    ]


@pytest.mark.parametrize("depth", [31, 32, 200])
def test_deeply_nested_document_is_preserved(spark, depth):
    document = (
        make_payload()[:-1]
        + ', "deep": '
        + '{"k": ' * depth
        + str(10**40)
        + "}" * (depth + 1)
    )
    (record,) = tweet_records(messages(spark, message(document + " }"))).collect()
    assert json.loads(record.document) == json.loads(document)


def test_document_with_unpaired_surrogate_is_not_dropped(spark):
    (record,) = tweet_records(
        messages(spark, message(make_payload(text="cut \ud83d")))
    ).collect()
    assert json.loads(record.document)["user"] == {"id_str": "9", "screen_name": "a"}


def test_json_getters_do_not_coerce_types(spark):
    expected = {
        '"7"': ("7", None, None, None),
        "7": (None, 7, None, "7"),
        "7.0": (None, None, None, None),
        "true": (None, None, True, None),
        '"true"': ("true", None, None, None),
        "null": (None, None, None, None),
        str(2**63): (None, None, None, str(2**63)),
        str(-(10**50) - 1): (None, None, None, str(-(10**50) - 1)),
    }
    document = F.parse_json("value")
    values_df = create_lines_df(
        spark, *(f'{{"k": {text}}}' for text in expected)
    ).select(
        *(getter(document, "k") for getter in (string_at, long_at, boolean_at)),
        integer_text_at(document, F.col("value"), "k"),
    )
    assert collect_tuples(values_df) == list(expected.values())


def test_phrase_filters_are_complementary_and_match_literally(spark):
    tweets_df = tweets(
        spark, make_tweet("1", "a.*b"), make_tweet("2", "axb"), make_tweet("3", "")
    )
    assert collect_tuples(filter_phrase(tweets_df, ".*").select("tweet_id")) == [("1",)]
    assert collect_tuples(exclude_phrase(tweets_df, ".*").select("tweet_id")) == [
        ("2",),
        ("3",),
    ]


def test_phrase_rule_supports_exclusions(spark):
    tweets_df = tweets(
        spark,
        make_tweet(text="job"),
        make_tweet(text="job advert"),
        make_tweet(text="advert"),
    )
    routes_df = with_route(tweets_df, PhraseRule("job", unless=("advert",))).select(
        "route"
    )
    assert collect_tuples(routes_df) == [("classified",), ("general",), ("general",)]


def test_kafka_records_map_to_messages_with_unique_ids(spark):
    kafka_df = create_df(
        spark,
        [(0, 5, timestamp_at(), "k", "é"), (1, 5, timestamp_at(1), None, None)],
        "partition int, offset bigint, timestamp timestamp, key string, value string",
    ).withColumns({name: F.col(name).cast("binary") for name in ("key", "value")})
    messages_df = from_kafka_records(kafka_df)
    assert messages_df.dtypes == messages(spark).dtypes
    assert collect_tuples(messages_df.drop("received_ts")) == [
        (5, epoch_micros_at(), "k", "é"),
        (2**48 + 5, epoch_micros_at(1), None, None),
    ]

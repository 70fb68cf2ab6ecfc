"""Test feed reports on cases the larger datasets do not cover. Malformed payloads are synthetic."""

import json
from collections import Counter
from random import Random

import pytest

from feedsift.analytics.feed import withheld_tweets
from feedsift.analytics.payloads import payload_field_profile
from feedsift.operators.tweets import rejected_messages
from tests.support.builders import message, messages, make_payload, epoch_micros_at
from tests.support.compare import collect_tuples


def make_limit_notice(total, seconds: float) -> tuple:
    return message(json.dumps({"limit": {"track": total}}), seconds)


@pytest.mark.parametrize(
    ("windows", "withheld"),
    [
        pytest.param([[100], [110, 5, 40], [45]], [0, 50, 5], id="a new connection"),
        pytest.param(
            [[100, 130], [120, 125, 140], [139]], [30, 10, 0], id="out of order"
        ),
        pytest.param([[10, 100], [10], [105]], [90, 0, 5], id="published again"),
    ],
)
def test_withheld_tweets_distinguishes_reconnects_from_stale_notices(
    spark, windows, withheld
):
    rows = [
        make_limit_notice(total, 600 * window_index + second)
        for window_index, totals in enumerate(windows)
        for second, total in enumerate(totals)
    ]
    actual = sorted(collect_tuples(withheld_tweets(messages(spark, *rows, *rows))))
    assert [row[2] for row in actual] == withheld


def test_withheld_tweets_tracks_running_total_across_gaps_and_reconnects(spark):
    rows = [
        make_limit_notice(50, 0),
        make_limit_notice(53, 1),
        message(make_payload(), 2),
        message(make_payload(), 2, received=9),
    ]
    rows += [
        make_limit_notice("99", 600),
        make_limit_notice(-1, 601),
        make_limit_notice(60, 86_400),
        make_limit_notice(4, 87_000),
    ]
    assert sorted(collect_tuples(withheld_tweets(messages(spark, *rows)))) == [
        (epoch_micros_at(0), 1, 3, 0.25),
        (epoch_micros_at(600), 0, 0, None),
        (epoch_micros_at(86_400), 0, 7, 0.0),
        (epoch_micros_at(87_000), 0, 4, 0.0),
    ]


def test_field_profile_and_routing_agree_on_valid_json_objects(spark):
    values = [
        "-0",
        "0.5e-3",
        "1E+2",
        '"\\u00e9\\/"',
        '"a\\\\"',
        '"a\\":"',
        "[1,-2]",
        '"\x7f"',
    ]
    values += [
        "01",
        "-",
        "1.",
        ".5",
        "+1",
        "1e",
        "1.2.3",
        "1-2",
        "1 2",
        "0x1",
        "NaN",
        "-Infinity",
    ]
    values += [
        '"\\x"',
        '"\\u12"',
        '"\t"',
        '"a" "b"',
        '"a"1',
        '1"a"',
        "tru",
        "true1",
        "[1,]",
    ]
    payloads = [f'{{"k{i}":{value}}}' for i, value in enumerate(values)]
    messages_df = messages(
        spark, *(message(payload, message_id=i) for i, payload in enumerate(payloads))
    )
    parsed_ids = collect_tuples(
        rejected_messages(messages_df).filter("reason = 'invalid'").select("message_id")
    )
    assert sorted(parsed_ids) == [(i,) for i in range(8)]
    profiled_paths = {
        path for path, *_ in collect_tuples(payload_field_profile(messages_df))
    }
    assert profiled_paths == {f"k{i}" for i in range(8)} | {"k6[]"}


def collect_field_types(value, path: str) -> set[tuple[str, str]]:
    if isinstance(value, dict):
        children = [
            collect_field_types(child, f"{path}.{key}") for key, child in value.items()
        ]
        return {(path, "object")}.union(*children)
    if isinstance(value, list):
        return {(path, "array")}.union(
            *(collect_field_types(child, f"{path}[]") for child in value)
        )
    json_types = {
        str: "string",
        bool: "boolean",
        int: "number",
        float: "number",
        type(None): "null",
    }
    return {(path, json_types[type(value)])}


def test_field_profile_matches_json_decoder_on_fuzzed_payloads(spark):
    rng = Random(0)
    base_payload = (
        r'{"a1": [1, -2.5e3, {"b": "x\"y\\", "c": null}], "-": "é:", "a": true} 7'
    )
    payloads = []
    for _ in range(5000):
        index = rng.randrange(len(base_payload))
        replacement = rng.choice(["", *'"\\:,{}[]01-.e \n'])
        payloads.append(
            base_payload[:index]
            + replacement
            + base_payload[index + rng.randrange(3) :]
        )
    messages_df = messages(spark, *(message(payload) for payload in payloads))

    expected = Counter()
    for (payload,) in collect_tuples(
        rejected_messages(messages_df).filter("reason = 'invalid'").select("payload")
    ):
        document, _ = json.JSONDecoder().raw_decode(payload.lstrip())
        expected.update(
            set().union(
                *(collect_field_types(child, key) for key, child in document.items())
            )
        )
    assert 500 < expected["a1", "array"] < 4500
    profile = collect_tuples(payload_field_profile(messages_df))
    assert {
        (path, json_type): count for path, json_type, count, *_ in profile
    } == expected

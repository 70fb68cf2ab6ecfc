"""Tests comparing reports on small inputs with hand-computed expected values."""

from datetime import date

import pytest

from feedsift import schemas
from feedsift.analytics import authors, feed, routing_quality, vocabulary
from feedsift.functions.routes import JOB_PHRASE
from feedsift.operators.windows import restamp_tweets
from tests.support.builders import (
    create_df,
    message,
    messages,
    make_payload,
    make_tweet,
    tweets,
    epoch_micros_at,
)
from tests.support.compare import collect_tuples

HOUR, DAY = 3600, 86_400


def test_feed_health(spark):
    rows = [
        message(make_payload(text=JOB_PHRASE), 0, 1, message_id=1),
        message(make_payload(), 0, 599.999999, message_id=2),
        message(make_payload(), 0, 600, message_id=2),
        message("{}", 0, 601, message_id=3),
        *[message(None, 0, 602, message_id=4)] * 2,
    ]
    assert sorted(collect_tuples(feed.feed_health(messages(spark, *rows)))) == [
        (epoch_micros_at(0), 2, 1, 1, 0, 0, 0),
        (epoch_micros_at(600), 4, 0, 1, 1, 2, 2),
    ]


def test_lateness_tradeoff(spark):
    # The watermark is 0.5 s, 25 s and 5 s past the window ends of the third, fifth and sixth rows.
    times = [(1, 30), (20.5, 30), (19, 31), (45, 31), (2, 50), (39, 50)]
    messages_df = messages(spark, *(message("x", *pair) for pair in times))
    assert sorted(
        collect_tuples(feed.lateness_tradeoff(messages_df, [500, 501, 5001]))
    ) == [
        (500, 3, 2, 3 / 6),
        (501, 2, 2, 2 / 6),
        (5001, 1, 1, 1 / 6),
    ]


def test_volume_spikes(spark):
    counts_per_minute = [1, 3, 5, 0, 11]
    rows = [
        message("x", 60 * minute, message_id=100 * minute + index)
        for minute, count in enumerate(counts_per_minute)
        for index in range(count)
    ]
    assert sorted(
        collect_tuples(feed.volume_spikes(messages(spark, *rows, *rows), history=2))
    ) == [
        (epoch_micros_at(120), 5, 2.0, 1.0, False),
        (epoch_micros_at(180), 0, 4.0, 1.0, False),
        (epoch_micros_at(240), 11, 2.5, 2.5, True),
    ]


def test_topic_backlog(spark):
    rows = [
        message("waits three minutes", 10, 180, message_id=1),
        message("waits three minutes", 10, 9999, message_id=1),
        message("waits into the next", 59, 60, message_id=2),
        message("received by a slow clock", 61, 50, message_id=3),
    ]
    assert sorted(collect_tuples(feed.topic_backlog(messages(spark, *rows)))) == [
        (epoch_micros_at(0), 2, 0, 2, 50_000_000),
        (epoch_micros_at(60), 1, 2, 1, 110_000_000),
        (epoch_micros_at(120), 0, 0, 1, 170_000_000),
        (epoch_micros_at(180), 0, 1, 0, None),
    ]


def test_daily_route_report(spark):
    rows = [
        make_tweet("1", user_id="a"),
        make_tweet("1", user_id="a"),
        make_tweet("2", JOB_PHRASE, user_id="a"),
    ]
    rows += [
        make_tweet("3", seconds=DAY, user_id="b"),
        make_tweet("4", seconds=7 * DAY, user_id="b"),
    ]
    report = {
        row[:2]: row[2:]
        for row in collect_tuples(authors.daily_route_report(tweets(spark, *rows)))
    }
    assert len(report) == 16
    assert [report[date(2024, 3, day), "general"] for day in (9, 10, 15, 16)] == [
        (1, 1, 1, 1),
        (1, 1, 1, 2),
        (0, 0, 0, 2),
        (1, 1, 0, 1),
    ]
    assert [report[date(2024, 3, day), "classified"][3] for day in (9, 15, 16)] == [
        1,
        1,
        0,
    ]


def test_screen_name_history(spark):
    observations = [(0, "ann"), (1, "ann"), (2, ""), (3, "Ann"), (3, "Al"), (4, "ann")]
    tweets_df = tweets(
        spark,
        *(make_tweet(seconds=time, screen_name=name) for time, name in observations),
    )
    assert sorted(collect_tuples(authors.screen_name_history(tweets_df))) == [
        ("9", 1, "ann", epoch_micros_at(0), epoch_micros_at(3)),
        ("9", 2, "Ann", epoch_micros_at(3), epoch_micros_at(4)),
        ("9", 3, "ann", epoch_micros_at(4), None),
    ]


def test_trending_words(spark):
    rows = [(0, "a", "old"), (HOUR, "b", "old old"), (DAY, "c", "lone")]
    rows += [(DAY, user, "old new") for user in "aab"]
    tweets_df = tweets(
        spark, *(make_tweet("1", text, time, user) for time, user, text in rows)
    )
    assert sorted(collect_tuples(vocabulary.trending_words(tweets_df))) == [
        (epoch_micros_at(DAY), 1, "new", 2, 0, 2.0),
        (epoch_micros_at(DAY), 2, "old", 2, 2, pytest.approx(48 / 26)),
    ]


def test_rule_hit_report(spark):
    rows = [
        make_tweet("1", "bond yield", user_id="a"),
        make_tweet("2", "bonds"),
        make_tweet("2", "yield"),
    ]
    rows += [make_tweet("3", "a bond"), make_tweet("4", "Bond")]
    rules = [(1, "bond", "x", 1, True), (2, "yield", "y", 1, True)]
    rules += [(3, "a b", "z", 1, False), (4, "B", "z", 1, None), (5, "", "z", 1, True)]
    report_df = routing_quality.rule_hit_report(
        tweets(spark, *rows), create_df(spark, rules, schemas.ROUTING_RULE)
    )
    assert sorted(collect_tuples(report_df)) == [
        (1, "x", 3, 2, 1),
        (2, "y", 2, 2, 0),
        (3, "z", 1, 1, 0),
        (4, "z", 1, 1, 1),
        (5, "z", 0, 0, 0),
    ]


def test_phrase_suggestions(spark):
    labelled_texts = [
        ("hire me, hire me", True),
        *[("hire me now", True)] * 3,
        ("hire me", False),
    ]
    labelled_texts += [("me now", False), *[(f"{JOB_PHRASE}, hire me", True)] * 2]
    tweets_df = tweets(
        spark,
        *(
            make_tweet(str(index), text)
            for index, (text, _) in enumerate(labelled_texts)
        ),
    )
    votes = [
        (index, str(index), label, False)
        for index, (_, label) in enumerate(labelled_texts)
    ]
    suggestions_df = routing_quality.phrase_suggestions(
        tweets_df, create_df(spark, votes, schemas.TWEET_LABEL)
    )
    assert sorted(collect_tuples(suggestions_df)) == [
        ("hire me", 4, 1, 0.8),
        ("hire me now", 3, 0, 1.0),
    ]


def test_restamp_uses_payload_timestamp_only_if_all_digits(spark):
    payloads = [
        make_payload(timestamp_ms=None).replace("null", literal)
        for literal in ("0", "-0", "1.0")
    ]
    messages_df = messages(
        spark,
        *(message(payload, message_id=index) for index, payload in enumerate(payloads)),
    )
    actual = sorted(
        collect_tuples(restamp_tweets(messages_df).select("message_id", "time_source"))
    )
    assert actual == [(0, "payload"), (1, "message"), (2, "message")]

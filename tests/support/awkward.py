"""Generate synthetic test tables covering the edge cases that the schemas allow.

Values have low cardinality and timestamps fall on or near boundaries, so ties, duplicates, cycles
and hot keys are common. Some payloads and timestamps are deliberately malformed.
"""

import json
from datetime import timedelta, timezone
from random import Random

from feedsift.functions.routes import JOB_PHRASE
from feedsift.schemas import TWEET_COLUMNS
from tests.support.builders import timestamp_at, make_payload

BOM = "\N{BYTE ORDER MARK}"

# The last two ids sort differently by code point than by UTF-16 code unit.
USERS = ["1", "1", "1", "1", "2", "10", "9", "", " 1", "\uffee", "\U00010000"]
NAMES = ["ann", "ann", "ann", "Ann", "", "bob", "\uffee", "\U00010000"]
TEXT_FRAGMENTS = [
    *[
        "the",
        "the",
        "fee",
        "hire",
        "Hiring",
        "shire",
        "interns",
        "Flourish",
        "stomach",
        "don't",
    ],
    *[
        "naïve",
        "e\u0301x",
        "日本語",
        "𝐚𝐛",
        "a1b_c",
        "100%",
        "a\\b",
        ".*",
        '"',
        ",",
        "\\N",
        "\x00",
    ],
    *[JOB_PHRASE, JOB_PHRASE, JOB_PHRASE.upper(), JOB_PHRASE.replace(" ", " - ")],
    *[
        "looking for a job",
        "are you looking",
        "need work now",
        "\t",
        "\u00a0",
        "\u2028",
        BOM,
    ],
]
TAGS = ["fin", "FIN", "job", "Straße", "ΟΔΟΣ", "İ", "\uffee", "\U00010400", "", None, 7]
WRONG_TYPE_VALUES = [None, 7, 1.0, True, "7", "true", [], {}, ["1"], -5, 2**63, 10**45]
MALFORMED_PAYLOADS = [
    *[
        None,
        "",
        "\r\n",
        "null",
        "7",
        "{}",
        "<html>",
        '{"limit":{"track":5}}',
        '{"delete":{}}',
    ],
    *[
        make_payload()[:-1],
        f"[{make_payload()}]",
        json.dumps(make_payload()),
        make_payload().replace('"', "'"),
    ],
    *[
        make_payload()[:-1] + ",}",
        make_payload()[:-1] + ',"text":"y"}',
        BOM + make_payload(),
    ],
    make_payload()[:-1] + ',"deep":[{"k":1,"k":2}]}',
    make_payload().replace("id_str", "ID_STR", 1),
    '{"": {"": [[-1.5e3, "a\\":", {}], []], "a.b": null, "k-1\\"": "x"}, "a": {"b": "9"}}',
]
# Offsets from the start of a minute and publish-to-receive lags, both in seconds.
OFFSETS = [
    0,
    0,
    0.000001,
    0.000999,
    0.001,
    4.999999,
    5,
    10,
    15,
    19.999999,
    20,
    20.499999,
    20.5,
]
LAGS = [0, 0, 0, 0.000001, 0.5, 0.5, 5, 20, -7, 600, 3700]
INVALID_TIMESTAMPS = [
    *[None, "", "1709500000", "2024-02-30T00:00:00.000Z", "2024-03-01T24:00:00.000Z"],
    *["2024-03-01T00:00:00Z", "2024-03-01T00:00:00.000", "2024-03-01 00:00:00.000Z"],
    *[
        "2024-03-01T00:00:00.000Z\n",
        " 2024-03-01T00:00:00.000Z",
        "2024-03-01T00:00:60.000Z",
    ],
    *["2024-03-01T00:00:00.000+25:00", "2024-03-01T00:00:00.000+0100"],
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    stored_tweets = _generate_stored_tweets(rng)
    uploads = _generate_uploads(rng)
    choice = rng.choice
    flags = [True, True, False, None]
    return {
        "topic_messages": _generate_messages(rng, stored_tweets),
        "stored_tweets": stored_tweets,
        "exported_tweets": _generate_exported_tweets(rng, stored_tweets),
        "text_files": uploads,
        "documents": [(file_id, text) for file_id, _, _, text in uploads],
        "tweet_labels": [
            (n, _generate_tweet_id(rng), choice(flags), n % 5 == 0) for n in range(400)
        ],
        "account_labels": [
            (user, choice(flags), user == "2") for user in dict.fromkeys(USERS)
        ],
        "routing_rules": [
            (
                n,
                phrase,
                choice(["jobs", "Jobs", "general", "a/b=%", ""]),
                choice([1, 2, None]),
                enabled,
            )
            for n, phrase in enumerate([None, "", " the", "he", "e", *TEXT_FRAGMENTS])
            for enabled in [choice(flags)]
        ],
        "watched_accounts": [
            (
                n,
                choice(USERS[3:]),
                choice(["recruiter", "bank", "unknown", None]),
                timestamp_at(start),
                end,
            )
            for n in range(24)
            for start in [600 * rng.randrange(12)]
            for end in [
                choice(
                    [
                        None,
                        timestamp_at(start),
                        timestamp_at(start + 600),
                        timestamp_at(start + 3600),
                        timestamp_at(0),
                    ]
                )
            ]
        ],
    }


def _generate_tweet_id(rng: Random) -> str:
    return str(rng.randrange(300))


def _text(rng: Random, fragment_limit: int = 5) -> str:
    separators = [" ", " ", " ", "", "\n", "\r", "\r\n"]
    parts = [
        rng.choice(TEXT_FRAGMENTS) + rng.choice(separators)
        for _ in range(rng.randrange(fragment_limit))
    ]
    return rng.choice(["", "", "", "RT @"]) + "".join(parts)


def _generate_payload(rng: Random, stored_tweets: list[tuple]) -> str | None:
    def maybe_corrupt(value):
        return value if rng.random() < 0.93 else rng.choice(WRONG_TYPE_VALUES)

    def generate_entities(key: str, values: list, limit: int):
        count = rng.randrange(limit)
        return maybe_corrupt(
            [maybe_corrupt({key: rng.choice(values)}) for _ in range(count)]
        )

    if rng.random() < 0.1:
        return rng.choice(MALFORMED_PAYLOADS)
    chain_index = rng.randrange(60) if rng.random() < 0.15 else None
    author_id = rng.choice(USERS) if chain_index is None else str(chain_index + 10)
    mention_candidates = USERS if chain_index is None else [str(chain_index + 11)]
    user = {
        "id": maybe_corrupt(2**53 + 1),
        "id_str": maybe_corrupt(author_id),
        "screen_name": maybe_corrupt(rng.choice(NAMES)),
        "location": rng.choice(["here", "", None, 3]),
        "followers_count": rng.choice(WRONG_TYPE_VALUES),
        "verified": rng.choice(WRONG_TYPE_VALUES),
    }
    document = {
        "id": rng.choice(WRONG_TYPE_VALUES),
        "id_str": maybe_corrupt(_generate_tweet_id(rng)),
        "text": maybe_corrupt(_text(rng)),
        "full_text": maybe_corrupt(_text(rng)),
        "user": maybe_corrupt(user),
        "lang": maybe_corrupt("en"),
        "timestamp_ms": rng.choice(
            ["0", "007", "9" * 13, "9" * 14, "5\n", "٣", 1e3, *WRONG_TYPE_VALUES]
        ),
        "in_reply_to_status_id_str": rng.choice(
            [None, maybe_corrupt(_generate_tweet_id(rng)), "5"]
        ),
        "retweeted_status": maybe_corrupt(
            {"id_str": maybe_corrupt(str(rng.randrange(15))), "text": None}
        ),
        "extended_tweet": maybe_corrupt({"full_text": maybe_corrupt(_text(rng, 3))}),
        "entities": {
            "hashtags": generate_entities("text", TAGS, 4),
            "symbols": generate_entities("text", TAGS, 2),
            "user_mentions": generate_entities("id_str", mention_candidates, 5),
        },
    }
    if rng.random() < 0.1:
        tweet_id, _, _, owner_id, _ = rng.choice(stored_tweets)
        document["delete"] = {
            "status": {"id_str": tweet_id, "user_id_str": maybe_corrupt(owner_id)}
        }
    if rng.random() < 0.05:
        document["in_reply_to_status_id_str"] = document["id_str"]
        document["retweeted_status"] = {"text": JOB_PHRASE}
    payload = json.dumps(
        dict(rng.sample(list(document.items()), len(document) - rng.randrange(2))),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, None, 1]),
    )
    if rng.random() < 0.3:
        payload = payload.replace("looking", "l\\u006foking").replace(
            "delete", "dele\\u0074e"
        )
    return (
        rng.choice(["", "", " \r\n"])
        + payload
        + rng.choice(["", "", "\n", ' "}', "{}"])
    )


def _generate_messages(rng: Random, stored_tweets: list[tuple]) -> list[tuple]:
    rows = []
    for message_id in rng.sample(range(5000), 700):
        minute = rng.choice([0, 0, 0, 1, 10, 20, 30, 31, 59, 60, 60, 70, 120, 121])
        published = timestamp_at(60 * minute + rng.choice(OFFSETS))
        payload = _generate_payload(rng, stored_tweets)
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            received = published + timedelta(seconds=rng.choice(LAGS))
            rows.append((message_id, published, received, None, payload))
    return rows


def _generate_stored_tweets(rng: Random) -> list[tuple]:
    hours = [0, 0, 1, 2, 24, 25, 25, 26, 50, 170, 193, 400]
    rows = [
        (
            _generate_tweet_id(rng),
            _text(rng),
            timestamp_at(
                3600 * rng.choice(hours)
                + rng.choice([0, 0, 0.001, 600, 1800, 3599.999])
            ),
            rng.choice(USERS),
            rng.choice(NAMES),
        )
        for _ in range(400)
    ]
    return rows + rng.sample(rows, 40)


def _generate_exported_tweets(rng: Random, stored_tweets: list[tuple]) -> list[tuple]:
    rows = [(None,) * 5, ("",) * 5, TWEET_COLUMNS]
    for tweet_id, text, timestamp, user_id, screen_name in rng.choices(
        stored_tweets, k=len(stored_tweets)
    ):
        tz = timezone(timedelta(hours=rng.choice([0, -8, 5.5])))
        iso_timestamp = (
            timestamp.astimezone(tz)
            .isoformat(timespec="milliseconds")
            .replace("+00:00", "Z")
        )
        row = [tweet_id, text, iso_timestamp, user_id, screen_name]
        if rng.random() < 0.15:
            row[2] = rng.choice(INVALID_TIMESTAMPS)
        if rng.random() < 0.15:
            row[rng.randrange(5)] = rng.choice([None, "", f" {text} ", "#", '""', "\\"])
        rows.append(tuple(row))
    return rows


def _generate_uploads(rng: Random) -> list[tuple]:
    texts = [
        f"{BOM}\n",
        None,
        None,
        "",
        "\n",
        "\r",
        "\r\r",
        "a\r\n\r",
        "\n\r\n \x1a",
        BOM,
    ]
    texts += [_text(rng, 60) for _ in range(50)]
    paths = [f"plays/{name}.txt" for name in ("a", "A", "a ", *range(12))]
    return [
        (file_id, rng.choice(paths), timestamp_at(rng.randrange(4)), text)
        for file_id, text in zip(rng.sample(range(100), len(texts)), texts)
    ]

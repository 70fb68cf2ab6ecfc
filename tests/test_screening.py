"""Test that raw payload prefilters have no false negatives across JSON encodings, using synthetic data."""

import json

import pytest

from feedsift.functions.screening import (
    may_contain,
    may_contain_words,
    may_have_entries,
    may_have_key,
)
from tests.support.builders import create_lines_df
from tests.support.compare import collect_tuples


def generate_json_encodings(text: str) -> list[str]:
    """Return common JSON encodings of `text`, plus variants with each character Unicode-escaped in turn."""
    encodings = [
        json.dumps(text).replace("/", "\\/"),
        json.dumps(text, ensure_ascii=False),
    ]
    for position, character in enumerate(text):
        prefix, suffix = (
            json.dumps(text[:position])[:-1],
            json.dumps(text[position + 1 :])[1:],
        )
        encodings += [
            f"{prefix}\\u{ord(character):{hex_format}}{suffix}"
            for hex_format in ("04x", "04X")
        ]
    assert {json.loads(encoded) for encoded in encodings} == {text}
    return encodings


def filter_payloads(spark, predicate, payloads: list[str]) -> list[str]:
    return [
        payload
        for (payload,) in collect_tuples(
            create_lines_df(spark, *payloads).toDF("payload").filter(predicate)
        )
    ]


@pytest.mark.parametrize(
    "phrase", ["Need a job_9", 'a/b "c" \\d.*', "Straße", "日本", "\n"]
)
def test_phrase_prefilters_match_all_json_encodings(spark, phrase):
    payloads = [
        f'{{"text": {text}}}' for text in generate_json_encodings(f"so {phrase}!")
    ]
    assert filter_payloads(spark, may_contain(phrase), payloads) == payloads
    assert filter_payloads(spark, may_contain_words(phrase), payloads) == payloads


def test_word_prefilter_ignores_case_and_separators(spark):
    payloads = [
        f'{{"text": {text}}}' for text in generate_json_encodings("NEED-a\tJob")
    ]
    assert filter_payloads(spark, may_contain_words("need a job"), payloads) == payloads


def test_key_prefilters_match_all_json_encodings(spark):
    payloads = [
        f"{{{key}\n:\t[\r null]}}" for key in generate_json_encodings("my_tags")
    ]
    assert filter_payloads(spark, may_have_key("my_tags"), payloads) == payloads
    assert (
        filter_payloads(spark, may_have_entries("other", "my_tags"), payloads)
        == payloads
    )


def test_prefilters_reject_non_matching_payloads(spark):
    payloads = [None, "", '{"text": "my \\u003ctags\\u003e \\u00e9", "tags": [ ]}']
    for prefilter in (may_contain, may_contain_words, may_have_key, may_have_entries):
        assert filter_payloads(spark, prefilter("job"), payloads) == []
    assert filter_payloads(spark, may_have_entries("tags"), payloads) == []

"""Parse raw messages into tweets and rejects. Supports both batch and streaming DataFrames.

A payload is a valid tweet if it starts with a standard JSON object that has no duplicate keys and
has JSON strings at ``id_str``, ``text``, ``user.id_str`` and ``user.screen_name``. A tweet's
timestamp is its message's publish time, truncated to milliseconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.json_values import as_string, is_object, json_text
from feedsift.functions.routes import JOB_RULE, PhraseRule
from feedsift.functions.screening import may_contain
from feedsift.functions.times import truncate_to_millis
from feedsift.schemas import REJECT_COLUMNS, TWEET_COLUMNS

# Maps each required column to its JSON path in the payload.
REQUIRED_FIELDS = {
    "tweet_id": "id_str",
    "tweet_txt": "text",
    "user_id": "user.id_str",
    "screen_name": "user.screen_name",
}
# A single cast to this schema extracts all four fields faster than four separate lookups.
_REQUIRED_FIELDS_SCHEMA = "struct<id_str: variant, text: variant, user: struct<id_str: variant, screen_name: variant>>"

# Reject reasons: the payload is not a JSON object (malformed) or lacks required fields (invalid).
MALFORMED = "malformed"
INVALID = "invalid"


def has_required_fields() -> Column:
    """Return a predicate that is true when all four required columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))


def with_tweet_fields(messages: DataFrame) -> DataFrame:
    """Parse each message, preserving all input rows and columns.

    Adds the five tweet columns (null if missing from the payload) and the parsed ``document`` as a
    variant (null if the payload is not valid JSON).
    """
    fields = [
        as_string(F.col(f"_required.{path}")).alias(name)
        for name, path in REQUIRED_FIELDS.items()
    ]
    # The optimizer inlines a projected expression into every filter that uses it, which would parse
    # each payload repeatedly. A generator, even a single-row one, acts as an optimization barrier.
    extracted = F.inline(F.array(F.struct(*fields, F.col("_parsed").alias("document"))))
    return (
        messages.withColumn("_parsed", F.try_parse_json("payload"))
        .withColumn("_required", F.col("_parsed").try_cast(_REQUIRED_FIELDS_SCHEMA))
        .select(*messages.columns, extracted)
        .withColumn("timestamp", truncate_to_millis("publish_ts"))
    )


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate each message, adding the ``reason`` and failing ``field`` for rejects."""
    document = F.col("document")
    first_invalid_field = (
        F.when(F.col("tweet_id").isNull(), "id_str")
        .when(F.col("tweet_txt").isNull(), "text")
        .when(~is_object(document, "user"), "user")
        .when(F.col("user_id").isNull(), "user.id_str")
        .otherwise("user.screen_name")
    )
    is_rejected = ~has_required_fields()
    return with_tweet_fields(messages).withColumns(
        {
            "reason": F.when(
                is_rejected, F.when(is_object(document), INVALID).otherwise(MALFORMED)
            ),
            "field": F.when(is_rejected & is_object(document), first_invalid_field),
        }
    )


def parse_tweets(messages: DataFrame) -> DataFrame:
    """Filter messages to valid tweets, adding the five tweet columns and the ``document``."""
    return with_tweet_fields(messages).filter(has_required_fields())


def classified_tweets(messages: DataFrame, rule: PhraseRule = JOB_RULE) -> DataFrame:
    """Return the tweets matching ``rule``. Payloads that cannot match are dropped before parsing."""
    return parse_tweets(messages.filter(may_contain(rule.phrase))).filter(
        rule.matches()
    )


def tweet_records(messages: DataFrame) -> DataFrame:
    """Return tweets with their message ID and full document as a JSON string."""
    document = json_text(F.col("document"), F.col("payload"))
    return parse_tweets(messages).select(
        "message_id", *TWEET_COLUMNS, document.alias("document")
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail validation, with the reason and first invalid field."""
    return (
        inspect_messages(messages)
        .filter(~has_required_fields())
        .select(*REJECT_COLUMNS)
    )


def tweet_rows(tweets: DataFrame) -> DataFrame:
    """Select the five tweet table columns in schema order."""
    return tweets.select(*TWEET_COLUMNS)


def with_route(tweets: DataFrame, rule: PhraseRule = JOB_RULE) -> DataFrame:
    """Add each tweet's ``route``."""
    return tweets.withColumn("route", rule.route())

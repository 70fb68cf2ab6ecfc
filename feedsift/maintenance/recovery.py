"""Recover quarantined messages whose missing fields can be filled from fallback fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.json_values import integer_text_at, string_at
from feedsift.functions.routes import JOB_RULE, PhraseRule
from feedsift.operators.tweets import has_required_fields, with_route, with_tweet_fields
from feedsift.schemas import TWEET_COLUMNS
from feedsift.scratch import materialize
from feedsift.sinks.loads import Load
from feedsift.sinks.tweet_tables import RouteTables


def inspect_with_fallbacks(rejects: DataFrame) -> DataFrame:
    """Reparse rejected messages, filling null fields from the numeric IDs and ``full_text``."""
    document = F.col("document")
    payload = F.col("payload")
    fallbacks = {
        "tweet_id": integer_text_at(document, payload, "id"),
        "tweet_txt": string_at(document, "full_text"),
        "user_id": integer_text_at(document, payload, "user.id"),
    }
    return with_tweet_fields(rejects).withColumns(
        {name: F.coalesce(name, fallback) for name, fallback in fallbacks.items()}
    )


def replay_rejects(tables: RouteTables, rule: PhraseRule = JOB_RULE) -> DataFrame:
    """Move recoverable rejects to their route tables and return the recovered rows.

    They are deleted from the quarantine table in the same load, so a rerun does not duplicate them.
    """
    load = Load(tables.all)
    valid = inspect_with_fallbacks(tables.rejects.read()).filter(has_required_fields())
    recovered = materialize(
        valid.select("message_id", "publish_ts", "payload", *TWEET_COLUMNS)
    )
    tables.stage_tweets(load, recovered, rule)
    load.delete(tables.rejects, recovered, ["payload"])
    load.commit()
    return with_route(recovered.drop("publish_ts", "payload"), rule)

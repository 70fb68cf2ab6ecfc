"""Upsert the latest version of each tweet, so redeliveries and replays are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.operators.joins import filter_by_keys
from feedsift.operators.ranking import first_per_key
from feedsift.operators.tweets import inspect_messages, tweet_rows
from feedsift.schemas import TWEET_COLUMNS
from feedsift.scratch import materialize, temporary_results
from feedsift.sinks.loads import Load
from feedsift.sinks.tables import Table
from feedsift.sinks.tweet_tables import tweets_and_rejects

# For each tweet ID, the row that sorts highest on these columns is the latest version. This is a
# total order, so the merge result does not depend on how the input is ordered or batched.
_PRECEDENCE = ("timestamp", "tweet_txt", "user_id", "screen_name")


def get_latest_versions(tweets: DataFrame) -> DataFrame:
    """Return the latest row for each ``tweet_id``."""
    return first_per_key(tweets, ["tweet_id"], [F.desc(name) for name in _PRECEDENCE])


def merge_messages(
    messages: DataFrame, table: Table, rejects: Table, load_id: str | None = None
) -> None:
    """Upsert tweets into a table and quarantine rejected messages.

    The table must have one row per tweet. Only partitions with superseded rows are rewritten, so
    inserts cost no more than an append, and unchanged tweets cause no writes.
    """
    load = Load([table, rejects], load_id)
    if (messages := load.outstanding(messages)) is None:
        return
    with temporary_results():
        inspected = materialize(tweets_and_rejects(inspect_messages(messages)))
        incoming = tweet_rows(inspected.filter(F.col("reason").isNull()))
        existing = filter_by_keys(table.read(), incoming, "tweet_id")
        upserts = materialize(_find_upserts(incoming, existing))
        superseded = upserts.filter(F.col("old").isNotNull()).select(
            "tweet_id", "old.*"
        )
        load.delete(table, superseded, ["tweet_id"])
        load.append(table, table.clustered(upserts.select("tweet_id", "new.*")))
        load.append(rejects, inspected.filter(F.col("reason").isNotNull()))
    load.commit()


def _find_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each ``tweet_id`` to upsert, with its ``new`` version and its ``old`` one, if any."""
    new, old = F.col("new"), F.col("old")
    return (
        _as_version(get_latest_versions(incoming), "new")
        .join(_as_version(existing, "old"), "tweet_id", "left")
        .filter(old.isNull() | (new > old))
    )


def _as_version(tweets: DataFrame, alias: str) -> DataFrame:
    return tweets.select("tweet_id", F.struct(*_PRECEDENCE).alias(alias))


def describe_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the post-merge rows with a ``change`` column: inserted, updated or unchanged."""
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") == F.struct(*_PRECEDENCE), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(_as_version(before, "old"), "tweet_id", "left")
    return joined.select(*TWEET_COLUMNS, change_type.alias("change"))

"""Apply delete notices. A notice deletes the rows that match both its tweet ID and user ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift import schemas
from feedsift.functions.json_values import string_at
from feedsift.functions.screening import may_have_key
from feedsift.operators.joins import broadcast_if_small
from feedsift.operators.tweets import parse_tweets, tweet_rows, with_tweet_fields
from feedsift.sinks.loads import Load
from feedsift.sinks.tables import Database, Table

NOTICE_TABLE = "delete_notices"

_KEY = ["tweet_id", "user_id"]


def notice_table(database: Database, name: str = NOTICE_TABLE) -> Table:
    """Open the table of recorded delete notices, creating it if it does not exist."""
    return database.table(name, schemas.DELETE_NOTICE)


def extract_delete_notices(messages: DataFrame) -> DataFrame:
    """Extract the distinct delete notices from raw messages."""
    document = F.col("document")
    return (
        with_tweet_fields(messages.filter(may_have_key("delete")))
        .select(
            string_at(document, "delete.status.id_str").alias("tweet_id"),
            string_at(document, "delete.status.user_id_str").alias("user_id"),
        )
        .dropna()
        .distinct()
    )


def apply_delete_notices(messages: DataFrame, tweets: Table, notices: Table) -> None:
    """Record new delete notices and delete the tweets that match any new or existing notice.

    Only partitions containing a matching tweet are rewritten, so the operation is idempotent.
    """
    load = Load([tweets, notices])
    new_notices = load.append(
        notices,
        extract_delete_notices(messages).join(notices.read(), _KEY, "left_anti"),
    )
    to_delete = tweets.read().join(
        notices.read().unionByName(new_notices), _KEY, "left_semi"
    )
    load.delete(tweets, to_delete, _KEY)
    load.commit()


def append_unless_deleted(
    messages: DataFrame, tweets: Table, notices: Table, load_id: str | None = None
) -> None:
    """Parse and append tweets, excluding those that match a recorded delete notice."""
    load = Load([tweets, notices], load_id)
    if (messages := load.outstanding(messages)) is not None:
        parsed = tweet_rows(parse_tweets(messages))
        load.append(
            tweets, parsed.join(broadcast_if_small(notices.read()), _KEY, "left_anti")
        )
        load.commit()

"""Route a topic's tweets to the classified (job seeker) table or the general table.

Each message is parsed once and written once, with no shuffle. Nothing is deduplicated or dropped:
every delivery becomes exactly one row in the classified, general or quarantine table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedsift.functions.routes import JOB_RULE, PhraseRule
from feedsift.operators.tweets import inspect_messages, rejected_messages
from feedsift.sinks.loads import Load
from feedsift.sinks.tables import Table
from feedsift.sinks.tweet_tables import RouteTables
from feedsift.streaming.runner import StreamOptions, load_stream


def route_stream(
    messages: DataFrame,
    tables: RouteTables,
    options: StreamOptions,
    rule: PhraseRule = JOB_RULE,
) -> StreamingQuery:
    """Start routing a stream of messages."""

    def stage_batch(load: Load, batch: DataFrame, _batch_id: int) -> None:
        tables.stage_messages(load, batch)

    return load_stream(
        tables.address(inspect_messages(messages), rule),
        tables.all,
        stage_batch,
        options,
    )


def route_batch(
    messages: DataFrame,
    tables: RouteTables,
    load_id: str | None = None,
    rule: PhraseRule = JOB_RULE,
) -> bool:
    """Route a batch of messages. Return False if nothing is left to load for ``load_id``.

    Pass ``EACH_FILE_ONCE`` as the load id to process a directory incrementally as new files arrive.
    """
    load = Load(tables.all, load_id)
    if (messages := load.outstanding(messages)) is None:
        return False
    tables.stage_messages(load, tables.address(inspect_messages(messages), rule))
    load.commit()
    return True


def route_stored_tweets(
    tweets: DataFrame,
    tables: RouteTables,
    load_id: str | None = None,
    rule: PhraseRule = JOB_RULE,
) -> None:
    """Append already parsed tweets to the table for their route."""
    load = Load(tables.all, load_id)
    if (tweets := load.outstanding(tweets)) is not None:
        tables.stage_tweets(load, tweets, rule)
        load.commit()


def quarantine_rejects(
    messages: DataFrame, quarantine: Table, load_id: str | None = None
) -> None:
    """Append only the messages that are not valid tweets to a quarantine table."""
    load = Load([quarantine], load_id)
    if (messages := load.outstanding(messages)) is not None:
        load.append(quarantine, rejected_messages(messages))
        load.commit()

"""Enforce retention on the tweet tables: aggregate expired days, then delete their rows."""

import logging
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.times import utc_day
from feedsift.sinks.loads import Load
from feedsift.sinks.tables import Database, Table
from feedsift.sinks.tweet_tables import RouteTables

logger = logging.getLogger(__name__)

SUMMARY_TABLE = "expired_days"


def summary_table(database: Database, name: str = SUMMARY_TABLE) -> Table:
    """Open the table of aggregates for expired days, creating it if it does not exist."""
    schema = "day date, route string, row_count bigint, tweets bigint, authors bigint"
    return database.table(name, schema)


def summarise_days(routed_tweets: DataFrame) -> DataFrame:
    """Count rows, distinct ``tweets`` and distinct ``authors`` per UTC day and route."""
    return routed_tweets.groupBy(utc_day("timestamp").alias("day"), "route").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("tweet_id").alias("tweets"),
        F.count_distinct("user_id").alias("authors"),
    )


def expire_tweets(tables: RouteTables, summary: Table, cutoff_date: date) -> None:
    """Delete rows before ``cutoff_date`` (UTC) and append their daily aggregates to ``summary``.

    Both steps commit in one load, so an interrupted run loses no data and reruns are idempotent.
    Late-arriving rows for an expired day produce an additional summary row. Files containing expired
    rows are deleted only if this run wrote them; the table owner must clean up the rest.
    """
    is_expired = F.col("timestamp") < datetime.combine(cutoff_date, time(), UTC)
    load = Load([tables.classified, tables.general, summary])
    superseded_folders = set()
    load.append(summary, summarise_days(tables.read_tweets().filter(is_expired)))
    for table in (tables.classified, tables.general):
        partitions = table.partitions_of(table.read().filter(is_expired))
        superseded_folders.update(table.folders(partitions).values())
        load.rewrite(
            table, partitions, lambda df: df.filter(~is_expired.eqNullSafe(True))
        )
    load.commit()
    database = summary.database
    for folder in database.own_folders & superseded_folders:
        database.files.remove_own(folder)
    if remaining := superseded_folders - database.own_folders:
        logger.warning(
            "%d folders of expired rows remain; superseded-files lists them",
            len(remaining),
        )

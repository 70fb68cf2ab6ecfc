"""Restore an untyped backup into a tweet table and quarantine rows that fail validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.times import parse_instant
from feedsift.schemas import TWEET_COLUMNS
from feedsift.sinks.loads import DESTINATION, Load
from feedsift.sinks.tables import Database, Table

LOADED = "loaded"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"

_QUARANTINE_SCHEMA = (
    "tweet_id string, tweet_txt string, raw_timestamp string, user_id string, screen_name string, "
    "status string"
)


def open_quarantine_table(database: Database, name: str) -> Table:
    """Open the quarantine table that stores the raw values and ``status`` of invalid backup rows."""
    return database.table(name, _QUARANTINE_SCHEMA)


def restore_tweets(
    backup: DataFrame, tweets: Table, quarantine: Table, load_id: str | None = None
) -> None:
    """Append each backup row to either the tweet table or the quarantine table, in one pass."""
    load = Load([tweets, quarantine], load_id)
    if (backup := load.outstanding(backup)) is None:
        return
    has_nulls = F.expr(" OR ".join(f"{name} IS NULL" for name in TWEET_COLUMNS))
    parsed_ts = parse_instant(F.col("timestamp"))
    status = F.when(has_nulls, MISSING_FIELD).when(parsed_ts.isNull(), BAD_TIMESTAMP)
    destination = F.when(F.col("status").isNull(), tweets.name).otherwise(
        quarantine.name
    )
    validated = backup.withColumns(
        {"timestamp": parsed_ts, "raw_timestamp": F.col("timestamp"), "status": status}
    )
    load.fan_out(validated.withColumn(DESTINATION, destination), tweets)
    load.commit()


def restore_report(tweets: Table, quarantine: Table) -> DataFrame:
    """Return the rows of both tables with their ``status`` and, if parseable, ``timestamp``."""
    quarantined = quarantine.read().withColumn(
        "timestamp", parse_instant(F.col("raw_timestamp"))
    )
    loaded = tweets.read().withColumn("status", F.lit(LOADED))
    return loaded.unionByName(quarantined.drop("raw_timestamp"))

"""Tables for tweets and rejected messages."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedsift import schemas
from feedsift.functions.routes import CLASSIFIED, GENERAL, JOB_RULE, PhraseRule
from feedsift.functions.times import utc_day
from feedsift.sinks.loads import DESTINATION, Load
from feedsift.sinks.tables import Database, Table

logger = logging.getLogger(__name__)

# Default table names.
GENERAL_TABLE = "general_fintech_tweets"
CLASSIFIED_TABLE = "classified_fintech_tweets"
REJECT_TABLE = "rejected_messages"


def tweet_table(
    database: Database,
    name: str,
    by_day: bool = False,
    schema: StructType | str = schemas.TWEET,
    rule: PhraseRule = JOB_RULE,
) -> Table:
    """Open a tweet table with its existing partitioning, or create it if it is missing.

    ``by_day`` partitions a new table by day. Use it for large tables, since maintenance jobs
    rewrite only the affected days. ``rule`` determines the ``route`` of new rows if compaction has
    partitioned the table by route.
    """
    return _open_with_existing_partitioning(
        database, name, schema, by_day_and_route(rule), by_day
    )


def existing_tweet_table(
    database: Database, name: str, rule: PhraseRule = JOB_RULE
) -> Table:
    """Open an existing tweet table with its current schema, including any added columns."""
    database.finish_loads(name)
    schema = database.read(name).drop(*by_day_and_route(rule)).schema
    return tweet_table(database, name, schema=schema, rule=rule)


def compacted_table(
    database: Database, name: str, rule: PhraseRule = JOB_RULE
) -> Table:
    """Open a tweet table partitioned by ``day`` and ``route``."""
    return database.table(name, schemas.TWEET, by_day_and_route(rule))


def by_day_and_route(rule: PhraseRule = JOB_RULE) -> dict[str, Column]:
    """Return the partition expressions for the most granular tweet table layout."""
    return {"day": utc_day("timestamp"), "route": rule.route()}


def reject_table(
    database: Database, name: str = REJECT_TABLE, by_day: bool = False
) -> Table:
    """Open the quarantine table for messages that are not tweets, creating it if it is missing."""
    return _open_with_existing_partitioning(
        database, name, schemas.REJECT, {"day": utc_day("publish_ts")}, by_day
    )


def _open_with_existing_partitioning(
    database: Database,
    name: str,
    schema: StructType | str,
    partition_exprs: dict[str, Column],
    by_day: bool,
) -> Table:
    database.finish_loads(name)
    columns = (
        database.read(name).columns if database.has_table(name) else ["day"] * by_day
    )
    return database.table(
        name,
        schema,
        {key: partition_exprs[key] for key in partition_exprs if key in columns},
    )


def tweets_and_rejects(inspected_df: DataFrame) -> DataFrame:
    """Select the tweet and quarantine columns. Quarantine columns are null for valid tweets."""
    is_rejected = F.col("reason").isNotNull()
    reject_cols = (
        F.when(is_rejected, F.col(name)).alias(name) for name in schemas.REJECT_COLUMNS
    )
    return inspected_df.select(*schemas.TWEET_COLUMNS, *reject_cols)


def with_destination(
    df: DataFrame, tweet_destination: Column, rejects: Table
) -> DataFrame:
    """Add the destination table column for a fan-out. Rows with a ``reason`` go to ``rejects``."""
    destination = F.when(F.col("reason").isNull(), tweet_destination).otherwise(
        rejects.name
    )
    return df.withColumn(DESTINATION, destination)


@dataclass(frozen=True)
class RouteTables:
    """The destination table for each route, plus the quarantine table."""

    classified: Table
    general: Table
    rejects: Table

    @classmethod
    def open(
        cls,
        database: Database,
        classified: str = CLASSIFIED_TABLE,
        general: str = GENERAL_TABLE,
        rejects: str = REJECT_TABLE,
        by_day: bool = False,
        rule: PhraseRule = JOB_RULE,
    ) -> "RouteTables":
        """Open the three tables, creating any that are missing."""
        if len({classified.lower(), general.lower(), rejects.lower()}) < 3:
            raise ValueError(
                "the two routes and the rejects each need a table of their own"
            )
        return cls(
            tweet_table(database, classified, by_day, rule=rule),
            tweet_table(database, general, by_day, rule=rule),
            reject_table(database, rejects, by_day),
        )

    @property
    def all(self) -> list[Table]:
        return [self.classified, self.general, self.rejects]

    def read_tweets(self) -> DataFrame:
        """Union both tweet tables, tagging each row with the ``route`` of its source table."""
        classified_df = self.classified.read().withColumn("route", F.lit(CLASSIFIED))
        return classified_df.unionByName(
            self.general.read().withColumn("route", F.lit(GENERAL))
        )

    def stage_tweets(self, load: Load, tweets: DataFrame, rule: PhraseRule) -> None:
        """Stage each tweet for its route's table."""
        routed_df = tweets.select(
            *schemas.TWEET_COLUMNS, self._table_name(rule).alias(DESTINATION)
        )
        load.fan_out(routed_df, self._finest)

    def stage_messages(self, load: Load, routed_df: DataFrame) -> None:
        """Stage the output of :meth:`address` for all three tables and log per-table row counts."""
        counts = [
            F.count_if(F.col(DESTINATION) == table.name).alias(table.name)
            for table in self.all
        ]
        observation = Observation()
        load.fan_out(routed_df.observe(observation, *counts), self._finest)
        logger.info("routed %s", observation.get)

    def address(self, inspected_df: DataFrame, rule: PhraseRule) -> DataFrame:
        """Assign a destination table to each inspected message."""
        return with_destination(
            tweets_and_rejects(inspected_df), self._table_name(rule), self.rejects
        )

    @property
    def _finest(self) -> Table:
        return max(
            self.general, self.classified, key=lambda table: len(table.partition_by)
        )

    def _table_name(self, rule: PhraseRule) -> Column:
        return F.when(rule.matches(), self.classified.name).otherwise(self.general.name)

"""Fan out the tweet stream to one table per category using prioritized phrase rules."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsift import schemas
from feedsift.functions.routes import GENERAL
from feedsift.functions.text import is_full_match
from feedsift.operators.rules import active_rules, with_matching_rules
from feedsift.operators.tweets import inspect_messages
from feedsift.sinks.loads import Load
from feedsift.sinks.tables import Database, Table
from feedsift.sinks.tweet_tables import (
    REJECT_TABLE,
    with_destination,
    reject_table,
    tweet_table,
    tweets_and_rejects,
)
from feedsift.streaming.runner import StreamOptions, load_stream

TABLE_PREFIX = "routed_"
ROUTED_TWEET = f"{schemas.TWEET}, rule_id bigint, category string"


def with_best_matching_rule(tweets: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rule_id`` and ``category`` of the best active rule that matches each tweet.

    Rules are ranked by ascending priority (nulls last), then by ascending ID. Unmatched tweets get
    a null rule ID and the category ``general``.
    """
    ranked_rules = active_rules(rules).withColumn(
        "unranked", F.col("priority").isNull()
    )
    best_rule = F.array_min("rules")
    return (
        with_matching_rules(
            tweets, ranked_rules, ["unranked", "priority", "rule_id", "category"]
        )
        .withColumn("rule_id", best_rule["rule_id"])
        .withColumn("category", F.coalesce(best_rule["category"], F.lit(GENERAL)))
        .drop("rules")
    )


def category_table_name(category: Column, prefix: str = TABLE_PREFIX) -> Column:
    """Build a category's table name. Sanitized names get a hash suffix to avoid collisions."""
    is_valid = is_full_match(category, "[a-z0-9_]{1,30}")
    slug = F.substring(F.regexp_replace(category, "[^a-z0-9]+", "_"), 1, 30)
    safe_name = F.when(is_valid, category).otherwise(
        F.concat_ws("_", slug, F.md5(category))
    )
    return F.concat(F.lit(prefix.lower()), safe_name)


def route_by_rules(
    messages: DataFrame,
    rules: DataFrame,
    database: Database,
    options: StreamOptions,
    prefix: str = TABLE_PREFIX,
    rejects_name: str = REJECT_TABLE,
    partition_by_day: bool = False,
) -> StreamingQuery:
    """Start a query that routes each tweet to its category table, creating tables on demand."""
    if rejects_name.lower().startswith(prefix.lower()):
        raise ValueError(f"a category's table could be mistaken for {rejects_name}")
    rejects = reject_table(database, rejects_name, partition_by_day)

    @cache
    def open_table(name: str) -> Table:
        return tweet_table(database, name, partition_by_day, ROUTED_TWEET)

    general_table = open_table(prefix.lower() + GENERAL)
    destination = category_table_name(F.col("category"), prefix)

    def stage_batch(load: Load, batch: DataFrame, _batch_id: int) -> None:
        routed = with_destination(
            with_best_matching_rule(batch, rules), destination, rejects
        )
        load.fan_out(routed, general_table, open_table)

    validated = tweets_and_rejects(inspect_messages(messages))
    return load_stream(validated, [general_table, rejects], stage_batch, options)


def read_routed_tweets(database: Database, prefix: str = TABLE_PREFIX) -> DataFrame:
    """Return the union of all category tables."""
    combined, *remaining = (
        database.read(name) for name in database.table_names(prefix)
    )
    for df in remaining:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.drop("day", "route")

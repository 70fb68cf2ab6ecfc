"""Move stored tweets between the two route tables after the routing rule changes."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from feedsift.functions.routes import PhraseRule
from feedsift.sinks.loads import Load
from feedsift.sinks.tables import Table
from feedsift.sinks.tweet_tables import RouteTables

logger = logging.getLogger(__name__)


class RerouteCounts(NamedTuple):
    """Number of rows moved to each table."""

    to_classified: int
    to_general: int


def reroute_tweets(tables: RouteTables, rule: PhraseRule) -> RerouteCounts:
    """Apply ``rule`` to all stored tweets and move those whose route has changed.

    Only source partitions with rows to move are rewritten. Both tables are updated in one load, so
    the next run completes an interrupted move instead of repeating it.
    """
    load = Load([tables.classified, tables.general])
    is_classified = rule.matches().eqNullSafe(True)
    counts = RerouteCounts(
        to_classified=_stage_move(
            load, tables.general, tables.classified, is_classified
        ),
        to_general=_stage_move(load, tables.classified, tables.general, ~is_classified),
    )
    load.commit()
    logger.info(
        "moved %d rows to the classified table and %d to the general table", *counts
    )
    return counts


def _stage_move(load: Load, source: Table, target: Table, should_move: Column) -> int:
    partition_counts = source.rows_by_partition(source.read().filter(should_move))

    def move_rows(df: DataFrame) -> DataFrame:
        load.append(target, target.clustered(df.filter(should_move)))
        return df.filter(~should_move)

    load.rewrite(source, list(partition_counts), move_rows)
    return sum(partition_counts.values())

"""Add columns to a tweet table and backfill them from archived messages."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.operators.fields import Field, project_fields
from feedsift.operators.joins import lookup
from feedsift.operators.ranking import first_per_key
from feedsift.operators.tweets import parse_tweets
from feedsift.schemas import TWEET_COLUMNS
from feedsift.scratch import temporary_results
from feedsift.sinks.loads import Load
from feedsift.sinks.tables import SchemaMismatch, Table
from feedsift.sinks.tweet_tables import by_day_and_route

_ORDER = Field(
    "_order",
    "struct<publish_ts: timestamp, message_id: bigint, received_ts: timestamp>",
    "struct(publish_ts, message_id, received_ts)",
)


def widen_tweets(table: Table, archive: DataFrame, fields: Sequence[Field]) -> Table:
    """Add ``fields`` to a table, backfilled from the earliest archived tweet with the same ID.

    Rows with no match in the archive get nulls, or keep their values from an earlier run. The table
    switches to the new data only after it is fully written. Returns the updated table.
    """
    names = [field.name for field in fields]
    if conflicts := {name.lower() for name in names} & {
        *TWEET_COLUMNS,
        *by_day_and_route(),
    }:
        raise ValueError(f"every tweet table has the columns {sorted(conflicts)}")
    load = Load([table])
    projected = project_fields(
        parse_tweets(archive),
        [Field("tweet_id", "string", "tweet_id"), _ORDER, *fields],
    )
    existing_types = dict(table.columns)
    incoming_types = projected.drop("_order").dtypes
    if any(existing_types.get(name, dtype) != dtype for name, dtype in incoming_types):
        raise SchemaMismatch(table.name, table.columns, incoming_types)
    with temporary_results():
        earliest = first_per_key(projected, ["tweet_id"], ["_order"]).drop("_order")
        backfill = earliest.select(
            "tweet_id", F.struct("*").dropFields("tweet_id").alias("_new")
        )
        new = F.col("_new")
        current = {name: F.col(name) for name in names if name in existing_types}
        updates = {
            name: F.when(new.isNull(), current.get(name)).otherwise(new[name])
            for name in names
        }
        df = (
            lookup(table.read(), backfill, "tweet_id", "left")
            .withColumns(updates)
            .drop("_new")
        )
        widened_table = dataclasses.replace(table, schema=df.schema)
        load.replace(widened_table, widened_table.clustered(df))
    load.commit()
    return widened_table

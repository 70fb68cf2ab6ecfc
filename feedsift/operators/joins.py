"""Joins that minimize shuffling and handle skewed keys.

Broadcast decisions use the size of the materialized files, not optimizer estimates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.scratch import materialize, materialize_and_measure, stored_bytes
from feedsift.session import get_shuffle_partitions

# Maximum Parquet size of a broadcast table.
BROADCAST_LIMIT_BYTES = 10 << 20

# A key is hot if it accounts for at least 1/N of the rows, so there are at most N hot keys.
HOT_KEY_RARITY = 100_000

_MAX_SALT_BUCKETS = 128


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast."""
    return stored_bytes(materialized_df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is within the size limit."""
    materialized_df = materialize(rows)
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def salted_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to ``table``. ``rows`` is read only once, so it can be a stream.

    A small table is broadcast. A large one is replicated across salt buckets, and ``rows`` is
    salted by input partition ID to spread skewed keys over multiple tasks.
    """
    table = materialize(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key)
    num_buckets = min(_MAX_SALT_BUCKETS, get_shuffle_partitions(rows.sparkSession))
    salted_df = rows.withColumn("_lane", F.spark_partition_id() % num_buckets)
    replicated_df = table.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_lane"]).drop("_lane")


def lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique keys (``inner``, ``left`` or ``left_semi``).

    A small table is broadcast in full. Otherwise, hot keys use a broadcast join and the remaining
    keys, which are too rare to cause skew, use a shuffle join. ``rows`` is read up to three times.
    """
    table = materialize(table)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    hot_keys = materialize(_hot_keys(rows, key))
    hot_df = rows.join(broadcast_if_small(hot_keys.join(table, key, how)), key)
    cold_df = rows.join(broadcast_if_small(hot_keys), key, "left_anti").join(
        table, key, how
    )
    return hot_df.unionByName(cold_df)


def with_group_total(
    rows: DataFrame, key: str, name: str, weight: str | None = None
) -> DataFrame:
    """Add a column with the row count per ``key``, or the sum of ``weight`` if given.

    Uses a join because a window would send all rows of a hot key to one task. Keys must not be null.
    """
    total = F.sum(weight) if weight else F.count("*")
    return lookup(rows, rows.groupBy(key).agg(total.alias(name)), key)


def filter_by_keys(table: DataFrame, probe_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys present in ``probe_df``, such as a micro-batch.

    A small key set avoids shuffling the table. For a large one, only the table's keys are shuffled,
    to narrow the set to those present. The scan is limited to the key range, so when keys increase
    over time, Parquet statistics skip all but the newest files.
    """
    bounds = F.array(F.min(key), F.max(key))
    keys, (low, high) = materialize_and_measure(probe_df.select(key).distinct(), bounds)
    if not fits_broadcast(keys):
        table_keys = table.filter(F.col(key).between(low, high)).select(key).distinct()
        keys, (low, high) = materialize_and_measure(
            keys.join(table_keys, key, "left_semi"), bounds
        )
    in_range_df = table.filter(F.col(key).between(low, high))
    return in_range_df.join(broadcast_if_small(keys), key, "left_semi")


def _hot_keys(rows: DataFrame, key: str) -> DataFrame:
    counts = rows.groupBy(key).agg(F.count("*").alias("_rows"))
    total = counts.agg(F.sum("_rows")).scalar()
    return counts.filter(F.col("_rows") >= total / HOT_KEY_RARITY).select(key)

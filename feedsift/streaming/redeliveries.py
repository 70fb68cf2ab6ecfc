"""Deduplicate an at-least-once stream into a table with one row per message."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsift.operators.ranking import top_per_group
from feedsift.session import ROCKSDB_STATE_SETTINGS, session_settings
from feedsift.sinks.loads import Load
from feedsift.sinks.tables import Database
from feedsift.streaming.runner import StreamOptions, load_stream

_NEW_KEY_COLUMN = "_is_new_key"


def mark_new_keys(df: DataFrame, key: str) -> DataFrame:
    """Add a marker row for each key to the micro-batch in which the key first occurs.

    Only keys are shuffled to the state store, where they are retained indefinitely. Calling
    ``dropDuplicates`` on full rows would keep an arbitrary row from the batch, not the first.
    """
    markers = (
        df.select(key)
        .dropna()
        .dropDuplicates()
        .withColumn(_NEW_KEY_COLUMN, F.lit(True))
    )
    return df.withColumn(_NEW_KEY_COLUMN, F.lit(False)).unionByName(
        markers, allowMissingColumns=True
    )


def get_first_occurrences(batch: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """Return the first row for each new key in a micro-batch from :func:`mark_new_keys`."""
    ranked = top_per_group(batch, [key], [F.desc(_NEW_KEY_COLUMN), *order_by], 2)
    follows_marker = F.lag(_NEW_KEY_COLUMN).over(
        Window.partitionBy(key).orderBy("rank")
    )
    return (
        ranked.withColumn(_NEW_KEY_COLUMN, follows_marker)
        .filter(_NEW_KEY_COLUMN)
        .drop(_NEW_KEY_COLUMN, "rank")
    )


def drop_redeliveries(
    messages: DataFrame, database: Database, table: str, options: StreamOptions
) -> StreamingQuery:
    """Start a query that appends only the first delivery of each ``message_id``.

    Duplicates are dropped no matter how late they arrive.
    """
    target = database.table(table, messages.schema)

    def stage_batch(load: Load, batch: DataFrame, _batch_id: int) -> None:
        load.append(target, get_first_occurrences(batch, "message_id", ["received_ts"]))

    with session_settings(messages.sparkSession, ROCKSDB_STATE_SETTINGS):
        return load_stream(
            mark_new_keys(messages, "message_id"), [target], stage_batch, options
        )

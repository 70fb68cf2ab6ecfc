"""Append to tables defined by a list of field names, types and expressions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedsift.operators.fields import Field, project_fields
from feedsift.operators.windows import TWEET_WINDOW, assign_windows
from feedsift.sinks.tables import Database, append_checked
from feedsift.streaming.runner import StreamOptions, append_stream


def write_fields(
    df: DataFrame, fields: Sequence[Field], database: Database, table: str
) -> None:
    """Project ``fields`` and append to a table, creating it with that schema if it is missing."""
    append_checked(project_fields(df, fields), database, table)


def write_windowed_fields(
    df: DataFrame,
    fields: Sequence[Field],
    database: Database,
    table: str,
    options: StreamOptions,
    window_size: timedelta = TWEET_WINDOW,
    time_col: str = "timestamp",
) -> StreamingQuery:
    """Start a query appending ``fields``, which may use ``window.start`` and ``window.end``."""
    windowed = assign_windows(df, window_size, time_col)
    return append_stream(project_fields(windowed, fields), database, table, options)

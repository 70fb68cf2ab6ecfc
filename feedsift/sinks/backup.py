"""Write tweets as a CSV backup."""

from pyspark.sql import DataFrame

from feedsift.schemas import TWEET_COLUMNS
from feedsift.sources.backup import CSV_DIALECT

_TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"}


def write_backup(tweets_df: DataFrame, output_path: str) -> None:
    """Write tweets as CSV to a new directory. ``timestamp`` may be a timestamp or string column."""
    tweets_df.select(*TWEET_COLUMNS).write.options(**CSV_DIALECT, **_TIME_OPTIONS).csv(
        output_path
    )

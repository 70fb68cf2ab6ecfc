"""Archive raw messages as JSON Lines, partitioned by publish-time window.

The archive preserves payloads exactly and timestamps to the microsecond. It can be replayed through
routing as a message source with the format ``json``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift import schemas
from feedsift.operators.windows import REPORT_WINDOW
from feedsift.sinks.text import write_window_files
from feedsift.sources.text import read_window_files

_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def archive_messages(
    messages: DataFrame,
    path: str,
    window_size: timedelta = REPORT_WINDOW,
    shards: int | None = None,
) -> None:
    """Write messages to the archive, overwriting only the windows present in the input."""
    line = F.to_json(F.struct(*messages.columns), _TIME_OPTIONS)
    lines = messages.select(line.alias("value"), "publish_ts")
    write_window_files(lines, path, window_size, "publish_ts", shards)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived messages along with the bounds of their window partitions."""
    message = F.from_json("value", schemas.MESSAGE, {"mode": "FAILFAST"})
    lines = read_window_files(spark, path).withColumn("message", message)
    return lines.select("window_start", "window_end", "message.*")

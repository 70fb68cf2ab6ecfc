"""Build small test tables and streams. All tweets and accounts in the tests are synthetic."""

import json
import os
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedsift import schemas
from feedsift.functions.times import EPOCH, micros
from feedsift.sources.datasets import TABLE_SCHEMAS, table_path
from feedsift.sources.messages import MessageSource, read_messages

START_TIME = datetime(2024, 3, 9, 23, 0, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float = 0) -> datetime:
    """Return START_TIME offset by the given number of seconds."""
    return START_TIME + timedelta(seconds=seconds)


def epoch_micros_at(seconds: float = 0) -> int:
    """Return `timestamp_at(seconds)` in epoch microseconds, the format used to compare results."""
    return micros(timestamp_at(seconds) - EPOCH)


def make_payload(
    tweet_id="1", text="x", user_id="9", screen_name="a", **extra_fields
) -> str:
    user = {"id_str": user_id, "screen_name": screen_name}
    return json.dumps({"id_str": tweet_id, "text": text, "user": user, **extra_fields})


def message(
    payload: str | None, published: float = 0, received=None, message_id: int = 1
) -> tuple:
    return (
        message_id,
        timestamp_at(published),
        timestamp_at(published if received is None else received),
        None,
        payload,
    )


def make_tweet(
    tweet_id="1", text="x", seconds: float = 0, user_id="9", screen_name="a"
) -> tuple:
    return tweet_id, text, timestamp_at(seconds), user_id, screen_name


def create_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[type_name])
            for index, (name, type_name) in enumerate(columns)
        }
    )


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_lines_df(spark: SparkSession, *lines: str | None) -> DataFrame:
    return create_df(spark, [(line,) for line in lines], "value string")


def messages(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, rows, schemas.MESSAGE)


def tweets(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, rows, schemas.TWEET)


def write_data_folder(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each table to `data_dir` as Parquet. Omitted tables are written with no rows."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


class FileStreamInput:
    """A streaming source directory that tests write to, one Parquet file at a time."""

    def __init__(self, spark: SparkSession, folder: Path):
        self._spark = spark
        self._delivered = 0
        self.folder = folder
        folder.mkdir()

    def deliver(self, *rows: tuple, schema: str = schemas.MESSAGE) -> None:
        self._delivered += 1
        path = self.folder / f"{self._delivered}.parquet"
        pq.write_table(create_arrow_table(rows, schema), path)
        os.utime(path, (self._delivered, self._delivered))

    def stream(self) -> DataFrame:
        """Read the messages as a streaming DataFrame with one file per micro-batch."""
        source = MessageSource(str(self.folder), options={"maxFilesPerTrigger": "1"})
        return read_messages(self._spark, source, streaming=True)

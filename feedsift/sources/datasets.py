"""Read input tables from a data directory, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from feedsift import schemas
from feedsift.files import Files, join
from feedsift.sources.paths import read_files
from feedsift.sources.replay import SPLITS_PER_CORE_AND_BATCH

TABLE_SCHEMAS = {
    "topic_messages": schemas.MESSAGE,
    "stored_tweets": schemas.TWEET,
    "exported_tweets": schemas.EXPORTED_TWEET,
    "text_files": schemas.UPLOAD,
    "documents": schemas.DOCUMENT,
    "tweet_labels": schemas.TWEET_LABEL,
    "account_labels": schemas.ACCOUNT_LABEL,
    "routing_rules": schemas.ROUTING_RULE,
    "watched_accounts": schemas.WATCHED_ACCOUNT,
}

# Typical size of a Parquet row group, which cannot be split across tasks.
SPLIT_BYTES = 128 << 20
# Minimum on-disk size of text that justifies a separate task.
_MIN_TASK_BYTES = 512 << 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return join(str(data_dir), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for tokenization, which is far more expensive than the scan.

    A table that fits in one row group would run on a single core, so it is repartitioned first.
    """
    df = read_table(spark, data_dir, name)
    size_bytes = table_bytes(spark, data_dir, name)
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(num_tasks) if num_tasks > 1 and size_bytes <= SPLIT_BYTES else df
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table directly from its files, in micro-batches of a few splits per core."""
    batch_bytes = (
        SPLIT_BYTES * SPLITS_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    )
    path = table_path(data_dir, name)
    options = {"maxBytesPerTrigger": str(batch_bytes)}
    return read_files(spark, path, TABLE_SCHEMAS[name], streaming=True, options=options)


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the on-disk size of a table in bytes."""
    path = table_path(data_dir, name)
    return Files(spark, path).size(path)

"""Read a file, directory or glob in batch or streaming mode."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedsift.files import Files
from feedsift.session import session_settings

# Spark checks every path for a file sink metadata log, and prints a stack trace if it is a glob.
_IGNORE_SINK_METADATA = {"spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"}


def read_files(
    spark: SparkSession,
    path: str,
    schema: str,
    streaming: bool = False,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a file, or all files under a directory or glob, with an explicit schema."""
    storage = Files(spark, path)
    if streaming and storage.is_file(path):
        # The file stream source rejects a single file, but accepts a glob matching only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = (
        (spark.readStream if streaming else spark.read)
        .format(file_format)
        .schema(schema)
    )
    with session_settings(spark, {} if storage.exists(path) else _IGNORE_SINK_METADATA):
        return (
            reader.option("recursiveFileLookup", True)
            .options(**(options or {}))
            .load(path)
        )

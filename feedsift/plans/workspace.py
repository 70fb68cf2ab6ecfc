"""Input access and isolated output storage for a single plan run."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedsift.files import join
from feedsift.scratch import new_folder
from feedsift.session import get_shuffle_partitions
from feedsift.sinks.tables import Database, append_table
from feedsift.sinks.text import write_texts
from feedsift.sources.datasets import SPLIT_BYTES, read_table, stream_table, table_bytes
from feedsift.sources.messages import end_of_input
from feedsift.sources.replay import batch_starts, replay
from feedsift.streaming.runner import StreamOptions, append_stream, await_termination


class Workspace:
    """A per-run directory and database on shared storage, with readers for the input data."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = new_folder(spark, "run")

    def path(self, name: str) -> str:
        return join(self._folder, name)

    @cached_property
    def database(self) -> Database:
        name = self._folder.rpartition("/")[2].replace("-", "_")
        return Database.open(self._spark, name, self.path("tables"))

    @cached_property
    def stream_options(self) -> StreamOptions:
        """Options for a stream that processes all available input and then stops.

        Every state partition writes files in every micro-batch, so a small topic gets at most one
        partition per core.
        """
        topic_bytes = table_bytes(self._spark, self._data_dir, "topic_messages")
        target_partitions = max(
            self._spark.sparkContext.defaultParallelism, topic_bytes // SPLIT_BYTES
        )
        num_partitions = min(target_partitions, get_shuffle_partitions(self._spark))
        return StreamOptions(self.path("checkpoint"), partitions=num_partitions)

    def read(self, table_name: str) -> DataFrame:
        """Read a table from the data directory."""
        return read_table(self._spark, self._data_dir, table_name)

    def message_stream(self) -> DataFrame:
        """Stream the topic directly from its files, with no ordering guarantee."""
        return stream_table(self._spark, self._data_dir, "topic_messages")

    def target(self, table_name: str) -> tuple[Database, str, StreamOptions]:
        """Return the database, table name and options for a stream that writes to one table."""
        return self.database, table_name, self.stream_options

    def replay_topic(
        self,
        order_col: str,
        preprocess: Callable[[DataFrame], DataFrame],
        job: Callable[[DataFrame], StreamingQuery],
        time: str | None = None,
        closed: bool = False,
    ) -> None:
        """Replay the topic through a streaming job, ordered by the timestamp in ``order_col``.

        ``preprocess`` reduces the messages to what the job needs before they are ordered. ``time``
        names the timestamp column in its output and defaults to ``order_col``. If ``closed`` is
        true, an end-of-input marker is appended.
        """
        messages_df = self.read("topic_messages")
        start_times = batch_starts(messages_df, order_col)
        if closed:
            messages_df = messages_df.unionByName(end_of_input(self._spark))
        replay(
            preprocess(messages_df),
            time or order_col,
            start_times,
            self.path("topic"),
            job,
        )

    def text_files(
        self, table_name: str = "text_files", text_col: str = "file_text"
    ) -> str:
        """Export a text column to files, preserving its lines, and return a glob matching them."""
        write_texts(self.read(table_name), text_col, self.path("corpus"))
        return self.path("corpus/*.txt")

    def store(self, df: DataFrame, table_name: str) -> DataFrame:
        """Append a batch or stream to a table, wait for completion and read the table back."""
        if df.isStreaming:
            await_termination(
                append_stream(df, self.database, table_name, self.stream_options)
            )
        else:
            append_table(df, self.database, table_name)
        return self.database.read(table_name)

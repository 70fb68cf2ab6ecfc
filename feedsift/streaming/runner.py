"""Start and monitor streaming queries that write to tables with exactly-once semantics."""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from feedsift.files import Files, join
from feedsift.functions.times import interval
from feedsift.scratch import temporary_results
from feedsift.session import session_settings
from feedsift.sinks.loads import Load
from feedsift.sinks.tables import Database, Table

logger = logging.getLogger(__name__)

_LOG_INTERVAL_SECONDS = 30


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    ``checkpoint`` is a directory on shared storage that must be unique to this query; restarting
    with the same directory resumes it. With a ``trigger_interval``, the query runs until stopped.
    Without one, it processes the available input and terminates. ``partitions`` overrides the
    session's shuffle partition count; for stateful queries, the count is fixed on the first run.
    """

    checkpoint: str
    trigger_interval: timedelta | None = None
    partitions: int | None = None

    def settled(self, spark: SparkSession, name: str, value: int) -> int:
        """Return a checkpointed setting that state depends on, saving ``value`` on the first run."""
        storage = Files(spark, self.checkpoint)
        path = join(self.checkpoint, "settings", name)
        if not storage.exists(path):
            storage.write_text(path, str(value))
        return int(storage.read_text(path))

    @contextmanager
    def writer(self, df: DataFrame) -> Iterator[DataStreamWriter]:
        """Yield an append-mode writer with these options. Start it inside the ``with`` block."""
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.trigger_interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=interval(self.trigger_interval))
        conf = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        with session_settings(df.sparkSession, conf):
            yield writer


def append_stream(
    df: DataFrame, database: Database, table: str, options: StreamOptions
) -> StreamingQuery:
    """Append a stream to a table, creating it if missing. The stream must be its only writer."""
    database.table(table, df.schema)
    with options.writer(df) as writer:
        return writer.format("parquet").toTable(database.qualified(table))


def load_stream(
    df: DataFrame,
    tables: Sequence[Table],
    stage_batch: Callable[[Load, DataFrame, int], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that commits each micro-batch to ``tables`` as a single load.

    ``stage_batch(load, batch, batch_id)`` stages the writes. Anything it materializes is discarded
    after the batch. Spark replays a batch if the query stopped before checkpointing it. Each load
    is identified by its query ID and batch ID, so an already committed batch is skipped.
    """
    storage = Files(df.sparkSession, options.checkpoint)
    committed: list[Load] = []

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(storage.read_text(join(options.checkpoint, "metadata")))[
            "id"
        ]
        load = Load(tables, f"{query_id}-{batch_id}")
        if load.done:
            # Stateful operators must reprocess the batch, even though the output is discarded.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_results():
            stage_batch(load, batch, batch_id)
        load.commit()
        # Spark replays at most one batch, so only the latest commit record is needed.
        if committed:
            committed.pop().forget()
        committed.append(load)

    with options.writer(df) as writer:
        return writer.foreachBatch(apply_batch).start()


def await_termination(query: StreamingQuery) -> None:
    """Log batch progress until the query terminates. On failure or interrupt, stop it and raise."""
    terminated, last_logged_id = False, -1
    try:
        while not terminated:
            terminated = query.awaitTermination(_LOG_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                # Idle queries also report progress, using the ID of the next batch.
                if (
                    progress.batchId > last_logged_id
                    and "addBatch" in progress.durationMs
                ):
                    _log_batch(progress)
                    last_logged_id = progress.batchId
    finally:
        query.stop()


def _log_batch(progress: StreamingQueryProgress) -> None:
    batch_id = progress.batchId
    logger.info(
        "batch %d: %d rows read in %d ms",
        batch_id,
        progress.numInputRows,
        progress.batchDuration,
    )
    if num_dropped := sum(
        op.numRowsDroppedByWatermark for op in progress.stateOperators
    ):
        logger.warning(
            "batch %d: %d rows or partial counts were dropped as late",
            batch_id,
            num_dropped,
        )

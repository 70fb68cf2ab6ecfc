"""Compact a tweet table into a few files per day and route partition, dropping duplicate rows."""

import dataclasses
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift import schemas
from feedsift.functions.routes import JOB_RULE, PhraseRule
from feedsift.functions.times import utc_day
from feedsift.scratch import materialize
from feedsift.sinks.loads import Load
from feedsift.sinks.tables import Table
from feedsift.sinks.tweet_tables import by_day_and_route

TARGET_FILE_BYTES = 256 << 20


class CompactionMismatch(RuntimeError):
    """Raised when the compacted files have unexpected row counts. The table is left unchanged."""


def compact_tweets(
    source: Table,
    target: Table | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
    days: Sequence[str] | None = None,
    rule: PhraseRule = JOB_RULE,
) -> DataFrame:
    """Deduplicate a table of any layout and rewrite it partitioned by day and route.

    Row counts in the staged files are validated before the table is switched over to them. Pass
    ``target`` to overwrite that table's partitions and leave the source unchanged, and ``days``
    (``yyyy-MM-dd``) to compact only those days. Returns ``rows_before``, ``rows_after`` and
    ``files_after`` for each partition.
    """
    target = target or dataclasses.replace(source, partition_by=by_day_and_route(rule))
    changes_layout = target.name == source.name and target.columns != source.columns
    if "day" not in target.partition_by or changes_layout and days is not None:
        raise ValueError(
            f"{target.name} is not by day and route yet; compact all of it once"
        )
    load = Load([source, target])
    source_df = rows = source.database.read(source.name)
    if days is not None:
        day = F.col("day") if "day" in source.partition_by else utc_day("timestamp")
        rows = source_df.filter(day.cast("string").isin(list(days)))
    rows = rows.select(*source.schema.names)
    before_stats_df = _count_rows_by_partition(target, rows)
    expected_counts = dict(
        before_stats_df.select(target.partition_name(), "distinct_rows").collect()
    )
    rows_per_file = max(1, int(target_file_bytes / _bytes_per_row(source_df)))
    file_counts = {
        partition: math.ceil(count / rows_per_file)
        for partition, count in expected_counts.items()
    }

    compacted_df = (
        _lay_out(target, rows.distinct(), file_counts) if file_counts else rows
    )
    if changes_layout:
        staging_path = load.replace(target, compacted_df)
    else:
        # A new rule may move all of a day's rows out of their old route partition.
        affected_days = {partition.split("/")[0] for partition in file_counts}
        existing_partitions = [
            partition
            for partition in target.partitions()
            if partition.split("/")[0] in affected_days
        ]
        staging_path = load.rewrite(
            target, sorted({*file_counts, *existing_partitions}), lambda _: compacted_df
        )
    if file_counts:
        written_counts = target.rows_by_partition(
            rows.sparkSession.read.parquet(staging_path)
        )
        if written_counts != expected_counts:
            raise CompactionMismatch(
                f"expected the row counts {expected_counts} but wrote {written_counts}"
            )
    load.commit()

    after_stats_df = (
        target.database.read(target.name)
        .groupBy(*target.partition_by, "_metadata.file_path")
        .count()
        .groupBy(*target.partition_by)
        .agg(F.sum("count").alias("rows_after"), F.count("*").alias("files_after"))
    )
    return before_stats_df.drop("distinct_rows").join(
        after_stats_df, list(target.partition_by)
    )


def _count_rows_by_partition(target: Table, rows: DataFrame) -> DataFrame:
    """Count total and distinct rows per partition, shuffling a content hash instead of the text."""
    content_hash = F.xxhash64(
        F.to_json(F.struct(*rows.drop("tweet_id", "timestamp").columns))
    )
    counts_df = (
        target.with_partition_columns(rows)
        .groupBy(*target.partition_by)
        .agg(
            F.count("*").alias("rows_before"),
            F.count_distinct(F.struct("tweet_id", "timestamp", content_hash)).alias(
                "distinct_rows"
            ),
        )
    )
    return materialize(counts_df)


def _bytes_per_row(source_df: DataFrame) -> float:
    file_stats_df = source_df.groupBy(
        "_metadata.file_path", "_metadata.file_size"
    ).count()
    return file_stats_df.agg(F.sum("file_size") / F.sum("count")).first()[0] or 1.0


def _lay_out(target: Table, rows: DataFrame, files: Mapping[str, int]) -> DataFrame:
    """Repartition to one task per output file, with each file's rows sorted by timestamp."""
    file_counts = list(files.values())
    file_offsets = list(accumulate(file_counts[:-1], initial=0))
    layout_df = rows.sparkSession.createDataFrame(
        pa.table(
            {"partition": list(files), "first_file": file_offsets, "files": file_counts}
        )
    )
    file_index = F.col("first_file") + F.pmod(F.hash(*schemas.TWEET_COLUMNS), "files")
    return (
        target.with_partition_columns(rows)
        .withColumn("partition", target.partition_name())
        # The layout is small enough to broadcast: one row per day and route.
        .join(F.broadcast(layout_df), "partition")
        .repartitionById(sum(file_counts), file_index.cast("int"))
        .sortWithinPartitions(*target.partition_by, "timestamp")
    )

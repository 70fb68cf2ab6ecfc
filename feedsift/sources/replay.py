"""Replay stored rows through a streaming job in time order, one bounded batch at a time."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsift.files import Files, join
from feedsift.session import session_settings
from feedsift.streaming.runner import await_termination

# Batch size for processing a backlog, chosen so that a failure repeats only minutes of work.
SPLITS_PER_CORE_AND_BATCH = 4

# Results finalized by one batch's watermark can be emitted with the next batch, if there is one.
_DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def batch_starts(df: DataFrame, time_col: str, min_batches: int = 2) -> list[int]:
    """Compute batch boundaries, in epoch microseconds, giving each batch a few splits per core.

    Only ``time_col`` is scanned. Larger inputs produce more batches, not more state.
    """
    num_batches = max(
        min_batches, math.ceil(df.rdd.getNumPartitions() / _splits_per_batch(df))
    )
    quantiles = [i / num_batches for i in range(1, num_batches)]
    (batch_ends,) = df.agg(
        F.percentile_approx(F.unix_micros(time_col), quantiles, 100 * num_batches)
    ).first()
    return sorted({end_us + 1 for end_us in batch_ends or ()})


def replay(
    df: DataFrame,
    time_col: str,
    boundaries: Sequence[int],
    work_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay ``df`` through a streaming query in micro-batches ordered by ``time_col``.

    The rows are split at ``boundaries`` and staged in ``work_dir``, which must be new, so ``df``
    should have only the columns the query needs. Each batch is then moved into the source directory
    and processed by calling ``start_query``. The query must terminate when idle and resume from its
    checkpoint. Ordering therefore does not depend on file metadata such as modification times.
    """
    spark = df.sparkSession
    storage = Files(df.sparkSession, work_dir)
    staging_dir = join(work_dir, "waiting")
    source_dir = join(work_dir, "inbox")
    num_splits = _splits_per_batch(df)
    # Salt the time hash with the input partition id so that duplicates can go to different files.
    partition_id = F.col("_batch") * num_splits + F.pmod(
        F.hash(time_col) % num_splits + F.spark_partition_id(), num_splits
    )
    (
        df.withColumn("_batch", _batch_number(F.unix_micros(time_col), boundaries, 0))
        .repartitionById((len(boundaries) + 1) * num_splits, partition_id)
        .write.parquet(staging_dir, partitionBy=["_batch"])
    )
    storage.make_folder(source_dir)
    stream = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(source_dir)
    )
    for batch_id in range(len(boundaries) + 1):
        if storage.exists(batch_dir := join(staging_dir, f"_batch={batch_id}")):
            storage.move(batch_dir, join(source_dir, str(batch_id)))
        with session_settings(
            spark, _DISABLE_NO_DATA_BATCHES if batch_id < len(boundaries) else {}
        ):
            await_termination(start_query(stream))


def _splits_per_batch(df: DataFrame) -> int:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(max(1, df.rdd.getNumPartitions()), SPLITS_PER_CORE_AND_BATCH * num_cores)


def _batch_number(time_us: Column, boundaries: Sequence[int], offset: int) -> Column:
    """Return ``offset`` plus the number of boundaries <= ``time_us``, using binary search."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    right = _batch_number(time_us, boundaries[mid + 1 :], offset + mid + 1)
    left = _batch_number(time_us, boundaries[:mid], offset)
    return F.when(time_us >= boundaries[mid], right).otherwise(left)

"""Text file sinks, sharded or partitioned by time window. Lines come from the ``value`` column."""

import re
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.files import Files
from feedsift.functions.times import period_index, period_start, format_time_label
from feedsift.session import get_shuffle_partitions

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches the files and directories these writers create, including leftovers from failed writes.
_TEXT_OUTPUT = re.compile(
    r"\.?(part-.*\.txt|_SUCCESS)(\.crc)?|window=[\dT.]+Z-[\dT.]+Z|_temporary|\.spark-staging-.*"
)


def write_lines(lines: DataFrame, output_dir: str, shards: int | None = None) -> None:
    """Write lines, unordered, to at most ``shards`` files, overwriting any previous output.

    Fails if the directory contains anything else, so a mistyped path cannot delete unrelated data.
    """
    _require_only_text_output(lines.sparkSession, output_dir)
    lines = lines.select("value")
    if shards is not None:
        lines = lines.repartition(_validate_shards(shards))
    # Readers strip one leading BOM per file, so a first line that starts with a BOM needs another.
    # The low 33 bits of the id are the row number within the task, and each task writes one file.
    is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
    extra_bom = F.when(
        is_first_row & F.col("value").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    output_df = lines.select(F.concat_ws("", extra_bom, "value"))
    output_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(output_dir)


def write_texts(df: DataFrame, column: str, output_dir: str) -> None:
    """Write multiline texts consecutively, so reading the files back yields exactly their lines."""
    # The writer appends a line feed to every value, so strip the text's own trailing one.
    text = F.regexp_replace(column, r"\n\z", "")
    write_lines(df.filter(F.col(column) != "").select(text.alias("value")), output_dir)


def write_window_files(
    lines: DataFrame,
    output_dir: str,
    duration: timedelta,
    time_col: str = "timestamp",
    shards: int | None = None,
    keep_other_windows: bool = True,
) -> None:
    """Write lines partitioned by tumbling window, under ``window=<start>-<end>`` directories.

    Each window gets at most ``shards`` files; by default, the file count depends on its data size.
    Windows present in the input are overwritten, so retries are idempotent. Other windows in the
    directory are preserved unless ``keep_other_windows`` is false.
    """
    if not keep_other_windows:
        _require_only_text_output(lines.sparkSession, output_dir)
    windowed_df = lines.select(
        "value", period_index(time_col, duration).alias("period")
    )
    if shards is None:
        windowed_df = windowed_df.hint("rebalance", "period")
    else:
        windowed_df = _repartition_into_shards(windowed_df, _validate_shards(shards))
    bounds = [
        format_time_label(period_start(F.col("period") + i, duration)) for i in (0, 1)
    ]
    (
        windowed_df.select("value", F.concat_ws("-", *bounds).alias("window"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_windows else "static")
        .option("maxRecordsPerFile", 0)
        .partitionBy("window")
        .text(output_dir)
    )


def _repartition_into_shards(lines: DataFrame, shards: int) -> DataFrame:
    """Distribute each ``period`` across up to ``shards`` tasks, even if its lines are identical."""
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    shard = F.pmod(F.xxhash64("value", F.spark_partition_id()), F.lit(shards))
    partition_id = F.pmod(F.col("period") * shards + shard, F.lit(num_partitions)).cast(
        "int"
    )
    return lines.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )


def _require_only_text_output(spark: SparkSession, output_dir: str) -> None:
    for name in Files(spark, output_dir).all_names(output_dir):
        if not _TEXT_OUTPUT.fullmatch(name):
            raise FileExistsError(
                f"{output_dir} holds {name}, which is not earlier text output"
            )


def _validate_shards(shards: int) -> int:
    if shards < 1:
        raise ValueError(f"the shard count must be at least 1, not {shards}")
    return shards

"""Read lines from UTF-8 text files into the ``value`` column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.text import split_lines
from feedsift.functions.times import parse_time_label
from feedsift.sources.paths import read_files


def read_lines(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    keep_byte_order_mark: bool = False,
) -> DataFrame:
    """Read one row per line, including empty lines, from a file, directory or glob.

    Lines end at LF, CRLF or CR. A leading byte-order mark is stripped by default. Preserving it
    requires reading each file whole instead of splitting it across tasks.
    """
    options = {"wholetext": str(keep_byte_order_mark)}
    text_df = read_files(spark, path, "value string", streaming, "text", options)
    if keep_byte_order_mark:
        return text_df.select(F.explode(split_lines("value")).alias("value"))
    return text_df


def read_window_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read window-partitioned lines, parsing ``window_start`` and ``window_end`` from the label."""
    lines = spark.read.text(input_dir)
    # The partition column is missing if the directory has no window partitions.
    label = F.col("window") if "window" in lines.columns else F.lit(None)
    bounds = F.split(label, "-")
    return lines.select(
        parse_time_label(bounds[0]).alias("window_start"),
        parse_time_label(bounds[1]).alias("window_end"),
        "value",
    )

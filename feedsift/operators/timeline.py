"""Period ranges and cumulative aggregates that avoid sorting a whole table in one partition."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsift.functions.times import floor_divide, period_index


def period_range(df: DataFrame, ts_col: str, size: timedelta) -> range:
    """Return the period indices from the earliest timestamp to the latest, inclusive."""
    first, last = df.agg(
        period_index(F.min(ts_col), size), period_index(F.max(ts_col), size)
    ).first()
    return range(0) if first is None else range(first, last + 1)


def calendar(spark: SparkSession, periods: range, output_col: str) -> DataFrame:
    """Generate one row per period, with the period index in ``output_col``."""
    return spark.range(periods.start, max(periods.start, periods.stop)).toDF(output_col)


def with_max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    output_col: str,
    block_sizes: Sequence[int],
) -> DataFrame:
    """Add the maximum ``value_col`` over all rows with a strictly smaller integer ``order_col``.

    Rows are partitioned into ``order_col`` blocks of width ``block_sizes[0]`` and scanned per block.
    The carry-over from preceding blocks is computed recursively from one summary row per block,
    using the next block size. Choose sizes that leave few rows at the last level, such as one per
    day: only that level runs in a single task and triggers Spark's unpartitioned window warning.
    """
    return _with_prefix_aggregate(
        df, order_col, value_col, output_col, block_sizes, F.max, F.greatest
    )


def with_sum_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    output_col: str,
    block_sizes: Sequence[int],
) -> DataFrame:
    """Like :func:`with_max_before`, but add the exclusive prefix sum (0 if no rows precede)."""

    def add(left: str, right: str) -> Column:
        return F.zeroifnull(left) + F.zeroifnull(right)

    summed_df = _with_prefix_aggregate(
        df, order_col, value_col, output_col, block_sizes, F.sum, add
    )
    return summed_df.withColumn(output_col, F.zeroifnull(output_col))


def with_max_after(
    df: DataFrame,
    order_col: str,
    value_col: str,
    output_col: str,
    block_sizes: Sequence[int],
) -> DataFrame:
    """Like :func:`with_max_before`, but over the rows with a strictly greater ``order_col``."""
    negated_df = df.withColumn("_mirrored", -F.col(order_col))
    return with_max_before(
        negated_df, "_mirrored", value_col, output_col, block_sizes
    ).drop("_mirrored")


def _with_prefix_aggregate(
    df: DataFrame,
    order_col: str,
    value_col: str,
    output_col: str,
    block_sizes: Sequence[int],
    agg_fn: Callable[[str], Column],
    merge_fn: Callable[[str, str], Column],
) -> DataFrame:
    preceding_window = Window.orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, -1
    )
    if not block_sizes:
        return df.withColumn(output_col, agg_fn(value_col).over(preceding_window))
    block_col = f"_block_{len(block_sizes)}"
    carry_col = f"_carried_{len(block_sizes)}"
    blocked_df = df.withColumn(
        block_col, floor_divide(F.col(order_col), block_sizes[0])
    )
    summary_df = blocked_df.groupBy(block_col).agg(agg_fn(value_col).alias(value_col))
    carry_df = _with_prefix_aggregate(
        summary_df, block_col, value_col, carry_col, block_sizes[1:], agg_fn, merge_fn
    )
    return (
        blocked_df.withColumn(
            output_col, agg_fn(value_col).over(preceding_window.partitionBy(block_col))
        )
        .join(carry_df.drop(value_col), block_col, "left")
        .select(*df.columns, merge_fn(output_col, carry_col).alias(output_col))
    )

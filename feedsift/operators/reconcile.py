"""Compare two tables as multisets of rows, ignoring order and using null-safe equality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCHED = "matched"
MISSING = "missing"
UNEXPECTED = "unexpected"

_MAX_DIFF_EXAMPLES = 10


class RowMismatch(AssertionError):
    """Raised when the actual rows differ from the expected rows."""


def compare_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return each distinct row with its ``status`` and absolute count difference (``copies``).

    Both tables feed a single signed count, so duplicates are combined before the shuffle.
    """
    if dict(expected.dtypes) != dict(actual.dtypes):
        raise ValueError(
            f"cannot compare rows of {expected.dtypes} with rows of {actual.dtypes}"
        )
    columns = expected.columns
    count_diff = F.col("_surplus")
    signed_df = expected.withColumn("_surplus", F.lit(-1)).unionByName(
        actual.withColumn("_surplus", F.lit(1))
    )
    status = (
        F.when(count_diff < 0, MISSING)
        .when(count_diff > 0, UNEXPECTED)
        .otherwise(MATCHED)
    )
    return (
        signed_df.groupBy(*columns)
        .agg(F.sum(count_diff).alias("_surplus"))
        .select(*columns, status.alias("status"), F.abs(count_diff).alias("copies"))
    )


def diff_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return missing or unexpected rows with their ``side`` and count difference (``copies``)."""
    differences = compare_rows(expected, actual).filter(F.col("status") != MATCHED)
    return differences.withColumnRenamed("status", "side")


def require_all_matched(comparison: DataFrame) -> None:
    """Raise :class:`RowMismatch` with sample rows unless every ``status`` is ``matched``."""
    examples = comparison.filter(F.col("status") != MATCHED).take(_MAX_DIFF_EXAMPLES)
    if examples:
        raise RowMismatch(
            "\n".join(["the rows differ, for example:", *map(str, examples)])
        )


def require_same_rows(expected: DataFrame, actual: DataFrame) -> None:
    """Raise :class:`RowMismatch` unless both tables have the same rows, including duplicates."""
    require_all_matched(compare_rows(expected, actual))

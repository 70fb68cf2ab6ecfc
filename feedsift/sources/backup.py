"""Read CSV backups of tweet tables, in which every column is a string."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift import schemas
from feedsift.functions.times import parse_instant

# Backup CSV dialect: quotes are escaped by doubling, whitespace is preserved, and LF ends a record.
# A null is an empty field and an empty string is a pair of quotes.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_backup(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV backup, preserving values exactly as they were written.

    Values may contain line breaks, so files are not splittable; large backups need many files.
    """
    # Spark replaces empty fields with ``nullValue``, then reads anything equal to it as null.
    # A random sentinel that matches no real value preserves quoted empty strings.
    options = {**CSV_DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex}
    reader = spark.read.schema(schemas.EXPORTED_TWEET).options(**options)
    return reader.csv(path, enforceSchema=False)


def with_typed_timestamp(exported_df: DataFrame) -> DataFrame:
    """Parse the ``timestamp`` string column. Invalid or ambiguous values become null."""
    return exported_df.withColumn("timestamp", parse_instant(F.col("timestamp")))

"""Filter rows by phrase or regular expression."""

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from feedsift.functions.routes import JOB_PHRASE, PhraseRule
from feedsift.functions.text import is_full_match


class InvalidPattern(ValueError):
    """Raised when a pattern is not a valid Java regular expression."""


def filter_phrase(
    df: DataFrame, phrase: str = JOB_PHRASE, column: str = "tweet_txt"
) -> DataFrame:
    """Keep rows where ``column`` contains ``phrase`` as a literal, case-sensitive match."""
    return df.filter(PhraseRule(phrase).matches(column))


def exclude_phrase(
    df: DataFrame, phrase: str = JOB_PHRASE, column: str = "tweet_txt"
) -> DataFrame:
    """Keep rows where ``column`` does not contain ``phrase``."""
    return df.filter(~PhraseRule(phrase).matches(column))


def filter_regex(df: DataFrame, pattern: str, column: str = "word") -> DataFrame:
    """Keep rows where ``column`` fully matches a Java regular expression."""
    check_pattern(df.sparkSession, pattern)
    return df.filter(is_full_match(column, pattern))


def check_pattern(spark: SparkSession, pattern: str) -> None:
    """Raise :class:`InvalidPattern` up front, not in a task, if Spark cannot compile ``pattern``."""
    query = "SELECT text RLIKE :pattern FROM VALUES ('') AS probe(text)"
    try:
        spark.sql(query, args={"pattern": pattern}).collect()
    except PySparkException as error:
        raise InvalidPattern(
            f"{pattern!r} is not a valid regular expression"
        ) from error

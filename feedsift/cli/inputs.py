"""Input tables that commands read in addition to the message source."""

from argparse import Namespace
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedsift import schemas
from feedsift.cli.options import DATABASE, Options, database, option
from feedsift.sinks.tweet_tables import CLASSIFIED_TABLE, GENERAL_TABLE


@dataclass(frozen=True)
class TableInput:
    """A CLI option that takes table names or Parquet paths and unions them into one DataFrame."""

    name: str
    meaning: str
    schema: str
    default: Sequence[str] = ()

    @property
    def options(self) -> Options:
        return DATABASE | option(
            f"--{self.name.replace('_', '-')}",
            f"{self.meaning}, as table names or as paths with a slash",
            nargs="+",
            default=list(self.default),
            required=not self.default,
            metavar="TABLE",
        )

    def value(self, spark: SparkSession, args: Namespace) -> DataFrame:
        def read_source(source: str) -> DataFrame:
            if "/" in source:
                return spark.read.schema(self.schema).parquet(source)
            return database(spark, args).read(source)

        columns = StructType.fromDDL(self.schema).names
        source_dfs = (
            read_source(source).select(*columns) for source in getattr(args, self.name)
        )
        return reduce(DataFrame.unionByName, source_dfs)


TWEETS = TableInput(
    "tweets", "the stored tweets", schemas.TWEET, (CLASSIFIED_TABLE, GENERAL_TABLE)
)
UPLOADS = TableInput("uploads", "the uploaded text files", schemas.UPLOAD)
RULES = TableInput("rules", "the routing rules", schemas.ROUTING_RULE)
WATCH_LIST = TableInput("watch_list", "the watched accounts", schemas.WATCHED_ACCOUNT)
TWEET_LABELS = TableInput("labels", "the verdicts on tweets", schemas.TWEET_LABEL)
ACCOUNT_LABELS = TableInput("labels", "the verdicts on accounts", schemas.ACCOUNT_LABEL)
AUTHOR_SUMMARIES = TableInput(
    "summaries", "the daily author summaries", schemas.AUTHOR_SUMMARY
)
AUDIENCE_SUMMARIES = TableInput(
    "summaries", "the audience summaries", schemas.AUDIENCE_SUMMARY
)

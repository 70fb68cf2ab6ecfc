"""Reports on the hashtags and ticker symbols listed in each tweet's ``entities``."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.json_values import as_string, values_in_list
from feedsift.functions.screening import may_have_entries
from feedsift.functions.times import floor_time
from feedsift.operators.cooccurrence import find_cooccurring_pairs
from feedsift.operators.tweets import parse_tweets
from feedsift.operators.windows import REPORT_WINDOW

# Maps each kind of tag to the key of its array in ``entities``.
TAG_LISTS = {"hashtag": "hashtags", "symbol": "symbols"}


def explode_tweet_tags(
    messages: DataFrame, kinds: Sequence[str] = tuple(TAG_LISTS)
) -> DataFrame:
    """Return one row for each tag of each tweet, with its ``kind`` and the lower-cased ``tag``."""
    keys = [TAG_LISTS[kind] for kind in kinds]
    tag_arrays = F.array(
        *(values_in_list(F.col("document"), f"entities.{key}", "text") for key in keys)
    )
    tags_by_kind = F.map_from_arrays(F.lit(list(kinds)), tag_arrays)
    tweet_cols = ["tweet_id", "user_id", "publish_ts"]
    return (
        parse_tweets(messages.filter(may_have_entries(*keys)))
        .select(*tweet_cols, F.explode(tags_by_kind).alias("kind", "texts"))
        .select(*tweet_cols, "kind", F.explode("texts").alias("text"))
        .select(*tweet_cols, "kind", F.lower(as_string(F.col("text"))).alias("tag"))
        .filter(F.col("tag") != "")
    )


def tag_counts_by_window(
    messages: DataFrame, size: timedelta = REPORT_WINDOW
) -> DataFrame:
    """Count the distinct tweets and authors of each hashtag and ticker symbol in each window."""
    return (
        explode_tweet_tags(messages)
        .groupBy(floor_time("publish_ts", size).alias("window_start"), "kind", "tag")
        .agg(
            F.count_distinct("tweet_id").alias("tweets"),
            F.count_distinct("user_id").alias("authors"),
        )
    )


def hashtag_pairs(messages: DataFrame) -> DataFrame:
    """Find co-occurring hashtags, to identify tags about the same subject.

    A pair must appear in at least two ``tweets``. ``jaccard`` is the number of tweets with both
    tags divided by the number with either tag.
    """
    pairs = find_cooccurring_pairs(
        explode_tweet_tags(messages, ["hashtag"]), basket="tweet_id", item="tag"
    )
    return pairs.toDF("tag_a", "tag_b", "tweets", "jaccard")

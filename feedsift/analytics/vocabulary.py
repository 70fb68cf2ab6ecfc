"""Tweet vocabulary analytics: distinctive, frequent, trending and pattern-matched words."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsift.functions.routes import JOB_RULE, PhraseRule
from feedsift.functions.times import (
    DAY,
    HOUR,
    epoch_day_to_date,
    floor_time,
    period_index,
    period_start,
)
from feedsift.operators.filters import filter_regex
from feedsift.operators.ranking import top_per_group
from feedsift.operators.timeline import period_range
from feedsift.operators.windows import REPORT_WINDOW
from feedsift.operators.words import count_per_element, extract_words

HIRING_WORDS_PATTERN = "[Hh]ir(e|ed|ing)|[Ii]ntern(ship)?s?"


def distinctive_words(
    tweets: DataFrame, rule: PhraseRule = JOB_RULE, min_count: int = 5
) -> DataFrame:
    """Compare word frequencies in classified and general tweets to find job seeker vocabulary.

    ``lift`` is a word's relative frequency in classified tweets divided by its relative frequency
    in general tweets, with add-one smoothing. Tweets are first deduplicated by ID and text.
    """
    distinct_texts = tweets.select("tweet_id", "tweet_txt").distinct()
    counts = (
        extract_words(distinct_texts, "tweet_txt", [rule.matches().alias("classified")])
        .groupBy("word")
        .agg(
            F.count_if("classified").alias("classified_count"),
            F.count_if(~F.col("classified")).alias("general_count"),
        )
    )
    classified_count = F.col("classified_count")
    general_count = F.col("general_count")
    ratio_of_totals = counts.agg(
        F.sum(general_count + 1) / F.sum(classified_count + 1)
    ).scalar()
    lift = (classified_count + 1) / (general_count + 1) * ratio_of_totals
    return counts.filter(classified_count + general_count >= min_count).withColumn(
        "lift", lift
    )


def top_words_by_window(
    tweets: DataFrame,
    size: timedelta = REPORT_WINDOW,
    count: int = 10,
    rule: PhraseRule = JOB_RULE,
) -> DataFrame:
    """Return the most frequent words per window and route, with their ``share`` of the total."""
    group_cols = ["window_start", "route"]
    group_exprs = [
        floor_time("timestamp", size).alias("window_start"),
        rule.route().alias("route"),
    ]
    counts = count_per_element(extract_words(tweets, "tweet_txt", group_exprs))
    totals = counts.groupBy(*group_cols).agg(F.sum("count").alias("total"))
    return (
        top_per_group(counts, group_cols, [F.desc("count"), "word"], count)
        .join(totals, group_cols)
        .select(
            *group_cols,
            "rank",
            "word",
            "count",
            (F.col("count") / F.col("total")).alias("share")
        )
    )


def trending_words(
    tweets: DataFrame, history: int = 24, min_authors: int = 2, count: int = 10
) -> DataFrame:
    """Rank each hour's trending words by their growth in distinct authors.

    ``earlier`` is the sum of a word's hourly author counts over the preceding ``history`` hours.
    Hours without a full lookback window are excluded. The score is the hour's author count divided
    by one plus the hourly mean over the lookback window. Counting distinct authors prevents a
    high-volume account from inflating the score.
    """
    hour = period_index("timestamp", HOUR).alias("hour")
    first_hour = tweets.agg(period_index(F.min("timestamp"), HOUR)).scalar()
    lookback_window = (
        Window.partitionBy("word").orderBy("hour").rangeBetween(-history, -1)
    )
    scored = (
        extract_words(tweets, "tweet_txt", [hour, "user_id"])
        .groupBy("hour", "word")
        .agg(F.count_distinct("user_id").alias("authors"))
        .withColumn("earlier", F.zeroifnull(F.sum("authors").over(lookback_window)))
        .filter(
            (F.col("authors") >= min_authors) & (F.col("hour") >= first_hour + history)
        )
        .withColumn("score", F.col("authors") * history / (F.col("earlier") + history))
        .withColumn("hour_start", period_start(F.col("hour"), HOUR))
    )
    return top_per_group(
        scored, ["hour_start"], [F.desc("score"), "word"], count
    ).select("hour_start", "rank", "word", "authors", "earlier", "score")


def pattern_words_by_day(
    tweets: DataFrame, pattern: str = HIRING_WORDS_PATTERN
) -> DataFrame:
    """Compute daily and cumulative counts of the words that match a regular expression.

    The pattern must match the whole word. Each matching word has a row for every UTC day.
    """
    occurrences = extract_words(
        tweets, "tweet_txt", [period_index("timestamp", DAY).alias("day")]
    )
    counts = count_per_element(filter_regex(occurrences, pattern))
    day_range = period_range(tweets, "timestamp", DAY)
    all_days = F.explode(F.sequence(F.lit(day_range.start), F.lit(day_range.stop - 1)))
    cumulative_window = Window.partitionBy("word").orderBy("day")
    return (
        counts.groupBy("word")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias("by_day")
        )
        .withColumn("day", all_days)
        .select(
            "word",
            "day",
            F.zeroifnull(F.try_element_at("by_day", "day")).alias("count"),
        )
        .withColumn("running_count", F.sum("count").over(cumulative_window))
        .select(
            epoch_day_to_date(F.col("day")).alias("day"),
            "word",
            "count",
            "running_count",
        )
    )

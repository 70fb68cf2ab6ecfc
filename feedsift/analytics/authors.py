"""Author reports: leads, screen name history, daily reach, duplicate texts and retweets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsift.functions.json_values import string_at
from feedsift.functions.routes import (
    JOB_RULE,
    PhraseRule,
    explode_routes,
    is_retweet_text,
)
from feedsift.functions.screening import may_have_key
from feedsift.functions.text import is_blank
from feedsift.functions.times import (
    DAY,
    HOUR,
    epoch_day_to_date,
    floor_time,
    period_index,
)
from feedsift.operators.joins import lookup
from feedsift.operators.ranking import top_per_group
from feedsift.operators.timeline import calendar, period_range
from feedsift.operators.tweets import parse_tweets, with_route


def job_seeker_leads(tweets: DataFrame, rule: PhraseRule = JOB_RULE) -> DataFrame:
    """Return the authors of classified tweets as leads for recruiters.

    Retweets do not count as leads. Each row has the author's current screen name, lead and total
    tweet counts, and the text of their latest lead. Timestamp ties are broken by taking the
    greatest name or text.
    """
    is_lead = rule.matches() & ~is_retweet_text()
    lead_authors = tweets.filter(is_lead).select("user_id").distinct()
    lead_author_tweets = lookup(tweets, lead_authors, "user_id", "left_semi")
    per_tweet = lead_author_tweets.groupBy("user_id", "tweet_id").agg(
        F.max(F.struct("timestamp", "screen_name")).alias("latest"),
        F.min(F.when(is_lead, F.col("timestamp"))).alias("first_lead_ts"),
        F.max(F.when(is_lead, F.struct("timestamp", "tweet_txt"))).alias("latest_lead"),
    )
    return per_tweet.groupBy("user_id").agg(
        F.max("latest")["screen_name"].alias("screen_name"),
        F.count("first_lead_ts").alias("lead_tweets"),
        F.count("*").alias("all_tweets"),
        F.min("first_lead_ts").alias("first_lead_ts"),
        F.max("latest_lead")["timestamp"].alias("last_lead_ts"),
        F.max("latest_lead")["tweet_txt"].alias("latest_txt"),
    )


def screen_name_history(tweets: DataFrame) -> DataFrame:
    """Build each author's screen name history (SCD Type 2), so old mentions can be attributed.

    Each ``version`` is valid from ``valid_from`` until the next one starts. Reverting to an earlier
    name creates a new version, empty names are ignored, and timestamp ties take the greatest name.
    Runs of the same name are computed per author and hour and then merged, so that no task has to
    sort all the tweets of a high-volume author.
    """
    runs = _hourly_name_runs(tweets)
    position = F.col("position")
    continues = F.col("continues")
    return (
        runs.join(_get_hourly_run_context(runs), ["user_id", "hour"])
        .filter(position > continues)
        .select(
            "user_id",
            (F.col("earlier_runs") + position - continues).cast("int").alias("version"),
            "screen_name",
            "valid_from",
            F.coalesce("valid_to", "next_change").alias("valid_to"),
        )
    )


def _hourly_name_runs(tweets: DataFrame) -> DataFrame:
    user_hour_window = Window.partitionBy("user_id", "hour").orderBy("valid_from")
    return (
        tweets.filter(F.col("screen_name") != "")
        .groupBy("user_id", F.col("timestamp").alias("valid_from"))
        .agg(F.max("screen_name").alias("screen_name"))
        .withColumn("hour", period_index("valid_from", HOUR))
        .withColumn("previous_name", F.lag("screen_name").over(user_hour_window))
        .filter(~F.col("previous_name").eqNullSafe(F.col("screen_name")))
        .withColumns(
            {
                "position": F.row_number().over(user_hour_window),
                "valid_to": F.lead("valid_from").over(user_hour_window),
            }
        )
    )


def _get_hourly_run_context(runs: DataFrame) -> DataFrame:
    """Compute the context needed to merge name runs across hours, per author and hour.

    ``continues`` is 1 if the hour's first run extends an earlier one and 0 otherwise.
    ``earlier_runs`` counts prior runs, and ``next_change`` is the first name change after the hour.
    """
    asc_window = Window.partitionBy("user_id").orderBy("hour")
    desc_window = Window.partitionBy("user_id").orderBy(F.desc("hour"))
    frame = (Window.unboundedPreceding, -1)
    is_same_name = F.col("first_name").eqNullSafe(F.lag("last_name").over(asc_window))
    continues = F.col("continues")
    new_runs = F.col("runs") - continues
    first_change = F.when(continues == 1, F.col("second_from")).otherwise(
        F.col("first_from")
    )
    return (
        runs.groupBy("user_id", "hour")
        .agg(
            F.count("*").alias("runs"),
            F.min_by("screen_name", "position").alias("first_name"),
            F.max_by("screen_name", "position").alias("last_name"),
            F.min("valid_from").alias("first_from"),
            F.min("valid_to").alias("second_from"),
        )
        .withColumn("continues", is_same_name.cast("int"))
        .select(
            "user_id",
            "hour",
            "continues",
            F.zeroifnull(F.sum(new_runs).over(asc_window.rowsBetween(*frame))).alias(
                "earlier_runs"
            ),
            F.min(first_change)
            .over(desc_window.rowsBetween(*frame))
            .alias("next_change"),
        )
    )


def daily_route_report(tweets: DataFrame, rule: PhraseRule = JOB_RULE) -> DataFrame:
    """Report the daily tweet volume and audience of each route.

    Every UTC day, including days with no tweets, gets exact distinct counts of ``tweets``,
    ``authors``, ``new_authors`` first seen on the route, and authors over the trailing seven days.
    """
    days = calendar(tweets.sparkSession, period_range(tweets, "timestamp", DAY), "day")
    routed = with_route(tweets, rule).withColumn("day", period_index("timestamp", DAY))
    tweet_counts = routed.groupBy("day", "route").agg(
        F.count_distinct("tweet_id").alias("tweets")
    )

    # Each active day counts towards the rolling total for seven days, or until the author's next
    # active day. The ranges never overlap, so a plain count equals a distinct count.
    author_window = Window.partitionBy("route", "user_id").orderBy("active")
    active_day = F.col("active")
    covered_days = F.sequence(
        active_day, F.least(active_day + 6, F.col("next_active") - 1)
    )
    author_counts = (
        routed.select("route", "user_id", F.col("day").alias("active"))
        .distinct()
        .withColumn("is_new", F.lag("active").over(author_window).isNull())
        .withColumn("next_active", F.lead("active").over(author_window))
        .withColumn("day", F.explode(covered_days))
        .groupBy("day", "route")
        .agg(
            F.count_if(F.col("day") == active_day).alias("authors"),
            F.count_if((F.col("day") == active_day) & F.col("is_new")).alias(
                "new_authors"
            ),
            F.count("*").alias("authors_7d"),
        )
    )
    return (
        days.withColumn("route", explode_routes())
        .join(tweet_counts, ["day", "route"], "left")
        .join(author_counts, ["day", "route"], "left")
        .fillna(0)
        .withColumn("day", epoch_day_to_date(F.col("day")))
    )


def repeated_texts(tweets: DataFrame, rule: PhraseRule = JOB_RULE) -> DataFrame:
    """Find identical texts posted by multiple accounts, to detect copy-paste campaigns.

    Retweets and blank texts are excluded. Matching is case- and whitespace-sensitive.
    """
    counts = (
        tweets.filter(~is_retweet_text() & ~is_blank("tweet_txt"))
        .groupBy("tweet_txt")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("tweet_id").alias("tweets"),
            F.count_distinct("user_id").alias("authors"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .filter(F.col("authors") > 1)
    )
    return counts.select("tweet_txt", rule.route().alias("route"), *counts.columns[1:])


def most_retweeted(messages: DataFrame, count: int = 10) -> DataFrame:
    """Rank tweets by the number of accounts that retweeted them in each hour.

    Ties are broken by most distinct retweets, then by lowest id. The original tweet does not have
    to be in ``messages``.
    """
    original_id = string_at(F.col("document"), "retweeted_status.id_str")
    counts = (
        parse_tweets(messages.filter(may_have_key("retweeted_status")))
        .withColumns(
            {"hour_start": floor_time("publish_ts", HOUR), "original_id": original_id}
        )
        .filter(F.col("original_id").isNotNull())
        .groupBy("hour_start", "original_id")
        .agg(
            F.count_distinct("user_id").alias("retweeters"),
            F.count_distinct("tweet_id").alias("retweets"),
        )
    )
    order_by = [F.desc("retweeters"), F.desc("retweets"), "original_id"]
    return top_per_group(counts, ["hour_start"], order_by, count).select(
        "hour_start", "rank", "original_id", "retweeters", "retweets"
    )

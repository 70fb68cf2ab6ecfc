"""Forecast tweet volume using hour-of-day and weekday/weekend seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsift.functions.routes import JOB_RULE, PhraseRule, explode_routes
from feedsift.functions.times import HOUR, period_index, period_start, utc_day
from feedsift.operators.timeline import calendar, period_range

# Pseudocount that shrinks the weekday/weekend factor towards 1. At this many rows, the data and the
# prior have equal weight.
_DAY_TYPE_PRIOR = 200


def volume_forecast(
    tweets: DataFrame, horizon: int = 24, rule: PhraseRule = JOB_RULE
) -> DataFrame:
    """Forecast hourly row counts per route for capacity planning, and compare them with actuals.

    The last ``horizon`` hours are held out and forecast from the preceding hours. ``baseline`` is
    the mean per route and hour of day. ``forecast`` is the same mean with news spikes capped, since
    they do not generalise to other days, scaled by a weekday/weekend factor.
    """
    hours = period_range(tweets, "timestamp", HOUR)
    counts = tweets.groupBy(
        period_index("timestamp", HOUR).alias("hour"), rule.route().alias("route")
    ).agg(F.count("*").alias("actual"))
    is_test = F.col("hour") >= hours.stop - horizon
    # From here on there is one row per route and hour, regardless of tweet volume.
    series = (
        calendar(tweets.sparkSession, hours, "hour")
        .withColumn("route", explode_routes())
        .join(counts, ["hour", "route"], "left")
        .fillna({"actual": 0})
        .withColumn("hour_start", period_start(F.col("hour"), HOUR))
        .withColumn("known", F.when(~is_test, F.col("actual")))
    )
    hour_window = Window.partitionBy("route", F.pmod("hour", F.lit(24)))
    day_type_window = Window.partitionBy("route", F.weekday(utc_day("hour_start")) >= 5)
    median = F.percentile("known", 0.5).over(hour_window)
    outlier_cap = 1.1 * median + 2 * F.sqrt(median + 1)
    observed, expected = (
        F.zeroifnull(F.sum(F.when(~is_test, F.col(name))).over(day_type_window))
        + _DAY_TYPE_PRIOR
        for name in ("calm", "usual")
    )
    return (
        series.withColumn("calm", F.when(~is_test, F.least("known", outlier_cap)))
        .withColumn("baseline", F.zeroifnull(F.avg("known").over(hour_window)))
        .withColumn("usual", F.zeroifnull(F.avg("calm").over(hour_window)))
        .withColumn("forecast", F.col("usual") * observed / expected)
        .filter(is_test)
        .select("hour_start", "route", "actual", "baseline", "forecast")
    )

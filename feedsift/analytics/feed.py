"""Topic health reports: delivery outcomes, gaps, rate limiting, backlog, lateness and spikes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.json_values import long_at
from feedsift.functions.routes import JOB_RULE, ROUTES, PhraseRule
from feedsift.functions.screening import may_have_key
from feedsift.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    floor_divide,
    floor_time,
    micros,
    period_index,
    period_start,
)
from feedsift.operators.timeline import (
    calendar,
    period_range,
    with_max_after,
    with_max_before,
    with_sum_before,
)
from feedsift.operators.tweets import (
    INVALID,
    MALFORMED,
    has_required_fields,
    inspect_messages,
    with_tweet_fields,
)
from feedsift.operators.windows import REPORT_WINDOW, TWEET_WINDOW
from feedsift.scratch import materialize, materialize_and_measure
from feedsift.sources.messages import require_receipt_times

LATENESS_SETTINGS_MS = (0, 500, 5_000, 60_000, 600_000, 3_600_000)


def feed_health(
    messages: DataFrame, size: timedelta = REPORT_WINDOW, rule: PhraseRule = JOB_RULE
) -> DataFrame:
    """Count deliveries by outcome in each window, to detect changes in the feed early.

    Windows are based on ``received_ts``. Each delivery is ``classified``, ``general``, ``invalid``
    or ``malformed``. ``repeats`` counts redeliveries of a message.
    """
    window_start = floor_time("received_ts", size).alias("window_start")
    outcome = F.col("outcome")
    outcome_counts = (
        inspect_messages(require_receipt_times(messages))
        .select(window_start, F.coalesce("reason", rule.route()).alias("outcome"))
        .groupBy("window_start")
        .agg(
            F.count("*").alias("deliveries"),
            *(
                F.count_if(outcome == name).alias(name)
                for name in (*ROUTES, INVALID, MALFORMED)
            ),
        )
    )
    first_deliveries = (
        messages.groupBy("message_id")
        .agg(F.min("received_ts").alias("received_ts"))
        .groupBy(window_start)
        .agg(F.count("*").alias("firsts"))
    )
    return (
        outcome_counts.join(first_deliveries, "window_start", "left")
        .withColumn("repeats", F.col("deliveries") - F.zeroifnull("firsts"))
        .drop("firsts")
    )


def feed_gaps(messages: DataFrame, size: timedelta = TWEET_WINDOW) -> DataFrame:
    """Find gaps in the feed longer than one window, to identify periods that need a backfill.

    A gap is the interval between two consecutive publish times, regardless of message type.
    ``empty_windows`` counts the windows that fall entirely within it.
    """
    # Such a gap cannot fit inside a window, so only each window's min and max times are needed.
    window_bounds = messages.groupBy(
        period_index("publish_ts", size).alias("period")
    ).agg(F.min("publish_ts").alias("gap_end"), F.max("publish_ts").alias("last_ts"))
    gap_us = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (
        with_max_before(
            window_bounds, "period", "last_ts", "gap_start", [max(1, DAY // size)]
        )
        .filter(gap_us > micros(size))
        .select(
            "gap_start",
            "gap_end",
            gap_us.alias("gap_us"),
            (F.col("period") - period_index("gap_start", size) - 1).alias(
                "empty_windows"
            ),
        )
    )


def withheld_tweets(messages: DataFrame, size: timedelta = REPORT_WINDOW) -> DataFrame:
    """Count the tweets withheld by rate limiting, to identify incomplete windows.

    A limit notice's ``limit.track`` is the cumulative count withheld since the connection opened,
    so each notice contributes its increase over the running maximum. A count below half of the
    previous one marks a new connection, unless the next notice resumes from the old count. Any
    other decrease is treated as an out-of-order notice and contributes nothing. ``coverage`` is the
    fraction of the window's tweets that were delivered.
    """
    tweet_count = F.count_distinct(F.when(has_required_fields(), F.col("message_id")))
    delivered = (
        with_tweet_fields(messages)
        .groupBy(period_index("publish_ts", size).alias("period"))
        .agg(tweet_count.alias("tweets"))
    )
    withheld = (
        _withheld_count_increments(messages)
        .groupBy(floor_divide(F.col("instant"), micros(size)).alias("period"))
        .agg(F.sum("rise").alias("withheld"))
    )
    total_tweets = F.col("tweets").cast("double") + F.col("withheld")
    return (
        delivered.join(withheld, "period", "left")
        .fillna({"withheld": 0})
        .select(
            period_start(F.col("period"), size).alias("window_start"),
            "tweets",
            "withheld",
            F.try_divide("tweets", total_tweets).alias("coverage"),
        )
    )


def _withheld_count_increments(messages: DataFrame) -> DataFrame:
    """Return the increase in withheld tweets (``rise``) at each ``instant`` with a limit notice."""
    block_sizes = [micros(MINUTE), DAY // MINUTE]
    instant = F.col("instant")
    total = F.col("total")
    prev_total = F.col("previous.total")
    notices = materialize(
        with_tweet_fields(messages.filter(may_have_key("limit")))
        .groupBy(F.unix_micros("publish_ts").alias("instant"))
        .agg(F.max(long_at(F.col("document"), "limit.track")).alias("total"))
        .filter(total >= 0)
    )
    keyed_asc = notices.withColumn("notice", F.struct(instant, total))
    keyed_desc = notices.withColumn("notice", F.struct(-instant, total))
    with_adjacent = with_max_before(
        keyed_asc, "instant", "notice", "previous", block_sizes
    ).join(
        with_max_after(keyed_desc, "instant", "notice", "next", block_sizes),
        ["instant", "total"],
    )
    is_reconnect = (total < prev_total / 2) & (F.zeroifnull("next.total") < prev_total)
    flagged = with_adjacent.select(
        instant, total, F.when(is_reconnect, instant).alias("new")
    )
    sessionized = with_max_before(
        materialize(flagged), "instant", "new", "opened", block_sizes
    ).withColumn("reading", F.struct(F.coalesce("new", "opened"), total))
    increment = F.when(
        F.col("new").isNull(), F.greatest(total - F.col("peak.total"), F.lit(0))
    )
    with_peak = with_max_before(
        materialize(sessionized), "instant", "reading", "peak", block_sizes
    )
    return with_peak.select(instant, increment.otherwise(total).alias("rise"))


def topic_backlog(messages: DataFrame) -> DataFrame:
    """Report the topic's backlog per minute, to show when the consumer lagged.

    A message is ``published`` at its earliest publish time and consumed (``taken``) at the later of
    that and its first receipt. ``backlog`` counts the unconsumed messages at the end of the minute,
    and ``oldest_age_us`` is the age of the oldest one at that point.
    """
    published_ts = F.col("published_ts")
    minute = F.col("minute")
    by_message = require_receipt_times(messages).groupBy("message_id")
    message_times = by_message.agg(
        F.min("publish_ts").alias("published_ts"),
        F.greatest(F.min("publish_ts"), F.min("received_ts")).alias("taken_ts"),
    )
    events = [
        F.struct(
            period_index(ts_col, MINUTE).alias("minute"),
            F.lit(is_receipt).alias("is_taking"),
        )
        for ts_col, is_receipt in (("published_ts", False), ("taken_ts", True))
    ]
    per_minute, (first_minute, last_minute) = materialize_and_measure(
        message_times.select(published_ts, F.inline(F.array(*events)))
        .groupBy(minute)
        .agg(
            F.count_if(~F.col("is_taking")).alias("published"),
            F.count_if("is_taking").alias("taken"),
            F.max(F.when(F.col("is_taking"), -F.unix_micros(published_ts))).alias(
                "seniority"
            ),
        ),
        F.array(F.min(minute), F.max(minute)),
    )
    minutes = range(0) if first_minute is None else range(first_minute, last_minute + 1)
    counts = calendar(messages.sparkSession, minutes, "minute").join(
        per_minute, "minute", "left"
    )
    counts = counts.fillna(0, ["published", "taken"])
    counts = counts.withColumn("growth", F.col("published") - F.col("taken"))
    counts = materialize(
        with_sum_before(counts, "minute", "growth", "carried", [DAY // MINUTE])
    )
    # A non-empty backlog always includes the oldest of the messages consumed in later minutes.
    backlog = F.col("carried") + F.col("growth")
    oldest_age_us = F.when(backlog > 0, (minute + 1) * micros(MINUTE) + F.col("oldest"))
    return with_max_after(
        counts, "minute", "seniority", "oldest", [DAY // MINUTE]
    ).select(
        period_start(minute, MINUTE).alias("minute_start"),
        "published",
        "taken",
        backlog.alias("backlog"),
        oldest_age_us.alias("oldest_age_us"),
    )


def lateness_tradeoff(
    messages: DataFrame,
    settings_ms: Sequence[int] = LATENESS_SETTINGS_MS,
    size: timedelta = TWEET_WINDOW,
) -> DataFrame:
    """Report how much data each allowed-lateness setting would drop, to tune a streaming job.

    A delivery's watermark is the maximum publish time of those received strictly before it. The
    delivery is dropped if the watermark is at or past its window end plus the allowed lateness.
    """
    arrivals = (
        require_receipt_times(messages)
        .groupBy(
            F.unix_micros("received_ts").alias("received_us"),
            ((period_index("publish_ts", size) + 1) * micros(size)).alias(
                "window_end_us"
            ),
        )
        .agg(
            F.count("*").alias("rows"),
            F.max(F.unix_micros("publish_ts")).alias("publish_us"),
        )
    )
    block_sizes = [micros(SECOND), DAY // SECOND]
    watermarked = with_max_before(
        arrivals, "received_us", "publish_us", "watermark", block_sizes
    )

    lateness_us = F.col("watermark") - F.col("window_end_us")
    dropped_count_cols = {setting: f"lost_at_{setting}" for setting in settings_ms}
    per_window = watermarked.groupBy("window_end_us").agg(
        F.sum("rows").alias("rows"),
        *(
            F.sum(F.when(lateness_us >= setting * 1000, F.col("rows"))).alias(name)
            for setting, name in dropped_count_cols.items()
        ),
    )
    drop_metrics = [
        F.struct(
            F.lit(setting).cast("bigint").alias("lateness_ms"),
            F.zeroifnull(F.sum(name)).alias("dropped_rows"),
            F.count(name).alias("windows_affected"),
            (F.zeroifnull(F.sum(name)) / F.sum("rows")).alias("dropped_share"),
        )
        for setting, name in dropped_count_cols.items()
    ]
    return per_window.agg(F.array(*drop_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def volume_spikes(
    messages: DataFrame, history: int = 30, deviations: int = 3
) -> DataFrame:
    """Flag minutes with a traffic spike, such as during breaking news or after an outage.

    A minute is a spike if its distinct message count exceeds the mean (``baseline``) of the
    previous ``history`` minutes by more than ``deviations`` standard deviations (``spread``).
    Minutes with no messages count as 0, and minutes without a full lookback window are excluded.
    """
    minutes = period_range(messages, "publish_ts", MINUTE)[history:]
    per_minute = messages.groupBy(
        period_index("publish_ts", MINUTE).alias("source")
    ).agg(F.count_distinct("message_id").cast("decimal(14,0)").alias("count"))
    # To avoid a sort, explode each count to its own minute and to those whose lookback includes it.
    source_minute = F.col("source")
    count = F.col("count")
    prior_count = F.when(source_minute < F.col("minute"), count)
    rolling_sums = (
        per_minute.withColumn(
            "minute", F.explode(F.sequence(source_minute, source_minute + history))
        )
        .groupBy("minute")
        .agg(
            F.sum(F.when(source_minute == F.col("minute"), count)).alias("own"),
            F.sum(prior_count).alias("total"),
            F.sum(prior_count * prior_count).alias("squares"),
        )
    )
    current_count, total, sum_squares = (
        F.zeroifnull(name) for name in ("own", "total", "squares")
    )
    # Scale both sides to integers so that rounding cannot flag a minute exactly on the threshold.
    excess = current_count * history - total
    variance = sum_squares * history - total * total
    return (
        calendar(messages.sparkSession, minutes, "minute")
        .join(rolling_sums, "minute", "left")
        .select(
            period_start(F.col("minute"), MINUTE).alias("minute_start"),
            current_count.cast("bigint").alias("messages"),
            (total.cast("double") / history).alias("baseline"),
            (F.sqrt(variance) / history).alias("spread"),
            ((excess > 0) & (excess * excess > variance * deviations**2)).alias(
                "is_spike"
            ),
        )
    )

"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.routes import JOB_RULE, PhraseRule
from feedsift.functions.times import HOUR, floor_time, utc_day
from feedsift.operators.rules import active_rules, with_matching_rules
from feedsift.operators.words import extract_words
from feedsift.session import get_shuffle_partitions

ALL = "all"

# Sketches keep 2**14 entries, for a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
_LAG_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}


def daily_author_summaries(tweets: DataFrame, rule: PhraseRule = JOB_RULE) -> DataFrame:
    """Summarise authors per day and route, so any period can be counted without rescanning tweets.

    Each summary has an exact ``row_count`` and a HyperLogLog sketch of at most 16 KB.
    """
    # Hash the id because sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS)
    return tweets.groupBy(
        utc_day("timestamp").alias("day"), rule.route().alias("route")
    ).agg(F.count("*").alias("row_count"), sketch.alias("author_sketch"))


def distinct_authors(summaries: DataFrame) -> DataFrame:
    """Estimate the distinct authors of each day and route, and overall, from daily summaries.

    Rollup rows, where ``period`` or ``route`` is ``all``, count each author once.
    """
    author_count = F.hll_sketch_estimate(F.hll_union_agg("author_sketch"))
    return (
        summaries.withColumn("period", F.col("day").cast("string"))
        .cube("period", "route")
        .agg(F.sum("row_count").alias("row_count"), author_count.alias("authors"))
        .fillna(ALL)
    )


def audience_summaries(tweets: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarise the authors matched by each routing category, for comparing categories later.

    Each ``category`` with an active rule gets a theta sketch of bounded size. Rule priorities are
    ignored, so an author may belong to multiple audiences.
    """
    rules = active_rules(rules)
    hits = with_matching_rules(tweets, rules, ["category"]).select(
        F.inline("rules"), F.xxhash64("user_id").alias("author")
    )
    return (
        hits.unionByName(rules.select("category"), allowMissingColumns=True)
        .groupBy("category")
        .agg(F.theta_sketch_agg("author", _SKETCH_BITS).alias("audience"))
    )


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """Estimate the author overlap of each pair of categories, to find candidates for merging.

    The input has one summary per category, so the cost scales with the rules, not the tweets.
    """
    categories = summaries.agg(
        F.sort_array(F.collect_list("category")).alias("categories")
    )
    remaining_categories = F.slice(
        "categories", F.col("position") + 2, F.size("categories")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("audience_a", "audience_b", _SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("audience_a", "audience_b")
    )
    return (
        categories.select(
            "*", F.posexplode("categories").alias("position", "category_a")
        )
        .repartition(get_shuffle_partitions(summaries.sparkSession), "category_a")
        .select("category_a", F.explode(remaining_categories).alias("category_b"))
        .join(summaries.toDF("category_a", "audience_a"), "category_a")
        .join(summaries.toDF("category_b", "audience_b"), "category_b")
        .select(
            "category_a",
            "category_b",
            union_size.alias("either_authors"),
            F.least(intersection_size, union_size).alias("both_authors"),
        )
    )


def frequent_words(
    rows: DataFrame, text: str = "value", share: float = 0.001
) -> DataFrame:
    """Find the most frequent words in bounded memory, without keeping a count for every word.

    Every word with at least ``share`` of all occurrences is reported, and none with under half of
    that. The error of each ``estimate`` is less than ``share * total_words / 4``. ``total_words``
    is exact.
    """
    threshold = 0.75 * share
    # A frequent-items sketch that tracks n items has an error of at most 3 / n of the total.
    max_tracked = F.lit(math.ceil(12 / share))
    top_k = F.lit(math.ceil(2 / share))
    # Merge in two stages so that no single task receives the sketches of all the others.
    partial_sketches = (
        extract_words(rows, text)
        .groupBy(F.spark_partition_id() % get_shuffle_partitions(rows.sparkSession))
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("word"), max_tracked
            ).alias("sketch"),
            F.count("*").alias("words"),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_words = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    # Spark cannot merge zero sketches. With a constant key, an empty input has no group to merge.
    return (
        partial_sketches.groupBy(F.lit(ALL))
        .agg(merged_sketch.alias("sketch"), F.sum("words").alias("total_words"))
        .select(F.inline(top_words).alias("word", "estimate"), "total_words")
        .filter(F.col("estimate") >= F.col("total_words") * threshold)
    )


def delivery_lag(messages: DataFrame) -> DataFrame:
    """Estimate the median and tail delivery latency per hour, for monitoring the feed.

    Hours are based on ``publish_ts``, and latencies are in microseconds. The count and the maximum
    are exact.
    """
    lag_us = F.unix_micros("received_ts") - F.unix_micros("publish_ts")
    quantiles = F.percentile_approx(
        lag_us, list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return messages.groupBy(floor_time("publish_ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("deliveries"),
        *(quantiles[index].alias(name) for index, name in enumerate(_LAG_QUANTILES)),
        F.max(lag_us).alias("max_us"),
    )

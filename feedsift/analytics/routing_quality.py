"""Evaluate the routing phrases and suggest better ones."""

import math
from collections.abc import Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.json_values import string_at
from feedsift.functions.routes import JOB_PHRASE, JOB_RULE, PhraseRule
from feedsift.functions.screening import may_contain_words
from feedsift.functions.text import NON_LETTERS, word_ngrams, words
from feedsift.operators.filters import exclude_phrase
from feedsift.operators.labels import labelled_tweets
from feedsift.operators.rules import with_matching_rules
from feedsift.operators.tweets import parse_tweets
from feedsift.scratch import materialize, materialize_and_measure


def rule_hit_report(tweets: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate all routing rules on stored tweets to find unused, redundant and overly broad ones.

    For each rule, enabled or not, count the distinct ``tweets`` and ``authors`` its phrase matches.
    ``sole_tweets`` counts the matched tweets that no other enabled rule matches. A rule with no
    matches is unused, and one with no exclusive matches is redundant.
    """
    matched = with_matching_rules(tweets, rules, ["rule_id", "enabled"])
    hits = materialize(matched.select("tweet_id", "user_id", F.inline("rules")))

    enabled_rule_id = F.when(F.col("enabled"), F.col("rule_id"))
    per_tweet = hits.groupBy("tweet_id").agg(
        F.collect_set("rule_id").alias("rule_ids"),
        F.min(enabled_rule_id).alias("lowest_enabled"),
        F.max(enabled_rule_id).alias("highest_enabled"),
    )
    rule_id = F.col("rule_id")
    min_id = F.col("lowest_enabled")
    max_id = F.col("highest_enabled")
    is_exclusive = min_id.isNull() | ((min_id == rule_id) & (max_id == rule_id))
    tweet_counts = (
        per_tweet.withColumn("rule_id", F.explode("rule_ids"))
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("tweets"), F.count_if(is_exclusive).alias("sole_tweets")
        )
    )
    author_counts = hits.groupBy("rule_id").agg(
        F.count_distinct("user_id").alias("authors")
    )
    return (
        rules.join(tweet_counts.join(author_counts, "rule_id"), "rule_id", "left")
        .select("rule_id", "category", "tweets", "authors", "sole_tweets")
        .fillna(0)
    )


def phrase_near_misses(messages: DataFrame, phrase: str = JOB_PHRASE) -> DataFrame:
    """Find the tweets that almost match the phrase, to show what a looser rule would add.

    The ``cause`` is the first that applies: the phrase is in the ``full_text`` of a truncated tweet
    or in the original of a ``retweet``, or it appears with different ``case`` or different
    ``separators``.
    """
    document = F.col("document")
    lower_text = F.col("lowered")
    cause = (
        F.when(
            string_at(document, "extended_tweet.full_text").contains(phrase),
            "full_text",
        )
        .when(string_at(document, "retweeted_status.text").contains(phrase), "retweet")
        .when(lower_text.contains(phrase), "case")
        .when(
            F.regexp_replace(lower_text, NON_LETTERS, " ").contains(phrase),
            "separators",
        )
    )
    return (
        exclude_phrase(parse_tweets(messages.filter(may_contain_words(phrase))), phrase)
        .withColumn(
            "lowered", F.translate("tweet_txt", ascii_uppercase, ascii_lowercase)
        )
        .select("tweet_id", "tweet_txt", cause.alias("cause"))
        .dropna(subset="cause")
        .distinct()
    )


def routing_accuracy(
    tweets: DataFrame, verdicts: DataFrame, rule: PhraseRule = JOB_RULE
) -> DataFrame:
    """Measure the precision and recall of the routing rule against human labels.

    Each stored tweet with a majority verdict is counted once. A tweet is classified if any of its
    rows matches the rule.
    """

    def classify_tweets(df: DataFrame) -> DataFrame:
        return df.groupBy("tweet_id").agg(F.bool_or(rule.matches()).alias("classified"))

    classified = F.col("classified")
    label = F.col("label")
    true_positives = F.count_if(classified & label)
    return labelled_tweets(tweets, verdicts, classify_tweets).agg(
        true_positives.alias("true_positives"),
        F.count_if(classified & ~label).alias("false_positives"),
        F.count_if(~classified & label).alias("false_negatives"),
        F.count_if(~classified & ~label).alias("true_negatives"),
        F.try_divide(true_positives, F.count_if(classified)).alias("precision"),
        F.try_divide(true_positives, F.count_if(label)).alias("recall"),
    )


def phrase_suggestions(
    tweets: DataFrame,
    verdicts: DataFrame,
    rule: PhraseRule = JOB_RULE,
    lengths: Sequence[int] = (2, 3, 4),
    min_positives: int = 2,
    min_odds: int = 4,
    min_coverage: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Suggest phrases that would match the job seeker tweets that the rule misses.

    Candidates are the word n-grams of labelled tweets that the rule does not match. A phrase must
    occur in at least ``min_positives`` positive tweets, in at least ``min_odds`` times as many
    positives as negatives, and in at least ``min_coverage`` of the rule's false negatives.
    """
    unmatched, false_negative_count = materialize_and_measure(
        labelled_tweets(tweets, verdicts)
        .filter(~rule.matches())
        .select("label", words("tweet_txt").alias("words")),
        F.count_if("label"),
    )
    candidates = F.concat(*(word_ngrams(F.col("words"), length) for length in lengths))
    positives = F.col("positives")
    negatives = F.col("negatives")
    return (
        unmatched.select(
            "label", F.explode(F.array_distinct(candidates)).alias("phrase")
        )
        .groupBy("phrase")
        .agg(
            F.count_if("label").alias("positives"),
            F.count_if(~F.col("label")).alias("negatives"),
        )
        .filter(
            positives
            >= max(min_positives, math.ceil(min_coverage * false_negative_count))
        )
        .filter(positives >= negatives * min_odds)
        .withColumn("precision", positives / (positives + negatives))
    )

"""Detect automated accounts from tweet content and posting times."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.text import words
from feedsift.functions.times import DAY, HOUR, MINUTE, micros
from feedsift.models import scoring
from feedsift.models.convergence import ConvergenceCriteria
from feedsift.operators.ranking import first_per_key
from feedsift.scratch import materialize

# Regular expressions for binary text features.
_TRAIT_PATTERNS = {
    "links": r"https?://",
    "replies": r"\A@",
    "retweets": r"\ART @",
    "mentions": r"@\w",
    "hashtags": r"#\p{L}",
    "symbols": r"\$[A-Z]",
}
_MARKUP = r"https?://\S+|[@#$]\S+"

# Periods for cyclical time features: humans follow a daily cycle, while bots post on fixed schedules.
_CYCLES = {"day": DAY, "hour": HOUR, "quarter": 15 * MINUTE, "minute": MINUTE}

_FEATURES = [
    "activity",
    "repetition",
    "length",
    *_TRAIT_PATTERNS,
    *(
        f"{cycle}_{suffix}"
        for cycle in _CYCLES
        for suffix in ("sin", "cos", "regularity")
    ),
]


def classify_accounts(
    tweets: DataFrame,
    labels: DataFrame,
    model_path: str,
    until: ConvergenceCriteria = ConvergenceCriteria(),
) -> scoring.ScoringResult:
    """Fit a model on the training split, save it, and score every account."""
    accounts = materialize(
        account_features(tweets)
        .join(labels.withColumnRenamed("automated", "label"), "user_id", "left")
        .withColumn("split", scoring.split())
    )
    scoring.train(
        accounts,
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        blank=dict.fromkeys(_FEATURES, F.lit(0.0)),
        path=model_path,
        until=until,
        regParam=0.03,
    )
    scored = scoring.score(accounts, model_path).select(
        "user_id", "label", "split", "tweets", "score"
    )
    return scoring.ScoringResult(
        scored, scoring.report_metrics(scored, "automated account classifier")
    )


def account_features(tweets: DataFrame) -> DataFrame:
    """Compute the ``tweets`` count and model features for each ``user_id``.

    All features support partial aggregation, so a high-volume account's tweets never have to be
    shuffled to a single task.
    """
    features = {
        name: F.col("tweet_txt").rlike(pattern).cast("int")
        for name, pattern in _TRAIT_PATTERNS.items()
    }
    features["length"] = F.log1p(F.length("tweet_txt"))
    for name, period in _CYCLES.items():
        phase = (
            F.unix_micros("timestamp") % micros(period) * (math.tau / micros(period))
        )
        features |= {f"{name}_sin": F.sin(phase), f"{name}_cos": F.cos(phase)}
    text_hash = F.xxhash64(words(F.regexp_replace("tweet_txt", _MARKUP, "")))
    tweet_count = F.count("*")
    # Dividing by count + 1 shrinks the means towards zero for accounts with few tweets.
    accounts = (
        first_per_key(tweets, ["user_id", "tweet_id"], ["timestamp", "tweet_txt"])
        .groupBy("user_id")
        .agg(
            tweet_count.alias("tweets"),
            F.log(tweet_count).alias("activity"),
            (1 - F.count_distinct(text_hash) / tweet_count).alias("repetition"),
            *(
                (F.sum(feature) / (tweet_count + 1)).alias(name)
                for name, feature in features.items()
            ),
        )
    )
    return accounts.withColumns(
        {
            f"{name}_regularity": F.hypot(f"{name}_sin", f"{name}_cos")
            for name in _CYCLES
        }
    )

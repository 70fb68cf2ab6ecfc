"""Classify job seeker tweets from unigrams and bigrams, to catch those the phrase rule misses."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.routes import JOB_RULE, PhraseRule
from feedsift.functions.text import word_ngrams, words
from feedsift.models import scoring
from feedsift.models.convergence import ConvergenceCriteria
from feedsift.operators.labels import labelled_tweets, majority_labels, tweet_texts
from feedsift.operators.tweets import parse_tweets, tweet_rows
from feedsift.scratch import materialize

# Terms are hashed to a fixed number of features, so model size does not grow with the data.
_NUM_FEATURES = 1 << 17


def train_model(
    tweets: DataFrame,
    verdicts: DataFrame,
    model_path: str,
    until: ConvergenceCriteria = ConvergenceCriteria(),
) -> scoring.ClassifierMetrics:
    """Fit a model on the training split, save it, and evaluate it on the test split."""
    labelled = materialize(
        labelled_tweets(tweets, verdicts).withColumn("split", scoring.split())
    )
    scoring.train(
        _with_terms(labelled),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        blank={"terms": F.array().cast("array<string>")},
        path=model_path,
        until=until,
        regParam=0.01,
        standardization=False,
    )
    test_df = labelled.filter(F.col("split") == scoring.TEST)
    return scoring.report_metrics(
        score_tweets(test_df, model_path), "job seeker classifier"
    )


def classify_job_seekers(
    tweets: DataFrame,
    verdicts: DataFrame,
    model_path: str,
    until: ConvergenceCriteria = ConvergenceCriteria(),
) -> scoring.ScoringResult:
    """Train and save a model, then score all labelled and unlabelled tweets."""
    metrics = train_model(tweets, verdicts, model_path, until)
    texts = (
        tweet_texts(tweets)
        .join(majority_labels(verdicts), "tweet_id", "left")
        .select("tweet_id", "tweet_txt", "label", scoring.split().alias("split"))
    )
    return scoring.ScoringResult(
        score_tweets(texts, model_path).drop("tweet_txt"), metrics
    )


def score_tweets(tweets: DataFrame, model_path: str) -> DataFrame:
    """Add a saved model's job seeker ``score`` and ``predicted`` flag. Supports streaming."""
    scored = scoring.score(_with_terms(tweets), model_path).drop("terms")
    return scored.withColumn("predicted", F.col("score") >= scoring.THRESHOLD)


def missed_job_seekers(
    messages: DataFrame, model_path: str, rule: PhraseRule = JOB_RULE
) -> DataFrame:
    """Return tweets that the rule routes as general but a saved model classifies as job seekers.

    On a stream this is stateless and needs no shuffle. The model is loaded once, at stream startup.
    """
    general_tweets = tweet_rows(parse_tweets(messages)).filter(~rule.matches())
    return (
        score_tweets(general_tweets, model_path).filter("predicted").drop("predicted")
    )


def _with_terms(tweets: DataFrame) -> DataFrame:
    unigrams = tweets.withColumn("terms", words(F.lower("tweet_txt")))
    return unigrams.withColumn(
        "terms", F.concat("terms", word_ngrams(F.col("terms"), 2))
    )

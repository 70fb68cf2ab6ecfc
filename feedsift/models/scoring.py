"""Shared classifier utilities: train/test split, training, scoring and evaluation."""

import logging
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.models.convergence import ConvergenceCriteria

logger = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
THRESHOLD = 0.5

# Number of bins in the score histogram used to compute evaluation metrics.
_SCORE_STEPS = 10_000


class ClassifierMetrics(NamedTuple):
    """Evaluation metrics on the test split. Undefined metrics are None."""

    positives: int
    negatives: int
    auc: float | None
    precision: float | None
    recall: float | None


class ScoringResult(NamedTuple):
    """All scored rows and the evaluation metrics on the test split."""

    rows: DataFrame
    quality: ClassifierMetrics


def split() -> Column:
    """Assign a row to the train, test or unlabelled split from its ``label`` and ``holdout`` flag."""
    return (
        F.when(F.col("label").isNull(), UNLABELLED)
        .when(F.col("holdout"), TEST)
        .otherwise(TRAIN)
    )


def train(
    df: DataFrame,
    feature_transformer: Transformer,
    blank: dict[str, Column],
    path: str,
    until: ConvergenceCriteria,
    **params,
) -> None:
    """Fit a logistic regression on the ``train`` split and save it to a new directory.

    One synthetic example per class, with the input values in ``blank``, is added as a prior so the
    model is defined even when a class has no examples yet.
    """
    prior = df.sparkSession.range(2, numPartitions=1).toDF("label").withColumns(blank)
    train_df = df.filter(F.col("split") == TRAIN).select(
        F.col("label").cast("bigint"), *blank
    )
    classifier = LogisticRegression(family="binomial", **until.settings, **params)
    train_df = train_df.unionByName(prior).hint("rebalance")
    model = Pipeline(stages=[feature_transformer, classifier]).fit(train_df)
    until.check("the classifier", model.stages[-1].summary.totalIterations)
    model.save(path)


def score(df: DataFrame, path: str) -> DataFrame:
    """Add a ``score`` column with the positive-class probability from a saved model."""
    scored = PipelineModel.load(path).transform(df)
    # Wrapping the score in explode() stops a downstream filter from evaluating the model twice.
    score_col = F.explode(F.array(vector_to_array("probability")[1]))
    return scored.select(*df.columns, score_col.alias("score"))


def report_metrics(scored: DataFrame, model_name: str) -> ClassifierMetrics:
    """Compute and log evaluation metrics on the ``test`` split."""
    histogram = (
        scored.filter(F.col("split") == TEST)
        .groupBy(F.floor(F.col("score") * _SCORE_STEPS))
        .agg(F.count_if("label"), F.count_if(~F.col("label")))
    )
    positives = negatives = true_positives = predicted_positives = concordant_pairs = 0
    for score_bin, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        if score_bin >= THRESHOLD * _SCORE_STEPS:
            true_positives = true_positives + bin_positives
            predicted_positives = predicted_positives + bin_positives + bin_negatives
    metrics = ClassifierMetrics(
        positives,
        negatives,
        auc=(
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        precision=true_positives / predicted_positives if predicted_positives else None,
        recall=true_positives / positives if positives else None,
    )
    logger.info("%s on held-out labels: %s", model_name, metrics)
    return metrics

"""Discover topics by k-means clustering of TF-IDF vectors with cosine distance."""

import logging
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsift.functions.text import WORD, words
from feedsift.models.convergence import ConvergenceCriteria
from feedsift.operators.labels import tweet_texts
from feedsift.operators.ranking import top_per_group
from feedsift.scratch import cached, materialize, materialize_and_measure

logger = logging.getLogger(__name__)

# Words are hashed to a fixed number of features, so model size does not grow with the data.
_NUM_FEATURES = 1 << 15
# A small constant feature, because cosine distance is undefined for an all-zero TF-IDF vector.
_BIAS = 0.001

_TEXTS_PER_TASK = 500_000
_MIN_TASKS = 8
_MAX_ATTEMPTS = 5


class Topics(NamedTuple):
    """Each tweet's ``words`` count and ``topic``, and each topic's ranked keywords."""

    tweets: DataFrame
    telling_words: DataFrame


def discover_topics(
    tweets: DataFrame,
    model_path: str,
    num_topics: int = 8,
    seed: int = 0,
    until: ConvergenceCriteria = ConvergenceCriteria(),
) -> Topics:
    """Fit and save a topic model on tweets with at least one word, then assign their topics."""
    with_words = tweet_texts(tweets).filter(F.col("tweet_txt").rlike(WORD))
    texts, num_texts = materialize_and_measure(with_words, F.count("*"))
    if num_texts:
        _fit(texts, num_texts, num_topics, seed, until).save(model_path)
        assigned = _apply_model(texts, model_path)
    else:
        assigned = _model_inputs(texts).withColumn("topic", F.lit(0))
    word_count = F.size("terms").alias("words")
    assigned = materialize(assigned.select("tweet_id", word_count, "topic", "terms"))
    return Topics(assigned.drop("terms"), _rank_topic_keywords(assigned))


def assign_topics(tweets: DataFrame, model_path: str) -> DataFrame:
    """Add the ``topic`` predicted by a saved model to each tweet. Supports streaming."""
    return _apply_model(tweets, model_path).select(*tweets.columns, "topic")


def _apply_model(tweets: DataFrame, model_path: str) -> DataFrame:
    return PipelineModel.load(model_path).transform(_model_inputs(tweets))


def _model_inputs(tweets: DataFrame) -> DataFrame:
    return tweets.withColumns({"terms": words("tweet_txt"), "bias": F.lit(_BIAS)})


def _fit(
    texts: DataFrame,
    num_texts: int,
    num_topics: int,
    seed: int,
    until: ConvergenceCriteria,
) -> PipelineModel:
    # The initial centroids depend on row order, so partition and sort deterministically.
    distinct_texts = _model_inputs(
        texts.groupBy("tweet_txt")
        .agg(F.count("*").alias("copies"))
        .repartition(max(_MIN_TASKS, num_texts // _TEXTS_PER_TASK), "tweet_txt")
        .sortWithinPartitions("tweet_txt")
    )
    stages = [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=_NUM_FEATURES),
        IDF(inputCol="counts", outputCol="weights", minDocFreq=2),
        VectorAssembler(inputCols=["weights", "bias"], outputCol="features"),
    ]
    vectoriser = Pipeline(stages=stages).fit(distinct_texts)
    with cached(
        vectoriser.transform(distinct_texts).select("features", "copies")
    ) as vectors:
        kmeans_model = _fit_balanced_clusters(
            vectors, num_texts, num_topics, seed, until
        )
    return PipelineModel([*vectoriser.stages, kmeans_model])


def _fit_balanced_clusters(
    vectors: DataFrame,
    num_texts: int,
    num_topics: int,
    seed: int,
    until: ConvergenceCriteria,
) -> KMeansModel:
    """Retry k-means while a cluster is empty or has most tweets; return the most balanced model."""
    attempts = []
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_topics,
            distanceMeasure="cosine",
            weightCol="copies",
            predictionCol="topic",
            seed=seed * _MAX_ATTEMPTS + attempt,
            **until.settings,
        ).fit(vectors)
        until.check("the clustering", model.summary.numIter)
        sizes = dict(model.transform(vectors).groupBy("topic").sum("copies").collect())
        attempts.append((-len(sizes), max(sizes.values()), attempt, model))
        is_balanced = len(sizes) == num_topics and max(sizes.values()) <= num_texts / 2
        if is_balanced or model.summary.trainingCost < 1e-9:
            break
    if not is_balanced:
        logger.warning(
            "no attempt gave %d topics of which none holds most tweets", num_topics
        )
    return min(attempts)[-1]


def _rank_topic_keywords(assigned: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each topic's top keywords: words frequent in that topic and rare in the others."""
    scored = (
        assigned.select("topic", F.explode(F.array_distinct("terms")).alias("word"))
        .groupBy("topic", "word")
        .agg(F.count("*").alias("tweets"))
        .withColumn(
            "share", F.col("tweets") / F.sum("tweets").over(Window.partitionBy("word"))
        )
    )
    order_by = [(F.col("tweets") * F.pow("share", 3)).desc(), "word"]
    return top_per_group(scored, ["topic"], order_by, top_k).select(
        "topic", "rank", "word", "tweets", "share"
    )

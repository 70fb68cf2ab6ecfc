"""Tests that evaluate models on held-out data and check that it does not leak into training."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from feedsift import schemas
from feedsift.models.automation import classify_accounts
from feedsift.models.convergence import ConvergenceCriteria
from feedsift.models.forecast import volume_forecast
from feedsift.models.job_seekers import (
    classify_job_seekers,
    missed_job_seekers,
    score_tweets,
    train_model,
)
from feedsift.models.topics import assign_topics, discover_topics
from feedsift.models.word_vectors import nearest_neighbours, related_words
from feedsift.operators.labels import tweet_texts
from feedsift.plans import models as plans
from feedsift.sources.datasets import read_table, stream_table, table_path
from feedsift.streaming.runner import append_stream, await_termination
from tests.support.builders import create_df, create_lines_df, make_tweet, tweets
from tests.support.compare import (
    assert_results_equal,
    run_reference_query,
    collect_tuples,
)

HOUR_US = 3_600_000_000


def compute_pairwise_auc(scored_df) -> float:
    held_out = collect_tuples(
        scored_df.filter("split = 'test'").select("label", "score")
    )
    positive_scores, negative_scores = (
        [score for label, score in held_out if label is target]
        for target in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 30
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


def flip_held_out_labels(labels_df, key_col: str, label_col: str):
    held_out_df = labels_df.filter("holdout").select(key_col)
    flipped_df = labels_df.join(held_out_df, key_col, "left_semi").withColumn(
        label_col, ~F.col(label_col)
    )
    return flipped_df.unionByName(labels_df.join(held_out_df, key_col, "left_anti"))


@pytest.mark.parametrize(
    ("classify", "data", "label_table", "key", "label"),
    [
        (classify_job_seekers, "medium_data", "tweet_labels", "tweet_id", "seeks_job"),
        (classify_accounts, "large_data", "account_labels", "user_id", "automated"),
    ],
)
def test_classifier_ranks_held_out_rows_without_label_leakage(
    spark, request, tmp_path, classify, data, label_table, key, label
):
    data_dir = request.getfixturevalue(data)
    tweets_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("stored_tweets", label_table)
    )
    scored_df, metrics = classify(tweets_df, labels_df, str(tmp_path / "model"))
    scores = dict(collect_tuples(scored_df.select(key, "score")))
    assert scored_df.count() == len(scores) == tweets_df.select(key).distinct().count()
    assert all(0 <= score <= 1 for score in scores.values())
    assert compute_pairwise_auc(scored_df) >= 0.8
    assert metrics.auc == pytest.approx(compute_pairwise_auc(scored_df), abs=0.005)

    rescored_df, _ = classify(
        tweets_df, flip_held_out_labels(labels_df, key, label), str(tmp_path / "other")
    )
    assert dict(collect_tuples(rescored_df.select(key, "score"))) == pytest.approx(
        scores, abs=1e-9
    )


def test_labels_use_majority_vote_and_single_class_training_succeeds(spark, tmp_path):
    tweets_df = tweets(
        spark, *(make_tweet(tweet_id, "the same text") for tweet_id in "abcd")
    )
    votes = [("a", True, False), ("a", True, False), ("a", False, False)]
    votes += [
        ("b", True, False),
        ("b", False, True),
        ("c", False, False),
        ("c", None, True),
    ]
    labels_df = create_df(
        spark, [(n, *vote) for n, vote in enumerate(votes)], schemas.TWEET_LABEL
    )
    scored_df, metrics = classify_job_seekers(
        tweets_df, labels_df, str(tmp_path / "model")
    )
    rows = sorted(collect_tuples(scored_df))
    assert [row[:3] for row in rows] == [
        ("a", True, "train"),
        ("b", None, "unlabelled"),
        ("c", False, "test"),
        ("d", None, "unlabelled"),
    ]
    assert len({row[3:] for row in rows}) == 1
    assert metrics.auc is None


def test_streaming_scores_match_batch_scores(
    spark, medium_data, database, stream_options, tmp_path
):
    model_path = str(tmp_path / "model")
    tweets_df = read_table(spark, medium_data, "stored_tweets")
    train_model(tweets_df, read_table(spark, medium_data, "tweet_labels"), model_path)
    missed_df = missed_job_seekers(
        stream_table(spark, medium_data, "topic_messages"), model_path
    )
    await_termination(append_stream(missed_df, database, "missed", stream_options))

    general_df = spark.createDataFrame(
        run_reference_query("exclude_phrase", medium_data)
    ).drop("timestamp")
    expected = (
        score_tweets(general_df, model_path).filter("score >= 0.5").drop("predicted")
    )
    assert 0 < expected.count() < general_df.count() / 2
    assert_results_equal(database.read("missed").drop("timestamp"), expected)


def test_missed_job_seekers_meets_precision_and_recall_thresholds(spark, large_data):
    net_votes = Counter()
    for annotation in pq.read_table(table_path(large_data, "topic_labels")).to_pylist():
        net_votes[annotation["tweet_id"]] += {True: 1, False: -1, None: 0}[
            annotation["seeks_job"]
        ]
    general_ids = run_reference_query("exclude_phrase", large_data)[
        "tweet_id"
    ].to_pylist()
    labelled_ids = {tweet_id for tweet_id in general_ids if net_votes[tweet_id]}
    positive_ids = {tweet_id for tweet_id in labelled_ids if net_votes[tweet_id] > 0}
    predicted_ids = labelled_ids & {
        row[0] for row in collect_tuples(plans.missed_job_seekers(spark, large_data))
    }
    assert len(predicted_ids & positive_ids) >= 0.8 * len(predicted_ids)
    assert len(predicted_ids & positive_ids) >= 0.65 * len(positive_ids) >= 50


def test_training_logs_non_convergence(spark, small_data, tmp_path, caplog):
    tables = [
        read_table(spark, small_data, name)
        for name in ("stored_tweets", "tweet_labels")
    ]
    train_model(*tables, str(tmp_path / "settled"))
    assert "did not settle" not in caplog.text
    train_model(*tables, str(tmp_path / "cut short"), ConvergenceCriteria(max_steps=2))
    assert "did not settle" in caplog.text


@pytest.mark.parametrize("data", ["small_data", "medium_data", "large_data"])
def test_forecast_mae_is_within_baseline_tolerance_without_leakage(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    routed_rows = collect_tuples(
        run_reference_query("routed_stored_tweets", data_dir).select(
            ["timestamp", "route"]
        )
    )
    counts = Counter((timestamp // HOUR_US, route) for timestamp, route in routed_rows)
    training_hours = range(min(counts)[0], max(counts)[0] - 23)
    tweets_df = read_table(spark, data_dir, "stored_tweets")
    rows = sorted(collect_tuples(volume_forecast(tweets_df)))
    assert len(rows) == 48
    for start, route, actual, baseline, forecast in rows:
        same_hour_counts = [
            counts[hour, route]
            for hour in training_hours
            if (hour - start // HOUR_US) % 24 == 0
        ]
        assert actual == counts[start // HOUR_US, route]
        assert baseline == pytest.approx(np.mean(same_hour_counts))
        assert 0 <= forecast < math.inf
    actual, baseline, forecast = np.array([row[2:] for row in rows]).T
    assert np.abs(forecast - actual).mean() <= 1.05 * np.abs(baseline - actual).mean()

    held_out_df = tweets_df.filter(
        F.unix_micros("timestamp") >= training_hours.stop * HOUR_US
    )
    rerun_rows = sorted(collect_tuples(volume_forecast(tweets_df.union(held_out_df))))
    assert [row[4] for row in rerun_rows] == pytest.approx(list(forecast))


def mean_cosine_similarity(groups: list[list[Counter]], idf: dict[str, float]) -> float:
    similarity_sum = pair_count = 0
    for group in groups:
        vector_sum = Counter()
        for counts in group:
            norm = math.hypot(*(count * idf[word] for word, count in counts.items()))
            vector_sum.update(
                {word: count * idf[word] / norm for word, count in counts.items()}
            )
        similarity_sum += sum(value**2 for value in vector_sum.values()) - len(group)
        pair_count += len(group) * (len(group) - 1)
    return similarity_sum / pair_count


def test_topics_are_balanced_coherent_and_deterministic(spark, medium_data, tmp_path):
    tweets_df = read_table(spark, medium_data, "stored_tweets")
    model_path = str(tmp_path / "model")
    result = discover_topics(tweets_df, model_path)
    rows = sorted(collect_tuples(result.tweets))
    texts = dict(collect_tuples(tweet_texts(tweets_df)))
    word_counts = {
        key: Counter(regex.findall(r"\p{L}+", text)) for key, text in texts.items()
    }
    assert [row[:2] for row in rows] == sorted(
        (key, counts.total()) for key, counts in word_counts.items() if counts
    )

    by_topic = defaultdict(list)
    for tweet_id, _, topic in rows:
        by_topic[topic].append(word_counts[tweet_id])
    assert sorted(by_topic) == list(range(8))
    assert max(map(len, by_topic.values())) <= len(rows) / 2
    corpus = [counts for counts in word_counts.values() if counts]
    doc_frequency = Counter(word for counts in corpus for word in counts)
    idf = {word: math.log(len(rows) / count) for word, count in doc_frequency.items()}
    assert mean_cosine_similarity(
        list(by_topic.values()), idf
    ) >= 1.3 * mean_cosine_similarity([corpus], idf)

    assert result.telling_words.count() == 80
    assigned_df = assign_topics(
        create_lines_df(spark, texts[rows[0][0]], "").toDF("tweet_txt"), model_path
    )
    assert collect_tuples(assigned_df)[0][1] == rows[0][2]
    rerun_result = discover_topics(tweets_df.repartition(3), str(tmp_path / "again"))
    assert sorted(collect_tuples(rerun_result.tweets)) == rows


def test_related_words_share_a_topic(spark):
    rng = Random(0)
    topics = [
        [prefix + letter for letter in "abcdef"] for prefix in ("coin", "loan", "hire")
    ]
    texts = [" ".join(rng.choices(rng.choice(topics), k=8)) for _ in range(1500)]
    rows = collect_tuples(
        related_words(create_lines_df(spark, *texts, "rare").toDF("tweet_txt"), count=5)
    )
    assert len(rows) == 18 * 5
    assert all(
        word[:4] == related[:4] and word != related for word, _, related, _ in rows
    )


def test_min_word_count_stays_at_five_for_large_corpus(spark):
    word_expr = (
        "translate(string(pmod(xxhash64(id, place), 300)), '0123456789', 'abcdefghij')"
    )
    common_words_expr = (
        f"concat_ws(' ', transform(sequence(1, 12), place -> {word_expr}))"
    )
    texts_df = spark.range(100_000).selectExpr(
        f"{common_words_expr} || if(id < 5, ' five', '') || if(id < 4, ' four', '') AS tweet_txt"
    )
    vocabulary = {
        word for (word,) in collect_tuples(related_words(texts_df).select("word"))
    }
    assert len(vocabulary) == 301 and "five" in vocabulary and "four" not in vocabulary


@pytest.mark.parametrize("size", [1, 3, 300])
def test_nearest_neighbours_are_exact(spark, size):
    matrix = np.random.default_rng(0).normal(size=(size, 6))
    vector_rows = [(str(index), vector) for index, vector in enumerate(matrix.tolist())]
    vectors_df = spark.createDataFrame(vector_rows, "word string, vector array<double>")
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {
        (str(word), rank, str(neighbour))
        for word in range(size)
        for rank, neighbour in enumerate(
            np.argsort(-unit_vectors @ unit_vectors[word])[1:5], 1
        )
    }
    assert {
        row[:3]
        for row in collect_tuples(nearest_neighbours(vectors_df, 4, block_rows=70))
    } == expected

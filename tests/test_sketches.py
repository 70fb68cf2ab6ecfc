"""Test that estimates stay within their error bounds, even when sketch capacity is exceeded."""

import math
from collections import defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from feedsift import schemas
from feedsift.analytics import sketches
from feedsift.plans import reports
from feedsift.sources.datasets import read_table
from tests.support.builders import create_df
from tests.support.compare import run_reference_query, collect_tuples


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_frequent_words(rows, exact_counts):
    total = sum(exact_counts.values())
    assert {word for word, _, _ in rows} >= {
        w for w, n in exact_counts.items() if n >= total * 0.001
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert exact_counts[word] >= total * 0.0005
        assert abs(estimate - exact_counts[word]) <= total * 0.00025


def test_distinct_authors(spark, data_dir):
    authors = defaultdict(list)
    for row in run_reference_query("routed_stored_tweets", data_dir).to_pylist():
        for key in product(
            (str(row["timestamp"].date()), "all"), (row["route"], "all")
        ):
            authors[key].append(row["user_id"])
    rows = collect_tuples(reports.approx_distinct_authors(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(authors)
    for period, route, row_count, estimate in rows:
        assert row_count == len(authors[period, route])
        assert estimate == pytest.approx(len(set(authors[period, route])), rel=0.03)


def test_audience_overlap(spark, data_dir):
    tweets = collect_tuples(
        read_table(spark, data_dir, "stored_tweets").select("user_id", "tweet_txt")
    )
    audiences = defaultdict(set)
    for rule in read_table(spark, data_dir, "routing_rules").collect():
        if rule.enabled and rule.phrase:
            audiences[rule.category] |= {
                user for user, text in tweets if rule.phrase in text
            }
    rows = collect_tuples(reports.approx_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for a, b, union_estimate, intersection_estimate in rows:
        union_size = len(audiences[a] | audiences[b])
        assert abs(union_estimate - union_size) <= 0.03 * union_size
        assert (
            abs(intersection_estimate - len(audiences[a] & audiences[b]))
            <= 0.03 * union_size
        )


def test_audience_overlap_of_large_and_empty_audiences(spark):
    tweets_df = spark.range(150_000).selectExpr(
        "string(id) AS user_id", "elt(int(id % 3) + 1, 'a', 'b', 'ab') AS tweet_txt"
    )
    rules_df = create_df(
        spark, [(1, name, name, 1, True) for name in "abc"], schemas.ROUTING_RULE
    )
    rows = sorted(
        collect_tuples(
            sketches.audience_overlap(sketches.audience_summaries(tweets_df, rules_df))
        )
    )
    exact_counts = [(150_000, 50_000), (100_000, 0), (100_000, 0)]
    assert [row[2:] for row in rows] == [
        pytest.approx(pair, abs=4500) for pair in exact_counts
    ]


def test_frequent_words(spark, data_dir):
    exact_counts = {
        word: count
        for word, count, _ in collect_tuples(
            run_reference_query("word_count_job", data_dir)
        )
    }
    assert_frequent_words(
        collect_tuples(reports.approx_frequent_words(spark, data_dir)), exact_counts
    )


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    number_col = F.expr("if(id % 4 = 0, bigint(1000000 / (id + 1)), id)").cast("string")
    words_df = spark.range(400_000).select(
        F.translate(number_col, "0123456789", "abcdefghij").alias("w")
    )
    exact_counts = dict(collect_tuples(words_df.groupBy("w").count()))
    assert_frequent_words(
        collect_tuples(sketches.frequent_words(words_df, "w")), exact_counts
    )


def test_delivery_lag(spark, data_dir):
    lags_by_hour = defaultdict(list)
    for _, published, received, _, _ in collect_tuples(
        run_reference_query("read_messages", data_dir)
    ):
        lags_by_hour[published - published % 3_600_000_000].append(received - published)
    rows = collect_tuples(reports.approx_delivery_lag(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(lags_by_hour)
    for hour, count, *estimates, max_lag in rows:
        sorted_lags = sorted(lags_by_hour[hour])
        assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.002) * count))
            max_rank = min(count, math.ceil((quantile + 0.002) * count) + 1)
            assert sorted_lags[min_rank - 1] <= estimate <= sorted_lags[max_rank - 1]

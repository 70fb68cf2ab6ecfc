"""Tests for skew handling, parallelism over long time ranges, and query plan structure."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from random import Random
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.analytics import corpus
from feedsift.functions.times import MINUTE
from feedsift.graph.groups import map_links_to_groups
from feedsift.operators import joins
from feedsift.operators.cooccurrence import find_cooccurring_pairs
from feedsift.operators.joins import (
    lookup,
    filter_by_keys,
    salted_join,
    with_group_total,
)
from feedsift.operators.timeline import with_max_before
from feedsift.plans.catalog import all_plans
from feedsift.scratch import discard, materialize, shared_folder, temporary_results
from feedsift.session import SKEW_JOIN_SETTINGS, session_settings
from feedsift.sinks import totals
from feedsift.sinks.loads import Load
from feedsift.sinks.tables import Database
from feedsift.sinks.text import write_window_files
from feedsift.sources.replay import replay
from feedsift.streaming import instants, panes
from feedsift.streaming.redeliveries import drop_redeliveries
from feedsift.streaming.runner import await_termination
from feedsift.streaming.totals import running_author_profiles, profile_sightings
from tests.support.builders import create_df, message, make_payload
from tests.support.compare import (
    assert_results_equal,
    collect_row_counts,
    run_reference_query,
    collect_tuples,
)
from tests.support.failures import reopen_in_new_catalog

PLAIN_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_text(spark, small_data, capsys):
    def explain(name: str) -> str:
        all_plans()[name](spark, small_data).explain()
        return capsys.readouterr().out

    return explain


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture(params=["whole table", "hot keys"])
def what_is_broadcast(request, monkeypatch) -> None:
    if request.param == "hot keys":
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 3000)
        monkeypatch.setattr(joins, "HOT_KEY_RARITY", 100)


def test_hot_key_is_distributed_across_partitions(spark, what_is_broadcast):
    skewed_df = spark.range(9000, numPartitions=16).selectExpr(
        "id", "if(id < 8000, 0, id) AS key"
    )
    with session_settings(
        spark, PLAIN_SHUFFLE_CONF | {"spark.sql.shuffle.partitions": "16"}
    ):
        totals_df = with_group_total(skewed_df, "key", "size")
        assert dict(collect_tuples(totals_df.groupBy("size").count())) == {
            8000: 8000,
            1: 1000,
        }
        assert max_partition_fraction(totals_df.where("size > 0")) < 0.3

        for join_fn in (lookup, salted_join):
            joined_df = join_fn(
                skewed_df,
                spark.range(8001).selectExpr("id AS key", "id AS value"),
                "key",
            )
            assert dict(collect_tuples(joined_df.groupBy("value").count())) == {
                0: 8000,
                8000: 1,
            }
            assert max_partition_fraction(joined_df) < 0.3


def test_unmatched_hot_key_is_distributed_across_partitions(spark, what_is_broadcast):
    skewed_df = spark.range(9000, numPartitions=8).selectExpr(
        "if(id < 8000, -1, id) AS key"
    )
    lookup_df = spark.range(8001).selectExpr("id AS key", "id AS value")
    with session_settings(spark, PLAIN_SHUFFLE_CONF):
        joined_df = lookup(skewed_df, lookup_df, "key", "left")
        assert dict(collect_tuples(joined_df.groupBy("value").count())) == {
            None: 8999,
            8000: 1,
        }
        assert max_partition_fraction(joined_df) < 0.3


def test_duplicate_rows_are_distributed_across_shards_and_replay_files(spark, tmp_path):
    duplicates_df = spark.range(0, 6400, 1, 64).selectExpr(
        "'x' AS value", "timestamp_seconds(0) AS at"
    )
    write_window_files(duplicates_df, str(tmp_path / "archive"), MINUTE, "at", shards=4)
    assert len(list(tmp_path.glob("archive/*/part-*"))) == 4
    replay(
        duplicates_df,
        "at",
        [],
        str(tmp_path / "replay"),
        lambda _: Mock(recentProgress=[]),
    )
    assert len(list(tmp_path.glob("replay/inbox/*/part-*"))) >= 32


def test_hot_window_rows_are_not_concentrated_in_one_task(spark):
    arrivals_df = spark.range(0, 20_000_000, 10, 8).selectExpr(
        "0L AS start", "'general' AS route", "id AS instant"
    )
    window_config = panes._WindowConfig(20_000_000, 5_000_000, 500_000)
    bucket_sizes_df = (
        panes._bucket_arrivals(arrivals_df, 8, window_config)
        .groupBy("lane")
        .agg(F.sum(F.size("instants")))
    )
    assert max(size for _, size in collect_tuples(bucket_sizes_df)) < 2_000_000 / 7
    empty_state_df = spark.createDataFrame([], panes._STEP_SCHEMA).drop("timing")
    candidates_df = panes._candidate_pane_starts(
        arrivals_df, empty_state_df, window_config
    ).select("counts")
    counts = [
        count for (row_counts,) in collect_tuples(candidates_df) for count in row_counts
    ]
    assert sum(counts) == 2_000_000 and len(counts) < 10_000


def test_small_batch_does_not_rewrite_large_totals_table(
    database, inbox, stream_options
):
    def count_written_rows() -> int:
        database_dir = Path(database.location.removeprefix("file:"))
        return sum(
            pq.read_metadata(file).num_rows for file in database_dir.rglob("*.parquet")
        )

    for num_authors, expected_rows in ((5000, 5000), (50, 5050)):
        inbox.deliver(
            *(message(make_payload(user_id=str(user))) for user in range(num_authors))
        )
        updates_df = profile_sightings(inbox.stream())
        await_termination(
            running_author_profiles(updates_df, database, "profiles", stream_options)
        )
        assert count_written_rows() == expected_rows
    assert collect_row_counts(database.read("profiles").select("deliveries")) == {
        (1,): 4950,
        (2,): 50,
    }


def test_deltas_are_merged_when_fragmented_and_compacted_when_large(
    spark, database, monkeypatch
):
    monkeypatch.setattr(totals, "MAX_SMALL_FILES", 1)
    reducer_sql = "SELECT key, sum(n) AS n FROM {rows} GROUP BY key"
    sums = totals.Totals.open(database, "sums", "key bigint, n bigint", reducer_sql)
    row_counts = []
    for num_keys in (9000, 1, 1, 1, 1, 1):
        load = Load(sums.tables)
        sums.add(
            load, spark.range(num_keys).selectExpr("xxhash64(id) AS key", "1L AS n")
        )
        load.commit()
        row_counts.append(tuple(table.read().count() for table in sums.tables))
    # Compaction leaves one empty file, which counts towards the next small-file merge.
    assert row_counts == [
        (0, 9000),
        (0, 9001),
        (9000, 0),
        (9000, 1),
        (9000, 1),
        (9000, 2),
    ]
    assert collect_row_counts(
        reopen_in_new_catalog(database).read("sums").select("n")
    ) == {(1,): 8999, (6,): 1}


def test_redeliveries_are_deduplicated_without_reading_target_table(
    database, inbox, stream_options
):
    inbox.deliver(*(message("first", message_id=i) for i in range(100)))
    inbox.deliver(
        message("again", 0, 1, message_id=0), message("first", 0, 2, message_id=100)
    )
    with patch.object(Database, "read", side_effect=AssertionError):
        query = drop_redeliveries(inbox.stream(), database, "once", stream_options)
        await_termination(query)
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1
    assert collect_row_counts(database.read("once").select("payload")) == {
        ("first",): 101
    }


def test_job_seeker_leads_applies_semi_join_before_aggregation(plan_text):
    plan = plan_text("job_seeker_leads")
    assert plan.index("LeftSemi") > plan.rindex("Aggregate")


def test_map_links_to_groups_uses_skew_join_for_high_degree_node(spark):
    edges_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) source", "id target"
    )
    groups_df = spark.range(200_000).selectExpr("id AS node", "id % 10 AS group")
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, low_threshold_conf | SKEW_JOIN_SETTINGS):
        joined_df = (
            map_links_to_groups(edges_df, groups_df).groupBy("source", "target").count()
        )
        assert sum(count for *_, count in joined_df.collect()) == 200_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_is_preaggregated_into_few_histograms(spark, monkeypatch):
    monkeypatch.setattr(instants, "ROWS_PER_PACK", 20_000)
    df = spark.range(0, 100_000, 1, 2).selectExpr(
        "'hot' AS key", "id % 1000 AS instant"
    )
    packed_pdf = instants.pack_instants(df, ["key"]).toPandas()
    assert len(packed_pdf) == 6
    histogram = instants.merge_instants([packed_pdf[:2], packed_pdf[2:]], ["key"])[
        ("hot",)
    ]
    assert dict(zip(*histogram)) == dict.fromkeys(range(1000), 100)


def test_filter_by_keys_avoids_shuffle_for_small_key_set(spark, capsys):
    df = materialize(spark.range(1000))
    with session_settings(spark, PLAIN_SHUFFLE_CONF):
        filtered_df = filter_by_keys(
            df, create_df(spark, [(7,), (7,), (9,)], "id bigint"), "id"
        )
        assert sorted(collect_tuples(filtered_df)) == [(7,), (9,)]
        filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,9)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "apply_delete_notices",
        "merge_new_tweets",
        "file_keywords",
        "word_collocations",
        "hashtag_pairs",
        "reply_threads",
        "routing_accuracy",
        "phrase_suggestions",
        "new_job_seeker_alerts",
        "watched_account_tweets",
    ],
)
def test_results_match_reference_with_broadcast_disabled(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_RARITY", 10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_results_equal(
            all_plans()[name](spark, awkward_data),
            run_reference_query(name, awkward_data),
        )


@pytest.mark.parametrize("block_sizes", [[], [7], [3, 4]])
def test_running_max_is_independent_of_block_sizes(spark, block_sizes):
    rng = Random(1)
    rows = [(rng.randrange(-50, 50), rng.randrange(1000)) for _ in range(120)]
    result_df = with_max_before(
        create_df(spark, rows, "at bigint, v int"), "at", "v", "top", block_sizes
    )
    assert Counter(collect_tuples(result_df)) == Counter(
        (ts, value, max((v for other_ts, v in rows if other_ts < ts), default=None))
        for ts, value in rows
    )


@pytest.mark.parametrize("small_basket", [1, 4, 100])
def test_pair_counts_are_independent_of_basket_size_threshold(spark, small_basket):
    rng = Random(2)
    sizes = [*(rng.randrange(1, 5) for _ in range(40)), 12, 15, 30]
    rows = [
        (basket, rng.randrange(30)) for basket, n in enumerate(sizes) for _ in range(n)
    ]
    baskets_by_item = defaultdict(set)
    for basket, item in rows:
        baskets_by_item[item].add(basket)
    expected = [
        (
            a,
            b,
            pair_count,
            pytest.approx(pair_count / len(baskets_by_item[a] | baskets_by_item[b])),
        )
        for a, b in combinations(sorted(baskets_by_item), 2)
        if (pair_count := len(baskets_by_item[a] & baskets_by_item[b])) > 1
    ]
    pairs_df = find_cooccurring_pairs(
        create_df(spark, rows, "b int, i int"), "b", "i", small_basket
    )
    assert sorted(collect_tuples(pairs_df)) == expected


def test_huge_basket_avoids_pair_explosion(spark):
    small_baskets_df = spark.range(100_000).selectExpr(
        "id div 2 AS basket", "id AS item"
    )
    huge_basket_df = small_baskets_df.withColumn("basket", F.lit(-1))
    assert (
        find_cooccurring_pairs(
            small_baskets_df.union(huge_basket_df), "basket", "item"
        ).count()
        == 50_000
    )


def test_duplicate_large_baskets_generate_pairs_once(spark):
    baskets_df = spark.range(2000 * 200).selectExpr(
        "id div 200 AS basket", "id % 200 AS item"
    )
    counts_df = (
        find_cooccurring_pairs(baskets_df, "basket", "item")
        .groupBy("baskets", "jaccard")
        .count()
    )
    assert collect_tuples(counts_df) == [(2000, 1.0, 200 * 199 // 2)]


@pytest.mark.parametrize(
    "name",
    [
        "filter_phrase",
        "with_event_time",
        "feed_health",
        "most_retweeted",
        "tag_counts_by_window",
    ],
)
def test_payloads_are_parsed_once_in_jvm(plan_text, name):
    plan = plan_text(name)
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_count_words_partially_aggregates_before_single_shuffle(plan_text):
    plan = plan_text("count_words")
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")
    assert "ReadSchema: struct<text:string>" in plan


def test_count_bigrams_splits_lines_and_words_once_each(spark, capsys):
    files_df = spark.range(1).selectExpr("string(id) AS file_text")
    corpus.count_bigrams(files_df, "file_text").explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 2


@pytest.mark.parametrize("name", ["feed_gaps", "lateness_tradeoff", "volume_spikes"])
def test_timing_reports_prune_payload_and_use_equi_joins(plan_text, name):
    plan = plan_text(name)
    assert not any(
        term in plan for term in ("payload", "CartesianProduct", "NestedLoop")
    )


@pytest.mark.parametrize(
    "name", ["top_words_by_window", "trending_words", "file_keywords"]
)
def test_rankings_apply_group_limit_before_shuffle(plan_text, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_text(name))


def test_discard_deletes_only_materialized_results(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "mine"))
    external_df = spark.read.parquet(str(tmp_path / "mine"))
    materialized_df = materialize(spark.range(3))
    file_uri, *_ = materialized_df.inputFiles()
    assert shared_folder(spark).removeprefix("file:") in file_uri
    discard(external_df, materialized_df)
    assert external_df.count() == 3
    assert not Path(file_uri.removeprefix("file://")).exists()


def test_temporary_results_are_cleaned_up_on_failure(spark):
    retained_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), temporary_results():
        file_uri, *_ = materialize(
            materialize(retained_df).where("id > 0")
        ).inputFiles()
        raise ZeroDivisionError
    assert retained_df.count() == 3
    assert not Path(file_uri.removeprefix("file://")).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)

"""Test that the large-table and small-table code paths produce the same results."""

import pytest
from pyspark.sql import functions as F

from feedsift.llm import plans
from feedsift.llm.__main__ import main
from feedsift.llm.rows import repeat_rows
from feedsift.operators import joins
from feedsift.session import session_settings
from tests.llm.support import get_physical_plan, collect_row_counts

MANY_PARTITIONS_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.mark.parametrize(
    "plan",
    [
        plans.main_texts,
        plans.quality_verdicts,
        plans.near_duplicates,
        plans.deduplicated_passages,
        plans.source_mix,
    ],
)
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, small_data, monkeypatch, plan
):
    def run_plan():
        return collect_row_counts(plan(spark, small_data).drop("host_failure_rate"))

    expected = run_plan()
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_RARITY", 100)
    with session_settings(spark, MANY_PARTITIONS_SHUFFLE_CONF):
        assert run_plan() == expected


@pytest.mark.parametrize(
    "plan", [plans.token_counts, plans.piece_encodings, plans.secret_findings]
)
def test_row_wise_operators_prune_columns_and_avoid_shuffles(spark, small_data, plan):
    physical_plan = get_physical_plan(plan(spark, small_data))
    assert (
        "Exchange" not in physical_plan
        and "struct<doc_id:bigint,text:string>" in physical_plan
    )


def test_repeat_rows_supports_arbitrary_counts(spark):
    repeat_counts = [0, 1, 2, 65_536, 200_001]
    df = spark.createDataFrame(
        [(count, count) for count in repeat_counts], "wanted long, copies long"
    )
    counts_df = repeat_rows(df, "copies").groupBy("wanted").agg(F.count("*"))
    assert sorted(counts_df.collect()) == [
        (count, count) for count in repeat_counts if count
    ]


def test_cli_runs_plan_and_writes_output(spark, small_data, tmp_path):
    main(
        [
            "near-duplicates",
            "--data-dir",
            small_data,
            "--output",
            str(tmp_path / "groups"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "groups")).count() == 200

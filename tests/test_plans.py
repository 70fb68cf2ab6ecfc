"""Tests comparing each plan with its reference SQL on realistic, edge-case and empty tables."""

import pytest

from feedsift.plans.catalog import all_plans
from feedsift.plans.sql import has_statement
from tests.support.compare import assert_results_equal, run_reference_query

PLANS = all_plans()

# Plans whose results are sensitive to nulls, ties and duplicate keys.
DUPLICATE_SENSITIVE_PLANS = """
    author_profile_upsert diff_rows drop_redeliveries feed_health incremental_word_counts
    job_seeker_leads merge_new_tweets route_tweets rule_hit_report screen_name_history topic_backlog
    window_panes
""".split()


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", [name for name in PLANS if has_statement(name)])
def test_plan_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    expected = run_reference_query(name, data_dir)
    assert expected.num_rows or data == "empty_data"
    assert_results_equal(PLANS[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", DUPLICATE_SENSITIVE_PLANS)
def test_plan_matches_reference_sql_on_nulls_ties_and_duplicate_keys(
    spark, name, odd_data
):
    assert_results_equal(
        PLANS[name](spark, odd_data), run_reference_query(name, odd_data)
    )


@pytest.mark.parametrize("name", [name for name in PLANS if not has_statement(name)])
def test_plan_without_reference_sql_handles_edge_case_and_empty_tables(
    spark, name, awkward_data, empty_data
):
    edge_case_result, empty_result = (
        PLANS[name](spark, data_dir).toArrow()
        for data_dir in (awkward_data, empty_data)
    )
    assert edge_case_result.num_rows > 0
    assert empty_result.num_rows == 0
    assert empty_result.schema.types == edge_case_result.schema.types

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from feedsift.llm import plans, sql
from feedsift.llm.top_k import SortedLists, quantize, top_k, find_top_k_indices
from tests.llm.support import (
    collect_row_counts,
    run_reference_sql,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_results_equal

VECTOR_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))]
)


def brute_force_top_k(rows, k: int) -> Counter:
    valid_rows = [
        (vec_id, tuple(math.floor(64 * x) for x in vector))
        for vec_id, vector in rows
        if vec_id is not None and vector is not None
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    expected = Counter()
    for query_id, query in {row for row in valid_rows if row[0] % 5 == 0}:
        candidates = [row for row in valid_rows if row[0] != query_id]
        scored = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidates
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        expected.update(
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        )
    return expected


def search(spark, rows, k: int, **options) -> Counter:
    vectors_df = quantize(
        with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA)), 64
    )
    return collect_row_counts(
        top_k(vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, **options)
    )


def test_nearest_neighbours_match_reference_sql(spark, medium_data):
    assert_results_equal(
        plans.nearest_vectors(spark, medium_data),
        run_reference_sql(sql.NEAREST_VECTORS, medium_data),
    )


def test_sharded_search_matches_brute_force_on_ties_and_edge_cases(spark):
    rng = Random(1)
    rows = [
        (vec_id, [rng.randint(-2, 2) / 64 for _ in range(4)])
        for vec_id in range(-10, 80)
    ]
    rows += [(vec_id, [0.5, 0.5, -0.5, 0.0]) for vec_id in range(100, 140)]
    rows += [(141, [1.0, 1.0, 1.0, 1.0])] * 9 + [(145, [0.1, 0.2])] * 2
    rows += [
        (150, None),
        (155, [None, 1.0]),
        (160, [math.nan]),
        (165, [-math.inf]),
        (170, []),
    ]
    rows += [(None, [9.0] * 4), (175, [0.0] * 4), (180, [1e3, -1e3])]
    rows += [(185, [3e6, 1.0, 1.0, 1.0, 7.0])]
    assert search(spark, rows, 7, shard_rows=40, block_rows=12) == brute_force_top_k(
        rows, 7
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [0.5])]]
)
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    assert search(spark, rows, 20) == brute_force_top_k(rows, 20)


def test_score_is_clamped_on_int64_overflow(spark):
    assert search(spark, [(0, [1e30]), (1, [1e30])], 1) == {(0, 1, 1, 2**63 - 1): 1}


def test_scan_stops_early_when_no_unseen_vector_can_reach_top_k():
    vectors = np.random.default_rng(0).integers(0, 10, (4000, 8)).astype(np.float32)
    vectors[[7, 99, 3000]] += 50
    sorted_lists = SortedLists(vectors)
    assert find_top_k_indices(
        sorted_lists, np.ones((1, 8), np.float32), 3
    ).tolist() == [[7, 99, 3000]]
    assert sorted_lists.depth <= len(vectors) / 8

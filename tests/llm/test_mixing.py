from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import numpy as np
import pytest

from feedsift.llm import cube, plans
from feedsift.llm.mixing import MixConfig, mix_sources, named_weights, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_row_counts,
    read_parquet_rows,
    with_conflicting_columns,
    words,
)


def compute_redistributed_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = dict(zip(sources, cycle([5, 2, 1]))), {}
    while unassigned := [name for name in sources if name not in targets]:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, unassigned)
        )
        capped = {
            name: 2 * sizes[name]
            for name in unassigned
            if scale * weights[name] > 2 * sizes[name]
        }
        targets |= capped or {name: scale * weights[name] for name in unassigned}
    return targets


def assert_balanced(plan: list, input_rows: list[tuple]) -> None:
    expected = Counter(
        (doc_id, len(words(text)), source) for doc_id, text, _, source in input_rows
    )
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == expected
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows, sampling_rate = rows_by_source[source], target / (
            sizes[source] or 1
        )
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert all(abs(row.copies - sampling_rate) < 1 for row in source_rows)
        max_doc_size = max(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max_doc_size / 2 + 1e-6
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 2
        )


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = Random(1)
    sources = ["hot"] * 6 + ["Z", "é", "", "\U0001f600", "～", None]
    rows = [
        (i, "w " * rng.randrange(40), None, rng.choice(sources)) for i in range(300)
    ]
    rows += [(None, text, None, "odd") for text in EDGE_CASE_TEXTS]
    return (
        rows + [(7, "one two three", None, "copies")] * 200 + [(8, None, None, "void")]
    )


def test_every_corpus_source_meets_its_target(spark, medium_data):
    rows = [
        tuple(doc.values())[:4] for doc in read_parquet_rows(medium_data, "documents")
    ]
    result_df = plans.source_mix(spark, medium_data)
    assert result_df.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert_balanced(result_df.collect(), rows)


def test_plan_with_small_blocks_is_balanced_and_deterministic(spark, odd_rows):
    first_plan, second_plan = (
        plan_mix(
            with_conflicting_columns(create_documents_df(spark, rows, partitions)),
            plans.MIX_CONFIG,
            block_rows=16,
        ).collect()
        for rows, partitions in ((odd_rows, 2), (odd_rows[::-1], 5))
    )
    assert_balanced(first_plan, odd_rows)
    assert Counter(first_plan) == Counter(second_plan)


def test_mix_row_counts_match_plan(spark, odd_rows):
    docs_df = with_conflicting_columns(create_documents_df(spark, odd_rows))
    config = MixConfig(
        named_weights({"hot": 3, "copies": 1, None: 1}), volume=0.6, max_epochs=3
    )
    planned_counts = Counter()
    for row in plan_mix(docs_df, config).collect():
        planned_counts[row.doc_id, row.source] += row.copies
    mixed_df = mix_sources(docs_df, config)
    assert mixed_df.dtypes == docs_df.dtypes
    assert collect_row_counts(mixed_df, "doc_id", "source") == +planned_counts
    assert {source for _, source in +planned_counts} == {"hot", "copies", None}


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(create_documents_df(spark, []), plans.MIX_CONFIG).collect() == []


def test_cube_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = Random(2)
    probabilities = [0.1, 0.9, 0.5, 0.3, 0.3, 0.7, 1.0, 0.2, 0.4]
    sizes = [90, 40, 7, 7, 7, 7, 3, 2, 0]
    samples = np.array(
        [cube.run_flight_phase(probabilities, sizes, rng) for _ in range(4000)]
    )
    assert np.allclose(samples.sum(axis=1), sum(probabilities))
    assert np.allclose(samples @ sizes, np.dot(probabilities, sizes))
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert np.allclose(samples.mean(axis=0), probabilities, atol=0.03)

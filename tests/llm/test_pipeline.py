from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from feedsift.llm.vocabularies import PIECE_BPE, tokenizer_path
from feedsift.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.llm.test_mixing import compute_redistributed_targets
from tests.llm.test_simhash import find_connected_components, fingerprint

# Fake credential used only for testing.
FAKE_SECRET_KEY = "q7Zx9KpL2mVb8RtY4wNc6HsD1fGj"


def apply_stages(spark, docs_df) -> list[list]:
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [df.drop("a.b").collect() for df in stage_dfs]


@pytest.fixture(scope="module")
def stages(spark, small_data) -> list[list]:
    rows = [tuple(doc.values()) for doc in read_parquet_rows(small_data, "documents")]
    text_with_secret = f"{rows[0][1][:300]} {FAKE_SECRET_KEY} {rows[0][1][300:600]}"
    rows += (
        [(None, text) for text in EDGE_CASE_TEXTS]
        + rows[:5]
        + [(1000, text_with_secret, None, None, 1)]
    )
    return apply_stages(
        spark, with_conflicting_columns(create_documents_df(spark, rows))
    )


def test_language_filter_drops_only_unidentified_documents(stages):
    before, after = map(Counter, stages[:2])
    assert not after - before
    assert all(row.doc_id is None for row in before - after)
    assert all(any(map(str.isalpha, row.text)) for row in after)


def test_deduplication_keeps_one_document_per_cluster(stages):
    clusters = find_connected_components({fingerprint(row.text) for row in stages[1]})
    deduplicated = [fingerprint(row.text) for row in stages[2]]
    assert set(stages[2]) < set(stages[1])
    assert len(deduplicated) == len(clusters) and all(
        cluster & set(deduplicated) for cluster in clusters
    )


def test_mix_meets_targets_computed_from_stage_input(stages):
    input_sizes, output_sizes = Counter(), Counter()
    for word_counts, rows in ((input_sizes, stages[3]), (output_sizes, stages[4])):
        for row in rows:
            word_counts[row.source] += len(row.text.split())
    assert set(stages[4]) <= set(stages[3])
    for source, target in compute_redistributed_targets(input_sizes).items():
        max_doc_size = max(
            len(row.text.split()) for row in stages[3] if row.source == source
        )
        assert abs(output_sizes[source] - target) <= max_doc_size


def test_encodes_every_mixed_row(stages):
    reference_tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_BPE))
    expected = Counter(
        (row.doc_id, *reference_tokenizer.encode(row.text)) for row in stages[4]
    )
    assert Counter((row.doc_id, *row.token_ids) for row in stages[5]) == expected


def test_all_stages_handle_empty_input(spark):
    assert not any(apply_stages(spark, create_documents_df(spark, [])))


def test_run_cleans_up_intermediate_data(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr("feedsift.scratch.shared_folder", lambda _: str(tmp_path))
    result_df = corpus_pipeline.run(spark, small_data)
    assert (
        result_df.filter("lossless AND n_tokens > 0").count() == result_df.count() > 200
    )
    assert len(list(tmp_path.iterdir())) == 1

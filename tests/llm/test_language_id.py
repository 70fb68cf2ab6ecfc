import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedsift.llm import plans
from feedsift.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from feedsift.llm.lattice import Lattice, Vocabulary
from feedsift.llm.tables import read_corpus_table
from feedsift.llm.vocabularies import PIECE_BPE, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    read_parquet_rows,
    with_conflicting_columns,
)

PIECES = ["▁", "a", "b", "▁a", "ab", "ba", "aba", "▁abab"]


def enumerate_segmentations(text: str) -> list[list[int]]:
    if not text:
        return [[]]
    matches = [
        (piece_id, len(piece))
        for piece_id, piece in enumerate(PIECES)
        if text.startswith(piece)
    ]
    matches = matches or [(len(PIECES), 1)]
    return [
        [piece_id, *rest]
        for piece_id, length in matches
        for rest in enumerate_segmentations(text[length:])
    ]


@pytest.fixture(scope="module")
def corpus(spark, small_data):
    return read_corpus_table(spark, small_data, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return plans.fit_languages(corpus)


def test_forward_backward_matches_brute_force():
    words = ["ababab", "a", "bxab", "xx"]
    counts = np.array([3, 1, 2, 5])
    probabilities = np.random.default_rng(0).random((len(PIECES) + 1, 2))
    likelihoods = []
    expected_counts = np.zeros(len(PIECES) + 1)
    for word, count in zip(words, counts):
        paths = enumerate_segmentations(f"▁{word}")
        weights = [probabilities[path].prod(axis=0) for path in paths]
        likelihoods.append(sum(weights))
        for path, weight in zip(paths, weights):
            np.add.at(expected_counts, path, count * weight[0] / likelihoods[-1][0])
    lattice = Lattice(words, Vocabulary(PIECES))
    assert np.allclose(lattice.log_likelihoods(probabilities), np.log(likelihoods))
    assert np.allclose(
        lattice.expected_uses(probabilities[:, 0], counts), expected_counts
    )


def test_predicts_language_of_held_out_documents(spark, medium_data):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_parquet_rows(medium_data, "documents")
    }
    result_df = plans.languages(spark, medium_data)
    assert get_physical_plan(result_df).count("over_texts") == 1
    rows = result_df.collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_training_ignores_held_out_labels_and_row_order(corpus, model):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    mislabelled_df = corpus.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    retrained_model = plans.fit_languages(
        with_conflicting_columns(mislabelled_df).repartition(5)
    )
    assert retrained_model.languages == model.languages == ["de", "en", "es", "fr"]
    assert np.allclose(retrained_model.probabilities, model.probabilities)


def test_duplicates_do_not_count_toward_training_sample_limit(spark):
    def fit(rows):
        docs_df = create_documents_df(spark, rows)
        vocabulary_path = tokenizer_path(PIECE_BPE)
        return train_language_model(
            docs_df, vocabulary_path, sample_bytes=100, iterations=1
        )

    rows = [
        (1, "the quiet river", "en"),
        (2, "der stille Fluss", "de"),
        (3, "ein Berg", "de"),
    ]
    baseline_model = fit(rows)
    model_with_duplicates = fit(rows + rows[1:2] * 5000)
    assert model_with_duplicates.languages == baseline_model.languages == ["de", "en"]
    assert np.allclose(
        model_with_duplicates.probabilities, baseline_model.probabilities
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "́", "1" * 50_000 + "a"]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    rows = identify_languages(docs_df, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letters else ["und"])
        assert math.isfinite(row.score) and (
            row.score >= 0.25 if has_letters else row.score == 0
        )


def test_scores_full_text_and_rejects_unknown_scripts(spark, small_data, model):
    text_by_lang = {
        doc["lang"]: doc["text"] for doc in read_parquet_rows(small_data, "documents")
    }
    mixed_text = (
        f"{text_by_lang['en'] * 200}"[:100_000]
        + f" {text_by_lang['de'] * 2000}"[:900_000]
    )
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, enumerate([mixed_text, "Привет, мир", "世界", None, "42"])
        )
    )
    assert (
        identify_languages(docs_df, model).filter("doc_id = 0").first().lang_pred
        == "de"
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [0]


@pytest.mark.parametrize(
    "rows", [[], [(1, "no label"), (2, None, "en"), (3, "123", "de")]]
)
def test_model_trained_without_labelled_words_predicts_undetermined(spark, rows):
    docs_df = create_documents_df(spark, rows)
    model = train_language_model(docs_df, tokenizer_path(PIECE_BPE), iterations=1)
    predictions = (
        identify_languages(docs_df, model).select("lang_pred", "score").collect()
    )
    assert predictions == [("und", 0.0)] * len(rows)

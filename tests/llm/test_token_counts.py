import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedsift.llm import plans
from feedsift.llm.batches import (
    StringMemoizer,
    slice_by_size,
    split_at_token_boundaries,
    split_words,
)
from feedsift.llm.token_counts import count_tokens
from feedsift.llm.vocabularies import PIECE_BPE, WORD_BPE, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    collect_row_counts,
    read_parquet_rows,
    with_conflicting_columns,
    words,
)

TEXT_LISTS = st.lists(st.none() | st.text("ab é\n\t ▁😀", max_size=30), max_size=6)


def make_reference_token_counter(name: str):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_corpus_token_counts_match_reference_tokenizer(spark, small_data):
    count_reference_tokens = make_reference_token_counter(WORD_BPE)
    expected = set()
    for doc in read_parquet_rows(small_data, "documents"):
        n_tokens = count_reference_tokens(doc["text"])
        expected.add(
            (doc["doc_id"], len(doc["text"].encode()), n_tokens, n_tokens > 2048)
        )
    assert set(collect_row_counts(plans.token_counts(spark, small_data))) == expected


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json", PIECE_BPE])
def test_splitting_preserves_token_counts_for_edge_cases_and_long_texts(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(filter(None, EDGE_CASE_TEXTS)) * 20,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    counts_df = count_tokens(docs_df, tokenizer_path(name), batch_bytes=500)
    count_reference_tokens = make_reference_token_counter(name)
    assert "Exchange" not in get_physical_plan(counts_df).split("ArrowEvalPython")[0]
    rows = counts_df.select("text", "n_bytes", "n_tokens").collect()
    assert len(rows) == len(texts)
    assert all(
        row[1:] == (len((row.text or "").encode()), count_reference_tokens(row.text))
        for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(create_documents_df(spark, []), tokenizer_path(WORD_BPE)).collect()
        == []
    )


def test_rejects_tokenizer_whose_tokens_span_spaces(spark, tmp_path):
    model = {"type": "WordLevel", "vocab": {"?": 0}, "unk_token": "?"}
    (tmp_path / "whole.json").write_text(json.dumps({"version": "1.0", "model": model}))
    with pytest.raises(ValueError, match="split at spaces"):
        count_tokens(create_documents_df(spark, []), str(tmp_path / "whole.json"))


def test_batches_are_balanced_by_bytes():
    slices = slice_by_size(pa.array([4, 4, None, 4, 50, 1, 1]), 10)
    assert list(slices) == [slice(0, 3), slice(3, 4), slice(4, 5), slice(5, 7)]


@settings(deadline=None)
@given(TEXT_LISTS, st.integers(1, 40))
def test_segments_concatenate_to_original_text(texts, batch_bytes):
    reconstructed = [""] * len(texts)
    for segments, row_indices in split_at_token_boundaries(
        pa.array(["cut off", *texts])[1:], batch_bytes
    ):
        for segment, row_index in zip(segments.to_pylist(), row_indices, strict=True):
            reconstructed[row_index] += segment
    assert reconstructed == [text or "" for text in texts]


@settings(deadline=None)
@given(TEXT_LISTS)
def test_words_are_split_on_ascii_whitespace(texts):
    flat_words, offsets = split_words(pa.array(texts, pa.string()))
    words_by_text = [
        flat_words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ]
    assert words_by_text == [[f"{word} " for word in words(text)] for text in texts]


@pytest.mark.parametrize("limit_bytes, computed", [(1000, 3), (0, 4)])
def test_memoizer_computes_only_cache_misses(limit_bytes, computed):
    cache_misses = []

    def compute_lengths(strings: pa.Array) -> pa.Array:
        cache_misses.extend(strings.to_pylist())
        return pa.array(map(len, strings.to_pylist()), pa.int64())

    memoizer = StringMemoizer(compute_lengths, limit_bytes)
    assert memoizer(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    assert memoizer(pa.array(["ccc", "a"])).to_pylist() == [3, 1]
    assert len(cache_misses) == computed

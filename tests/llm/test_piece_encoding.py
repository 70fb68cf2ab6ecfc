from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from feedsift.llm import plans
from feedsift.llm.piece_encoding import decode_pieces, encode_pieces
from feedsift.llm.transducer import compile_model
from feedsift.llm.vocabularies import (
    PIECE_BPE,
    read_piece_model,
    text_pieces,
    tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    read_parquet_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return tokenizer_path(PIECE_BPE)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def transducer(model_file):
    return compile_model(read_piece_model(model_file))


def test_corpus_token_ids_match_sentencepiece(spark, medium_data, library):
    token_ids = {
        doc["doc_id"]: library.encode(doc["text"])
        for doc in read_parquet_rows(medium_data, "documents")
    }
    result_df = plans.piece_encodings(spark, medium_data)
    assert get_physical_plan(result_df).count("over_texts") == 1
    assert sorted(result_df.collect()) == [
        (doc_id, len(token_ids[doc_id]), token_ids[doc_id], True)
        for doc_id in sorted(token_ids)
    ]


def test_edge_case_and_long_texts_round_trip_without_truncation(
    spark, model_file, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a ▁ 1▁",
        " " * 70,
        "ab" * 30_000,
        "Many words. " * 9000,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    encoded_df = encode_pieces(docs_df, model_file, batch_bytes=3000)
    rows = decode_pieces(encoded_df, model_file, text="decoded").collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        assert row.token_ids == library.encode(text) and row.n_tokens == len(
            row.token_ids
        )
        assert row.decoded == text.replace("▁", " ")
        assert row.lossless == (row.decoded == text)


def test_decodes_non_canonical_and_invalid_token_ids(spark, model_file, library):
    valid_sequences = [[1, 272, 272, 2], [0, 272], [272, 258, 272], [35, 272], []]
    cases = [(token_ids, library.decode(token_ids)) for token_ids in valid_sequences]
    cases += [(None, ""), ([None, -1, 10**6], library.decode([0, 0, 0]))]
    cases_df = spark.createDataFrame(cases, "token_ids array<int>, expected string")
    assert all(
        row.text == row.expected
        for row in decode_pieces(cases_df, model_file).collect()
    )


def test_empty_input_returns_no_rows(spark, model_file):
    encoded_df = encode_pieces(create_documents_df(spark, []), model_file)
    assert decode_pieces(encoded_df, model_file).collect() == []


@settings(deadline=None, max_examples=300)
@given(text=st.text(min_size=1) | st.text(" aeinrst-=.\n", min_size=1, max_size=60))
def test_shortest_path_matches_bpe_encoding(transducer, library, text):
    texts = [text, text * 3, f"{text * 3}e", text[: len(text) // 2 + 1], text]
    assert list(
        transducer.shortest_paths(f" {variant}" for variant in texts)
    ) == library.encode(texts)


def test_encoding_of_concatenated_pieces_matches_sentencepiece(
    model_file, transducer, library
):
    pieces = list(text_pieces(read_piece_model(model_file)))
    rng = Random(1)
    texts = sorted("".join(rng.choices(pieces, k=3)) for _ in range(20_000))
    assert list(
        transducer.shortest_paths(f" {text}" for text in texts)
    ) == library.encode(texts)


def test_unigram_model_selects_most_probable_path(model_file, small_data):
    # Use the public vocabulary with synthetic log probabilities.
    model = read_piece_model(model_file)
    rng = Random(2)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece_id in text_pieces(model).values():
        model.pieces[piece_id].score = -rng.uniform(3, 12)
    reference_tokenizer = SentencePieceProcessor(model_proto=model.SerializeToString())
    transducer = compile_model(model)

    def score_path(piece_ids: list[int]) -> float:
        return sum(model.pieces[piece_id].score for piece_id in piece_ids)

    docs = read_parquet_rows(small_data, "documents")[:40]
    for word in {word for doc in docs for word in doc["text"].split()}:
        (path,) = transducer.shortest_paths([f" {word}𝔘"])
        assert reference_tokenizer.decode(path) == f"{word}𝔘"
        assert score_path(path) == pytest.approx(
            score_path(reference_tokenizer.encode(f"{word}𝔘"))
        )


def test_compile_rejects_model_without_byte_fallback(model_file):
    model = read_piece_model(model_file)
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="no byte fallback"):
        compile_model(model)

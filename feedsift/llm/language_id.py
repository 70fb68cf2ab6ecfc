"""Identify languages with unigram models over a fixed subword vocabulary.

Each language has its own probability for every piece. The forward algorithm sums a word's
probability over all segmentations, so no language depends on another's tokenization. Each text is
assigned the language that maximizes the likelihood of its words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.llm.batches import (
    BATCH_BYTES,
    StringMemoizer,
    as_list,
    split_at_token_boundaries,
    make_text_udf,
)
from feedsift.llm.expressions import uniform
from feedsift.llm.lattice import Lattice, Vocabulary
from feedsift.llm.rows import unique_column_name
from feedsift.llm.vocabularies import WORD_MARKER, read_piece_model, text_pieces
from feedsift.operators.joins import lookup
from feedsift.scratch import materialize, temporary_results

UNDETERMINED = "und"

# Only letters carry language signal. Longer runs are split into several words to avoid underflow.
_LETTERS = r"[\p{L}\p{M}]{1,24}"
# Probability mass spread uniformly over the vocabulary, so unseen pieces favour no language.
_SMOOTHING = 0.01
# Words in an unknown script start with piece 0, the bare word marker. Its probability is fixed
# so that it favours no language either.
_BARE_MARKER = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Unigram ``probabilities`` with one row per vocabulary piece and one column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    probabilities: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    vocabulary_file: str,
    *,
    text: str = "text",
    label: str = "lang",
    sample_bytes: int = 4 << 20,
    iterations: int = 3,
) -> LanguageModel:
    """Fit per-language piece probabilities with expectation-maximization (EM).

    ``vocabulary_file`` is a SentencePiece model; only its pieces are used. A language with more
    than ``sample_bytes`` of distinct text is downsampled to about that size by hashing whole texts.
    Each of the ``iterations`` makes one pass over the sample's distinct words and collects one
    expected count per language and piece to the driver.

    Rows with a null text or label are ignored, and duplicate texts count once. Labels whose texts
    contain no letters are skipped, so empty input yields a model with no languages.
    """
    pieces = text_pieces(read_piece_model(vocabulary_file))
    alphabetic_pieces = filter(
        regex.compile(f"{WORD_MARKER}?{_LETTERS}").fullmatch, pieces
    )
    vocabulary = Vocabulary(
        [WORD_MARKER, *(piece for piece in alphabetic_pieces if piece == piece.lower())]
    )
    model = LanguageModel(vocabulary, [], np.empty((vocabulary.size, 0)))
    with temporary_results():
        train_df = (
            labelled_df.select(F.col(label).cast("string"), text)
            .toDF("lang", "text")
            .dropna()
        )
        word_counts_df = materialize(_sampled_word_counts(train_df, sample_bytes))
        for _ in range(iterations):
            model = _run_em_step(model, word_counts_df)
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, replacing any existing columns with those names.

    The score is the language's posterior probability given the whole text, under a uniform prior.
    Predictions depend only on the text, so duplicate rows agree; ties go to the first language by
    name. Null texts and texts without letters get ``und`` with score 0, as do all texts if the
    model has no languages. Empty input yields no rows. No shuffle is required.
    """
    temp_col = unique_column_name(docs, "verdict")
    output_cols = {
        "lang_pred": F.col(temp_col)["lang"],
        "score": F.col(temp_col)["score"],
    }
    return (
        docs.withColumn(temp_col, _predict_language(model, text))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`identify_languages` score exceeds ``threshold``."""
    return docs.where(_predict_language(model, text)["score"] > threshold)


def _predict_language(model: LanguageModel, text: str) -> Column:
    # Scale the batch size down, since every word holds one score per language in memory.
    batch_bytes = 4 * BATCH_BYTES // max(4, len(model.languages))
    return_type = "lang string, score double"
    return make_text_udf(
        lambda: _LanguageClassifier(model, batch_bytes), return_type, batch_bytes
    )(text)


def _sampled_word_counts(df: DataFrame, sample_bytes: int) -> DataFrame:
    # Duplicates are sampled together and count once, so they must not lower the sampling rate.
    text_sizes_df = df.select(
        "lang", F.xxhash64("text"), F.octet_length("text").alias("bytes")
    )
    lang_sizes_df = (
        text_sizes_df.distinct().groupBy("lang").agg(F.sum("bytes").alias("bytes"))
    )
    sample_df = lookup(df, lang_sizes_df, "lang").where(
        uniform("text") * F.col("bytes") < sample_bytes
    )
    words = F.regexp_extract_all(F.lower("text"), F.lit(_LETTERS), 0)
    words_df = sample_df.distinct().select("lang", F.explode(words).alias("word"))
    return words_df.groupBy("lang", "word").count()


def _run_em_step(model: LanguageModel, word_counts_df: DataFrame) -> LanguageModel:
    """Run one EM iteration. New languages start from a uniform distribution over pieces."""
    vocab_size = model.vocabulary.size

    def compute_expected_counts(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        probs_by_lang = dict(zip(model.languages, model.probabilities.T))
        for batch in batches:
            for lang, words in batch.groupby("lang"):
                lattice = Lattice(words["word"].tolist(), model.vocabulary)
                probs = probs_by_lang.get(lang, np.full(vocab_size, 1 / vocab_size))
                piece_counts = lattice.expected_uses(probs, words["count"].to_numpy())
                piece_ids = np.flatnonzero(piece_counts)
                yield pd.DataFrame(
                    {"lang": lang, "piece": piece_ids, "uses": piece_counts[piece_ids]}
                )

    expected_counts_df = word_counts_df.mapInPandas(
        compute_expected_counts, "lang string, piece int, uses double"
    )
    totals = (
        expected_counts_df.groupBy("lang", "piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    lang_ids, languages = pd.factorize(totals["lang"].to_pandas(), sort=True)
    piece_counts = np.zeros((vocab_size, len(languages)))
    # Floating-point sums depend on summation order. Round to float32 for reproducible results.
    piece_counts[totals["piece"].to_numpy(), lang_ids] = (
        totals["uses"].to_numpy().astype(np.float32)
    )
    piece_counts[0] = 0
    updated_probs = (1 - _SMOOTHING - _BARE_MARKER) * piece_counts / piece_counts.sum(
        axis=0
    ) + _SMOOTHING / vocab_size
    updated_probs[0] += _BARE_MARKER
    return LanguageModel(model.vocabulary, list(languages), updated_probs)


class _LanguageClassifier:
    """Predict the language and score of each text in an Arrow array."""

    def __init__(self, model: LanguageModel, batch_bytes: int):
        self._model = model
        self._batch_bytes = batch_bytes
        self._find_words = regex.compile(_LETTERS).findall
        self._find_letter = regex.compile(r"\p{L}").search
        self._of_segments = StringMemoizer(self._score_segments)
        self._of_words = StringMemoizer(self._score_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        labels = np.array([*self._model.languages, UNDETERMINED], object)
        predicted_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if self._model.languages:
            log_likelihoods = np.zeros((len(texts), len(self._model.languages)))
            for segments, row_indices in split_at_token_boundaries(
                texts, self._batch_bytes
            ):
                log_likelihoods += self._sum_by(
                    row_indices, self._of_segments(segments), len(texts)
                )
            has_letters = [
                bool(self._find_letter(text or "")) for text in texts.to_pylist()
            ]
            odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))[
                has_letters
            ]
            predicted_ids[has_letters], scores[has_letters] = odds.argmax(
                axis=1
            ), 1 / odds.sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels[predicted_ids], scores], ["lang", "score"]
        )

    def _score_segments(self, segments: pa.Array) -> pa.Array:
        word_lists = [
            self._find_words(segment.lower()) for segment in as_list(segments)
        ]
        words = pa.array(word_lists, pa.list_(pa.string()))
        segment_indices = words.value_parent_indices().to_numpy()
        return _as_lists(
            self._sum_by(
                segment_indices, self._of_words(words.flatten()), len(segments)
            )
        )

    def _score_words(self, words: pa.Array) -> pa.Array:
        lattice = Lattice(as_list(words), self._model.vocabulary)
        return _as_lists(lattice.log_likelihoods(self._model.probabilities))

    def _sum_by(
        self, group_ids: np.ndarray, scores: pa.Array, num_groups: int
    ) -> np.ndarray:
        columns = scores.flatten().to_numpy().reshape(-1, len(self._model.languages)).T
        return np.column_stack(
            [np.bincount(group_ids, column, num_groups) for column in columns]
        )


def _as_lists(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        matrix.ravel().astype(np.float64), matrix.shape[1]
    )

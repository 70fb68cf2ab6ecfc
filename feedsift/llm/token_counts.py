"""Count the tokens in each text without storing the tokens."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedsift.llm.batches import (
    BATCH_BYTES,
    StringMemoizer,
    as_list,
    split_at_token_boundaries,
    make_text_udf,
    with_leading_space,
)
from feedsift.llm.expressions import null_to_empty

# A tokenizer must give the same count whether this text is encoded whole or in segments.
_PROBE_TEXT = " It's one of the  best,\n in the U.S.   ́e 12 345 世 界 !? \t end  "


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    text: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, replacing them if they already exist.

    ``tokenizer_file`` is a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model``
    file. The count matches that library's count for the whole text, without added special tokens,
    truncation or padding. Null and empty texts count as 0, duplicate rows are each counted, and
    empty input returns no rows. No shuffle is required.

    Texts are encoded in batches of ``batch_bytes`` regardless of row count, and only the counts are
    returned to the JVM. Texts are split at guaranteed token boundaries, so a long text can span
    several batches and a repeated segment is encoded only once. Raises ``ValueError`` if the
    tokenizer's tokens span spaces.
    """
    kind = Path(tokenizer_file).suffix
    model = Path(tokenizer_file).read_bytes()
    counter = _TokenCounter(kind, model, batch_bytes)
    if counter(pa.array([_PROBE_TEXT])).to_pylist() != counter.lengths([_PROBE_TEXT]):
        raise ValueError(f"{tokenizer_file} does not allow texts to be split at spaces")
    token_count_udf = make_text_udf(
        lambda: _TokenCounter(kind, model, batch_bytes), "long", batch_bytes
    )
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(null_to_empty(text)).cast("long"),
            "n_tokens": token_count_udf(text),
        }
    )


class _TokenCounter:
    """Count the tokens in each text of an array by summing the counts of its segments."""

    def __init__(self, kind: str, model: bytes, batch_bytes: int):
        self.lengths = _batch_encoder(kind, model)
        self._marks_start = kind == ".model"
        self._batch_bytes = batch_bytes
        self._segment_lengths = StringMemoizer(self._encode_segments)

    def __call__(self, texts: pa.Array) -> pa.Array:
        totals = np.zeros(len(texts), np.int64)
        if self._marks_start:
            texts = with_leading_space(texts)
        for segments, row_indices in split_at_token_boundaries(
            texts, self._batch_bytes
        ):
            np.add.at(totals, row_indices, self._segment_lengths(segments).to_numpy())
        return pa.array(totals)

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        # SentencePiece prepends a space to every input, so add a dummy word to absorb it.
        prefix = "a" if self._marks_start else ""
        prefix_length, *lengths = self.lengths(
            [prefix, *(prefix + segment for segment in as_list(segments))]
        )
        return pa.array(np.array(lengths, np.int64) - prefix_length)


def _batch_encoder(kind: str, model: bytes) -> Callable[[list[str]], list[int]]:
    if kind == ".model":
        processor = SentencePieceProcessor(model_proto=model)
        return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
    if kind != ".json":
        raise ValueError(
            f"a tokenizer's file must end in .json or .model, not in {kind!r}"
        )
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = tokenizer.encode_batch_fast
    return lambda texts: list(map(len, encode(texts, add_special_tokens=False)))

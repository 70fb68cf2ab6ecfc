"""Encode texts as SentencePiece ids with a finite-state transducer, and decode ids to text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from feedsift.llm.batches import (
    BATCH_BYTES,
    StringMemoizer,
    as_list,
    slice_by_size,
    sizes_to_offsets,
    split_at_token_boundaries,
    make_text_udf,
    with_leading_space,
)
from feedsift.llm.rows import unique_column_name
from feedsift.llm.transducer import Transducer, compile_model
from feedsift.llm.vocabularies import WORD_MARKER, read_piece_model


def encode_pieces(
    docs_df: DataFrame,
    model_file: str,
    *,
    text: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the ``token_ids``, ``n_tokens`` and ``lossless`` columns.

    The ids match SentencePiece's output for the full text, without control tokens. ``lossless``
    is true if decoding the ids reproduces the text. The round trip only fails for texts containing
    the word marker U+2581, which decodes to a space.

    Null and empty texts have no tokens, duplicate rows are each encoded, and empty input gives
    empty output. No shuffle is needed. Texts of any length are split into segments at guaranteed
    token boundaries, and segment encodings are cached within each task.
    """
    model = read_piece_model(model_file)
    transducer = compile_model(model)
    decoder = _Decoder(model)
    encode_udf = make_text_udf(
        lambda: _Encoder(transducer, decoder, batch_bytes),
        "token_ids array<int>, lossless boolean",
        batch_bytes,
    )
    temp_col = unique_column_name(docs_df, "encoded")
    encoded = F.col(temp_col)
    output_columns = {
        "token_ids": encoded["token_ids"],
        "n_tokens": F.size(encoded["token_ids"]).cast("long"),
        "lossless": encoded["lossless"],
    }
    return (
        docs_df.withColumn(temp_col, encode_udf(text))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def decode_pieces(
    df: DataFrame, model_file: str, *, ids: str = "token_ids", text: str = "text"
) -> DataFrame:
    """Decode the ``ids`` column into the ``text`` column, adding or replacing it.

    Control tokens are skipped. Null and out-of-vocabulary ids decode as the unknown piece, and
    invalid UTF-8 bytes as U+FFFD. A null or empty list decodes to an empty string.
    """
    decoder = _Decoder(read_piece_model(model_file))

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_size(pc.list_value_length(id_lists), BATCH_BYTES // 4)
        return pa.concat_arrays([decoder(id_lists[chunk]) for chunk in chunks])

    return df.withColumn(text, F.make_valid_utf8(decode(ids).cast("string")))


class _Decoder:
    """Decode token ids by table lookup. Each id maps to one byte string, so no search is needed."""

    def __init__(self, model: ModelProto):
        self.marks_start = model.normalizer_spec.add_dummy_prefix
        self._unknown = model.trainer_spec.unk_id
        piece_bytes = [_piece_to_bytes(entry, model) for entry in model.pieces]
        # A word marker at the start of a text is the normalizer's dummy prefix, not a real space.
        first_piece_bytes = [
            (
                surface[1:]
                if self.marks_start and entry.piece.startswith(WORD_MARKER)
                else surface
            )
            for entry, surface in zip(model.pieces, piece_bytes)
        ]
        self._visible = np.array([bool(surface) for surface in piece_bytes])
        self._spellings = pa.array(piece_bytes + first_piece_bytes, pa.binary())

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = len(self._visible)
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown).astype(
            np.int32
        )
        visible_indices = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible_indices[visible_indices.searchsorted(offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(ids)), b""
        )


class _Encoder:
    def __init__(self, transducer: Transducer, decoder: _Decoder, batch_bytes: int):
        self._transducer = transducer
        self._decoder = decoder
        self._batch_bytes = batch_bytes
        self._segment_ids = StringMemoizer(
            self._solve, limit_bytes=48 << 20, per_call=1 << 18
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        prefixed = with_leading_space(texts) if self._decoder.marks_start else texts
        token_counts = np.zeros(len(texts), np.int32)
        id_chunks = [pa.array([], pa.int32())]
        for segments, row_indices in split_at_token_boundaries(
            prefixed, self._batch_bytes, self._transducer.junctions
        ):
            segment_ids = self._segment_ids(segments)
            np.add.at(token_counts, row_indices, segment_ids.value_lengths().to_numpy())
            id_chunks.append(segment_ids.flatten())
        ids = pa.ListArray.from_arrays(
            sizes_to_offsets(token_counts), pa.concat_arrays(id_chunks)
        )
        lossless = pc.equal(self._decoder(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, lossless], ["token_ids", "lossless"])

    def _solve(self, segments: pa.Array) -> pa.Array:
        sort_order = pc.sort_indices(segments)
        ids, offsets = [], [0]
        for path in self._transducer.shortest_paths(as_list(segments.take(sort_order))):
            ids += path
            offsets.append(len(ids))
        paths = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
        return paths.take(pc.sort_indices(sort_order))


def _piece_to_bytes(entry: ModelProto.SentencePiece, model: ModelProto) -> bytes:
    if entry.type == entry.BYTE:
        return bytes([int(entry.piece[1:-1], 16)])
    if entry.type == entry.UNKNOWN:
        return model.trainer_spec.unk_surface.encode()
    return (
        b""
        if entry.type == entry.CONTROL
        else entry.piece.replace(WORD_MARKER, " ").encode()
    )

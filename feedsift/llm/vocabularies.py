"""Locate and read public tokenizer files.

The files are read on the driver and serialized with the tasks, so executors need no local copy.
"""

import os
from pathlib import Path

from sentencepiece.sentencepiece_model_pb2 import ModelProto

WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

# The symbol SentencePiece substitutes for a space.
WORD_MARKER = "▁"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


def read_piece_model(path: str) -> ModelProto:
    """Read the pieces and settings from a SentencePiece model file."""
    return ModelProto.FromString(Path(path).read_bytes())


def text_pieces(model: ModelProto) -> dict[str, int]:
    """Map each normal text piece to its id, excluding other types such as control and byte."""
    return {
        entry.piece: piece_id
        for piece_id, entry in enumerate(model.pieces)
        if entry.type == entry.NORMAL
    }

"""Compile a SentencePiece model to a weighted finite-state transducer from characters to piece ids.

The transducer combines three components:

- The *normalizer* maps a space to the word marker, so each marker arc has a parallel space arc.
- The *pieces* form a trie. A final state emits its piece id and transitions back to the root.
- The *byte fallback* consumes an out-of-vocabulary character and emits its UTF-8 bytes.

Composing it with a text gives the lattice of all segmentations. The encoding is the shortest path
in the tropical semiring, where weights are summed along a path and the minimum sum is chosen.

For a unigram model, a piece's weight is its negative log probability. BPE scores are merge ranks,
which cannot be meaningfully summed. However, the BPE encoding is the only segmentation in which
every pair of adjacent pieces, encoded in isolation, yields the same two pieces (Berglund and van
der Merwe, 2023). For BPE, the state therefore includes the last emitted piece, and an arc has
weight 1 if its piece may follow that one and infinity otherwise. These weights are computed lazily.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise, product

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from feedsift.llm.vocabularies import WORD_MARKER, text_pieces

# Sentinel for the previous piece at the start of a text or after byte fallback. Any piece may
# follow it.
_NO_PIECE = -1
_WEIGHT_CACHE_SIZE = 1 << 19
_SHARED_CHARACTERS = 32

# A lattice state: (trie state, distance, previous piece, ids emitted so far).
_Position = tuple[int, float, int, tuple | None]
# A stage in a piece's BPE merge sequence: (rank of the next merge, first symbol, last symbol).
_Stage = tuple[float, int, int]


@dataclass
class Transducer:
    """A compiled SentencePiece model. Its size depends only on the vocabulary."""

    # For each state, its transitions by character and the id of the piece that ends there.
    arcs: list[dict[str, int]]
    outputs: list[int]
    # The ids of the 256 byte pieces.
    byte_ids: list[int]
    costs: list[float]
    # BPE only: the merge stages of each piece and the merge rank of each pair of pieces.
    stages: dict[int, list[_Stage]]
    merge_ranks: dict[tuple[int, int], float]
    # For each byte pair, whether it straddles a character boundary that no piece spans.
    separable: np.ndarray
    _weights: dict[int, float] = field(default_factory=dict)

    def junctions(self, data: np.ndarray) -> np.ndarray:
        """Return the safe split offsets in UTF-8 ``data``, where every path is back at the root."""
        return (
            np.flatnonzero(
                self.separable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
            )
            + 1
        )

    def shortest_paths(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids along the shortest path through each text's lattice.

        The lattice is acyclic, so a single left-to-right pass builds and relaxes its arcs. States
        for a prefix shared with the previous text are reused, so sorted input is fastest.
        """
        columns = [[(0, 0.0, _NO_PIECE, None)]]
        prev_text = ""
        for text in texts:
            prefix_length = len(columns) - 1
            while not text.startswith(prev_text[:prefix_length]):
                prefix_length -= 1
            del columns[prefix_length + 1 :]
            column, prev_text = columns[-1], text
            for character in text[prefix_length:]:
                column = self._advance(column, character)
                if len(columns) <= _SHARED_CHARACTERS:
                    columns.append(column)
            ids, path = [], column[-1][-1]
            while path:
                path, piece = path
                ids.append(piece)
            yield ids[::-1]

    def _advance(self, column: list[_Position], character: str) -> list[_Position]:
        """Return the lattice states after consuming ``character``, with the root state last.

        One root state is enough: with BPE only one is reachable at a finite distance, and unigram
        weights do not depend on the previous piece.
        """
        arcs = self.arcs
        outputs = self.outputs
        weights = self._weights
        vocab_size = len(self.costs)
        next_column = []
        best = None
        min_distance = math.inf
        for state, distance, prev_piece, path in column:
            if state := arcs[state].get(character):
                next_column.append((state, distance, prev_piece, path))
                if (piece := outputs[state]) != _NO_PIECE:
                    distance += weights.get(
                        prev_piece * vocab_size + piece
                    ) or self._weigh(prev_piece, piece)
                    if distance < min_distance:
                        best = (0, distance, piece, (path, piece))
                        min_distance = distance
        next_column.append(best or self._fall_back(column[-1], character))
        return next_column

    def _fall_back(self, root: _Position, character: str) -> _Position:
        _, distance, _, path = root
        for byte in character.encode():
            path = path, self.byte_ids[byte]
        return 0, distance, _NO_PIECE, path

    def _weigh(self, prev_piece: int, piece: int) -> float:
        allowed = (
            not self.stages
            or prev_piece == _NO_PIECE
            or self._stay_apart(prev_piece, piece)
        )
        if len(self._weights) >= _WEIGHT_CACHE_SIZE:
            self._weights.clear()
        weight = self.costs[piece] if allowed else math.inf
        self._weights[prev_piece * len(self.costs) + piece] = weight
        return weight

    def _stay_apart(self, left_piece: int, right_piece: int) -> bool:
        """Replay both pieces' merges by rank and check that no cross-boundary merge applies first.

        Ties in rank are broken in favor of the leftmost merge.
        """
        left_stages = iter(self.stages[left_piece])
        right_stages = iter(self.stages[right_piece])
        (left_rank, _, left_symbol), (right_rank, right_symbol, _) = next(
            left_stages
        ), next(right_stages)
        while True:
            boundary_rank = self.merge_ranks.get((left_symbol, right_symbol), math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, left_symbol = next(left_stages)
            else:
                right_rank, right_symbol, _ = next(right_stages)


def compile_model(model: ModelProto) -> Transducer:
    """Compile a unigram or BPE model. Raises ``ValueError`` if it uses unsupported features."""
    _require_supported(model)
    pieces = text_pieces(model)
    costs = [-entry.score for entry in model.pieces]
    stages, merge_ranks = {}, {}
    if model.trainer_spec.model_type == TrainerSpec.BPE:
        stages = {
            piece_id: _merge_stages(piece, pieces, costs)
            for piece, piece_id in pieces.items()
        }
        merge_ranks = {
            (pieces[piece[:split]], pieces[piece[split:]]): costs[piece_id]
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        pieces = {
            piece: piece_id for piece, piece_id in pieces.items() if stages[piece_id]
        }
        costs = [1.0] * len(costs)
    arcs, outputs = build_trie(pieces)
    for transitions in arcs:
        if WORD_MARKER in transitions:
            transitions[" "] = transitions[WORD_MARKER]
    byte_pieces = {
        entry.piece: piece_id
        for piece_id, entry in enumerate(model.pieces)
        if entry.type == entry.BYTE
    }
    byte_ids = [byte_pieces[f"<0x{byte:02X}>"] for byte in range(256)]
    return Transducer(
        arcs, outputs, byte_ids, costs, stages, merge_ranks, _separable_bytes(model)
    )


def build_trie(pieces: dict[str, int]) -> tuple[list[dict[str, int]], list[int]]:
    """Build a trie rooted at state 0. Returns each state's arcs and piece id (-1 if non-final)."""
    arcs: list[dict[str, int]] = [{}]
    outputs = [_NO_PIECE]
    for piece, piece_id in pieces.items():
        state = 0
        for character in piece:
            state = arcs[state].setdefault(character, len(arcs))
            if state == len(arcs):
                arcs.append({})
                outputs.append(_NO_PIECE)
        outputs[state] = piece_id
    return arcs, outputs


def _separable_bytes(model: ModelProto) -> np.ndarray:
    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    variants = {WORD_MARKER: f"{WORD_MARKER} "}
    for pair in {pair for piece in text_pieces(model) for pair in pairwise(piece)}:
        for first, second in product(
            *(variants.get(character, character) for character in pair)
        ):
            separable[first.encode()[-1], second.encode()[0]] = False
    return separable


def _merge_stages(
    piece: str, pieces: dict[str, int], ranks: list[float]
) -> list[_Stage]:
    """Return the merge stages that build a piece from its characters, or ``[]`` if unreachable."""
    symbols, stages = list(piece), []
    while len(symbols) > 1:
        merged_ids = (
            pieces.get(symbols[i] + symbols[i + 1]) for i in range(len(symbols) - 1)
        )
        candidates = [
            (ranks[piece_id], i)
            for i, piece_id in enumerate(merged_ids)
            if piece_id is not None
        ]
        if not candidates:
            return []
        rank, i = min(candidates)
        stages.append((rank, pieces[symbols[0]], pieces[symbols[-1]]))
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return [*stages, (math.inf, pieces[piece], pieces[piece])]


def _require_supported(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces = text_pieces(model)
    unsupported = {
        "is neither unigram nor BPE": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "marks the ends of words": trainer.treat_whitespace_as_suffix,
        "rewrites characters": bool(normalizer.precompiled_charsmap),
        "drops or keeps spaces as such": (
            normalizer.remove_extra_whitespaces or not normalizer.escape_whitespaces
        ),
        "has user-defined or unused pieces": any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in model.pieces
        ),
        "has characters only within longer pieces": not set("".join(pieces))
        <= pieces.keys(),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"cannot compile a model that {' and '.join(reasons)}")

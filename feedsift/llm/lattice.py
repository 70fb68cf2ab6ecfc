"""Subword segmentation lattices and the forward-backward algorithm over them."""

import numpy as np
import pandas as pd

from feedsift.llm.transducer import build_trie
from feedsift.llm.vocabularies import WORD_MARKER

_CODE_POINTS = 0x110000
# Appended to each word. No piece contains it, so arcs never cross a word boundary.
_SEPARATOR = " "


class Vocabulary:
    """Subword pieces with zero-based IDs. The last ID is for out-of-vocabulary characters."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces) + 1
        arcs, outputs = build_trie(
            {piece: piece_id for piece_id, piece in enumerate(pieces)}
        )
        transitions = {
            state * _CODE_POINTS + ord(character): target
            for state, outgoing_arcs in enumerate(arcs)
            for character, target in outgoing_arcs.items()
        }
        self._moves = pd.Index(np.fromiter(transitions, np.int64))
        self._targets = np.fromiter(transitions.values(), np.int64)
        self._outputs = np.array(outputs)

    def matches(self, code_points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start positions and IDs of matching pieces for each length, starting at 1."""
        starts = np.flatnonzero(code_points != ord(_SEPARATOR))
        single_char_ids = np.full(len(code_points), self.size - 1)
        matches_by_length = []
        all_starts = starts
        states = np.zeros(len(starts), np.int64)
        while len(starts):
            transitions = self._moves.get_indexer(
                states * _CODE_POINTS + code_points[starts + len(matches_by_length)]
            )
            starts = starts[transitions >= 0]
            states = self._targets[transitions[transitions >= 0]]
            piece_ids = self._outputs[states]
            matches_by_length.append(
                (starts[piece_ids >= 0], piece_ids[piece_ids >= 0])
            )
        for positions, piece_ids in matches_by_length[:1]:
            single_char_ids[positions] = piece_ids
        return [(all_starts, single_char_ids[all_starts]), *matches_by_length[1:]]


class Lattice:
    """Segmentation lattice for a batch of words, with a node at every character boundary.

    Arcs with the same length and in-word offset touch distinct nodes, so each such group is
    processed in one vectorized operation across all words and languages.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        text = "".join(WORD_MARKER + word + _SEPARATOR for word in words)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self._nodes = len(code_points)
        self._pieces = vocabulary.size
        self._lasts = np.flatnonzero(code_points == ord(_SEPARATOR))
        self._sizes = np.diff(self._lasts, prepend=-1)
        self._firsts = self._lasts + 1 - self._sizes
        offsets = np.arange(self._nodes) - np.repeat(self._firsts, self._sizes)
        offsets = offsets.astype(np.min_scalar_type(offsets.max(initial=0)))
        arc_groups = {}
        for length, (starts, piece_ids) in enumerate(
            vocabulary.matches(code_points), 1
        ):
            order = np.argsort(offsets[starts], kind="stable")
            for offset, indices in enumerate(
                np.split(order, np.bincount(offsets[starts]).cumsum())
            ):
                if len(indices):
                    arc_groups[offset, length] = (
                        starts[indices],
                        starts[indices] + length,
                        piece_ids[indices],
                    )
        self._arcs = [arc_groups[key] for key in sorted(arc_groups)]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each column of ``probabilities``."""
        return np.log(self._forward(probabilities)[self._lasts])

    def expected_uses(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._nodes)
        backward[self._lasts] = word_counts / forward[self._lasts]
        piece_counts = np.zeros(self._pieces)
        for starts, ends, piece_ids in reversed(self._arcs):
            arc_backward = probabilities[piece_ids] * backward[ends]
            backward[starts] += arc_backward
            np.add.at(piece_counts, piece_ids, forward[starts] * arc_backward)
        return piece_counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._nodes, *probabilities.shape[1:]))
        forward[self._firsts] = 1
        for starts, ends, piece_ids in self._arcs:
            forward[ends] += forward.take(starts, axis=0) * probabilities.take(
                piece_ids, axis=0
            )
        return forward

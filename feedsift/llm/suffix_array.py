"""Find token n-grams shared across documents using a suffix array."""

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of a sequence of token ids by their first ``depth`` tokens.

    Returns the suffix start positions in sorted order, and a mask of the suffixes that share all
    those tokens with the previous suffix. Each pass doubles the sorted prefix length (Manber and
    Myers, 1993) and only processes suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(tokens)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    is_group_start = np.zeros(size, bool)
    # Rank 0 is the end-of-input sentinel, so a suffix sorts before any suffix that extends it.
    ranks = np.concatenate([tokens + 1, np.zeros(depth, np.int64)])
    radix = max(size, int(ranks.max())) + 1
    prefix_length = 1
    while len(tied):
        step = min(prefix_length, depth - prefix_length)
        starts = suffix_array[tied]
        keys = ranks[starts] * radix + ranks[starts + step]
        key_order = np.argsort(keys)
        suffix_array[tied] = starts[key_order]
        is_group_start[tied] = is_new_key = np.diff(keys[key_order], prepend=-1) != 0
        ranks[suffix_array[tied]] = (
            np.maximum.accumulate(np.where(is_new_key, tied, 0)) + 1
        )
        prefix_length += step
        tied = tied[~(is_new_key & np.roll(is_new_key, -1)) & (prefix_length < depth)]
    return suffix_array, ~is_group_start


def max_doc_frequency_per_token(
    tokens: np.ndarray, doc_indices: np.ndarray, length: int, canonical_ids: np.ndarray
) -> np.ndarray:
    """Return, for each token, the highest document frequency of any n-gram that covers it.

    ``tokens`` holds the concatenated documents, ``doc_indices`` maps each token to its document,
    and ``length`` is the n-gram size. Documents with the same entry in ``canonical_ids`` count as
    one. A longer shared passage consists of shared n-grams, so it is fully covered.
    """
    if not len(tokens):
        return np.zeros(0, np.int64)
    suffix_array, matches_prev = build_suffix_array(tokens, length)
    ngram_ids = np.cumsum(~matches_prev) - 1
    is_repeated = (matches_prev | np.roll(matches_prev, -1)) & ngram_start_mask(
        doc_indices, length
    )[suffix_array]
    starts = suffix_array[is_repeated]
    ngram_ids = ngram_ids[is_repeated]
    ngram_doc_pairs = np.unique(
        ngram_ids * len(canonical_ids) + canonical_ids[doc_indices[starts]]
    )
    doc_frequencies = np.bincount(ngram_doc_pairs // len(canonical_ids))
    return max_covering_count(len(tokens), starts, doc_frequencies[ngram_ids], length)


def distinct_ngrams(
    tokens: np.ndarray, doc_indices: np.ndarray, length: int, canonical_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start position and the document frequency of each distinct n-gram.

    Includes n-grams that occur only once. See :func:`max_doc_frequency_per_token` for the
    arguments.
    """
    if not len(tokens):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    suffix_array, matches_prev = build_suffix_array(tokens, length)
    is_valid_start = ngram_start_mask(doc_indices, length)[suffix_array]
    starts = suffix_array[is_valid_start]
    is_group_start = np.diff(np.cumsum(~matches_prev)[is_valid_start], prepend=0) != 0
    ngram_doc_pairs = np.sort(
        (np.cumsum(is_group_start) - 1) * len(canonical_ids)
        + canonical_ids[doc_indices[starts]]
    )
    ngram_doc_pairs = ngram_doc_pairs[np.diff(ngram_doc_pairs, prepend=-1) != 0]
    return starts[is_group_start], np.bincount(ngram_doc_pairs // len(canonical_ids))


def ngram_start_mask(doc_indices: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions that start ``length`` tokens within a single document."""
    return np.append(doc_indices, np.full(length - 1, -1))[length - 1 :] == doc_indices


def max_covering_count(
    num_tokens: int, starts: np.ndarray, counts: np.ndarray, length: int
) -> np.ndarray:
    """Return, for each token, the highest count of any n-gram that covers it (at least 1)."""
    max_counts = np.ones(num_tokens, np.int64)
    for offset in range(length):
        max_counts[starts + offset] = np.maximum(max_counts[starts + offset], counts)
    return max_counts

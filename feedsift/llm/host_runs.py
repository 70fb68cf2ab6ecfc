"""Count the pages containing each token n-gram across all shards of a host.

Most n-grams occur once, and their hashes would be larger than the pages themselves. Each shard
therefore first sends compact minimizers (``marks``) to the host's buckets to find those shared with
another shard. Equal n-grams have equal minimizers, so no duplicate is missed, and a collision only
adds shuffle bytes.

Each shard then sends its candidate n-grams as 64-bit hashes (``runs``) with page counts, bucketed
by hash. Each bucket sums the counts and responds to each shard with its repeated n-grams. Both
rounds use one packet per shard and bucket, because one row per entry would be far more expensive.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from feedsift.llm.batches import sizes_to_offsets, offsets_to_parent_indices
from feedsift.llm.sorted_lists import pack_sorted, unpack_sorted
from feedsift.llm.suffix_array import (
    distinct_ngrams,
    max_covering_count,
    ngram_start_mask,
)

# ``sole_article`` is only set when a single article's pages are split across shards.
SHARD_KEY = ["host", "sole_article", "shard"]
_PACKET_HEADER_SCHEMA = "host string, sole_article long, shard long, bucket long"
MINIMIZER_PACKET_SCHEMA = f"{_PACKET_HEADER_SCHEMA}, marks binary"
NGRAM_PACKET_SCHEMA = f"{_PACKET_HEADER_SCHEMA}, runs array<long>, pages array<long>"

_SHARDS_PER_BUCKET = 16
# Possible minimizer values per byte of a host's HTML, sized to keep collisions rare.
_MINIMIZER_SLOTS_PER_BYTE = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_minimizer_packets(
    shard: pa.Table, tokens: pa.Array, page_indices: np.ndarray, ngram_size: int
) -> pa.Table:
    """Pack a shard's distinct minimizers by bucket. ``shard`` provides its key and host size."""
    minimizers = np.sort(
        _compute_minimizers(shard, _token_hashes(tokens), ngram_size)[
            ngram_start_mask(page_indices, ngram_size)
        ]
    )
    minimizers = minimizers[np.diff(minimizers, prepend=-1) != 0]
    # Range-partition the minimizers so that deltas within a packet stay as small as within a shard.
    headers, sizes = _build_request_headers(
        shard, minimizers // -(-_minimizer_space_size(shard) // _bucket_count(shard))
    )
    return headers.append_column(
        "marks", pack_sorted(minimizers, sizes_to_offsets(sizes))
    )


def shared_marks(parcels: pa.Table) -> pa.Table:
    """Filter a bucket's packets to the minimizers that occur in more than one shard."""
    minimizers, offsets = unpack_sorted(parcels["marks"].combine_chunks())
    ordered = np.sort(minimizers)
    is_shared = _is_in(minimizers, ordered[1:][ordered[1:] == ordered[:-1]])
    headers, sizes = _build_response_headers(
        parcels, offsets_to_parent_indices(offsets)[is_shared]
    )
    return headers.append_column(
        "marks", pack_sorted(minimizers[is_shared], sizes_to_offsets(sizes))
    )


def build_ngram_packets(
    shard: pa.Table,
    shared_packets: pa.Table,
    tokens: pa.Array,
    page_indices: np.ndarray,
    ngram_size: int,
    canonical_pages: np.ndarray,
) -> pa.Table:
    """Pack the n-grams that repeat within this shard or share a minimizer with another shard."""
    starts, page_counts = distinct_ngrams(
        tokens.indices.to_numpy(), page_indices, ngram_size, canonical_pages
    )
    token_hashes = _token_hashes(tokens)
    shared_minimizers, _ = unpack_sorted(shared_packets["marks"].combine_chunks())
    is_candidate = (page_counts > 1) | _is_in(
        _compute_minimizers(shard, token_hashes, ngram_size)[starts], shared_minimizers
    )
    ngram_hashes = _ngram_hashes(token_hashes, ngram_size)[starts[is_candidate]]
    page_counts = page_counts[is_candidate]
    buckets = ngram_hashes % _bucket_count(shard)
    order = np.argsort(buckets)
    return _build_packets(
        *_build_request_headers(shard, buckets), ngram_hashes[order], page_counts[order]
    )


def sum_parcels(parcels: pa.Table) -> pa.Table:
    """Return a bucket's packets with host-wide page counts, dropping single-page n-grams."""
    ngram_hashes, page_counts = _flatten_packets(parcels)
    packet_indices = np.repeat(
        np.arange(len(parcels)), pc.list_value_length(parcels["runs"]).to_numpy()
    )
    unique_hashes, ngram_ids = np.unique(ngram_hashes, return_inverse=True)
    article_ids = parcels["sole_article"].combine_chunks().dictionary_encode().indices
    article_ids = article_ids.fill_null(-1).to_numpy().astype(np.int64)[packet_indices]
    is_split_article = article_ids >= 0
    totals = np.bincount(ngram_ids, page_counts * ~is_split_article).astype(np.int64)
    # Count each article once per n-gram, even if the n-gram occurs in several of its shards.
    article_ngram_keys = np.unique(
        article_ids[is_split_article] * len(unique_hashes) + ngram_ids[is_split_article]
    )
    totals += np.bincount(
        article_ngram_keys % len(unique_hashes), minlength=len(unique_hashes)
    )
    is_repeated = totals[ngram_ids] > 1
    return _build_packets(
        *_build_response_headers(parcels, packet_indices[is_repeated]),
        ngram_hashes[is_repeated],
        totals[ngram_ids[is_repeated]],
    )


def count_pages_sharing_ngrams(
    responses: pa.Table, tokens: pa.Array, page_indices: np.ndarray, ngram_size: int
) -> np.ndarray:
    """For each token in a shard, return the highest host-wide page count of a covering n-gram."""
    if not len(responses):
        return np.ones(len(tokens), np.int64)
    ngram_hashes, page_counts = _flatten_packets(responses)
    match_indices = pd.Index(ngram_hashes).get_indexer(
        _ngram_hashes(_token_hashes(tokens), ngram_size)
    )
    starts = np.flatnonzero(
        (match_indices >= 0) & ngram_start_mask(page_indices, ngram_size)
    )
    return max_covering_count(
        len(tokens), starts, page_counts[match_indices[starts]], ngram_size
    )


def _token_hashes(tokens: pa.Array) -> np.ndarray:
    """Hash each dictionary-encoded token. The hashes are stable across processes."""
    vocabulary = tokens.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return pd.util.hash_array(vocabulary, categorize=False)[tokens.indices.to_numpy()]


def _ngram_hashes(token_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each token."""
    padded = np.pad(token_hashes, (0, ngram_size))
    ngram_hashes = np.zeros(len(token_hashes), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += padded[offset : offset + len(token_hashes)]
    return ngram_hashes.view(np.int64)


def _compute_minimizers(
    shard: pa.Table, token_hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the minimizer of the n-gram starting at each token: its smallest sub-n-gram hash.

    Adjacent n-grams usually share a minimizer (Roberts et al., 2004), so there are far fewer
    distinct minimizers than n-grams.
    """
    window_size = (ngram_size + 1) // 2
    subgram_hashes = _ngram_hashes(token_hashes, ngram_size - window_size + 1)
    min_hashes = subgram_hashes.copy()
    for offset in range(1, window_size):
        np.minimum(
            min_hashes[:-offset], subgram_hashes[offset:], out=min_hashes[:-offset]
        )
    return min_hashes % _minimizer_space_size(shard)


def _minimizer_space_size(shard: pa.Table) -> int:
    return shard["host_bytes"][0].as_py() * _MINIMIZER_SLOTS_PER_BYTE


def _bucket_count(shard: pa.Table) -> int:
    return -(-shard["shards"][0].as_py() // _SHARDS_PER_BUCKET)


def _is_in(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    return pd.Index(values).isin(lookup_values)


def _build_request_headers(
    shard: pa.Table, buckets: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return the headers and sizes of a shard's packets, given each entry's bucket."""
    unique_buckets, sizes = np.unique(buckets, return_counts=True)
    headers = shard.select(SHARD_KEY).take(np.zeros_like(unique_buckets))
    return headers.append_column("bucket", pa.array(unique_buckets)), sizes


def _build_response_headers(
    parcels: pa.Table, packet_indices: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return the headers and sizes of a bucket's responses, given each entry's request packet."""
    unique_indices, sizes = np.unique(packet_indices, return_counts=True)
    return parcels.select([*SHARD_KEY, "bucket"]).take(unique_indices), sizes


def _build_packets(
    headers: pa.Table,
    sizes: np.ndarray,
    ngram_hashes: np.ndarray,
    page_counts: np.ndarray,
) -> pa.Table:
    offsets = pa.array(sizes_to_offsets(sizes), pa.int32())
    for name, values in (("runs", ngram_hashes), ("pages", page_counts)):
        headers = headers.append_column(
            name, pa.ListArray.from_arrays(offsets, pa.array(values))
        )
    return headers


def _flatten_packets(parcels: pa.Table) -> list[np.ndarray]:
    return [pc.list_flatten(parcels[name]).to_numpy() for name in ("runs", "pages")]

"""Remove passages that already appear in an earlier document, using prefix doubling.

A window can only be a duplicate if both its halves are (Karp, Miller and Rosenberg, 1972), so only
short windows are compared across the whole corpus. Duplicates are paired into windows of twice the
length and compared again, until the target length is reached or no duplicates remain.

The text itself is not shuffled between levels. The corpus is split into *chunks* of a few
megabytes, and a window is represented by its position in a chunk and a 64-bit hash derived from the
hashes of its halves. Windows are shuffled in binary *packets*, at about nine bytes per window. Each
chunk is deduplicated locally first and sends only the first occurrence to the *bucket* for that
hash, so a passage that appears in every document does not become a hot key.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedsift.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    rebatch,
    split_words,
)
from feedsift.llm.expressions import let, words
from feedsift.llm.hashing import mix64
from feedsift.scratch import discard, materialize, materialize_and_measure
from feedsift.session import get_shuffle_partitions

_PACKET_SCHEMA = pa.schema(
    [
        ("bucket", pa.int32()),
        ("chunk", pa.int64()),
        ("kind", pa.string()),
        ("count", pa.int64()),
        ("places", pa.binary()),
        ("names", pa.binary()),
        ("owners", pa.binary()),
    ]
)
# Packet kinds: windows to look up, known duplicate windows, and document start positions.
_PROBES = "probes"
_REPEATS = "repeats"
_DOCUMENTS = "documents"

_REMOVAL_SPANS_SCHEMA = pa.schema(
    [("id", pa.int64()), ("digest", pa.int64()), ("edges", pa.list_(pa.int32()))]
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int,
    *,
    key: str = "doc_id",
    text: str = "text",
    first_length: int = 4,
    chunk_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller key.

    Windows are matched against the original input, not the deduplicated text. Returns each row's
    key, ``n_words``, ``n_removed``, ``removed`` (half-open ranges of word indices) and
    ``kept_text`` (the remaining words, joined by single spaces). Nearly all windows shorter than
    ``first_length`` words are duplicates, so they are doubled without being compared. Neither
    ``first_length`` nor ``chunk_bytes`` affects the result. Words and windows are compared by
    64-bit hash, and each window is only compared with the few million in its chunk and bucket.

    A null text has no words, and a text shorter than the window is kept in full. Matches within a
    document or between rows with equal keys are not removed, and every row is returned. Rows with a
    null key are excluded from matching. Other columns are ignored, and empty input returns no rows.
    """
    if min(window, first_length) < 1:
        raise ValueError("a window has at least one word")
    rows = docs.select(F.col(key).cast("long"), F.xxhash64(text), text).toDF(
        "id", "digest", "text"
    )
    lengths = _doubling_lengths(min(first_length, window), window)
    spans_df = _find_removal_spans(rows.dropna(), lengths, chunk_bytes)
    edges = F.coalesce("edges", F.array().cast("array<int>"))
    result = let(words("text"), lambda all_words: _remove_ranges(all_words, edges))
    joined_df = rows.join(spans_df, ["id", "digest"], "left")
    return joined_df.select(F.col("id").alias(key), F.inline(F.array(result)))


def _find_removal_spans(
    rows: DataFrame, lengths: list[int], chunk_bytes: int
) -> DataFrame:
    """Return the boundaries (``edges``) of the spans to remove from each affected document."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    text_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(num_partitions, math.ceil(text_bytes / chunk_bytes))
    packets_df = _build_first_level_packets(
        rows, lengths[0], num_buckets, chunk_bytes, last=len(lengths) == 1
    )
    duplicates_df, num_duplicates = _find_repeats(packets_df, num_buckets)
    for prev_length, next_length in pairwise(lengths):
        if not num_duplicates:
            break
        num_buckets = max(num_partitions, math.ceil(8 * num_duplicates / chunk_bytes))
        packets_df = _next_level(
            duplicates_df,
            next_length - prev_length,
            num_buckets,
            last=next_length == lengths[-1],
        )
        previous_df, (duplicates_df, num_duplicates) = duplicates_df, _find_repeats(
            packets_df, num_buckets
        )
        discard(previous_df)

    def compute_spans(chunk: pa.Table) -> pa.Table:
        return _covered_ranges(*_unpack_chunk(chunk), lengths[-1])

    spans_df = duplicates_df.groupBy("chunk").applyInArrow(
        compute_spans, from_arrow_schema(_REMOVAL_SPANS_SCHEMA)
    )
    spans_df = materialize(spans_df.distinct())
    discard(duplicates_df)
    return spans_df


class _Windows(NamedTuple):
    """The windows of one chunk, sorted by position.

    ``places`` holds their positions, ``names`` their hashes and ``owners`` their document keys.
    Document keys are only needed at the last level.
    """

    places: np.ndarray
    names: np.ndarray
    owners: np.ndarray | None = None

    def pick(self, selector: np.ndarray) -> "_Windows":
        return _Windows(
            *(None if values is None else values[selector] for values in self)
        )

    def parcel(self, bucket: int, chunk: int, kind: str) -> dict:
        # Position deltas are small, so splitting them into byte planes gives long runs of zeros.
        deltas = np.diff(self.places, prepend=0).astype("<u4")
        position_bytes = deltas.view(np.uint8).reshape(-1, 4).T.tobytes()
        doc_id_bytes = None if self.owners is None else self.owners.tobytes()
        values = (
            bucket,
            chunk,
            kind,
            len(deltas),
            position_bytes,
            self.names.tobytes(),
            doc_id_bytes,
        )
        return dict(zip(_PACKET_SCHEMA.names, values))

    @staticmethod
    def of(packet: dict) -> "_Windows":
        deltas = (
            np.frombuffer(packet["places"], np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<u4")
        )
        doc_ids = (
            None
            if packet["owners"] is None
            else np.frombuffer(packet["owners"], np.int64)
        )
        hashes = np.frombuffer(packet["names"], np.uint64)
        return _Windows(deltas.cumsum(dtype=np.int64), hashes, doc_ids)


def _build_first_level_packets(
    rows: DataFrame, length: int, num_buckets: int, chunk_bytes: int, last: bool
) -> DataFrame:
    def build_partition_packets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = rebatch(batches, "text", chunk_bytes)
        for chunk_id, batch in enumerate(chunks, TaskContext.get().partitionId() << 32):
            documents, windows = _unigram_windows(batch)
            bucket_hashes = windows.names
            for prev_length, next_length in pairwise(_doubling_lengths(1, length)):
                windows, bucket_hashes = _extend_windows(
                    windows, next_length - prev_length
                )
            yield from _build_bucket_messages(
                chunk_id, documents, windows, bucket_hashes, num_buckets, last
            ).to_batches()

    # Sort so that a retried task produces the same chunks.
    sorted_df = rows.sortWithinPartitions("id", "digest")
    return sorted_df.mapInArrow(
        build_partition_packets, from_arrow_schema(_PACKET_SCHEMA)
    )


def _next_level(
    duplicates_df: DataFrame, step: int, num_buckets: int, last: bool
) -> DataFrame:
    def extend_chunk_windows(packets: pa.Table) -> pa.Table:
        documents, prev_windows = _unpack_chunk(packets)
        windows, bucket_hashes = _extend_windows(prev_windows, step)
        return _build_bucket_messages(
            packets["chunk"][0].as_py(),
            documents,
            windows,
            bucket_hashes,
            num_buckets,
            last,
        )

    return duplicates_df.groupBy("chunk").applyInArrow(
        extend_chunk_windows, from_arrow_schema(_PACKET_SCHEMA)
    )


def _find_repeats(packets_df: DataFrame, num_buckets: int) -> tuple[DataFrame, int]:
    """Resolve each bucket's probes and return the materialized duplicates and their count."""
    by_bucket = packets_df.repartitionById(num_buckets, "bucket").groupBy("bucket")
    resolved_df = by_bucket.applyInArrow(
        _find_bucket_duplicates, from_arrow_schema(_PACKET_SCHEMA)
    )
    num_duplicates = F.sum(F.when(F.col("kind") == _REPEATS, F.col("count")))
    return materialize_and_measure(resolved_df, F.coalesce(num_duplicates, F.lit(0)))


def _unigram_windows(batch: pa.RecordBatch) -> tuple[_Windows, _Windows]:
    """Return a chunk's document starts and single-word windows.

    An unused position after each document keeps windows from crossing document boundaries.
    """
    all_words, offsets = split_words(batch["text"])
    encoded = all_words.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    documents = _Windows(
        offsets[:-1] + np.arange(batch.num_rows),
        batch["digest"].to_numpy().view(np.uint64),
        batch["id"].to_numpy(),
    )
    positions = np.arange(len(all_words)) + offsets_to_parent_indices(offsets)
    return documents, _Windows(positions, hashes[encoded.indices.to_numpy()])


def _extend_windows(windows: _Windows, step: int) -> tuple[_Windows, np.ndarray]:
    """Merge each window with the one ``step`` positions later, if it exists.

    Also returns a second hash for bucketing, so window hashes need only be unique within a bucket.
    """
    index = np.full(windows.places.max(initial=0) + step + 1, -1, np.int32)
    index[windows.places] = np.arange(len(windows.places))
    right_indices = index[windows.places + step]
    has_right = right_indices >= 0
    left = windows.names[has_right]
    right = windows.names[right_indices[has_right]]
    extended = _Windows(windows.places[has_right], mix64(mix64(left) + right))
    return extended, mix64(right) + left


def _build_bucket_messages(
    chunk: int,
    documents: _Windows,
    windows: _Windows,
    bucket_hashes: np.ndarray,
    num_buckets: int,
    last: bool,
) -> pa.Table:
    """Build packets for a chunk's local duplicates and probe packets for its first occurrences."""
    if last:
        doc_indices = documents.places.searchsorted(windows.places, "right") - 1
        windows = windows._replace(owners=documents.owners[doc_indices])
    is_duplicate, is_first = _mark_duplicates(windows.names, windows.owners)
    packets = [
        documents.parcel(
            xxhash.xxh32_intdigest(str(chunk)) % num_buckets, chunk, _DOCUMENTS
        )
    ]
    probes = np.flatnonzero(is_first)
    bucket_ids = (bucket_hashes[probes] % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    used_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    # Known duplicates need no lookup. Spread them evenly over the buckets, which pass them through.
    duplicate_splits = np.array_split(
        np.flatnonzero(is_duplicate), max(1, len(used_buckets))
    )
    for bucket, probe_indices, duplicate_indices in zip(
        used_buckets.tolist(), np.split(probes[order], starts[1:]), duplicate_splits
    ):
        packets.append(windows.pick(probe_indices).parcel(bucket, chunk, _PROBES))
        if len(duplicate_indices):
            packets.append(
                windows.pick(duplicate_indices).parcel(bucket, chunk, _REPEATS)
            )
    return pa.Table.from_pylist(packets, _PACKET_SCHEMA)


def _find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
    packets = bucket.to_pylist()
    output_packets = [packet for packet in packets if packet["kind"] != _PROBES]
    probe_packets = [packet for packet in packets if packet["kind"] == _PROBES]
    if probe_packets:
        probes = [_Windows.of(packet) for packet in probe_packets]
        _, hashes, doc_ids = zip(*probes)
        doc_ids = None if doc_ids[0] is None else np.concatenate(doc_ids)
        is_duplicate, _ = _mark_duplicates(np.concatenate(hashes), doc_ids)
        duplicate_masks = np.split(
            is_duplicate, np.cumsum([packet["count"] for packet in probe_packets])
        )
        output_packets += [
            windows.pick(mask).parcel(packet["bucket"], packet["chunk"], _REPEATS)
            for packet, windows, mask in zip(probe_packets, probes, duplicate_masks)
            if mask.any()
        ]
    return pa.Table.from_pylist(output_packets, _PACKET_SCHEMA)


def _mark_duplicates(
    names: np.ndarray, owners: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the duplicate windows and of the representatives of each hash in ``names``.

    Without ``owners`` (document keys), every window whose hash recurs is a duplicate, and one
    window represents each hash. With ``owners``, the windows with the smallest document key
    represent the hash and the rest are duplicates.
    """
    order = np.argsort(names)
    sorted_hashes = names[order]
    is_group_start = np.ones(len(names), bool)
    is_group_start[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_duplicate = np.empty_like(is_group_start)
    is_first = np.empty_like(is_group_start)
    if owners is None:
        is_duplicate[order], is_first[order] = (
            ~(is_group_start & np.roll(is_group_start, -1)),
            is_group_start,
        )
        return is_duplicate, is_first
    min_doc_ids = np.minimum.reduceat(owners[order], np.flatnonzero(is_group_start))
    is_duplicate[order] = owners[order] > min_doc_ids[is_group_start.cumsum() - 1]
    return is_duplicate, ~is_duplicate


def _unpack_chunk(chunk: pa.Table) -> tuple[_Windows, _Windows]:
    """Deserialize a chunk's document starts and the duplicate windows returned by all buckets."""
    packets = chunk.to_pylist()
    (documents,) = (
        _Windows.of(packet) for packet in packets if packet["kind"] == _DOCUMENTS
    )
    duplicates = [
        _Windows.of(packet) for packet in packets if packet["kind"] == _REPEATS
    ]
    positions, hashes, _ = zip(
        _Windows(np.empty(0, np.int64), np.empty(0, np.uint64)), *duplicates
    )
    positions, first_indices = np.unique(np.concatenate(positions), return_index=True)
    return documents, _Windows(positions, np.concatenate(hashes)[first_indices])


def _covered_ranges(documents: _Windows, duplicates: _Windows, length: int) -> pa.Table:
    is_span_start = np.diff(duplicates.places, prepend=-length - 1) > length
    starts = duplicates.places[is_span_start]
    ends = duplicates.places[np.roll(is_span_start, -1)] + length
    doc_indices = documents.places.searchsorted(starts, "right") - 1
    edges = np.column_stack([starts, ends]) - documents.places[doc_indices, None]
    affected_docs, span_counts = np.unique(doc_indices, return_counts=True)
    edge_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(2 * span_counts), edges.ravel().astype(np.int32)
    )
    _, digests, doc_ids = documents.pick(affected_docs)
    return pa.table(
        [doc_ids, digests.view(np.int64), edge_lists], schema=_REMOVAL_SPANS_SCHEMA
    )


def _remove_ranges(all_words: Column, edges: Column) -> Column:
    retained_edges = F.concat(F.array(F.lit(0)), edges, F.array(F.size(all_words)))
    retained_slices = F.transform(
        let(retained_edges, _edges_to_ranges),
        lambda span: F.slice(all_words, span["start"] + 1, span["end"] - span["start"]),
    )
    removed_spans = _edges_to_ranges(edges)
    n_removed = F.aggregate(
        removed_spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return F.struct(
        F.size(all_words).cast("long").alias("n_words"),
        n_removed.cast("long").alias("n_removed"),
        removed_spans.alias("removed"),
        F.concat_ws(" ", F.flatten(retained_slices)).alias("kept_text"),
    )


def _edges_to_ranges(edges: Column) -> Column:
    starts = F.filter(edges, lambda _, i: i % 2 == 0)
    return F.transform(
        starts,
        lambda start, i: F.struct(start.alias("start"), edges[2 * i + 1].alias("end")),
    )


def _doubling_lengths(first: int, last: int) -> list[int]:
    """Return lengths doubling from ``first`` to ``last``. The last window's halves may overlap."""
    lengths = [first]
    while lengths[-1] < last:
        lengths.append(min(2 * lengths[-1], last))
    return lengths

"""Process Arrow text batches within a task, bounding memory by byte size rather than row count."""

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feedsift.session import session_settings

BATCH_BYTES = 4 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]

# Index overhead per cached string: its hash and its position in the cache.
_INDEX_BYTES = 12
_LENGTH_CLASSES = 16
_SPACE = 0x20
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def make_text_udf(
    start: Callable[[], ArrayFunction], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[[Column | str], Column]:
    """Wrap a function over string arrays as an Arrow UDF.

    ``start`` is a factory for that function, called once per non-empty task. The function receives
    about ``batch_bytes`` of text per call, and its memory is released when the task ends. Invalid
    UTF-8 in the input is replaced with U+FFFD.
    """

    @F.arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or start()
            for row_slice in slice_by_size(pc.binary_length(batch), batch_bytes):
                yield batch_fn(batch[row_slice])
                release_freed_memory()
        if batch_fn is not None:
            # An object that memoizes its own methods forms a reference cycle.
            del batch_fn
            gc.collect()
            release_freed_memory()

    return lambda text: text_udf(F.make_valid_utf8(text))


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the byte size of the Arrow batches Spark sends to Python within this context.

    By default Spark sends 10,000 rows per batch, and the JVM and Python each hold several off-heap
    copies. Spark only ends a batch after it exceeds the limit, so use half of ``BATCH_BYTES``.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES // 2)}
    return session_settings(spark, settings)


def release_freed_memory() -> None:
    """Return unused memory in the Arrow pool to the operating system.

    Arrow otherwise retains freed pages, which NumPy and Python cannot use. Spark reuses Python
    workers, so those pages would also count against executor memory in all later stages.
    """
    pa.default_memory_pool().release_unused()


def slice_by_size(sizes: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(sizes):
        end = max(
            start + 1, int(offsets.searchsorted(offsets[start] + max_size, "right")) - 1
        )
        yield slice(start, end)
        start = end


def rebatch(
    batches: Iterable[pa.RecordBatch], text: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` of text, whatever the input batching."""
    pending, pending_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch[text]).fill_null(0)
        # Slices of 1/8 of the target size fill each output batch to at least 7/8.
        for row_slice in slice_by_size(sizes, target_bytes // 8):
            slice_bytes = (
                pc.sum(sizes[row_slice]).as_py() + row_slice.stop - row_slice.start
            )
            if pending and pending_bytes + slice_bytes > target_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
            pending.append(batch[row_slice])
            pending_bytes += slice_bytes
    if pending:
        yield pa.concat_batches(pending)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, each with one trailing space, and per-text offsets into it."""
    data, offsets = to_byte_buffer(_wrap_texts(texts.fill_null(""), "", " "))
    is_whitespace = _IS_WHITESPACE[data]
    is_word_end = is_whitespace & ~np.roll(is_whitespace, 1)
    keep_mask = is_word_end | ~is_whitespace
    packed = data[keep_mask]
    word_ends = np.flatnonzero(is_word_end[keep_mask])
    packed[word_ends] = _SPACE
    return _strings_from_buffers(packed, np.append(0, word_ends + 1)), np.flatnonzero(
        is_word_end
    ).searchsorted(offsets)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of spaces that are known to follow a visible character."""
    spaces = np.flatnonzero(data[3:] == _SPACE) + 3
    # In UTF-8, all non-ASCII whitespace and the word marker U+2581 start with C2, E1, E2 or E3.
    lead_bytes = data[spaces - 3]
    is_ambiguous = (data[spaces - 2] == 0xC2) | (
        (lead_bytes >= 0xE1) & (lead_bytes <= 0xE3)
    )
    return spaces[(data[spaces - 1] > _SPACE) & ~is_ambiguous]


def split_at_token_boundaries(
    texts: pa.Array,
    batch_bytes: int,
    find_boundaries: Callable[[np.ndarray], np.ndarray] = word_starts,
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Split texts at the offsets from ``find_boundaries``, which must not fall inside a token.

    Yields about ``batch_bytes`` of segments at a time, with each segment's row index, so a long
    text can span several batches. Concatenating a row's segments reproduces its text.
    """
    data, offsets = to_byte_buffer(texts)
    start, window_size = 0, batch_bytes
    while start < len(data):
        window = data[start : start + window_size]
        is_boundary = np.zeros(len(window) + 1, bool)
        is_boundary[find_boundaries(window)] = True
        is_boundary[
            offsets[(offsets >= start) & (offsets <= start + len(window))] - start
        ] = True
        is_boundary[0] = True
        boundaries = np.flatnonzero(is_boundary)
        if len(boundaries) == 1:
            window_size *= 2
            continue
        yield _strings_from_buffers(window, boundaries), offsets_to_parent_indices(
            boundaries[:-1].searchsorted(offsets - start)
        )
        start = start + int(boundaries[-1])
        window_size = batch_bytes


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text."""
    return pc.if_else(
        pc.equal(pc.binary_length(texts), 0), texts, _wrap_texts(texts, " ", "")
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_list(texts: pa.Array) -> list:
    """Convert texts to a Python list. Several times faster than ``to_pylist`` for short strings."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class StringMemoizer:
    """Memoize an expensive function per distinct string, caching up to ``limit_bytes``.

    Strings are cached in first-seen order without eviction, which soon captures the frequent ones.
    Lookups use a sorted hash index, so each call hashes only its own input. Every hit is verified
    against the cached string: a hash collision causes a recomputation, never a wrong result.
    """

    def __init__(
        self,
        compute: ArrayFunction,
        limit_bytes: int = 24 << 20,
        per_call: int = 16_384,
    ):
        self._compute = compute
        self._limit_bytes = limit_bytes
        self._per_call = per_call
        self._known = pa.array([], pa.large_string())
        self._results: list[pa.Array] = []
        # Hashes of the cached strings in ascending order, and the cache index for each hash.
        self._hashes = np.empty(0, np.int64)
        self._numbers = np.empty(0, np.int32)

    def __call__(self, strings: pa.Array) -> pa.Array:
        if not len(strings):
            return self._compute(strings)
        distinct, codes = _dictionary_encode(strings.cast(self._known.type))
        hashes = np.concatenate(
            [_hashes_of(chunk) for chunk in self._portions(distinct)]
        )
        indices = self._find(distinct, hashes)
        is_miss = indices < 0
        misses = distinct.filter(is_miss)
        indices[is_miss] = len(self._known) + np.arange(len(misses))
        release_freed_memory()
        results = pa.concat_arrays(
            [*self._results, *map(self._compute, self._portions(misses))]
        )
        cache_bytes = (
            self._known.nbytes
            + misses.nbytes
            + results.nbytes
            + _INDEX_BYTES * len(results)
        )
        if cache_bytes <= self._limit_bytes:
            self._known, self._results = pa.concat_arrays([self._known, misses]), [
                results
            ]
            self._index(hashes[is_miss], indices[is_miss])
        return results.take(indices[codes])

    def _portions(self, strings: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(strings), self._per_call):
            yield strings[start : start + self._per_call]

    def _find(self, strings: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the cache index of each string, or -1 on a cache miss."""
        if not len(self._known):
            return np.full(len(strings), -1, np.int32)
        indices = self._numbers.take(self._hashes.searchsorted(hashes), mode="clip")
        is_hit = pc.equal(self._known.take(indices), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_hit, indices, -1)

    def _index(self, hashes: np.ndarray, indices: np.ndarray) -> None:
        order = hashes.argsort()
        insert_positions = self._hashes.searchsorted(hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._numbers = np.insert(self._numbers, insert_positions, indices[order])


def _hashes_of(strings: pa.Array) -> np.ndarray:
    """Hash each string. The hashes are only stable within the current process."""
    return np.fromiter(
        map(hash, as_list(strings.cast(pa.large_binary()))), np.int64, len(strings)
    )


def _dictionary_encode(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct strings in first-seen order, and each input's dictionary index.

    Arrow's hash table uses up to 128 bytes per distinct string. Equal strings have equal lengths,
    so encoding one length bucket at a time replaces a large table with a series of small ones.
    """
    length_buckets = (pc.binary_length(strings).to_numpy() % _LENGTH_CLASSES).astype(
        np.uint8
    )
    first_rows = np.empty(len(strings), np.int32)
    is_first = np.zeros(len(strings), bool)
    for bucket in range(_LENGTH_CLASSES):
        rows = np.flatnonzero(length_buckets == bucket)
        codes = strings.take(rows).dictionary_encode().indices.to_numpy()
        distinct_rows = rows[np.diff(np.maximum.accumulate(codes), prepend=-1) > 0]
        first_rows[rows], is_first[distinct_rows] = distinct_rows[codes], True
    return strings.filter(is_first), is_first.cumsum(dtype=np.int32)[first_rows] - 1


def _wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets.astype(np.int64, copy=False)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)

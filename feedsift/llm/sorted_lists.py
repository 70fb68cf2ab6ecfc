"""Compress sorted integer lists with delta and varint encoding (seven payload bits per byte)."""

import numpy as np
import pyarrow as pa

from feedsift.llm.batches import sizes_to_offsets, to_byte_buffer

_PAYLOAD_BITS = 7
# Flag bit that marks the first byte of each encoded delta.
_START_FLAG = 1 << _PAYLOAD_BITS
_WIDTH_LIMITS = 1 << np.arange(_PAYLOAD_BITS, 63, _PAYLOAD_BITS)


def pack_sorted(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list delimited by ``offsets`` as one binary value.

    Each list must contain non-negative integers in ascending order.
    """
    deltas = np.where(
        _positions_within_lists(offsets) > 0, np.diff(values, prepend=0), values
    )
    byte_widths = _WIDTH_LIMITS.searchsorted(deltas, "right") + 1
    starts = sizes_to_offsets(byte_widths)
    data = (
        np.repeat(deltas, byte_widths)
        >> _PAYLOAD_BITS * _positions_within_lists(starts)
    ).astype(np.uint8) & (_START_FLAG - 1)
    data[starts[:-1]] |= _START_FLAG
    buffers = [None, pa.py_buffer(starts[offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_sorted(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_sorted` into the original values and offsets."""
    data, byte_offsets = to_byte_buffer(packed)
    starts = np.append(np.flatnonzero(data >= _START_FLAG), len(data))
    prefix_sums = sizes_to_offsets(
        (data & (_START_FLAG - 1)).astype(np.int64)
        << _PAYLOAD_BITS * _positions_within_lists(starts)
    )[starts]
    offsets = starts.searchsorted(byte_offsets)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def _positions_within_lists(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its list, given the list offsets."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))

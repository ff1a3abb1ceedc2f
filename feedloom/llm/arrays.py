"""NumPy helpers for ragged arrays, stored as a flat array of values with row offsets."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# An odd multiplier derived from the golden ratio, and the two SplitMix64 finaliser multipliers.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with SplitMix64."""
    hashes = values.astype(np.uint64) + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes ^ (hashes >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `width` unsigned values, preserving the dtype."""
    if width == 1:
        return values
    modulus = 1 << 8 * values.itemsize
    half = width // 2
    n_windows = max(len(values) - width + 1, 0)
    half_hashes = window_hashes(values, half)
    hashes = half_hashes[:n_windows] * pow(_GOLDEN_RATIO_64, half, modulus)
    hashes += half_hashes[half : half + n_windows]
    return (
        hashes * (_GOLDEN_RATIO_64 % modulus) + values[width - 1 :]
        if width % 2
        else hashes
    )


def find_duplicate_windows(
    ids: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `starts` of duplicate windows, grouped by content, and the size of each group.

    Windows are grouped by sorting on their hash, then verified by comparing contents. On a hash
    collision they are re-sorted by content, so the result is exact.
    """
    hashes = window_hashes(mix(ids), width)[starts]
    indices = np.argsort(hashes)
    sizes = np.diff(run_offsets(hashes[indices]))
    indices = indices[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    if not len(indices):
        return indices, sizes
    windows = sliding_window_view(ids, width)[starts[indices]]
    if (windows[1:] != windows[:-1]).any(axis=1).sum() >= len(sizes):
        order = np.lexsort(windows.T)
        sizes = np.diff(run_offsets(*windows[order].T))
        indices = indices[order][np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
    return indices, sizes


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each row's elements into one Arrow binary value."""
    item_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets * item_bytes),
        pa.py_buffer(np.ascontiguousarray(values).reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = np.frombuffer(
        column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row's non-negative integers as varints (seven bits per byte) in one binary value."""
    byte_counts = np.ones(len(values), np.uint8)
    for bits in range(7, 63, 7):
        byte_counts += values >= 1 << bits
    byte_offsets = lengths_to_offsets(byte_counts)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        data[positions] = values.astype(np.uint8) | 128
        remaining = np.flatnonzero(values > 127)
        positions = positions[remaining] + 1
        values = values[remaining] >> 7
    data[byte_offsets[1:] - 1] &= 127
    return to_binary(data, byte_offsets[offsets])


def unpack_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_varints` back into values and row offsets."""
    data, byte_offsets = from_binary(column)
    starts = np.flatnonzero(np.append(True, data < 128))
    words = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(3, np.uint8)), strides=1
    )
    return _decode_varints_at(words, starts[:-1]), np.searchsorted(starts, byte_offsets)


def _decode_varints_at(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode varints four bytes at a time, masking bytes past each varint's end and recursing on longer ones."""
    word = words[starts]
    stop_bits = ~word & 0x80808080
    word &= stop_bits ^ (stop_bits - 1)
    halfwords = word & 0x007F007F | word >> 1 & 0x3F803F80
    values = (halfwords & 0x3FFF | halfwords >> 2 & 0x0FFFC000).astype(np.int64)
    if len(remaining := np.flatnonzero(stop_bits == 0)):
        values[remaining] |= _decode_varints_at(words, starts[remaining] + 4) << 28
    return values

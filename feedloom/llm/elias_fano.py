"""Elias-Fano encoding of a non-decreasing sequence, with random access and successor search.

Each value is split into high and low parts. The low parts are bit-packed, and the i-th value sets bit
`i + high part` of a bit vector. This takes about 2 + log2(mean gap) bits per value.
"""

from functools import cached_property

import numpy as np

# Low parts up to this width can be read with a single 64-bit load from the byte they start in.
_MAX_WIDTH = 56
# Searches run in batches of this size so that their arrays stay in the CPU cache.
_SEARCH_BATCH_SIZE = 1 << 14


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a sequence as bytes: a header (length, low bit width, bucket count), then the low and high bits."""
    size = len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(size, 1)).bit_length() - 1, 0), _MAX_WIDTH)
    n_buckets = (max_value >> width) + 1

    low_parts = values.astype(np.uint64) & ((1 << width) - 1)
    bit_offsets = np.arange(size) * width
    shifts = (bit_offsets & 63).view(np.uint64)
    low_bits = np.zeros(size * width // 64 + 2, np.uint64)
    np.add.at(low_bits, bit_offsets >> 6, low_parts << shifts)
    np.add.at(low_bits[1:], bit_offsets >> 6, low_parts >> 1 >> (63 - shifts))

    high_bits = np.zeros(size + n_buckets, bool)
    high_bits[(values >> width) + np.arange(size)] = True
    header = np.array([size, width, n_buckets], np.uint64)
    return np.concatenate(
        [
            header.view(np.uint8),
            low_bits.view(np.uint8),
            np.packbits(high_bits, bitorder="little"),
        ]
    )


class EliasFano:
    """A view over encoded bytes, which may be memory-mapped. All lookups are vectorised over an array of queries."""

    def __init__(self, data: np.ndarray):
        self.size, self._width, self._buckets = map(int, data[:24].view(np.uint64))
        low_end = 24 + 8 * (self.size * self._width // 64 + 2)
        self._low = np.ndarray(low_end - 31, "<i8", data, offset=24, strides=1)
        self._high = data[low_end:]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._high_parts[indices] << self._width | self._low_parts(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        Values that share the target's high part lie between two zeros of the bit vector, so only
        their low parts need a binary search.
        """
        batches = np.array_split(targets, len(targets) // _SEARCH_BATCH_SIZE + 1)
        indices, is_exact = zip(*map(self._search, batches))
        return np.concatenate(indices), np.concatenate(is_exact)

    def _search(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets = np.minimum(targets >> self._width, self._buckets)
        low_parts = targets & ((1 << self._width) - 1)
        indices = self._bucket_starts[buckets]
        ends = self._bucket_starts.take(buckets + 1, mode="clip")
        active = np.flatnonzero(indices < ends)
        left = indices[active]
        count = (ends - indices)[active]
        target_lows = low_parts[active]
        while len(active):
            half = count >> 1
            below_target = self._low_parts(left + half) < target_lows
            indices[active] = left = left + below_target * (half + 1)
            count = (count - below_target) >> 1
            remaining = np.flatnonzero(count > 0)
            active = active[remaining]
            left = left[remaining]
            count = count[remaining]
            target_lows = target_lows[remaining]
        return indices, (indices < ends) & (self._low_parts(indices) == low_parts)

    @cached_property
    def _high_parts(self) -> np.ndarray:
        """Lazily built select-1 index: the number of zeros before each set bit."""
        return _count_preceding_zeros(self._high, self.size)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        """Lazily built select-0 index: the start offset of the values with each high part."""
        return np.append(0, _count_preceding_zeros(~self._high, self._buckets))

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._low[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )


def _count_preceding_zeros(bits: np.ndarray, count: int) -> np.ndarray:
    """Return the number of zeros before each of the first `count` set bits."""
    return np.flatnonzero(np.unpackbits(bits, bitorder="little").view(bool))[
        :count
    ] - np.arange(count)

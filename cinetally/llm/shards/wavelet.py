"""Wavelet matrix implementation (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015).

A sequence of b-bit values is stored as b bit planes. The first plane holds the most significant
bits. Before each subsequent plane is built, the values are stably partitioned so that those with a
0 in the previous plane come first. Rank and select queries on the planes then map a position to
its value, and a value to its count and positions, without decoding the whole sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from cinetally.llm.common.arrays import lengths_to_offsets

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_QUERIES_PER_STEP = 2**15


class BitPlane:
    """Packed bit vector with rank and select, indexed by a cumulative popcount per 512 bits."""

    def __init__(self, packed: bytes, length: int) -> None:
        padded = packed.ljust((length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0")
        self._blocks = np.frombuffer(padded, "<u8").reshape(-1, _WORDS_PER_BLOCK)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )
        self._length = length
        self.zeros = length - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        packed = self._blocks.view(np.uint8)
        return np.unpackbits(packed, count=self._length, bitorder="little").view(bool)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._blocks.view(np.uint8).reshape(-1)[positions >> 3] >> (positions & 7)
            & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64
        )
        words = self._blocks[blocks] << (64 - prefix_lengths).astype(np.uint64)
        return self._ones_before[blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self._blocks[blocks] if bit else ~self._blocks[blocks]
        word_indices, ranks = _locate_ranks(
            np.bitwise_count(words), ranks - block_ranks[blocks]
        )
        word_bytes = np.take_along_axis(words, word_indices[:, None], axis=1).view(
            np.uint8
        )
        bit_offsets, _ = _locate_ranks(
            np.unpackbits(word_bytes, axis=1, bitorder="little"), ranks
        )
        return _BLOCK_BITS * blocks + 64 * word_indices + bit_offsets

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of counts, return the column containing its rank and the rank within it."""
    is_before_rank = np.cumsum(counts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before_rank.sum(axis=1), ranks - (counts * is_before_rank).sum(
        axis=1, dtype=np.int64
    )


def build_bit_planes(values: np.ndarray) -> list[bytes]:
    """Encode non-negative integers as packed bit planes, one per bit of the maximum value."""
    if values.min(initial=0) < 0:
        raise ValueError("token ids must not be negative")
    max_value = int(values.max(initial=1))
    values = values.astype(np.min_scalar_type(max_value))
    planes = []
    for shift in reversed(range(max_value.bit_length())):
        bits = values & (1 << shift) != 0
        planes.append(np.packbits(bits, bitorder="little").tobytes())
        values = np.concatenate([values.compress(~bits), values.compress(bits)])
    return planes


class WaveletMatrix:
    """A sequence of ``length`` integers, backed by the output of :func:`build_bit_planes`."""

    def __init__(self, planes: Sequence[bytes], length: int) -> None:
        self._planes = [BitPlane(plane, length) for plane in planes]
        self.length = length

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, from last to first."""
        values = np.zeros(self.length, np.min_scalar_type(2 ** len(self._planes) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.bits()
            restored = np.empty_like(values)
            restored[np.flatnonzero(~bits)] = values[: plane.zeros]
            restored[np.flatnonzero(bits)] = values[plane.zeros :] | (1 << shift)
            values = restored
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the value at each position."""
        values = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.access(positions)
            values = values << 1 | bits
            positions = plane.descend(bits, positions)
        return values

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``value`` at positions in ``[start, end)``."""
        return len(self._run(value, start, self.length if end is None else end))

    def locate(self, value: int) -> np.ndarray:
        """Return all positions of ``value`` in ascending order."""
        match_range = self._run(value, 0, self.length)
        positions = np.arange(match_range.start, match_range.stop)
        for start in range(0, len(positions), _QUERIES_PER_STEP):
            chunk = positions[start : start + _QUERIES_PER_STEP]
            for shift, plane in enumerate(reversed(self._planes)):
                bit = value >> shift & 1
                chunk[:] = plane.select(bit, chunk - bit * plane.zeros)
        return positions

    def _run(self, value: int, start: int, end: int) -> range:
        """Map occurrences of ``value`` in ``[start, end)`` to their range after the last plane."""
        if not 0 <= value < 2 ** len(self._planes):
            return range(0)
        bounds = np.clip([start, end], 0, self.length)
        for shift, plane in zip(reversed(range(len(self._planes))), self._planes):
            bounds = plane.descend(value >> shift & 1, bounds)
        return range(*bounds)

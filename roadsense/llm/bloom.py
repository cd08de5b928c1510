"""The log-frequency Bloom filter of Talbot and Osborne (2007), vectorized over arrays of 64-bit keys.

Each count is quantized to a level on a logarithmic scale, and its key is inserted once per level up to that level.
A lookup probes successive levels until one is absent. The level is therefore never underestimated, and the
probability of overestimating it by k falls exponentially with k.

The filter is blocked: all bits of an entry share one cache line (Putze, Sanders and Singler, 2007), so a probe
costs one cache miss rather than one per bit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_BIT_OFFSET_BITS = 9
CACHE_LINE_BYTES = 2**_BIT_OFFSET_BITS // 8
# Small enough that a batch's cache lines stay in the CPU cache until all their bits have been accessed.
_KEY_BATCH_SIZE = 8192


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


@dataclass(frozen=True)
class LogFrequencyCoding:
    """Encodes counts in a Bloom filter. The defaults give a false positive rate of about 1% per probe.

    Attributes:
        base: the ratio between the counts of successive levels.
        bits_per_entry: the number of filter bits allocated per (key, level) entry.
        hashes: the number of hash functions, each of which sets one bit per entry.
    """

    base: float = 1.5
    bits_per_entry: int = 10
    hashes: int = 5

    def __post_init__(self) -> None:
        if self.base <= 1 or min(self.bits_per_entry, self.hashes) < 1:
            raise ValueError(f"{self} needs a base above 1 and positive sizes")

    def thresholds(self) -> np.ndarray:
        """Return the minimum count for each level, starting at level 1."""
        min_counts = [1]
        while min_counts[-1] * self.base < 2**62:
            min_counts.append(math.ceil(min_counts[-1] * self.base))
        return np.array(min_counts)

    @property
    def level_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.thresholds()))

    def level_counts(self) -> np.ndarray:
        """Return the estimated count for each level, starting at level 0, as the geometric mean of its bounds."""
        min_counts = self.thresholds().astype(float)
        return np.concatenate(
            [[0.0], np.sqrt(min_counts[:-1] * (min_counts[1:] - 1)), min_counts[-1:]]
        )

    def encode(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter sized for the given distinct keys and their counts, and return it as packed bytes."""
        levels = np.searchsorted(self.thresholds(), counts, side="right")
        n_lines = int(levels.sum()) * self.bits_per_entry // (8 * CACHE_LINE_BYTES) + 1
        bits = np.zeros(8 * CACHE_LINE_BYTES * n_lines, bool)
        for level in range(1, levels.max(initial=0) + 1):
            has_level = levels >= level
            keys, levels = keys[has_level], levels[has_level]
            for batch in _batch_slices(len(keys)):
                lines, bit_offsets = self._addresses(
                    keys[batch], level, np.uint64(n_lines)
                )
                bits[8 * CACHE_LINE_BYTES * lines + bit_offsets] = True
        return np.packbits(bits, bitorder="little")

    def read_levels(self, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Look up each key's level in the packed filter ``bits``."""
        levels = np.zeros(len(keys), self.level_type)
        present, n_lines = np.arange(len(keys)), np.uint64(
            len(bits) // CACHE_LINE_BYTES
        )

        def probe_level(level: int, key_idx: np.ndarray) -> np.ndarray:
            lines, bit_offsets = self._addresses(keys[key_idx], level, n_lines)
            probe_bytes = bits.take(CACHE_LINE_BYTES * lines + (bit_offsets >> 3))
            return key_idx[
                np.flatnonzero(
                    np.bitwise_and.reduce(
                        probe_bytes >> (bit_offsets.astype(np.uint8) & 7)
                    )
                    & 1
                )
            ]

        for level in range(1, len(self.thresholds()) + 1):
            if not present.size:
                break
            present = np.concatenate(
                [
                    probe_level(level, present[batch])
                    for batch in _batch_slices(len(present))
                ]
            )
            levels[present] = level
        return levels

    def _addresses(
        self, keys: np.ndarray, level: int, n_lines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's cache line index for ``level`` and its bit offsets in that line, one row per hash."""
        entry_hashes = mix64(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
        lines = (((entry_hashes >> 32) * n_lines) >> 32).view(np.int64)
        return lines, (self._multipliers * entry_hashes.astype(np.uint32)) >> (
            32 - _BIT_OFFSET_BITS
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32)[
                :, None
            ]
            | 1
        )


def _batch_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, start + _KEY_BATCH_SIZE)
        for start in range(0, length, _KEY_BATCH_SIZE)
    )

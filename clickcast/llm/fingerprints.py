"""64-bit SimHash fingerprints (Charikar, 2002) and bit segments for Hamming distance search."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, combinations, pairwise

import numpy as np

from clickcast.llm.batches import lengths_to_offsets, positions_in_runs

FINGERPRINT_BITS = 64
# Keys are sized so that a bucket holds at most this many random fingerprints on average.
MEAN_BUCKET_ROWS = 512
CHAIN_LENGTH = 3

_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_MAX_BYTE = 255


def compute_simhashes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each group of unsigned hashes as a signed long.

    ``sizes`` gives the group lengths. Eight bit positions are counted at once, one per byte, over
    runs short enough that the byte counters cannot overflow.
    """
    result = np.zeros(len(sizes), np.int64)
    n_runs = -(-sizes // _MAX_BYTE)
    if not sizes.any():
        return result
    starts = np.repeat(
        lengths_to_offsets(sizes)[:-1], n_runs
    ) + _MAX_BYTE * positions_in_runs(n_runs)
    first_runs = lengths_to_offsets(n_runs)[:-1][sizes > 0]
    thresholds = sizes[sizes > 0, None] // 2
    for bit in range(8):
        by_run = np.add.reduceat(hashes >> bit & _LOWEST_BIT_OF_EACH_BYTE, starts)
        counts = np.add.reduceat(
            by_run.view(np.uint8).reshape(-1, 8), first_runs, dtype=np.int64
        )
        result[sizes > 0] |= (counts > thresholds).view(np.int64).ravel() << bit
    return result


@dataclass(frozen=True)
class BitSegments:
    """A partition of the bits into a ring of ``n_segments``, which must exceed ``max_distance``."""

    n_segments: int
    max_distance: int

    @classmethod
    def for_rows(cls, n_rows: int, max_distance: int) -> BitSegments:
        """Choose the fewest segments that keep the mean bucket size within ``MEAN_BUCKET_ROWS``.

        The segment count does not affect which pairs are found.
        """
        if not 0 <= max_distance < FINGERPRINT_BITS // 4:
            raise ValueError(
                f"The bit distance must be from 0 to 15, but is {max_distance}"
            )
        n_segments = max_distance + 1
        while n_rows > MEAN_BUCKET_ROWS * 2 ** (
            FINGERPRINT_BITS * (1 - max_distance / n_segments)
        ):
            n_segments += 1
        return cls(n_segments, max_distance)

    @cached_property
    def _masks(self) -> list[int]:
        bounds = [
            FINGERPRINT_BITS * n // self.n_segments for n in range(self.n_segments + 1)
        ]
        return [(1 << end) - (1 << start) for start, end in pairwise(bounds)]

    @cached_property
    def _chains(self) -> list[list[tuple[int, int]]]:
        """The (bit mask, distance limit) of every chain prefix, for each starting segment."""
        length = min(CHAIN_LENGTH, self.n_segments)
        ring = self._masks * 2
        limits = [
            n * self.max_distance // self.n_segments for n in range(1, length + 1)
        ]
        return [
            list(zip(accumulate(ring[start:]), limits))
            for start in range(self.n_segments)
        ]

    def key_masks(self) -> list[int]:
        """Return the signed bit masks that define the bucket keys (Manku et al., 2007).

        Any two fingerprints within ``max_distance`` are equal under at least one mask.
        """
        keys = map(sum, combinations(self._masks, self.n_segments - self.max_distance))
        return np.fromiter(keys, np.uint64).view(np.int64).tolist()

    def within_distance(self, xors: np.ndarray) -> np.ndarray:
        """Return the indices of the fingerprint XORs with at most ``max_distance`` bits set."""
        return np.flatnonzero(np.bitwise_count(xors) <= self.max_distance)

    def has_viable_chain(self, xors: np.ndarray) -> np.ndarray:
        """Apply the pigeonring filter (Qin and Xiao, 2018), which has no false negatives.

        A pair passes if, for some starting segment, the Hamming distance of every chain prefix is
        within that prefix's proportional share of ``max_distance``.
        """
        found = np.zeros(len(xors), bool)
        for chain in self._chains:
            viable = ~found
            for mask, limit in chain:
                viable &= np.bitwise_count(xors & np.uint64(mask)) <= limit
            found |= viable
        return found

    def within_distance_by_ring(self, xors: np.ndarray) -> np.ndarray:
        """Apply :meth:`within_distance` only to the candidates that pass the pigeonring filter."""
        candidates = np.flatnonzero(self.has_viable_chain(xors))
        return candidates[self.within_distance(xors[candidates])]
